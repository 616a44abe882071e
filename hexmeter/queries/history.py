"""Snapshots and statistics of the feature history table used for training."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hexmeter import folders
from hexmeter.features import selection
from hexmeter.features.cells import filter_labelled
from hexmeter.features.snapshots import summarise_snapshots
from hexmeter.operators.quantiles import (
    approximate_medians,
    exact_medians,
    fill_missing,
)
from hexmeter.operators.statistics import profile_missing_values
from hexmeter.queries.workspace import SNAPSHOT_DATE, load_feature_snapshot
from hexmeter.registry.requests import parse_request_fields
from hexmeter.schemas import LABEL, MEASURE_COLUMNS, SOURCE_TYPES
from hexmeter.session import checkpoint, scratch_folder
from hexmeter.sources.tables import load_table, read_table

log = logging.getLogger(__name__)

HISTORY_WITHOUT_NAN_SQL = "SELECT {} FROM feature_history".format(
    ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" if data_type == "double" else name
        for name, data_type in SOURCE_TYPES["feature_history"].items()
    )
)
NEWEST_ROW_SQL = "row_number() OVER (PARTITION BY hex_id ORDER BY refreshed_at DESC, row_id DESC) = 1"
MEASURE_VALUES_SQL = f"unnest({list(MEASURE_COLUMNS)}) AS feature, unnest([{', '.join(MEASURE_COLUMNS)}]) AS value"


def snapshot_read(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest feature row for each cell as of the snapshot date."""
    return load_feature_snapshot(spark, source)


SNAPSHOT_READ_SQL = f"""
    FROM ({HISTORY_WITHOUT_NAN_SQL})
    WHERE hex_id IS NOT NULL AND refreshed_at <= '{SNAPSHOT_DATE}' QUALIFY {NEWEST_ROW_SQL}
"""


def filtered_table_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the feature rows refreshed exactly on the snapshot date for cells without a bank."""
    return load_table(
        spark, source, "feature_history", {"REFRESHED_AT": SNAPSHOT_DATE, "Bank": 0}
    )


FILTERED_TABLE_LOAD_SQL = f"FROM ({HISTORY_WITHOUT_NAN_SQL}) WHERE refreshed_at = '{SNAPSHOT_DATE}' AND bank = 0"


def logged_snapshot_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute row counts and means of the training data for each snapshot date in the training log."""
    dates = parse_request_fields(
        read_table(spark, source, "model_training_log"), ["snapshot_date"]
    )
    return summarise_snapshots(read_table(spark, source, "feature_history"), dates)


LOGGED_SNAPSHOT_SUMMARY_SQL = rf"""
    WITH dates AS (
        SELECT DISTINCT try_strptime(asked, '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' AS snapshot_date
        FROM (SELECT try_cast(training_parameters AS json) ->> 'snapshot_date' AS asked FROM model_training_log)
        WHERE regexp_full_match(asked, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d'))
    SELECT snapshot_date, count(hex_id) AS cells, count(cost_of_living) AS labelled_cells,
           avg(cost_of_living) AS mean_label, avg(total_hours) AS mean_total_hours
    FROM (FROM dates LEFT JOIN ({HISTORY_WITHOUT_NAN_SQL} WHERE hex_id IS NOT NULL) ON refreshed_at <= snapshot_date
          QUALIFY row_number() OVER (PARTITION BY snapshot_date, hex_id ORDER BY refreshed_at DESC, row_id DESC) = 1)
    WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date
"""


def null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the null or NaN values in the feature history, per column and overall (``*``)."""
    return profile_missing_values(read_table(spark, source, "feature_history"))


NULL_PROFILE_SQL = f"""
    SELECT coalesce(name, '*') AS column_name, sum(size)::bigint AS value_count,
           sum(size - filled)::bigint AS missing_count, missing_count / nullif(value_count, 0) AS missing_share
    FROM (SELECT count(*) AS size, count(COLUMNS(*)) FROM ({HISTORY_WITHOUT_NAN_SQL}))
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE size))) GROUP BY ROLLUP (name)
"""


def median_imputation(
    spark: SparkSession, source: str, output_folder: str | None = None
) -> DataFrame:
    """Impute missing values in the snapshot with the exact medians of the labelled cells.

    The medians are saved for scoring as ``medians.json`` in ``output_folder`` (default: a new shared scratch folder).
    """
    dataset = f"if({LABEL} IS NULL, 'test', 'train') AS dataset"
    cells = checkpoint(
        load_feature_snapshot(spark, source).selectExpr(
            "hex_id", dataset, LABEL, *MEASURE_COLUMNS
        )
    )
    medians = exact_medians(cells.filter("dataset = 'train'"), MEASURE_COLUMNS)
    medians_path = (
        f"{output_folder or scratch_folder(spark, 'imputation')}/medians.json"
    )
    folders.write_json(spark, medians_path, medians)
    log.info("the medians are in %s", medians_path)
    return fill_missing(cells, medians)


MEDIAN_IMPUTATION_SQL = f"""
    SELECT hex_id, if(cost_of_living IS NULL, 'test', 'train') AS dataset, cost_of_living,
           coalesce(COLUMNS({list(MEASURE_COLUMNS)})::double,
                    median(COLUMNS({list(MEASURE_COLUMNS)})) FILTER (cost_of_living IS NOT NULL) OVER ())
    FROM ({SNAPSHOT_READ_SQL})
"""


def approx_feature_medians(spark: SparkSession, source: str) -> DataFrame:
    """Approximate each feature's median over the full history in a single pass, with at most 0.01% rank error."""
    return approximate_medians(
        read_table(spark, source, "feature_history"), MEASURE_COLUMNS
    )


def low_variance_screen(spark: SparkSession, source: str) -> DataFrame:
    """Compute each feature's variance over the labelled cells and flag near-constant features to drop."""
    return selection.variance_screen(
        filter_labelled(load_feature_snapshot(spark, source)), MEASURE_COLUMNS
    )


LOW_VARIANCE_SCREEN_SQL = f"""
    SELECT feature, count(value) AS value_count, var_samp(value) AS variance, (variance < 1e-6) IS TRUE AS dropped
    FROM (SELECT {MEASURE_VALUES_SQL} FROM ({SNAPSHOT_READ_SQL}) WHERE cost_of_living IS NOT NULL)
    RIGHT JOIN unnest({list(MEASURE_COLUMNS)}) names(feature) USING (feature) GROUP BY feature
"""


def label_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Rank raw features by descending correlation with the label, using cells where both are non-null."""
    return selection.label_correlations(
        load_feature_snapshot(spark, source), MEASURE_COLUMNS, LABEL
    )


LABEL_CORRELATIONS_SQL = f"""
    SELECT *, if(correlation IS NULL, NULL,
                 row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature))::int AS correlation_rank
    FROM (SELECT feature, regr_count(value, label)::bigint AS pair_count,
                 if(isnan(corr(value, label)), NULL, corr(value, label)) AS correlation
          FROM (SELECT cost_of_living AS label, {MEASURE_VALUES_SQL} FROM ({SNAPSHOT_READ_SQL}))
          RIGHT JOIN unnest({list(MEASURE_COLUMNS)}) names(feature) USING (feature) GROUP BY feature)
"""
