"""Build and save a feature set from any source table on demand."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hexmeter.features.distances import (
    DISTANCE_PREFIX,
    distance_name,
    with_poi_distances,
)
from hexmeter.functions.times import DEFAULT_PARTS, calendar_parts, parse_instant
from hexmeter.operators.columns import (
    match_columns,
    get_numeric_columns,
    require_column,
)
from hexmeter.schemas import quoted
from hexmeter.sources.stored import Namespace
from hexmeter.sources.tables import load_table, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSetRequest:
    """A request to save ``features`` of ``source_table`` as ``output_table``. Names are case-insensitive.

    If ``time_column`` is set, the features may include its ``time_parts``. If both coordinate columns are set, they
    may include ``dist_to_<category>`` for ``poi_categories``, which defaults to the categories in ``poi_table``.
    """

    source_table: str
    output_table: str
    features: Sequence[str]
    target: str | None = None
    time_column: str | None = None
    lat_column: str | None = None
    lon_column: str | None = None
    filters: Mapping[str, object] | None = None
    time_parts: Sequence[str] = DEFAULT_PARTS
    poi_table: str = "poi_coordinates"
    poi_categories: Sequence[str] | None = None


@dataclass
class FeatureSetReport:
    """The outcome of a request; ``status`` is ``completed``, ``completed_with_errors`` or ``failed``."""

    status: str = "failed"
    steps_completed: list[str] = field(default_factory=list)
    errors: list[str] = field(default_factory=list)
    unknown_features: list[str] = field(default_factory=list)
    feature_count: int | None = None
    row_count: int | None = None

    def attempt(
        self,
        step: str,
        action: Callable[[], DataFrame],
        otherwise: DataFrame | None = None,
    ) -> DataFrame | None:
        try:
            result = action()
        except (
            LookupError,
            ValueError,
            OSError,
            PySparkException,
            Py4JJavaError,
        ) as exc:
            self.errors.append(f"{step} failed: {exc}")
            log.warning(self.errors[-1])
            return otherwise
        self.steps_completed.append(step)
        return result


def _with_time_parts(df: DataFrame, request: FeatureSetRequest) -> DataFrame:
    time_col = require_column(df, request.time_column)
    timestamp = F.col(quoted(time_col))
    data_type = dict(df.dtypes)[time_col]
    if data_type in ("date", "timestamp_ntz"):
        timestamp = F.concat(
            timestamp.cast("timestamp_ntz").cast("string"), F.lit("Z")
        ).cast("timestamp")
    elif data_type == "string":
        # Validate eagerly so that malformed timestamps fail this step, not the later one that triggers an action.
        df.agg(F.count(parse_instant(timestamp, strict=True))).collect()
        timestamp = parse_instant(timestamp)
    return df.withColumns(calendar_parts(timestamp, request.time_parts))


def _with_distances(
    df: DataFrame, source: str, request: FeatureSetRequest
) -> DataFrame:
    """Add nearest-POI distances, computing only those listed in the request's features."""
    coordinate_cols = [
        require_column(df, name) for name in (request.lat_column, request.lon_column)
    ]
    if not set(coordinate_cols) <= set(get_numeric_columns(df)):
        raise ValueError(f"the position columns {coordinate_cols} must hold numbers")
    pois_df = read_table(df.sparkSession, source, request.poi_table)
    requested_features = [name.lower() for name in request.features]
    if request.poi_categories is None:
        # If several spellings of a category map to one feature name, max picks the lower-case one, which sorts last.
        feature_name = F.concat(
            F.lit(DISTANCE_PREFIX), F.translate(F.lower("category"), " ", "_")
        )
        categories_df = (
            pois_df.filter(feature_name.isin(requested_features))
            .groupBy(feature_name)
            .agg(F.max("category"))
        )
        categories = [category for _, category in categories_df.collect()]
    else:
        categories = [
            category
            for category in request.poi_categories
            if distance_name(category) in requested_features
        ]
    return with_poi_distances(df, pois_df, categories, *map(quoted, coordinate_cols))


def _prepare_features(
    df: DataFrame, request: FeatureSetRequest, report: FeatureSetReport
) -> DataFrame:
    feature_cols, report.unknown_features = match_columns(df, request.features)
    if report.unknown_features:
        log.warning(
            "%s has no features %s", request.source_table, report.unknown_features
        )
    target_exprs = (
        [f"{quoted(require_column(df, request.target))} AS _target"]
        if request.target
        else []
    )
    numeric_cols = get_numeric_columns(df)
    feature_exprs = [
        (
            f"coalesce({quoted(name)}, 0) AS {quoted(name)}"
            if name in numeric_cols
            else quoted(name)
        )
        for name in feature_cols
    ]
    prepared_df = df.selectExpr(
        *feature_exprs, "current_timestamp() AS created_at", *target_exprs
    )
    report.feature_count = len(feature_cols)
    return prepared_df


def run_feature_service(
    source: str, output: Namespace, request: FeatureSetRequest
) -> FeatureSetReport:
    """Load the source, add time parts and distances, zero-fill numeric features, and overwrite the output table.

    If loading or preparation fails, the request is aborted and nothing is written. Failures in other steps are
    recorded and the remaining steps still run.
    """
    spark, report = output.spark, FeatureSetReport()
    df = report.attempt(
        "data_loading",
        lambda: load_table(spark, source, request.source_table, request.filters),
    )
    if df is None:
        return report
    if request.time_column:
        df = report.attempt(
            "temporal_features", lambda: _with_time_parts(df, request), otherwise=df
        )
    if request.lat_column and request.lon_column:
        df = report.attempt(
            "distance_features",
            lambda: _with_distances(df, source, request),
            otherwise=df,
        )
    prepared_df = report.attempt(
        "prepare_features", lambda: _prepare_features(df, request, report)
    )
    if prepared_df is None:
        return report
    observation = Observation()
    observed_df = prepared_df.observe(observation, F.count("*").alias("rows"))
    if (
        report.attempt(
            "save", lambda: output.replace(request.output_table, observed_df)
        )
        is not None
    ):
        report.row_count = observation.get["rows"]
    report.status = "completed_with_errors" if report.errors else "completed"
    log.info("%s: %s", request.output_table, report)
    return report
