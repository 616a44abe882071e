"""Queries that evaluate and blend the stored prediction runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.evaluation import predictions, residuals
from hexmeter.evaluation.metrics import run_metrics, summarise_folds
from hexmeter.features.regions import REGIONS, with_region
from hexmeter.operators.ordered import with_running_totals
from hexmeter.queries.geography import REGION_PARENT_SQL
from hexmeter.session import checkpoint, scratch_folder
from hexmeter.sources.tables import read_table, read_tables, write_csv


def _read_predictions_and_labels(spark: SparkSession, source: str) -> list[DataFrame]:
    return read_tables(spark, source, "run_predictions", "train_cells")


LABELLED_PAIRS_SQL = """
    SELECT run_name, hex_id, fold, cost_of_living AS actual, prediction, actual - prediction AS residual
    FROM run_predictions JOIN train_cells USING (hex_id) WHERE NOT isnan(prediction) AND NOT isnan(cost_of_living)
"""
SCORES_SQL = """
    sqrt(avg(pow(actual - prediction, 2))) AS rmse, avg(abs(actual - prediction)) AS mae,
    if(min(actual) < max(actual), 1 - avg(pow(actual - prediction, 2)) / var_pop(actual), NULL) AS r2_score
"""
BLEND_MEMBERS_SQL = """
    SELECT hex_id, avg(known) FILTER (run_name = 'previous_best') AS previous_best,
           avg(known) FILTER (run_name = 'latest') AS latest, avg(known) FILTER (run_name = 'forest_cv') AS forest_cv,
           0.33 * previous_best + 0.65 * latest + 0.02 * forest_cv AS blend
    FROM (SELECT *, if(isnan(prediction), NULL, prediction) AS known FROM run_predictions)
    WHERE hex_id IS NOT NULL GROUP BY hex_id HAVING bool_or(run_name = 'previous_best')
"""


def regression_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each run's RMSE, MAE and R-squared against the labels."""
    return run_metrics(*_read_predictions_and_labels(spark, source), ["run_name"]).drop(
        "mean_residual"
    )


REGRESSION_METRICS_SQL = f"""
    SELECT run_name, count(*) AS pair_count, {SCORES_SQL} FROM ({LABELLED_PAIRS_SQL}) GROUP BY run_name
"""


def fold_metric_summary(spark: SparkSession, source: str) -> DataFrame:
    """Rank runs by mean RMSE across the validation folds, with each metric's mean and standard deviation."""
    runs, labels = _read_predictions_and_labels(spark, source)
    fold_metrics = run_metrics(
        runs.filter("fold IS NOT NULL"), labels, ["run_name", "fold"]
    )
    summary = summarise_folds(
        fold_metrics, ["run_name"], F.expr("int(count(*)) AS folds")
    )
    ranked = with_running_totals(
        summary, [], ["rmse", "run_name"], {"run_rank": F.lit(1)}
    )
    return ranked.selectExpr(*summary.columns, "int(run_rank) AS run_rank")


FOLD_METRIC_SUMMARY_SQL = f"""
    SELECT run_name, count(*)::int AS folds, avg(rmse) AS rmse, stddev_pop(rmse) AS rmse_std, avg(mae) AS mae,
           stddev_pop(mae) AS mae_std, avg(r2_score) AS r2_score, stddev_pop(r2_score) AS r2_score_std,
           (row_number() OVER (ORDER BY avg(rmse), run_name))::int AS run_rank
    FROM (SELECT run_name, {SCORES_SQL} FROM ({LABELLED_PAIRS_SQL}) WHERE fold IS NOT NULL GROUP BY run_name, fold)
    GROUP BY run_name
"""


def regional_error_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute each run's error metrics by region. A positive mean residual indicates underprediction."""
    runs, labels = _read_predictions_and_labels(spark, source)
    return run_metrics(with_region(runs), labels, ["run_name", "region"])


REGIONAL_ERROR_REPORT_SQL = f"""
    SELECT run_name,
           CASE {" ".join(f"WHEN {REGION_PARENT_SQL} IN {list(ids)} THEN '{name}'" for name, ids in REGIONS.items())}
                ELSE 'other' END AS region,
           count(*) AS pair_count, avg(residual) AS mean_residual, {SCORES_SQL}
    FROM ({LABELLED_PAIRS_SQL}) GROUP BY 1, 2
"""


def residual_table(spark: SparkSession, source: str) -> DataFrame:
    """Return each labelled prediction with its actual value and residual."""
    return residuals.compute_residuals(*_read_predictions_and_labels(spark, source))


RESIDUAL_TABLE_SQL = f"SELECT * EXCLUDE fold FROM ({LABELLED_PAIRS_SQL})"


def residual_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count each run's residuals in 20 equal-width bins."""
    return residuals.residual_histogram(*_read_predictions_and_labels(spark, source))


RESIDUAL_HISTOGRAM_SQL = f"""
    WITH pairs AS ({LABELLED_PAIRS_SQL}),
    ranges AS (SELECT run_name, if(min(residual) = max(residual), 0.5, 0) AS margin,
                      min(residual) - margin AS lo, max(residual) + margin AS hi FROM pairs GROUP BY run_name)
    SELECT run_name, number::int AS bin, lo + (number - 1) * (hi - lo) / 20 AS bin_low,
           lo + number * (hi - lo) / 20 AS bin_high,
           count(*) FILTER (least(floor(20 * (residual - lo) / (hi - lo)) + 1, 20) = number) AS pair_count
    FROM ranges JOIN pairs USING (run_name), range(1, 21) bins(number) GROUP BY run_name, number, lo, hi
"""


def residual_normal_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return normal Q-Q plot percentiles for each run. Normally distributed residuals lie on a straight line."""
    return residuals.residual_percentiles(*_read_predictions_and_labels(spark, source))


RESIDUAL_NORMAL_QUANTILES_SQL = f"""
    SELECT run_name, unnest(range(1, 100))::int AS pct,
           unnest(quantile_cont(residual, {[pct / 100 for pct in range(1, 100)]}::double[])) AS residual_quantile,
           unnest({list(residuals.NORMAL_PERCENTILES)}::double[]) AS normal_quantile
    FROM ({LABELLED_PAIRS_SQL}) GROUP BY run_name
"""


def prediction_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count each run's missing and out-of-range predictions, and report the min, max and mean after clipping."""
    return predictions.summarise_runs(read_table(spark, source, "run_predictions"))


PREDICTION_SUMMARY_SQL = """
    SELECT run_name, count(*) AS row_count, count(*) - count(known) AS missing_count,
           count(*) FILTER (known < 0) AS below_count, count(*) FILTER (known > 1) AS above_count,
           min(clipped) AS min_prediction, max(clipped) AS max_prediction, avg(clipped) AS mean_prediction
    FROM (SELECT run_name, if(isnan(prediction), NULL, prediction) AS known,
                 CASE WHEN known < 0 THEN 0 WHEN known > 1 THEN 1 ELSE known END AS clipped FROM run_predictions)
    GROUP BY run_name
"""


def top_and_bottom_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 15 and bottom 5 cells by predicted cost for each run."""
    return predictions.get_top_and_bottom_cells(
        read_table(spark, source, "run_predictions")
    )


TOP_AND_BOTTOM_CELLS_SQL = """
    SELECT run_name, side,
           (row_number() OVER (PARTITION BY run_name, side ORDER BY direction * prediction, hex_id))::int AS place,
           hex_id, prediction
    FROM (SELECT DISTINCT run_name, hex_id, prediction FROM run_predictions
          WHERE hex_id IS NOT NULL AND NOT isnan(prediction)),
         (VALUES ('top', -1, 15), ('bottom', 1, 5)) sides(side, direction, places)
    QUALIFY place <= places
"""


def submission_blend(spark: SparkSession, source: str) -> DataFrame:
    """Blend three runs with fixed weights and write the result as CSV."""
    blended = checkpoint(
        predictions.blend(read_table(spark, source, "run_predictions"))
    )
    write_csv(blended, scratch_folder(spark, "blend"), "output_ensemble")
    return blended


SUBMISSION_BLEND_SQL = (
    f"SELECT hex_id, blend AS cost_of_living FROM ({BLEND_MEMBERS_SQL})"
)


def blend_evaluation(spark: SparkSession, source: str) -> DataFrame:
    """Compare the blend with its three member runs on the labelled cells that all of them predict."""
    return predictions.compare_blend(*_read_predictions_and_labels(spark, source))


BLEND_EVALUATION_SQL = f"""
    WITH common AS (
        FROM ({BLEND_MEMBERS_SQL})
        JOIN (SELECT hex_id, avg(cost_of_living) AS actual FROM train_cells
              WHERE NOT isnan(cost_of_living) GROUP BY ALL)
        USING (hex_id) WHERE blend IS NOT NULL)
    SELECT candidate, count(actual) AS cell_count, {SCORES_SQL}
    FROM unnest(['previous_best', 'latest', 'forest_cv', 'blend']) names(candidate)
    LEFT JOIN (FROM common UNPIVOT (prediction FOR candidate IN (previous_best, latest, forest_cv, blend)))
    USING (candidate) GROUP BY candidate
"""
