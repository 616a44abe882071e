"""Summarise, rank and blend prediction runs with columns ``run_name``, ``hex_id`` and ``prediction``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.evaluation.metrics import regression_metrics
from hexmeter.evaluation.pairs import get_valid_labels, get_valid_predictions
from hexmeter.functions.numeric import clip
from hexmeter.operators.columns import drop_null_keys, replace_nan_with_null
from hexmeter.operators.ranking import top_k
from hexmeter.operators.statistics import add_missing_keys
from hexmeter.schemas import LABEL, number_literal, text_literal

# Run weights for the standard ensemble. The first run determines which cells the ensemble covers.
BLEND_WEIGHTS = {"previous_best": 0.33, "latest": 0.65, "forest_cv": 0.02}

_RUN_KEYS = ["run_name"]


def summarise_runs(predictions: DataFrame) -> DataFrame:
    """Count each run's predictions that are missing or outside [0, 1], and compute the clipped min, max and mean."""
    clipped = clip("prediction")
    return (
        replace_nan_with_null(predictions)
        .groupBy("run_name")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(prediction IS NULL) AS missing_count"),
            F.expr("count_if(prediction < 0) AS below_count"),
            F.expr("count_if(prediction > 1) AS above_count"),
            F.min(clipped).alias("min_prediction"),
            F.max(clipped).alias("max_prediction"),
            F.avg(clipped).alias("mean_prediction"),
        )
    )


def get_top_and_bottom_cells(
    predictions: DataFrame, top: int = 15, bottom: int = 5
) -> DataFrame:
    """Return each run's ``top`` highest and ``bottom`` lowest distinct rows, with ``side`` and rank (``place``)."""
    distinct = (
        get_valid_predictions(predictions)
        .select("run_name", "hex_id", "prediction")
        .distinct()
    )
    highest = top_k(
        distinct.withColumn("side", F.lit("top")),
        _RUN_KEYS,
        [F.desc("prediction"), "hex_id"],
        top,
        "place",
    )
    lowest = top_k(
        distinct.withColumn("side", F.lit("bottom")),
        _RUN_KEYS,
        ["prediction", "hex_id"],
        bottom,
        "place",
    )
    return highest.union(lowest).select(
        "run_name", "side", "place", "hex_id", "prediction"
    )


def _collect_member_predictions(
    predictions: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Return per-run mean predictions (``members``) and their weighted sum (``blend``) for the first run's cells."""
    runs = [text_literal(run) for run in weights]
    means_sql = ", ".join(
        f"avg(prediction) FILTER (WHERE run_name = {run})" for run in runs
    )
    by_cell = (
        replace_nan_with_null(drop_null_keys(predictions, ["hex_id"]))
        .filter(F.col("run_name").isin(*weights))
        .groupBy("hex_id")
    )
    members = by_cell.agg(
        F.expr(f"array({means_sql}) AS members"),
        F.expr(f"any(run_name = {runs[0]}) AS covered"),
    )
    blend_sql = " + ".join(
        f"{number_literal(weight)} * members[{index}]"
        for index, weight in enumerate(weights.values())
    )
    return members.filter("covered").selectExpr(
        "hex_id", "members", f"{blend_sql} AS blend"
    )


def blend(
    predictions: DataFrame, weights: Mapping[str, float] = BLEND_WEIGHTS
) -> DataFrame:
    """Return the weighted sum of the runs for each cell in the first run.

    Weights aren't renormalised, so the result is null if any run has no value for the cell.
    """
    return _collect_member_predictions(predictions, weights).selectExpr(
        "hex_id", f"blend AS {LABEL}"
    )


def compare_blend(
    predictions: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float] = BLEND_WEIGHTS,
) -> DataFrame:
    """Evaluate each run and the ``blend`` against the mean label per cell, on the cells that all runs predict."""
    mean_labels = (
        get_valid_labels(labels).groupBy("hex_id").agg(F.avg("actual").alias("actual"))
    )
    common_cells = (
        _collect_member_predictions(predictions, weights)
        .filter("blend IS NOT NULL")
        .join(mean_labels, "hex_id")
    )
    names = [*weights, "blend"]
    exploded = common_cells.selectExpr(
        "actual", "posexplode(array_append(members, blend)) AS (number, prediction)"
    )
    candidates = exploded.withColumn("candidate", F.get(F.lit(names), "number"))
    metrics = add_missing_keys(
        regression_metrics(candidates, ["candidate"], "actual"), "candidate", names
    )
    return metrics.withColumnRenamed("pair_count", "cell_count").fillna(0, "cell_count")
