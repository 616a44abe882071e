"""Residual diagnostics for prediction runs: raw residuals, histograms and normal Q-Q quantiles."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.evaluation.pairs import (
    INTERVAL_SCHEMA,
    Tile,
    pairs_to_tiles,
    map_tiles,
    join_predictions_to_labels,
    get_valid_labels,
    get_valid_predictions,
)
from hexmeter.operators.joins import lookup_join, many_to_many_join
from hexmeter.operators.quantiles import cut_neighbours, exact_quantiles
from hexmeter.schemas import number_literal
from hexmeter.session import checkpoint, checkpoint_and_measure

HISTOGRAM_BINS = 20
NORMAL_PERCENTILES = tuple(NormalDist().quantiles(100))

_RUN_KEYS = ["run_name"]

# Number of thresholds evaluated per run in each iteration of the percentile search.
_NUM_THRESHOLDS = 2_000

# Clip thresholds to this magnitude so that an infinite prediction can't make the step size infinite.
_MAX_ABS_RESIDUAL = 1e300


def compute_residuals(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each prediction to every ``actual`` label of its cell and add ``residual`` (actual minus prediction)."""
    valid_predictions = get_valid_predictions(predictions).select(
        "run_name", "hex_id", "prediction"
    )
    pairs = many_to_many_join(valid_predictions, get_valid_labels(labels), ["hex_id"])
    return pairs.selectExpr(
        "run_name", "hex_id", "actual", "prediction", "actual - prediction AS residual"
    )


def _get_residual_bounds(tiles: DataFrame) -> DataFrame:
    return tiles.selectExpr(
        *_RUN_KEYS,
        "actual[0] - array_max(prediction) AS low",
        "array_max(actual) - prediction[0] AS high",
    )


def _find_bin_edges(lo: float, hi: float, bins: int) -> np.ndarray:
    """Find the smallest double in each bin after the first, using bisection to account for floating-point error."""
    lower = np.full(bins - 1, lo)
    upper = np.full(bins - 1, hi)
    while ((lower < (mid := (lower + upper) / 2)) & (mid < upper)).any():
        at_or_above_edge = bins * (mid - lo) / (hi - lo) >= np.arange(1, bins)
        lower = np.where(at_or_above_edge, lower, mid)
        upper = np.where(at_or_above_edge, mid, upper)
    return upper


def residual_histogram(
    predictions: DataFrame, labels: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each run's residuals in equal-width bins over their range, widened to one unit if all are equal."""
    pairs, tiles = join_predictions_to_labels(predictions, labels, _RUN_KEYS)
    residuals = pairs.selectExpr(
        *_RUN_KEYS, "actual - prediction AS low", "actual - prediction AS high"
    )
    bounds = (
        residuals if tiles is None else residuals.union(_get_residual_bounds(tiles))
    )
    margin = "if(min(low) = max(high), 0.5D, 0D)"
    ranges = bounds.groupBy(*_RUN_KEYS).agg(
        F.expr(f"min(low) - {margin} AS lo"), F.expr(f"max(high) + {margin} AS hi")
    )
    pair_counts = lookup_join(residuals, ranges, _RUN_KEYS).withColumn(
        "pairs", F.lit(1)
    )
    if tiles is not None:

        def count_by_bin(
            tile: Tile, value_range: Sequence[float]
        ) -> dict[str, Sequence]:
            return tile.intervals(_find_bin_edges(*value_range, bins))

        tiles_with_range = lookup_join(tiles, ranges, _RUN_KEYS).withColumn(
            "ends", F.array("lo", "hi")
        )
        pair_counts = pair_counts.unionByName(
            map_tiles(tiles_with_range, count_by_bin, INTERVAL_SCHEMA, "ends").drop(
                "slot"
            )
        )

    binned = pair_counts.withColumn(
        "bin", F.expr(f"least(floor({bins} * (low - lo) / (hi - lo)) + 1, {bins})")
    )
    counts_sql = ", ".join(
        f"sum(if(bin = {bin_id}, pairs, 0))" for bin_id in range(1, bins + 1)
    )
    per_run = binned.groupBy(*_RUN_KEYS, "lo", "hi").agg(
        F.expr(f"array({counts_sql}) AS counts")
    )
    return per_run.selectExpr(
        "*", "posexplode(counts) AS (before, pair_count)"
    ).selectExpr(
        *_RUN_KEYS,
        "before + 1 AS bin",
        f"lo + before * (hi - lo) / {bins} AS bin_low",
        f"if(before + 1 = {bins}, hi, lo + (before + 1) * (hi - lo) / {bins}) AS bin_high",
        "pair_count",
    )


def _count_residuals_by_interval(
    tile: Tile, brackets: Sequence[Sequence[float]]
) -> dict[str, Sequence]:
    """Count the tile's residuals between ``brackets`` and in equal-width bins within each bracket of non-zero width."""
    low, high = np.clip(brackets, -_MAX_ABS_RESIDUAL, _MAX_ABS_RESIDUAL).T
    thresholds = np.linspace(low, high, _NUM_THRESHOLDS // max((low < high).sum(), 1))
    return tile.intervals(np.union1d(thresholds, np.nextafter(high, np.inf)))


def _refine_percentile_intervals(tiles: DataFrame) -> DataFrame:
    """Return values (``low``) and weights (``pairs``) that have the same percentiles as the tiles' residuals.

    All tiles of a run bin their residuals by the same thresholds. Bins that contain a percentile are subdivided
    until each holds a single value.
    """
    brackets = (
        _get_residual_bounds(tiles)
        .groupBy(*_RUN_KEYS)
        .agg(F.expr("array(array(min(low), max(high))) AS brackets"))
    )
    while True:
        counts = map_tiles(
            lookup_join(tiles, brackets, _RUN_KEYS),
            _count_residuals_by_interval,
            INTERVAL_SCHEMA,
            "brackets",
        )
        aggs = (
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("pairs").alias("pairs"),
        )
        histogram = checkpoint(counts.groupBy(*_RUN_KEYS, "slot").agg(*aggs))
        percentile_bins = cut_neighbours(
            histogram, _RUN_KEYS, "slot", "pairs", parts=100
        ).groupBy(*_RUN_KEYS)
        brackets, metrics = checkpoint_and_measure(
            percentile_bins.agg(F.expr("collect_set(array(low, high)) AS brackets")),
            wide=F.expr(
                f"any(exists(brackets, b -> greatest(b[0], -{_MAX_ABS_RESIDUAL}) < least(b[1], {_MAX_ABS_RESIDUAL})))"
            ),
        )
        if not metrics["wide"]:
            return histogram


def residual_percentiles(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the exact residual quantile and the standard normal quantile for each run and ``pct`` from 1 to 99."""
    pairs, tiles = join_predictions_to_labels(predictions, labels, _RUN_KEYS)
    if tiles is None:
        residuals = pairs.selectExpr(
            *_RUN_KEYS, "actual - prediction AS low", "1 AS pairs"
        )
    else:
        residuals = _refine_percentile_intervals(
            tiles.unionByName(checkpoint(pairs_to_tiles(pairs)))
        )
    normal_sql = ", ".join(map(number_literal, NORMAL_PERCENTILES))
    return exact_quantiles(
        residuals, _RUN_KEYS, "low", parts=100, weight="pairs"
    ).selectExpr(
        *_RUN_KEYS,
        "cut AS pct",
        "quantile AS residual_quantile",
        f"array({normal_sql})[cut - 1] AS normal_quantile",
    )
