"""Skew-aware join of predictions to labels that avoids materialising every pair for hot keys.

A cell may have many labels and many predictions, and every combination counts. If either side is small, the output is
a small multiple of the input and a regular join is used. A cell that is skewed on both sides is reduced to its distinct
values, which are split into sorted chunks of bounded size. A tile holds one chunk from each side and computes
statistics over all its pairs with binary search and prefix sums. Results remain exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.features.cells import filter_labelled
from hexmeter.limits import JOIN_MATCHES_PER_ROW, ROWS_PER_TASK
from hexmeter.operators.joins import lookup_join, many_to_many_join
from hexmeter.schemas import CELL_KEY, LABEL, to_ddl
from hexmeter.session import checkpoint, checkpoint_and_count, get_task_slots

# Each tile is searched thousands of times, so its chunks are much smaller than the per-task row limit.
_CHUNKS_PER_TASK = 16


@dataclass(frozen=True)
class Tile:
    """Executor-side arrays of distinct labels and predictions in ascending order, with their occurrence counts."""

    actual: np.ndarray
    actual_copies: np.ndarray
    prediction: np.ndarray
    prediction_copies: np.ndarray

    def summary(self) -> dict[str, Sequence]:
        """Return the pair count, the mean errors, and the mean, variance (``spread``) and range of the labels."""
        labels = (self.actual, self.actual_copies)
        predictions = (self.prediction, self.prediction_copies)
        label_mean, prediction_mean = (
            np.average(values, weights=counts)
            for values, counts in (labels, predictions)
        )
        variance = np.average(
            (self.actual - label_mean) ** 2, weights=self.actual_copies
        )
        weights = self.actual_copies / self.actual_copies.sum()
        indices = self.actual.searchsorted(self.prediction)
        weight_below, sum_below = (
            np.append(0, terms.cumsum())[indices]
            for terms in (weights, weights * self.actual)
        )
        abs_errors = (
            label_mean
            - self.prediction
            + 2 * (self.prediction * weight_below - sum_below)
        )
        return {
            "pairs": [self.actual_copies.sum() * self.prediction_copies.sum()],
            "residual": [label_mean - prediction_mean],
            "squared": [
                variance
                + np.average(
                    (label_mean - self.prediction) ** 2, weights=self.prediction_copies
                )
            ],
            "absolute": [np.average(abs_errors, weights=self.prediction_copies)],
            "actual": [label_mean],
            "spread": [variance],
            "low": self.actual[:1],
            "high": self.actual[-1:],
        }

    def intervals(self, thresholds: np.ndarray) -> dict[str, Sequence]:
        """Bin the residuals by ascending ``thresholds``.

        Return the index (``slot``), minimum (``low``), maximum (``high``) and count (``pairs``) of each non-empty bin.
        """
        padded = np.r_[-np.inf, self.actual, np.inf]
        prefix_counts = np.append(0, self.actual_copies.cumsum())
        lows = [self.actual[0] - self.prediction[-1]]
        highs = []
        cumulative_pairs = [0]
        for threshold in thresholds:
            # Adding the threshold can round differently from subtracting the prediction, so correct the indices below.
            indices = self.actual.searchsorted(self.prediction + threshold)
            while True:
                below = padded[indices] - self.prediction
                above = padded[1:][indices] - self.prediction
                high = np.fmax.reduce(below)
                low = np.fmin.reduce(above)
                if not (high >= threshold or low < threshold):
                    break
                indices += (above < threshold).astype(int) - (below >= threshold)
            lows.append(low)
            highs.append(high)
            cumulative_pairs.append(prefix_counts[indices] @ self.prediction_copies)
        highs.append(self.actual[-1] - self.prediction[0])
        counts = np.diff(
            cumulative_pairs, append=prefix_counts[-1] * self.prediction_copies.sum()
        )
        bin_ids = np.flatnonzero(counts)
        return {
            "slot": bin_ids,
            "low": np.take(lows, bin_ids),
            "high": np.take(highs, bin_ids),
            "pairs": counts[bin_ids],
        }


SUMMARY_SCHEMA = """
    pairs bigint, residual double, squared double, absolute double,
    actual double, spread double, low double, high double
"""
INTERVAL_SCHEMA = "slot bigint, low double, high double, pairs bigint"


def map_tiles(
    tiles: DataFrame,
    func: Callable[..., Mapping[str, Sequence]],
    schema: str,
    *arg_columns: str,
) -> DataFrame:
    """Apply ``func`` to each tile and its ``arg_columns`` values, returning the tile's keys plus ``schema`` columns."""
    array_columns = [field.name for field in fields(Tile)]
    key_types = dict(tiles.drop(*array_columns, *arg_columns).dtypes)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                tile = Tile(
                    *(np.asarray(batch[name][row].values) for name in array_columns)
                )
                result = pa.record_batch(
                    func(tile, *(batch[name][row].as_py() for name in arg_columns))
                )
                key_arrays = [
                    pa.repeat(batch[key][row], len(result)) for key in key_types
                ]
                yield pa.record_batch(
                    [*key_arrays, *result.columns], [*key_types, *result.column_names]
                )

    # Tiles are small but CPU-intensive, so repartition to stop Spark from coalescing them into one task.
    repartitioned = tiles.repartition(get_task_slots(tiles.sparkSession))
    return repartitioned.mapInArrow(
        process_batches, f"{to_ddl(key_types)}, {schema}" if key_types else schema
    )


def get_valid_predictions(predictions: DataFrame) -> DataFrame:
    return filter_labelled(predictions, "prediction")


def get_valid_labels(labels: DataFrame) -> DataFrame:
    return filter_labelled(labels).selectExpr("hex_id", f"{LABEL} AS actual")


def _collect_sorted_chunks(side: DataFrame, value: str) -> DataFrame:
    """Collect distinct values and their counts into sorted arrays of bounded length, grouped by the other columns."""
    keys = side.drop(value).columns
    chunk_size = ROWS_PER_TASK.of(side) / _CHUNKS_PER_TASK
    counts = side.groupBy(*keys, value).count()
    with_num_chunks = lookup_join(
        counts,
        counts.groupBy("hex_id").agg(F.ceil(F.count("*") / chunk_size).alias("n")),
        CELL_KEY,
    )
    by_chunk = with_num_chunks.groupBy(*keys, F.pmod(F.xxhash64(value), F.col("n")))
    chunks = by_chunk.agg(
        F.expr(f"sort_array(collect_list(({value}, count))) AS sorted")
    )
    return chunks.selectExpr(
        *keys, f"sorted.{value} AS {value}", f"sorted.count AS {value}_copies"
    )


def join_predictions_to_labels(
    predictions: DataFrame, labels: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return pairs (``keys``, ``prediction``, ``actual``) for non-skewed cells and tiles for skewed cells, if any."""
    predictions, labels = get_valid_predictions(predictions).select(
        "hex_id", *keys, "prediction"
    ), get_valid_labels(labels)
    hot_label_keys, hot_prediction_keys = (
        side.groupBy("hex_id")
        .count()
        .filter(F.col("count") > JOIN_MATCHES_PER_ROW.of(side))
        .drop("count")
        for side in (labels, predictions)
    )
    if hot_label_keys.isEmpty():
        return lookup_join(predictions, labels, CELL_KEY, "inner").drop("hex_id"), None
    hot_keys, num_hot_keys = checkpoint_and_count(
        hot_label_keys.join(hot_prediction_keys, "hex_id").withColumn(
            "many", F.lit(True)
        )
    )
    sides = [lookup_join(side, hot_keys, CELL_KEY) for side in (predictions, labels)]
    pairs = many_to_many_join(
        *[side.filter("many IS NULL").drop("many") for side in sides], CELL_KEY
    ).drop("hex_id")
    if not num_hot_keys:
        return pairs, None
    chunks = map(
        _collect_sorted_chunks,
        [side.filter("many").drop("many") for side in sides],
        ("prediction", "actual"),
    )
    tiles = many_to_many_join(*map(checkpoint, chunks), CELL_KEY).drop("hex_id")
    return pairs, checkpoint(tiles)


def pairs_to_tiles(pairs: DataFrame) -> DataFrame:
    """Convert joined pairs to tiles, using their residuals as the labels and 0 as the prediction."""
    keys = pairs.drop("actual", "prediction").columns
    residuals = pairs.groupBy(*keys, F.expr("actual - prediction AS actual")).count()
    indexed = checkpoint(
        residuals.sortWithinPartitions(*keys).withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    by_chunk = indexed.groupBy(*keys, F.expr(f"place div {ROWS_PER_TASK.of(pairs)}"))
    return by_chunk.agg(
        F.expr("sort_array(collect_list((actual, count))) AS sorted")
    ).selectExpr(
        *keys,
        "array(0D) AS prediction",
        "array(1L) AS prediction_copies",
        "sorted.actual AS actual",
        "sorted.count AS actual_copies",
    )
