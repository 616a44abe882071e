"""Check statistics for skewed cells, whose label-prediction pairs are never materialised, against explicit pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from hexmeter.evaluation.pairs import join_predictions_to_labels
from hexmeter.evaluation.predictions import blend
from hexmeter.evaluation.residuals import residual_histogram, residual_percentiles
from hexmeter.limits import ROWS_PER_TASK
from tests.compare import assert_rows_equal

RNG = np.random.default_rng(1)

# Labels and predictions per cell, covering skew on both sides of the join, on one side, and on neither.
CELLS = {
    cell: (RNG.random(n_labels).round(3), RNG.random(n_predictions).round(decimals))
    for cell, n_labels, n_predictions, decimals in [
        ("a", 900, 700, 3),
        ("b", 80, 90, 15),
        ("c", 500, 2, 3),
        ("d", 1, 3, 3),
    ]
}
RESIDUALS = np.concatenate(
    [np.subtract.outer(*sides).ravel() for sides in CELLS.values()]
)
ACTUALS = np.concatenate(
    [labels.repeat(len(predictions)) for labels, predictions in CELLS.values()]
)


@pytest.fixture
def crowded(table, configure):
    configure({ROWS_PER_TASK.setting: 4000})
    labels, predictions = (
        [(cell, value) for cell in CELLS for value in CELLS[cell][side]]
        for side in (0, 1)
    )
    predictions_df = table("hex_id string, prediction double", *predictions).withColumn(
        "run_name", F.lit("run")
    )
    return predictions_df, table("hex_id string, cost_of_living double", *labels)


def test_join_materialises_pairs_only_for_unskewed_cells(crowded):
    pairs_df, tiles_df = join_predictions_to_labels(*crowded, [])
    assert pairs_df.count() == 500 * 2 + 3
    assert (
        tiles_df.count() > 4
        and tiles_df.filter("greatest(size(actual), size(prediction)) > 300").count()
        == 0
    )


def test_residual_histogram_with_skewed_cells(crowded):
    bins = np.minimum(
        np.floor(20 * (RESIDUALS - RESIDUALS.min()) / np.ptp(RESIDUALS)), 19
    ).astype(int)
    assert_rows_equal(
        residual_histogram(*crowded).select("bin", "pair_count"),
        enumerate(np.bincount(bins).tolist(), 1),
    )


def test_residual_percentiles_with_skewed_cells(crowded):
    expected = enumerate(np.percentile(RESIDUALS, range(1, 100)).tolist(), 1)
    assert_rows_equal(
        residual_percentiles(*crowded).select("pct", "residual_quantile"), expected
    )


def test_constant_residuals_use_middle_bin_of_unit_range(crowded):
    bin_row = (
        residual_histogram(*(df.limit(1) for df in crowded))
        .filter("pair_count > 0")
        .first()
    )
    assert (bin_row.bin, bin_row.bin_high - bin_row.bin_low) == (
        11,
        pytest.approx(0.05),
    )


def test_blend_uses_first_run_keys_and_does_not_normalise_weights(table):
    rows = [
        ("a", "both", 0.2),
        ("a", "both", 0.4),
        ("b", "both", 1.0),
        ("a", "only_a", 1.0),
        ("b", "only_b", 1.0),
        ("a", None, 1.0),
    ]
    blended_df = blend(
        table("run_name string, hex_id string, prediction double", *rows),
        {"a": 0.5, "b": 2},
    )
    assert_rows_equal(blended_df, [("both", 2.15), ("only_a", None)])
