"""Tests for gradient-boosted models that share passes over the training data. All test data is synthetic."""

from __future__ import annotations

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle
from hexmeter.learning import boosting, branches
from hexmeter.learning.boosting import BoostedTrees
from hexmeter.learning.learners import Learner
from hexmeter.limits import TRAINING_ROWS_PER_TASK
from hexmeter.session import checkpoint
from tests.compare import to_tuples

FEATURES = ["step", "slope", "noise", "flat"]
BOOSTER = Learner(
    True, n_estimators=3, max_depth=3, learning_rate=0.3, min_samples_leaf=40
)


@pytest.fixture(scope="module")
def cells(spark):
    """Return training data with low-cardinality features, so each distinct value gets its own bin."""
    random_exprs = [
        f"if(id % 10 = {n}, NULL, floor(12 * rand({100 * n}))) AS {name}"
        for n, name in enumerate(FEATURES[:3])
    ]
    features_df = spark.range(0, 6_000, 1, 3).selectExpr(
        "string(id) AS hex_id", *random_exprs, "1 AS flat"
    )
    label_expr = "(coalesce(int(step > 5), 0.7) + coalesce(sin(slope / 4), 0.2)) / 2.5 + rand(9) / 20 AS cost_of_living"
    return checkpoint(features_df.selectExpr("*", label_expr))


@pytest.fixture
def passes(monkeypatch):
    """Record how many model fits share each pass over the training data."""
    fits_per_pass = []
    original_count = boosting._count

    def spy_count(blocks, levels, bin_offsets):
        fits_per_pass.append(len(levels))
        return original_count(blocks, levels, bin_offsets)

    monkeypatch.setattr(boosting, "_count", spy_count)
    return fits_per_pass


def predictions(model, df):
    return dict(to_tuples(model.predict(df).select("hex_id", "prediction")))


def has_boosted_trees_stage(model):
    return any(isinstance(stage, BoostedTrees) for stage in model.pipeline.stages)


@pytest.mark.parametrize("counts", [[32], [32, 32], [5, 32, 1, 17, 3]])
def test_large_node_histograms_aggregate_features_in_pairs(counts, monkeypatch):
    rng = np.random.default_rng(0)
    sizes = [9_000, 0, 7]
    column_counts = []
    original_sums_by_cell = branches._sums_by_cell
    columns = rng.integers(0, counts, (sum(sizes), len(counts))).astype(np.uint8).T
    row_stats = 1 + 1j * rng.random(sum(sizes))
    node_ids = np.arange(3).repeat(sizes)

    def spy_sums_by_cell(columns, *args):
        column_counts.append(len(columns))
        return original_sums_by_cell(columns, *args)

    monkeypatch.setattr(branches, "_sums_by_cell", spy_sums_by_cell)
    actual = branches.build_histograms(
        columns, branches.compute_bin_offsets(counts), row_stats, np.array(sizes)
    )
    bin_masks = [
        column == bin_index
        for column, count in zip(columns, counts)
        for bin_index in range(count)
    ]
    assert actual == pytest.approx(
        np.array(
            [
                [row_stats[mask & (node_ids == n)].sum() for mask in bin_masks]
                for n in range(3)
            ]
        )
    )
    assert column_counts == [(len(counts) + 1) // 2]


def test_histogram_task_unpickles_without_hexmeter_or_mllib():
    block_imports_code = (
        "import pickle, sys; sys.modules['hexmeter'] = sys.modules['pyspark.ml'] = None"
    )
    pickled_task = cloudpickle.dumps(boosting._build_partition_histograms)
    subprocess.run(
        [sys.executable, "-c", f"{block_imports_code}; pickle.load(sys.stdin.buffer)"],
        input=pickled_task,
        check=True,
    )
