"""Tests for random forests on datasets too large to train entirely in MLlib. All test data is synthetic."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from hexmeter.learning import branches
from hexmeter.learning.learners import Learner
from hexmeter.limits import TRAINING_ROWS_PER_TASK
from hexmeter.session import checkpoint
from tests.compare import to_tuples

FEATURES = ["step", "slope", "noise", "flat"]
FOREST = Learner(n_estimators=27, max_depth=12, min_samples_leaf=2)
SMALL_FOREST = replace(FOREST, n_estimators=3)


@pytest.fixture(scope="module")
def cells(spark):
    random_exprs = [
        f"if(id % 10 = 0, NULL, rand({100 * seed})) AS {name}"
        for seed, name in enumerate(FEATURES[:3])
    ]
    features_df = spark.range(0, 6_000, 1, 3).selectExpr(
        "string(id) AS hex_id", *random_exprs, "1 AS flat"
    )
    label_expr = "coalesce(int(step > 0.5) + abs(sin(9 * slope)), 1) / 2.5 + rand(9) / 20 AS cost_of_living"
    return checkpoint(features_df.selectExpr("*", label_expr))


@pytest.mark.parametrize("least", [1, 4])
def test_subtree_splits_match_brute_force_optimum(least):
    rng = np.random.default_rng(least)
    bins = rng.integers(0, [32, 3, 1], (5_000, 3)).astype(np.uint8)
    weights = rng.integers(1, 4, 5_000)
    labels = 1e3 + np.sin(bins[:, 0]) * bins[:, 1] + rng.random(5_000)
    tree = branches.grow(bins, labels, weights, Learner(min_samples_leaf=least), 8, rng)
    nodes_by_depth = list(
        branches.traverse_tree(bins, tree["feature"], tree["last_bin"], list(range(10)))
    )

    def compute_sse(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    for parent_ids, child_ids in zip(nodes_by_depth[:8], nodes_by_depth[1:]):
        for node in np.unique(parent_ids):
            mask = parent_ids == node
            splits = [
                (mask & (column <= threshold), mask & (column > threshold))
                for column in bins.T
                for threshold in set(column[mask])
            ]
            split_sses = [
                sum(map(compute_sse, split))
                for split in splits
                if min(weights[side].sum() for side in split) >= least
            ]
            best_sse = min([compute_sse(mask), *split_sses])
            assert sum(
                compute_sse(child_ids == child) for child in set(child_ids[mask])
            ) == pytest.approx(best_sse)
            assert tree["value"][node] == pytest.approx(
                np.average(labels[mask], weights=weights[mask]), abs=1e-9
            )
    assert np.array_equal(nodes_by_depth[8], nodes_by_depth[9])
    leaf_sse = weights @ (labels - tree["value"][nodes_by_depth[8]]) ** 2
    assert (
        tree["gains"].sum()
        == pytest.approx(compute_sse(nodes_by_depth[0] == 0) - leaf_sse)
        and tree["gains"][2] == 0
    )


def test_deep_subtree_skips_histograms_for_small_nodes(monkeypatch):
    rng = np.random.default_rng(0)
    histogram_counts = []
    original_best_splits = branches.best_splits

    def spy_best_splits(histograms, *args):
        histogram_counts.append(len(histograms))
        return original_best_splits(histograms, *args)

    bins = rng.integers(0, [32, 32, 9, 1], (3_000, 4)).astype(np.uint8)
    weights = rng.integers(1, 4, 3_000)
    grow_args = (
        bins,
        bins[:, 0] / 32 + rng.random(3_000),
        weights,
        Learner(min_samples_leaf=2),
        20,
        rng,
    )
    monkeypatch.setattr(branches, "best_splits", spy_best_splits)
    trees = [branches.grow(*grow_args)]
    assert sum(histogram_counts) < 0.7 * np.count_nonzero(
        trees[0]["feature"] != branches.LEAF
    )
    monkeypatch.setattr(branches, "_SORTED_SIZES", (1,))
    trees.append(branches.grow(*grow_args))
    predictions = [
        tree["value"][
            next(branches.traverse_tree(bins, tree["feature"], tree["last_bin"], [20]))
        ]
        for tree in trees
    ]
    assert predictions[0] == pytest.approx(predictions[1])


def test_batched_subtrees_share_passes_and_match_individually_grown_trees(monkeypatch):
    rng = np.random.default_rng(0)
    rows_per_pass = []
    original_children = branches._children
    samples = [
        (
            rng.integers(0, 32, (n_rows, 3)).astype(np.uint8),
            n_rows + rng.random(n_rows),
            rng.integers(1, 4, n_rows),
        )
        for n_rows in (900, 1, 40, 300)
    ]
    individual_trees = [branches.grow(*sample, FOREST, 6, rng) for sample in samples]

    def spy_children(bins, rows, *args):
        rows_per_pass.append(len(rows))
        return original_children(bins, rows, *args)

    def predict(bins, tree):
        return tree["value"][
            next(branches.traverse_tree(bins, tree["feature"], tree["last_bin"], [6]))
        ]

    monkeypatch.setattr(branches, "_children", spy_children)
    batched_trees = branches.grow_subtrees(samples, FOREST, 6, rng)
    assert len(rows_per_pass) == 6
    for (bins, _, _), actual, expected in zip(
        samples, batched_trees, individual_trees, strict=True
    ):
        assert predict(bins, actual) == pytest.approx(predict(bins, expected), abs=1e-9)
        assert actual["gains"].sum() == pytest.approx(expected["gains"].sum())


def test_split_search_uses_contiguous_arrays_and_splits_at_midpoint_of_empty_bins(
    monkeypatch,
):
    original_gains = branches._gains
    contiguous_flags = []

    def spy_gains(left, excess, *args):
        contiguous_flags.extend(array.flags.c_contiguous for array in (left, excess))
        return original_gains(left, excess, *args)

    monkeypatch.setattr(branches, "_gains", spy_gains)
    histograms = np.zeros((2, 34), complex)
    totals = np.full(2, 4 + 2j)
    bin_offsets = branches.compute_bin_offsets([2, 32])
    histograms[:, 0], histograms[0, [2, 33]], histograms[1, [32, 33]] = (
        totals,
        (2, 2 + 2j),
        (2, 2 + 2j),
    )
    actual = branches.best_splits(
        histograms, bin_offsets, totals, np.ones((2, 2), bool), 2
    )
    assert [values.tolist() for values in actual] == [[1, 1], [1, 1], [15, 30]]
    assert contiguous_flags == [True, True]
