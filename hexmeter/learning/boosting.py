"""Train multiple gradient-boosted tree models in shared passes over the data.

Boosting needs one pass for every level of every tree, and MLlib runs each pass as a job with a shuffle, separately for
each fit. Here the binned rows stay cached in their partitions with every fit's residuals, and one pass aggregates a
level's histograms for all folds and hyperparameter settings. As in MLlib, the first tree fits the labels, and each
subsequent tree fits the gradient of the squared error, which is twice the residual.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.learning.branches import (
    BINS,
    LEAF,
    NODE_FIELDS,
    best_splits,
    traverse_tree,
    sample_candidate_features,
    compute_bin_offsets,
    build_histograms,
)
from hexmeter.learning.forests import compute_bin_edges, binned_features_column
from hexmeter.learning.learners import Learner
from hexmeter.session import create_small_dataframe
from hexmeter.task_rows import enable_memory_reuse

_TREE_FIELDS = (*NODE_FIELDS, "gains")
_TREES = "tree int, feature array<int>, last_bin array<tinyint>, value array<double>, gains array<double>"

# A pass holds a full tree level of every fit in memory, so cap both the depth and the total number of bins.
_DEEPEST_LEVEL = 10
_BINS_PER_PASS = 1 << 24

_BLOCK_ROWS = 1 << 16

# Aggregation fan-in: with more partitions, executors merge histograms in groups of this size before the collect.
_SUMS_AT_ONCE = 32

_TREES_PER_CHECKPOINT = 20

# Threshold for gc.freeze(): far more objects than a pass allocates, and far fewer than the loaded modules hold.
_SEARCHED_OBJECTS = 20_000

Tree = dict[str, np.ndarray]


class FitSpec(NamedTuple):
    """A booster configuration and the fold excluded from its training data."""

    part: Learner
    held_out: int | None


class _RowBlock(NamedTuple):
    """A block of rows from one partition, with each fit's ``residuals`` and next-tree sample bitmask (``drawn``).

    The block is sent to a Python worker again on every pass. To keep it small, only ``folds`` covers all rows; the
    remaining data covers just the rows ``used`` by at least one fit.
    """

    place: tuple[int, int]
    folds: np.ndarray
    used: np.ndarray
    bins: np.ndarray
    residuals: dict[int, np.ndarray]
    drawn: dict[int, np.ndarray]


class _TreeLevel(NamedTuple):
    """The ``(feature, last_bin)`` splits of the levels ``above``, and the nodes to aggregate at this level."""

    above: list[tuple[np.ndarray, np.ndarray]]
    counted: np.ndarray


class _SparseHistograms(NamedTuple):
    """Histograms encoded for transfer: a bitmask of non-empty bins, plus their ``counts`` and summed ``residuals``."""

    filled: np.ndarray
    counts: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, histograms: np.ndarray) -> _SparseHistograms:
        non_empty = histograms.real > 0
        sums = histograms.compress(non_empty)
        counts = sums.real.astype(np.min_scalar_type(int(sums.real.max(initial=0))))
        return cls(np.packbits(non_empty), counts, sums.imag.copy())


def max_fits_per_pass(part: Learner, width: int) -> int:
    """Return how many boosters like ``part`` on ``width`` features can share a pass; 0 if the trees are too large."""
    return (
        _BINS_PER_PASS // (width * BINS << part.max_depth - 1)
        if part.max_depth <= _DEEPEST_LEVEL
        else 0
    )


def _freeze_gc() -> None:
    """Exclude loaded modules from the worker's GC run after each task; scanning them takes longer than a pass."""
    if len(gc.get_objects()) > _SEARCHED_OBJECTS:
        gc.freeze()


def _build_blocks(
    partition: int, rows: Iterable[tuple], held_out: Sequence[int | None]
) -> Iterator[_RowBlock]:
    for block_index, batch in enumerate(batched(rows, _BLOCK_ROWS)):
        bins, labels, folds = zip(*batch)
        bins, folds = np.frombuffer(b"".join(bins), np.uint8).reshape(
            len(batch), -1
        ), np.array(folds)
        is_used = np.logical_or.reduce([folds != fold for fold in set(held_out)])
        residuals = dict.fromkeys(range(len(held_out)), np.array(labels)[is_used])
        folds = folds.astype(np.min_scalar_type(-abs(folds).max() - 1))
        yield _RowBlock(
            (partition, block_index), folds, is_used, bins[is_used], residuals, {}
        )


def _predict_tree(bins: np.ndarray, tree: Tree, depth: int) -> np.ndarray:
    (leaves,) = traverse_tree(bins, tree["feature"], tree["last_bin"], [depth])
    return tree["value"].take(leaves)


def _update_and_resample(
    block: _RowBlock,
    fits: Mapping[int, FitSpec],
    latest: Mapping[int, Tree],
    number: int,
) -> _RowBlock:
    """Subtract the ``latest`` tree's predictions from each fit's residuals, and sample rows for tree ``number``."""
    residuals, sample_masks = {}, {}
    for key, (part, held_out) in fits.items():
        residuals[key] = block.residuals[key] - (
            _predict_tree(block.bins, latest[key], part.max_depth) if number else 0
        )
        in_sample = (
            np.ones(len(block.folds), bool)
            if held_out is None
            else block.folds != held_out
        )
        if part.subsample < 1:
            in_sample &= (
                np.random.default_rng([part.seed, number, *block.place]).random(
                    len(in_sample)
                )
                < part.subsample
            )
        sample_masks[key] = np.packbits(in_sample[block.used])
    return block._replace(residuals=residuals, drawn=sample_masks)


def _build_level_histograms(
    block: _RowBlock,
    columns: np.ndarray,
    key: int,
    level: _TreeLevel,
    firsts: np.ndarray,
) -> np.ndarray:
    """Build one fit's histograms for the nodes in ``level.counted``, tracking each node's rows as a bitmask."""
    node_masks = block.drawn[key][None]
    for feature, last_bin in level.above:
        is_split = feature != LEAF
        goes_right = np.packbits(
            columns[feature[is_split]] > last_bin.view(np.uint8)[is_split, None], axis=1
        )
        node_masks = node_masks[is_split].repeat(2, axis=0)
        node_masks[::2] &= ~goes_right
        node_masks[1::2] &= goes_right
    in_node = np.unpackbits(node_masks[level.counted], axis=1).view(bool)
    positions = np.flatnonzero(in_node)
    starts = np.arange(len(in_node) + 1) * in_node.shape[1]
    sizes = np.diff(positions.searchsorted(starts))
    rows = positions - starts[:-1].repeat(sizes)
    amounts = np.ones(len(rows), complex)
    amounts.imag = block.residuals[key].take(rows)
    return build_histograms(
        block.bins.take(rows, axis=0).T, firsts, amounts, sizes
    ).ravel()


def _build_partition_histograms(
    partition: int,
    blocks: Iterable[_RowBlock],
    levels: Mapping[int, _TreeLevel],
    firsts: np.ndarray,
) -> Iterator[tuple[int, _SparseHistograms]]:
    _freeze_gc()
    enable_memory_reuse()
    histograms = {
        key: np.zeros(len(level.counted) * firsts[-1], complex)
        for key, level in levels.items()
    }
    for block in blocks:
        columns = block.bins.T.copy()
        for key, level in levels.items():
            histograms[key] += _build_level_histograms(
                block, columns, key, level, firsts
            )
    yield partition, _SparseHistograms.of(np.concatenate(list(histograms.values())))


def _merge_histograms(
    indexed_histograms: Iterable[tuple[int, _SparseHistograms]], size: int
) -> np.ndarray:
    """Sum histograms in index order, so floating-point rounding doesn't depend on arrival order."""
    total = np.zeros(size, complex)
    for _, hist in sorted(indexed_histograms, key=lambda pair: pair[0]):
        np.add.at(
            total,
            np.flatnonzero(np.unpackbits(hist.filled).view(bool)),
            hist.counts + 1j * hist.residuals,
        )
    return total


def _count(
    blocks: RDD, levels: Mapping[int, _TreeLevel], firsts: np.ndarray
) -> dict[int, np.ndarray]:
    """Aggregate the histograms of every fit's ``counted`` nodes in a single pass over the data."""
    ends = np.cumsum([len(level.counted) for level in levels.values()])
    size, num_partitions = ends[-1] * firsts[-1], blocks.getNumPartitions()
    histograms = blocks.mapPartitionsWithIndex(
        partial(_build_partition_histograms, levels=levels, firsts=firsts)
    )
    needs_shuffle = num_partitions > _SUMS_AT_ONCE
    while num_partitions > _SUMS_AT_ONCE:
        num_partitions = math.ceil(num_partitions / _SUMS_AT_ONCE)
        groups = histograms.groupBy(
            lambda pair, num_groups=num_partitions: pair[0] % num_groups, num_partitions
        )
        histograms = groups.mapValues(
            lambda group: _SparseHistograms.of(_merge_histograms(group, size))
        )
    total = _merge_histograms(histograms.collect(), size)
    if needs_shuffle:
        histograms.cleanShuffleDependencies()
    return dict(zip(levels, np.split(total.reshape(-1, firsts[-1]), ends)))


class _TreeBuilder:
    """Builds tree ``number`` of a booster, one level per pass, until ``level`` is ``None``."""

    def __init__(self, part: Learner, number: int, firsts: np.ndarray) -> None:
        self.part = part
        self.firsts = firsts
        self.scale = 2 * part.learning_rate if number else 1.0
        self.random = np.random.default_rng([part.seed, number, 0, 0, 1])
        self.level: _TreeLevel | None = _TreeLevel([], np.array([0]))
        self.splits = []
        self.totals = []
        self.parents = None
        self.gains = np.zeros(len(firsts) - 1)

    def add_level(self, histograms: np.ndarray) -> None:
        part = self.part
        offsets = self.firsts
        sums = histograms
        if self.splits:
            # Histogram subtraction: only the smaller child is aggregated; its sibling is the parent minus that child.
            sums = histograms.repeat(2, axis=0)
            sums[self.level.counted ^ 1] = self.parents - histograms
        else:
            # A tree with an empty sample predicts zero.
            self.totals.append(np.array([sums[0, : offsets[1]].sum() or 1], complex))
        total = self.totals[-1]
        min_samples = part.min_samples_leaf
        eligible = sample_candidate_features(
            total.real >= 2 * min_samples, len(self.gains), part, self.random
        )
        gain, feature, last_bin = best_splits(
            sums, offsets, total, eligible, min_samples
        )
        is_split = gain > 0
        feature[~is_split], last_bin[~is_split] = LEAF, 0
        self.splits.append((feature.astype(np.int32), last_bin.astype(np.int8)))
        self.gains += np.bincount(feature[is_split], gain[is_split], len(self.gains))
        self.parents, bin_ids = sums[is_split], np.arange(BINS)
        indices = np.minimum(
            offsets[feature[is_split], None] + bin_ids, offsets[-1] - 1
        )
        left = np.take_along_axis(self.parents, indices, axis=1).sum(
            axis=1, where=bin_ids <= last_bin[is_split, None]
        )
        right = total[is_split] - left
        self.totals.append(np.column_stack([left, right]).ravel())
        smaller_child = np.arange(0, 2 * len(left), 2) + (right.real < left.real)
        self.level = (
            _TreeLevel(self.splits, smaller_child)
            if len(left) and len(self.splits) < part.max_depth
            else None
        )

    def finished(self) -> Tree:
        num_leaves = len(self.totals[-1])
        total = np.concatenate(self.totals)
        leaf_level = np.full(num_leaves, LEAF, np.int32), np.zeros(num_leaves, np.int8)
        feature, last_bin = map(np.concatenate, zip(*self.splits, leaf_level))
        return dict(
            zip(
                _TREE_FIELDS,
                (feature, last_bin, self.scale * total.imag / total.real, self.gains),
            )
        )


def _delete_checkpoint(blocks: RDD) -> None:
    """Delete the files of a checkpoint written by :func:`_grow_trees`."""
    if checkpoint_dir := blocks.getCheckpointFile():
        path = getattr(blocks.context._jvm, "org.apache.hadoop.fs.Path")(checkpoint_dir)
        path.getFileSystem(blocks.context._jsc.hadoopConfiguration()).delete(path, True)


def _grow_trees(
    rows: DataFrame, fits: Sequence[FitSpec], firsts: np.ndarray
) -> list[list[Tree]]:
    """Train every fit's trees on the ``_bins``, ``_label`` and ``_fold`` columns of ``rows``."""
    blocks = previous = rows.rdd.mapPartitionsWithIndex(
        partial(_build_blocks, held_out=[fit.held_out for fit in fits])
    )
    trees, checkpoints = [[] for _ in fits], []
    try:
        for iteration in range(max(fit.part.n_estimators for fit in fits)):
            active = {
                key: fit
                for key, fit in enumerate(fits)
                if iteration < fit.part.n_estimators
            }
            latest = {key: trees[key][-1] for key in active if iteration}
            previous, blocks = blocks, blocks.map(
                partial(
                    _update_and_resample, fits=active, latest=latest, number=iteration
                )
            )
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
                checkpoints.append(blocks)
            builders = {
                key: _TreeBuilder(fit.part, iteration, firsts)
                for key, fit in active.items()
            }
            while levels := {
                key: builder.level for key, builder in builders.items() if builder.level
            }:
                for key, histograms in _count(blocks, levels, firsts).items():
                    builders[key].add_level(histograms)
            previous.unpersist()
            if len(checkpoints) > 1 and checkpoints[-1].isCheckpointed():
                _delete_checkpoint(checkpoints.pop(0))
            for key, builder in builders.items():
                trees[key].append(builder.finished())
    finally:
        previous.unpersist()
        blocks.unpersist()
        for checkpointed_rdd in checkpoints:
            _delete_checkpoint(checkpointed_rdd)
    return trees


def train_boosted_trees(
    vectors_df: DataFrame, count: int, fits: Sequence[FitSpec]
) -> dict[FitSpec, BoostedTrees]:
    """Train a model per fit on ``count`` rows with ``_features``, ``_label`` and ``_fold``, using shared bin edges."""
    if not fits:
        return {}
    edges = compute_bin_edges(vectors_df, count)
    binned_df = vectors_df.select(binned_features_column(edges), "_label", "_fold")
    offsets = compute_bin_offsets([len(feature_edges) + 1 for feature_edges in edges])
    return {
        fit: BoostedTrees(edges, fit.part.max_depth, trees)
        for batch in batched(
            fits, min(max_fits_per_pass(fit.part, len(edges)) for fit in fits)
        )
        for fit, trees in zip(batch, _grow_trees(binned_df, batch, offsets))
    }


class BoostedTrees(Transformer, MLWritable, MLReadable):
    """A pipeline stage that scores ``_features`` and adds the sum of its trees' predictions as ``_part_0``."""

    def __init__(self, edges: list[list[float]], depth: int, trees: list[Tree]) -> None:
        super().__init__()
        self.edges = edges
        self.depth = depth
        self.trees = trees

    def first_trees(self, count: int) -> BoostedTrees:
        return BoostedTrees(self.edges, self.depth, self.trees[:count])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, depth = self.trees, self.depth

        @F.arrow_udf("double")
        def predict_batch(rows: pa.Array) -> pa.Array:
            bins = np.frombuffer(
                b"".join(rows.to_numpy(zero_copy_only=False)), np.uint8
            ).reshape(len(rows), -1)
            return pa.array(sum(_predict_tree(bins, tree, depth) for tree in trees))

        return dataset.withColumn(
            "_part_0", predict_batch(binned_features_column(self.edges))
        )

    def gain_shares(self) -> np.ndarray:
        """Return normalised feature importances by split gain, measured on each tree's target (labels or gradients)."""
        gains = self.trees[0]["gains"] + 4 * sum(
            tree["gains"] for tree in self.trees[1:]
        )
        return gains / (gains.sum() or 1)

    def write(self) -> MLWriter:
        return _BoostedTreesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BoostedTreesReader()


class _BoostedTreesWriter(MLWriter):
    def __init__(self, booster: BoostedTrees) -> None:
        super().__init__()
        self.booster = booster

    def saveImpl(self, path: str) -> None:
        booster, spark = self.booster, self.sparkSession
        tree_rows = [
            (index, *map(tree.get, _TREE_FIELDS))
            for index, tree in enumerate(booster.trees)
        ]
        create_small_dataframe(spark, tree_rows, _TREES).write.parquet(f"{path}/trees")
        DefaultParamsWriter.saveMetadata(
            booster, path, spark, {"depth": booster.depth, "edges": booster.edges}
        )


class _BoostedTreesReader(MLReader):
    def load(self, path: str) -> BoostedTrees:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table = (
            self.sparkSession.read.schema(_TREES)
            .parquet(f"{path}/trees")
            .toArrow()
            .sort_by("tree")
        )
        trees = [
            {name: table[name][row].values.to_numpy() for name in _TREE_FIELDS}
            for row in range(len(table))
        ]
        return BoostedTrees(metadata["edges"], metadata["depth"], trees)
