"""Distributed random forests whose trees are too large for one process and are stored in a DataFrame.

MLlib shuffles a histogram per node and partition and collects every node in driver memory, and a deep tree has about
one node for every two rows. MLlib therefore trains only the first levels here, the *top tree* (``crown``). Each tree's
bootstrap sample is then shuffled by top-tree leaf, and a task trains the *subtree* below a leaf with the same split
criterion. To predict, each shard of the rows is streamed through the subtrees of each subforest (``grove``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexmeter.learning import branches
from hexmeter.learning.learners import MAX_TREE_DEPTH, DEFAULT_SEED, Learner
from hexmeter.limits import ROWS_PER_TASK, WHOLE_FOREST_ROWS
from hexmeter.session import (
    checkpoint_and_count,
    scratch_folder,
    run_concurrently,
    create_small_dataframe,
    get_task_slots,
)
from hexmeter.task_rows import Batches, enable_memory_reuse

_SAMPLES_SCHEMA = """
    tree bigint, leaf bigint, source bigint, reaching bigint, mean_label double,
    bins binary, label binary, weight binary
"""
_SUBTREES_SCHEMA = """
    tree bigint, leaf bigint, weight double, mean_label double,
    feature array<int>, last_bin array<tinyint>, value array<double>, gains array<double>
"""
_MEANS_SCHEMA = "_row bigint, grove int, means array<double>"

_MIN_TOP_TREE_DEPTH = 4

# Maximum number of a tree's small, adjacent subtrees that are trained together.
_NEIGHBOURS = 4

# As in MLlib, bin edges are computed from a sample of about this size and then applied to every row.
_BIN_EDGE_SAMPLE_ROWS = 10_000


def crown_depth(spark: SparkSession, row_count: int) -> int:
    """Return the depth that MLlib trains. Leaf sizes are skewed, so the average is a quarter of a task's rows."""
    if row_count <= WHOLE_FOREST_ROWS.of(spark):
        return MAX_TREE_DEPTH
    return max(
        math.ceil(math.log2(4 * row_count / ROWS_PER_TASK.of(spark))),
        _MIN_TOP_TREE_DEPTH,
    )


def _flatten_to_numpy(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _flatten_to_numpy(list_array).reshape(len(list_array), -1)


def compute_bin_edges(training: DataFrame, row_count: int) -> list[list[float]]:
    """Return approximate quantile bin edges per feature, capping each value's frequency at one bin's worth of rows."""
    sample = (
        training.sample(min(_BIN_EDGE_SAMPLE_ROWS / row_count, 1.0), DEFAULT_SEED)
        .select(vector_to_array("_features"))
        .toArrow()
    )
    edges = []
    for column in _to_matrix(sample[0]).T:
        values, counts = np.unique(column, return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > branches.BINS:
            cum_counts = np.minimum(counts, len(column) / branches.BINS).cumsum()
            indices = np.searchsorted(
                cum_counts, cum_counts[-1] * np.arange(1, branches.BINS) / branches.BINS
            )
            midpoints = np.unique(midpoints.take(indices, mode="clip"))
        edges.append(midpoints.tolist())
    return edges


def _bin_features(features: pa.Array, edges: list[list[float]]) -> np.ndarray:
    columns = [
        np.searchsorted(*pair).astype(np.uint8)
        for pair in zip(edges, _to_matrix(features).T)
    ]
    return np.column_stack(columns)


def binned_features_column(edges: list[list[float]]) -> Column:
    """Return the ``_bins`` column: the bin indices of a row's ``_features``, one byte per feature."""

    @F.arrow_udf("binary")
    def encode_bins(features: pa.Array) -> pa.Array:
        bins = _bin_features(features, edges)
        return pa.Array.from_buffers(
            pa.binary(len(edges)), len(bins), [None, pa.py_buffer(bins)]
        ).cast(pa.binary())

    return encode_bins(vector_to_array("_features")).alias("_bins")


def _joined(blocks: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_numpy()), dtype)


def _get_bin_matrix(rows: pa.Table) -> np.ndarray:
    return _joined(rows["_bins"], np.uint8).reshape(len(rows), -1)


def _with_leaf_indices(
    df: DataFrame, top_model: RandomForestRegressionModel, output_col: str
) -> DataFrame:
    """Add an array column with each row's leaf index in every tree of ``top_model``."""
    return (
        top_model.transform(df)
        .withColumn(output_col, vector_to_array("_leaf").cast("array<int>"))
        .drop("_leaf")
    )


def _group_rows_by_leaf(leaves: np.ndarray) -> dict[int, np.ndarray]:
    leaves = np.ascontiguousarray(leaves)
    counts = np.bincount(leaves)
    order = leaves.astype(np.min_scalar_type(len(counts))).argsort(kind="stable")
    return {
        leaf: indices
        for leaf, indices in enumerate(np.split(order, counts.cumsum()))
        if len(indices)
    }


def _draw_bootstrap_samples(
    batches: Batches, edges: list[list[float]], seed: int
) -> Batches:
    """Yield this partition's bootstrap sample per tree and leaf, with the leaf's mean label before sampling.

    Rows are serialized as binary because Spark copies that in bulk, whereas it copies arrays element by element.
    """
    enable_memory_reuse()
    chunks = [
        (
            _bin_features(batch["_features"], edges),
            batch["_label"],
            _to_matrix(batch["_leaves"]),
        )
        for batch in batches
    ]
    if not chunks:
        return
    (bins, labels, leaf_matrix), partition_id = (
        map(np.concatenate, zip(*chunks)),
        TaskContext.get().partitionId(),
    )
    chunks.clear()
    for tree, leaves in enumerate(leaf_matrix.T):
        weights = (
            np.random.default_rng([seed, tree, partition_id])
            .poisson(size=len(bins))
            .astype(np.int8)
        )
        samples = []
        for leaf, indices in _group_rows_by_leaf(leaves).items():
            sampled = indices.compress(weights.take(indices) > 0)
            # Compress explicitly because the shuffle codec barely compresses bin indices.
            compressed = pa.compress(
                bins.take(sampled, axis=0).T.copy().tobytes(), "zstd", asbytes=True
            )
            key = {"tree": tree, "leaf": leaf, "source": partition_id}
            summary = {
                "reaching": len(indices),
                "mean_label": labels.take(indices).mean(),
            }
            payload = {
                "bins": compressed,
                "label": labels.take(sampled).tobytes(),
                "weight": weights.take(sampled).tobytes(),
            }
            samples.append(key | summary | payload)
        yield pa.RecordBatch.from_pylist(samples)


def _merge_partition_samples(
    samples: pa.Table, width: int, min_samples_leaf: int
) -> branches.Sample:
    """Merge a leaf's per-partition ``samples`` into one training sample."""
    samples = samples.sort_by("source")
    labels = _joined(samples["label"], np.float64)
    weights = _joined(samples["weight"], np.int8)
    if weights.sum() < min_samples_leaf:
        # Too few rows were sampled from this small leaf, so fall back to the mean label of all its rows.
        return (
            np.zeros((len(samples), width), np.uint8),
            samples["mean_label"].to_numpy(),
            samples["reaching"].to_numpy(),
        )
    sizes = [
        width * len(weight_bytes) for weight_bytes in samples["weight"].to_pylist()
    ]
    blocks = [
        pa.decompress(block, size, "zstd")
        for block, size in zip(samples["bins"].to_pylist(), sizes)
    ]
    return (
        np.hstack(
            [np.frombuffer(block, np.uint8).reshape(width, -1) for block in blocks]
        ).T,
        labels,
        weights,
    )


def _train_subtrees(
    samples_df: DataFrame, row_count: int, width: int, learner: Learner, levels: int
) -> DataFrame:
    def train_leaf_group(group: pa.Table) -> pa.Table:
        enable_memory_reuse()
        tree = group["tree"][0].as_py()
        rows_by_leaf = _group_rows_by_leaf(group["leaf"].to_numpy())
        samples = [
            _merge_partition_samples(
                group.take(indices), width, learner.min_samples_leaf
            )
            for indices in rows_by_leaf.values()
        ]
        subtrees = branches.grow_subtrees(
            samples,
            learner,
            levels,
            np.random.default_rng([learner.seed, tree, min(rows_by_leaf), 1]),
        )
        for subtree, leaf, (_, _, weights) in zip(subtrees, rows_by_leaf, samples):
            subtree.update(
                tree=tree,
                leaf=leaf,
                weight=float(weights.sum()),
                mean_label=subtree["value"][0],
            )
        return pa.Table.from_pylist(subtrees)

    spark = samples_df.sparkSession
    rows_per_leaf = (row_count >> learner.max_depth - levels) + 1
    num_partitions = max(
        get_task_slots(spark),
        row_count * learner.n_estimators // (2 * ROWS_PER_TASK.of(spark)),
    )
    # With feature subsampling, each subtree uses its own random generator, so it is trained separately.
    group_size = min(
        ROWS_PER_TASK.of(spark) // (4 * rows_per_leaf) or 1,
        _NEIGHBOURS if learner.column_share == 1 else 1,
    )
    folder = scratch_folder(spark, "branches")
    group_keys = ["tree", "_neighbours"]
    partitioned_df = samples_df.withColumn(
        "_neighbours", F.expr(f"leaf div {group_size}")
    ).repartition(num_partitions, *group_keys)
    subtrees_df = partitioned_df.groupBy(*group_keys).applyInArrow(
        train_leaf_group, _SUBTREES_SCHEMA
    )
    _write_subtrees(subtrees_df.withColumn("grove", F.lit(0)), folder)
    return _read_subtrees(spark, folder)


def _predict_subforest(
    rows: pa.Table, subtrees: dict[tuple[int, int], list], levels: list[int]
) -> pa.Table:
    bins = _get_bin_matrix(rows)
    leaf_matrix = _to_matrix(rows["_leaves"])
    sums = np.zeros((len(levels), len(rows)))
    for tree, leaves in enumerate(leaf_matrix.T):
        for leaf, indices in _group_rows_by_leaf(leaves).items():
            *splits, node_values = subtrees[tree, leaf]
            for total, node_ids in zip(
                sums,
                branches.traverse_tree(bins.take(indices, axis=0), *splits, levels),
            ):
                total[indices] += node_values.take(node_ids)
    means = pa.FixedSizeListArray.from_arrays(
        sums.T.ravel() / leaf_matrix.shape[1], len(levels)
    )
    return rows.select(["_row", "grove"]).append_column(
        "means", means.cast(pa.list_(pa.float64()))
    )


def _predict_batches(batches: Batches, levels: list[int], at_once: int) -> Batches:
    """Load a subforest's subtrees, which must come first, then score the remaining rows about ``at_once`` at a time."""
    enable_memory_reuse()
    subtrees, pending = {}, []
    for batch in batches:
        subtree_rows = batch.slice(0, batch["_row"].null_count)
        for index, key in enumerate(
            zip(subtree_rows["tree"].to_pylist(), subtree_rows["leaf"].to_pylist())
        ):
            subtrees[key] = [
                subtree_rows[field][index].values.to_numpy()
                for field in branches.NODE_FIELDS
            ]
        if len(subtree_rows) < len(batch):
            pending.append(batch.slice(len(subtree_rows)))
        if sum(map(len, pending)) >= at_once:
            yield from _predict_subforest(
                pa.Table.from_batches(pending), subtrees, levels
            ).to_batches()
            pending = []
    if pending:
        yield from _predict_subforest(
            pa.Table.from_batches(pending), subtrees, levels
        ).to_batches()


def _write_subtrees(table: DataFrame, folder: str) -> None:
    # Use small row groups: each subtree is a large row, and readers decode thousands of a row group's rows at once.
    table.write.options(
        **{"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 1}
    ).parquet(folder)


def _read_subtrees(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SUBTREES_SCHEMA}, grove int").parquet(folder)


class BranchedForest(Transformer, MLWritable, MLReadable):
    """A pipeline stage that adds ``_part_<n>``, the mean prediction of subforest n, to rows with ``_features``."""

    def __init__(
        self,
        top_models: list[RandomForestRegressionModel],
        edges: list[list[float]],
        table: DataFrame,
    ) -> None:
        super().__init__()
        self.crowns = top_models
        self.edges = edges
        self.table = table

    @classmethod
    def grow(
        cls, training: DataFrame, row_count: int, learner: Learner, top_depth: int
    ) -> BranchedForest:
        """Train one subforest on the ``row_count`` rows of ``training``, with top trees of ``top_depth`` levels."""
        top_model = (
            learner.estimator()
            .setMaxDepth(top_depth)
            .setCacheNodeIds(False)
            .fit(training)
        )
        top_model = top_model.setPredictionCol("").setLeafCol("_leaf")
        edges = compute_bin_edges(training, row_count)
        features = vector_to_array("_features").alias("_features")
        leaves_df = _with_leaf_indices(training, top_model, "_leaves").select(
            features, "_label", "_leaves"
        )
        samples_df = leaves_df.mapInArrow(
            partial(_draw_bootstrap_samples, edges=edges, seed=learner.seed),
            _SAMPLES_SCHEMA,
        )
        return cls(
            [top_model],
            edges,
            _train_subtrees(
                samples_df,
                row_count,
                len(edges),
                learner,
                learner.max_depth - top_depth,
            ),
        )

    @classmethod
    def joined(cls, subforests: Sequence[BranchedForest]) -> BranchedForest:
        """Merge individual subforests that were trained on the same rows into one stage."""
        tables = [
            subforest.table.withColumn("grove", F.lit(index))
            for index, subforest in enumerate(subforests)
        ]
        return cls(
            [subforest.crowns[0] for subforest in subforests],
            subforests[0].edges,
            reduce(DataFrame.union, tables),
        )

    def grove_means(
        self, df: DataFrame, row_count: int, depths: Sequence[int] = (MAX_TREE_DEPTH,)
    ) -> DataFrame:
        """Return mean predictions per ``_row`` and ``grove``, truncating trees at each of the ascending ``depths``."""
        if not row_count:
            return create_small_dataframe(df.sparkSession, [], _MEANS_SCHEMA)
        levels = [depth - self.crowns[0].getMaxDepth() for depth in depths]
        leaf_cols = [f"_leaves_{subforest}" for subforest in range(len(self.crowns))]
        at_once = ROWS_PER_TASK.of(df)
        for top_model, leaf_col in zip(self.crowns, leaf_cols):
            df = _with_leaf_indices(df, top_model, leaf_col)
        # The subtrees are replicated to every shard, so use only enough shards to keep the cluster busy.
        max_shards = max(
            math.ceil(2 * get_task_slots(df.sparkSession) / len(leaf_cols)), 2
        )
        num_shards = min(row_count // (2 * at_once) + 1, max_shards)
        shard_id = F.pmod(F.hash("_row"), F.lit(num_shards)).alias("_share")
        binned_df = df.select(
            "_row", binned_features_column(self.edges), shard_id, *leaf_cols
        )
        scoring_df = binned_df.select(
            "_row",
            "_bins",
            "_share",
            F.posexplode(F.array(*leaf_cols)).alias("grove", "_leaves"),
        )
        all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias(
            "_share"
        )
        replicated_df = self.table.select(
            "grove", all_shard_ids, "tree", "leaf", *branches.NODE_FIELDS
        )
        # Spark transfers consecutive null arrays to Python far more slowly than empty arrays.
        empty_node_cols = dict.fromkeys(branches.NODE_FIELDS, F.array())
        combined_df = scoring_df.withColumns(empty_node_cols).unionByName(
            replicated_df, allowMissingColumns=True
        )
        partitioned_df = combined_df.repartitionById(
            num_shards * len(leaf_cols), F.col("grove") * num_shards + F.col("_share")
        )
        sorted_df = partitioned_df.sortWithinPartitions(F.asc_nulls_first("_row"))
        return sorted_df.mapInArrow(
            partial(_predict_batches, levels=levels, at_once=at_once), _MEANS_SCHEMA
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df, row_count = checkpoint_and_count(
            dataset.withColumn("_scored_row", F.monotonically_increasing_id())
        )
        means_df = self.grove_means(
            df.selectExpr("_scored_row AS _row", "_features"), row_count
        )
        part_cols = [
            F.expr(f"max(if(grove = {n}, means[0], NULL)) AS _part_{n}")
            for n in range(len(self.crowns))
        ]
        predictions_df = means_df.groupBy(F.col("_row").alias("_scored_row")).agg(
            *part_cols
        )
        return df.join(predictions_df.hint("shuffle_hash"), "_scored_row").drop(
            "_scored_row"
        )

    def gain_shares(self) -> np.ndarray:
        """Return feature importances: each feature's fraction of a tree's squared error reduction, summed over trees."""
        tree_window = Window.partitionBy("grove", "tree")
        width = len(self.edges)
        tree_mean = F.sum(F.col("weight") * F.col("mean_label")).over(
            tree_window
        ) / F.sum("weight").over(tree_window)
        roots_df = self.table.withColumn(
            "gain", F.col("weight") * (F.col("mean_label") - tree_mean) ** 2
        )
        subtree_gains = F.array(
            *[F.sum(F.col("gains")[feature]) for feature in range(width)]
        )
        top_trees = [top_model.trees for top_model in self.crowns]
        importances = np.zeros(width)
        tree_gains_df = roots_df.groupBy("grove", "tree").agg(
            F.sum("gain"), subtree_gains
        )
        for subforest, tree, top_gain, gains in sorted(tree_gains_df.collect()):
            gains = (
                top_trees[subforest][tree].featureImportances.toArray() * top_gain
                + gains
            )
            importances += gains / (gains.sum() or 1)
        return importances

    def write(self) -> MLWriter:
        return _BranchedForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BranchedForestReader()


class _BranchedForestWriter(MLWriter):
    def __init__(self, forest: BranchedForest) -> None:
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        forest, spark = self.forest, self.sparkSession
        writers = [top_model.write().session(spark) for top_model in forest.crowns]
        save_jobs = [
            partial(writer.save, f"{path}/crown_{n}")
            for n, writer in enumerate(writers)
        ]
        run_concurrently(
            spark,
            partial(_write_subtrees, forest.table, f"{path}/branches"),
            *save_jobs,
        )
        DefaultParamsWriter.saveMetadata(
            forest, path, spark, {"groves": len(save_jobs), "edges": forest.edges}
        )


class _BranchedForestReader(MLReader):
    def load(self, path: str) -> BranchedForest:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        load_jobs = [
            partial(RandomForestRegressionModel.load, f"{path}/crown_{n}")
            for n in range(metadata["groves"])
        ]
        return BranchedForest(
            run_concurrently(spark, *load_jobs),
            metadata["edges"],
            _read_subtrees(spark, f"{path}/branches"),
        )
