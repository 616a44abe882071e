"""Prepare labelled rows for MLlib: assign folds, impute missing values and assemble feature vectors once."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexmeter.features.cells import filter_labelled
from hexmeter.learning.boosting import (
    BoostedTrees,
    FitSpec,
    train_boosted_trees,
    max_fits_per_pass,
)
from hexmeter.learning.forests import BranchedForest, crown_depth
from hexmeter.learning.learners import DEFAULT_SEED, Learner
from hexmeter.learning.splits import (
    NUM_FOLDS,
    HOLDOUT_FRACTION,
    assign_fold,
    is_held_out,
)
from hexmeter.limits import ROWS_PER_TASK, SINGLE_BOOSTER_ROWS, TRAINING_ROWS_PER_TASK
from hexmeter.schemas import CELL_KEY, LABEL, number_literal, quoted
from hexmeter.session import checkpoint, checkpoint_and_measure

# Fold IDs for rows that are always in the training set, and for the held-out rows of a single holdout split.
NEVER_HELD_OUT = -1
HOLDOUT = 0

# MLlib accepts only finite values. The missing-value sentinel sorts below all others, so one split can isolate it.
_LARGEST, _MISSING = "1e300D", "-1e301D"


def build_feature_stages(
    features: Sequence[str], fills: Mapping[str, float | None]
) -> list[Transformer]:
    """Build the pipeline stages that add the ``_features`` vector, imputing missing values from ``fills`` where set."""
    aliases = [f"_feature_{index}" for index in range(len(features))]
    expressions = []
    for feature, alias in zip(features, aliases):
        value = f"nanvl(double({quoted(feature)}), NULL)"
        fill = f"coalesce({number_literal(fills.get(feature))}, {_MISSING})"
        expressions.append(
            f"if({value} IS NULL, {fill}, greatest(least({value}, {_LARGEST}), -{_LARGEST})) AS {alias}"
        )
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__"),
        VectorAssembler(inputCols=aliases, outputCol="_features"),
    ]


def num_training_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the number of partitions for a training set, independent of cluster size.

    For each level of each tree, every partition costs two tasks, a histogram per node and a shuffle block for every
    other partition. So beyond four partitions, the count grows with the square root of ``num_rows`` until they are full.
    """
    num_tasks = num_rows / TRAINING_ROWS_PER_TASK.of(spark)
    return math.ceil(
        min(
            num_tasks,
            max(2 * math.sqrt(num_tasks), num_rows / (2 * ROWS_PER_TASK.of(spark))),
        )
    )


class LabelStats(NamedTuple):
    """The count, minimum and maximum of a fold's labels."""

    rows: int
    low: float
    high: float


class TrainingDataset:
    """The labelled ``rows`` of a table, assembled and checkpointed once for reuse across fits.

    Each row belongs to a fold, and a fit trains on all folds but one. MLlib samples by partition and row position,
    so rows are repartitioned and sorted by cell to make models independent of the input's partitioning and order.
    """

    def __init__(
        self,
        table: DataFrame,
        features: Sequence[str],
        label: str = LABEL,
        fills: Mapping[str, float | None] | None = None,
        fold: Column | None = None,
        folds: int = 0,
    ) -> None:
        if not features or label in features:
            raise ValueError(
                "a model needs at least one feature, and its label can't be one"
            )
        self.features = list(features)
        self.label = label
        self.fills = dict(fills or {})
        helper_cols = {
            "_fold": F.lit(NEVER_HELD_OUT) if fold is None else fold,
            "_row": F.monotonically_increasing_id(),
            "_label": F.col(quoted(label)).cast("double"),
        }
        fold_labels = {
            str(fold_id): f"if(_fold = {fold_id}, _label, NULL)"
            for fold_id in range(NEVER_HELD_OUT, folds)
        }
        aggs = {
            name: F.expr(f"(count({expr}), min({expr}), max({expr}))")
            for name, expr in fold_labels.items()
        }
        self.numbered, metrics = checkpoint_and_measure(
            filter_labelled(table, label).withColumns(helper_cols), **aggs
        )
        self.rows = self.numbered.drop(*helper_cols)
        self.labels = {
            int(name): LabelStats(*stats) for name, stats in metrics.items() if stats[0]
        }
        if not self.labels:
            raise ValueError("there are no labelled rows to learn from")
        if not all(
            math.isfinite(stats.high - stats.low) for stats in self.labels.values()
        ):
            raise ValueError("labels must be finite")
        partitioned_df = self.numbered.repartition(
            num_training_partitions(table.sparkSession, self.count()), *CELL_KEY
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            *CELL_KEY, F.xxhash64(*map(quoted, features)), "_label"
        )
        assembled_df = PipelineModel(
            build_feature_stages(features, self.fills)
        ).transform(sorted_df)
        self.vectors = checkpoint(assembled_df.select(*helper_cols, "_features"))
        self.crown_depth = crown_depth(table.sparkSession, self.count())

    @classmethod
    def with_holdout(
        cls,
        table: DataFrame,
        features: Sequence[str],
        fraction: float = HOLDOUT_FRACTION,
        seed: int = DEFAULT_SEED,
        **options: Any,
    ) -> TrainingDataset:
        """Create a dataset with approximately ``fraction`` of the cells in fold :data:`HOLDOUT`."""
        fold = F.when(is_held_out(fraction, seed), HOLDOUT).otherwise(NEVER_HELD_OUT)
        return cls(table, features, fold=fold, folds=1, **options)

    @classmethod
    def with_folds(
        cls,
        table: DataFrame,
        features: Sequence[str],
        folds: int = NUM_FOLDS,
        seed: int = DEFAULT_SEED,
        **options: Any,
    ) -> TrainingDataset:
        """Create a dataset with cells assigned to folds of roughly equal size."""
        return cls(
            table, features, fold=assign_fold(folds, seed), folds=folds, **options
        )

    @property
    def folds(self) -> list[int]:
        """The non-empty folds that can be held out."""
        return sorted(set(self.labels) - {NEVER_HELD_OUT})

    def count(self, fold: int | None = None) -> int:
        return sum(
            stats.rows
            for fold_id, stats in self.labels.items()
            if fold in (None, fold_id)
        )

    def rows_of(self, fold: int) -> DataFrame:
        return self.numbered.filter(f"_fold = {fold}").selectExpr(
            *map(quoted, self.rows.columns)
        )

    def labels_without(self, held_out: int | None) -> LabelStats:
        """Return the combined label statistics of all folds except ``held_out``."""
        train_stats = [
            stats for fold_id, stats in self.labels.items() if fold_id != held_out
        ]
        if not train_stats:
            raise ValueError(
                "every labelled row is held out, so none is left to learn from"
            )
        return LabelStats(
            *(
                aggregate(values)
                for aggregate, values in zip((sum, min, max), zip(*train_stats))
            )
        )

    def is_branched(self, part: Learner) -> bool:
        """Return whether the trees of ``part`` would be too large on this dataset to train entirely in MLlib."""
        return not part.boosted and part.max_depth > self.crown_depth

    def boosted_together(self, fits: Iterable[FitSpec]) -> dict[FitSpec, BoostedTrees]:
        """Train the eligible boosters in ``fits`` in shared passes, if the dataset is large or has multiple folds."""
        if self.count() <= SINGLE_BOOSTER_ROWS.of(self.rows) and len(self.folds) < 2:
            return {}
        boosters = [
            fit
            for fit in fits
            if fit.part.boosted and max_fits_per_pass(fit.part, len(self.features))
        ]
        stats = {fit: self.labels_without(fit.held_out) for fit in boosters}
        return train_boosted_trees(
            self.vectors,
            self.count(),
            [fit for fit in boosters if stats[fit].low < stats[fit].high],
        )

    def fit(self, part: Learner, held_out: int | None) -> Transformer:
        """Fit one component of a learner on all rows outside fold ``held_out``."""
        if boosted_models := self.boosted_together([FitSpec(part, held_out)]):
            return boosted_models[part, held_out]
        stats = self.labels_without(held_out)
        estimator = part.estimator()
        train_df = self.vectors.filter(~F.col("_fold").eqNullSafe(held_out))
        if stats.low == stats.high:
            # With constant labels, rounding error would register as gain and cause spurious splits.
            estimator.setMaxDepth(0)
        elif self.is_branched(part):
            return BranchedForest.grow(train_df, stats.rows, part, self.crown_depth)
        return estimator.fit(train_df)
