"""Deterministic holdout splits and cross-validation folds.

Each row is assigned by a hash of its key and the seed, so rows with the same key stay in the same split. Unlike
``randomSplit``, the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexmeter.learning.learners import DEFAULT_SEED
from hexmeter.schemas import CELL_KEY

HOLDOUT_FRACTION = 0.2
NUM_FOLDS = 5

_HASH_BUCKETS = 1 << 32


def is_held_out(
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
    key_cols: Sequence[str] = CELL_KEY,
) -> Column:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the holdout share must be from 0 to 1, not {fraction}")
    return (
        F.pmod(F.xxhash64(F.lit(f"holdout {seed}"), *key_cols), F.lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )


def split_name(held_out: Column) -> Column:
    return F.when(held_out, "holdout").otherwise("train").alias("split")


def assign_fold(
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
    key_cols: Sequence[str] = CELL_KEY,
) -> Column:
    """Return a fold index from 0 to ``num_folds - 1``, independent of the holdout split with the same seed."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    return (
        F.pmod(F.xxhash64(F.lit(f"fold {seed}"), *key_cols), F.lit(num_folds))
        .cast("int")
        .alias("fold")
    )
