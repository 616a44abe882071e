"""Skew-resistant equi-joins that spread hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, which is not
the case when one side has just been aggregated. These joins count rows per key first and salt the hot keys; all
other keys get salt 0 and are not replicated. Salting never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from hexmeter.limits import (
    BROADCAST_ROWS,
    JOIN_MATCHES_PER_ROW,
    ROWS_PER_TASK,
    is_plain_scan,
    is_small_input,
)
from hexmeter.schemas import quoted
from hexmeter.session import checkpoint, checkpoint_and_count, checkpoint_and_measure

# Rows wider than this count proportionally more towards the broadcast row limit.
_BROADCAST_ROW_BYTES = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    aliases = {key: f"_other_{index}" for index, key in enumerate(keys)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salt_hot_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], share_rows: int | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``df`` into task-sized buckets, and replicate matching ``other`` rows to every bucket.

    Returns both sides and their new join keys. If there are no hot keys, the inputs are returned unchanged.
    """
    salt_col = f"_salt_{len(keys)}"
    share_rows = share_rows or ROWS_PER_TASK.of(df)
    salt_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / share_rows).cast("int").alias(salt_col)
    )
    hot_keys, n_hot_keys = checkpoint_and_count(salt_counts.filter(F.col(salt_col) > 1))
    if not n_hot_keys:
        return df, other, list(keys)
    if n_hot_keys <= BROADCAST_ROWS.of(df):
        hot_keys = F.broadcast(hot_keys)
    # Hash the input partition ID along with the values, so that exact duplicates are also spread across buckets.
    hash_columns = [
        df[index]
        for index, (_, dtype) in enumerate(df.dtypes)
        if "<" not in dtype and dtype != "variant"
    ]
    n_salts = F.coalesce(salt_col, F.lit(1))
    salted = join_null_safe(df, hot_keys, keys).withColumn(
        salt_col, F.pmod(F.hash(F.spark_partition_id(), *hash_columns), n_salts)
    )
    replicated = join_null_safe(other, hot_keys, keys).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted, replicated, [*keys, salt_col]


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of a value in a Spark row, in bytes."""
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            F.lit(8),
        )
    if isinstance(dtype, ArrayType):
        array_bytes = F.aggregate(
            value,
            F.lit(16),
            lambda acc, x: acc + _estimate_size_bytes(x, dtype.elementType),
        )
        return 8 + F.coalesce(array_bytes, F.lit(0))
    if isinstance(dtype, StringType | BinaryType | MapType | VariantType):
        return 8 + F.coalesce(F.octet_length(value.cast("string")), F.lit(0))
    return F.lit(8)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on any key including null, to a ``lookup`` table with few rows per key.

    Unless ``df`` is small, the lookup table is checkpointed and its size estimated. A small one is broadcast to avoid
    shuffling ``df``; otherwise ``df`` is checkpointed too (unless it is a plain scan) and salted. Either way each side
    is computed once. ``how`` is ``left`` or ``inner``. The result has the columns of ``df``, followed by the non-key
    columns of ``lookup``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or an inner join, not {how!r}")
    output_columns = [
        *df.columns,
        *(name for name in lookup.columns if name not in keys),
    ]
    if not is_small_input(df):
        row_bytes = sum(
            (
                _estimate_size_bytes(F.col(quoted(field.name)), field.dataType)
                for field in lookup.schema
            ),
            F.lit(0),
        )
        lookup, metrics = checkpoint_and_measure(
            lookup, rows=F.sum(F.greatest(row_bytes / _BROADCAST_ROW_BYTES, F.lit(1)))
        )
        if (metrics["rows"] or 0) <= BROADCAST_ROWS.of(df):
            lookup = F.broadcast(lookup)
        else:
            df, lookup, keys = salt_hot_keys(
                df if is_plain_scan(df) else checkpoint(df), lookup, keys
            )
    return df.join(lookup, list(keys), how).selectExpr(*map(quoted, output_columns))


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may have hot keys on either or both sides.

    Each side is salted independently, and every pair of salt buckets becomes a separate join key. A task outputs the
    cross product of its two buckets, so they are smaller than in a lookup join.
    """
    rows_per_salt = math.isqrt(ROWS_PER_TASK.of(left) * JOIN_MATCHES_PER_ROW.of(left))
    left, right, salted_keys = salt_hot_keys(left, right, keys, rows_per_salt)
    right, left, salted_keys = salt_hot_keys(right, left, salted_keys, rows_per_salt)
    if len(salted_keys) > len(keys):
        # Repartition explicitly: AQE sizes tasks by their input and would coalesce the salt buckets.
        n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left = left.repartition(n_partitions, *salted_keys)
        right = right.repartition(n_partitions, *salted_keys)
    return left.join(right, salted_keys).drop(*salted_keys[len(keys) :])
