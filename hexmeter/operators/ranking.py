"""Per-key deduplication and top-k ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexmeter.schemas import quoted


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key.

    Using an aggregate allows map-side partial aggregation, so a hot key is reduced before the shuffle.
    """
    non_key_cols = [quoted(name) for name in df.columns if name not in keys]
    latest_expr = f"max_by(struct({', '.join(non_key_cols)}), struct({', '.join(map(quoted, order_by))})) AS _latest"
    latest_df = df.groupBy(*keys).agg(F.expr(latest_expr))
    return latest_df.selectExpr(
        *[
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in df.columns
        ]
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only ``k`` rows per key and
    input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
