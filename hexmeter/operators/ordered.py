"""Skew-resistant running totals, previous values and as-of joins.

A plain window sends all rows of a key to one task. Here the rows are first split into range partitions
of similar size. The window runs within each partition, and the contribution of earlier partitions is
joined in as one carry-over row. Only keys that span a partition boundary need one, so the carry-over
table has at most two rows per partition and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hexmeter.functions.numeric import zero_if_null
from hexmeter.limits import is_small_input
from hexmeter.operators.joins import join_null_safe
from hexmeter.operators.ranking import get_latest_per_key
from hexmeter.session import checkpoint


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to keep partition IDs stable when the result is read twice.
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _cumulative_window(
    frame_end: int, keys: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _with_cross_partition_aggregates(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    carry_exprs: Sequence[Column],
) -> DataFrame:
    """Add window aggregates over each key's per-partition summaries; null for keys in a single partition."""
    carry_df = summary_df.select(
        "_slice",
        *keys,
        F.count("*").over(Window.partitionBy(*keys)).alias("_slices"),
        *carry_exprs,
    )
    return join_null_safe(
        df,
        F.broadcast(carry_df.filter("_slices > 1").drop("_slices")),
        ["_slice", *keys],
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column | str],
) -> DataFrame:
    """Add a per-key running total ``<name>`` and grand total ``<name>_overall`` for each entry of ``totals``.

    Running totals include the current row, and nulls count as 0. ``order_by`` sorts ascending and must be unique
    within a key.
    """
    sum_exprs = {name: F.sum(zero_if_null(value)) for name, value in totals.items()}

    def with_window_sums(input_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        running_window, full_window = (
            _cumulative_window(end, partition_by, order_by)
            for end in (Window.currentRow, Window.unboundedFollowing)
        )
        running_totals = [
            total.over(running_window).alias(name) for name, total in sum_exprs.items()
        ]
        overall_totals = [
            total.over(full_window).alias(f"{name}_overall")
            for name, total in sum_exprs.items()
        ]
        return input_df.select("*", *running_totals, *overall_totals)

    if is_small_input(df):
        return with_window_sums(df, keys)
    partitioned_df = _range_partition(df, keys, order_by)
    summary_df = partitioned_df.groupBy("_slice", *keys).agg(
        *[total.alias(name) for name, total in sum_exprs.items()]
    )
    carry_exprs = [
        F.sum(name)
        .over(_cumulative_window(end, keys, ["_slice"]))
        .alias(f"_{scope}_{name}")
        for name in totals
        for scope, end in (("before", -1), ("all", Window.unboundedFollowing))
    ]
    return _with_cross_partition_aggregates(
        with_window_sums(partitioned_df, ["_slice", *keys]),
        summary_df,
        keys,
        carry_exprs,
    ).select(
        *df.columns,
        *[
            (F.col(name) + zero_if_null(f"_before_{name}")).alias(name)
            for name in totals
        ],
        *[
            F.coalesce(f"_all_{name}", f"{name}_overall").alias(f"{name}_overall")
            for name in totals
        ],
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` from the preceding rows of the same key.

    ``order_by`` sorts ascending and must be unique among a key's rows with a non-null value.
    """
    last_non_null = F.last(value_col, ignorenulls=True)
    if is_small_input(df):
        return df.withColumn(
            output_col, last_non_null.over(_cumulative_window(-1, keys, order_by))
        )
    partitioned_df = _range_partition(df, keys, order_by)
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    summary_df = partitioned_df.groupBy("_slice", *keys).agg(
        F.max_by(value_col, sort_key).alias(value_col)
    )
    local_df = partitioned_df.withColumn(
        "_local",
        last_non_null.over(_cumulative_window(-1, ["_slice", *keys], order_by)),
    )
    joined_df = _with_cross_partition_aggregates(
        local_df,
        summary_df,
        keys,
        [
            last_non_null.over(_cumulative_window(-1, keys, ["_slice"])).alias(
                "_carried"
            )
        ],
    )
    return joined_df.select(
        *df.columns, F.coalesce("_local", "_carried").alias(output_col)
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id_col: str,
    event_id_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the latest event with the same key at or before each row's ``time_col``.

    Ties between events are broken by ``event_id_col``. Events with a null key, time or value are ignored.
    ``row_id_col`` lets rows with the same key and time spread over several tasks. Rows and events are unioned
    and scanned in time order rather than joined pairwise, so the work is linear in the length of a key's history.
    """
    valid_events_df = events_df.select(*keys, time_col, event_id_col, value_col).dropna(
        subset=[*keys, time_col, value_col]
    )
    deduped_events_df = get_latest_per_key(
        valid_events_df, [*keys, time_col], [event_id_col]
    ).drop(event_id_col)
    timeline_df = df.withColumn("_asks", F.lit(True)).unionByName(
        deduped_events_df.withColumnRenamed(value_col, "_event").withColumn(
            "_asks", F.lit(False)
        ),
        allowMissingColumns=True,
    )
    filled_df = with_previous_value(
        timeline_df, keys, [time_col, "_asks", row_id_col], "_event", value_col
    )
    return filled_df.filter("_asks").select(*df.columns, value_col)
