"""Cutting byte spans out of documents, in native expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexmeter.llm.corpus import ROW_KEY, let, nest_with_row_key

EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Per row key, the sorted list ``removed`` of the maximal runs that spans from ``start`` to ``end`` cover."""
    in_order = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.col("start") > reached)
        .withColumn("run", F.count_if("opens").over(in_order))
        .groupBy(*ROW_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)


def _find_char_boundary(data: Column, position: Column, step: int) -> Column:
    """The first position from ``position`` on, in direction ``step``, that isn't inside a UTF-8 character."""
    edge = position + 3 * step
    for moved in (2 * step, step, 0):
        continues = F.substring(data, position + moved + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        edge = F.when(continues, edge).otherwise(position + moved)
    return edge


def _slice_whole_characters(data: Column, start: Column, end: Column) -> Column:
    return _slice_bytes(
        data, _find_char_boundary(data, start, 1), _find_char_boundary(data, end, -1)
    )


def _concat_kept_segments(
    text: Column, removed: Column, take: Callable[[Column, Column, Column], Column]
) -> Column:
    def joined(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), removed["end"])
        ends = F.concat(removed["start"], F.array(F.length(data)))
        return F.array_join(
            F.zip_with(
                starts, ends, lambda start, end: take(data, start, end).cast("string")
            ),
            "",
        )

    return F.when(removed.isNull(), text).otherwise(let(text.cast("binary"), joined))


def remove_spans(documents: DataFrame, merged: DataFrame) -> DataFrame:
    """The documents without the bytes that :func:`merge_spans` lists for them.

    ``removed`` has the spans and ``kept_bytes`` exactly the other bytes. ``text`` also loses what is left of a
    character that a span cuts through, so that it stays valid UTF-8. Input columns of these names are replaced.
    """
    text = F.col("row.text")
    removed = F.col("removed")
    row = (
        F.col("row")
        .withField(
            "text", _concat_kept_segments(text, removed, _slice_whole_characters)
        )
        .withField(
            "kept_bytes",
            F.coalesce(
                _concat_kept_segments(text, removed, _slice_bytes), F.lit("")
            ).cast("binary"),
        )
        .withField("removed", F.coalesce(removed, F.expr(EMPTY_SPANS_SQL)))
    )
    joined = nest_with_row_key(documents).join(
        merged.hint("shuffle_hash"), ROW_KEY, "left"
    )
    return joined.select(row.alias("row")).select("row.*")
