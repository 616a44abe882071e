"""Remove long byte strings that occur more than once, using a distributed sparse suffix array.

1. Each window's *anchor* is its minimizer, the n-gram with the smallest hash, so equal windows have equal anchors
   at equal offsets. A *piece* is the text covered by the consecutive windows that share an anchor.
2. Anchor hashes are counted first, and pieces are extracted only for hashes that occur more than once.
3. Pieces are shuffled by anchor. Each task sorts the suffixes that start at the anchors and the reversed prefixes
   that end there (:mod:`hexmeter.llm.suffix_sort`). Two windows are equal when their common prefixes are long
   enough in both directions.

A bucket too large for one task is salted. Its pieces are deduplicated and split into narrower pieces, whose windows
share more bytes and so give a more selective shuffle key. This repeats until no bucket is too large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hexmeter.llm.batches import (
    GOLDEN_GAMMA,
    group_bounds,
    lengths_to_offsets,
    powers,
    split_batches,
    unpack_strings,
)
from hexmeter.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    select_key_and_text,
    checkpoint_to_parquet,
)
from hexmeter.llm.spans import remove_spans, merge_spans
from hexmeter.llm.suffix_sort import sort_suffixes
from hexmeter.operators.joins import lookup_join
from hexmeter.task_rows import Batches, rows_to_batches, rows_of

WINDOWS_PER_CHUNK = 1 << 16
PIECES_PER_SORT = 4096

# ``anchor`` is relative to ``start``. A row with a null bucket is a span already known to be a duplicate.
SPAN_SCHEMA = pa.schema(
    {"id": pa.int64(), "tag": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)
ANCHOR_SCHEMA = pa.schema(
    [*SPAN_SCHEMA, ("anchor", pa.int32()), ("bucket", pa.int64())]
)
PIECE_SCHEMA = pa.schema([*ANCHOR_SCHEMA, ("piece", pa.binary())])


def _count_anchor_offsets(window: int) -> int:
    """Return the number of possible anchor offsets in a window. An anchor is about a quarter of the window long."""
    return window - window // 4


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _collapse_periodic_runs(
    anchors: pa.RecordBatch, data: np.ndarray, starts: np.ndarray, window: int
) -> Batches:
    """Keep the first of each run of identical pieces (one per period of periodic text) and emit the run as a span."""
    offsets, buckets, ends = (
        anchors[name].to_numpy() for name in ("anchor", "bucket", "end")
    )
    lengths = ends - anchors["start"].to_numpy()
    text = data.tobytes()
    is_adjacent = np.diff(starts) == lengths[:-1] - window + 1
    is_duplicate = np.append(
        False,
        is_adjacent
        & (np.diff(buckets) == 0)
        & (np.diff(offsets) == 0)
        & (np.diff(lengths) == 0),
    )
    is_duplicate &= anchors["start"].to_numpy() > 0
    for index in np.flatnonzero(is_duplicate):
        prev_start = starts[index - 1]
        start = starts[index]
        length = lengths[index]
        is_duplicate[index] = (
            text[prev_start : prev_start + length] == text[start : start + length]
        )
    yield anchors.filter(~is_duplicate)
    first_indices, last_indices = (
        np.flatnonzero(np.diff(is_duplicate, append=False)).reshape(-1, 2).T
    )
    runs = [
        *(anchors[name].take(first_indices) for name in ("id", "tag", "start")),
        ends[last_indices],
    ]
    yield pa.record_batch(
        [*runs, *[pa.nulls(len(first_indices))] * 2], schema=ANCHOR_SCHEMA
    )


def _find_anchors(batches: Batches, window: int) -> Batches:
    """Yield each piece's byte range, anchor offset and anchor hash, scanning in chunks that fit the CPU cache."""
    n_offsets = _count_anchor_offsets(window)
    chunk_size = WINDOWS_PER_CHUNK + window - 1
    ngram_size = window - n_offsets + 1
    positions = np.arange(chunk_size, dtype=np.uint64)
    base_powers = powers(int(GOLDEN_GAMMA), chunk_size)
    inverse_powers = (
        powers(pow(int(GOLDEN_GAMMA), -1, 1 << 64), chunk_size) * GOLDEN_GAMMA
    )
    for batch in split_batches(batches):
        data, offsets = unpack_strings(batch["text"])
        text_bounds = np.concatenate([offsets, offsets - window + 1])
        chunk_results = []
        for chunk_start in range(0, len(data) - window + 1, WINDOWS_PER_CHUNK):
            chunk = data[chunk_start : chunk_start + chunk_size]
            prefix_sums = lengths_to_offsets(chunk * base_powers[: len(chunk)])
            hashes = (
                prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
            ) * inverse_powers[: len(prefix_sums) - ngram_size]
            minimizers = _sliding_minimum(
                hashes >> 32 << 32 | positions[: len(hashes)], n_offsets
            )
            bounds = np.union1d(
                group_bounds(minimizers),
                np.clip(text_bounds - chunk_start, 0, len(minimizers)),
            )
            anchors = minimizers[bounds[:-1]].astype(np.uint32)
            keys = hashes[anchors].view(np.int64)
            chunk_results.append(
                [
                    chunk_start + bounds[:-1],
                    chunk_start + bounds[1:] + window - 1,
                    anchors - bounds[:-1],
                    keys,
                ]
            )
        if chunk_results:
            starts, ends, anchors, keys = np.concatenate(chunk_results, axis=1)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            extent = [starts - offsets[text_indices], ends - offsets[text_indices]]
            columns = [
                batch["id"].take(text_indices),
                batch["tag"].take(text_indices),
                *extent,
                anchors,
                keys,
            ]
            if (in_bounds := ends <= offsets[text_indices + 1]).any():
                rows = pa.record_batch(columns, schema=ANCHOR_SCHEMA).filter(in_bounds)
                yield from _collapse_periodic_runs(
                    rows, data, starts[in_bounds], window
                )


def _extract_pieces(batches: Batches) -> Batches:
    def iter_pieces() -> Iterator[dict]:
        for batch in split_batches(batches):
            for text, extents in zip(
                batch["text"].cast(pa.binary()).to_pylist(), batch["extents"]
            ):
                for extent in rows_of(
                    [pa.RecordBatch.from_struct_array(extents.values)]
                ):
                    yield extent | {"piece": text[extent["start"] : extent["end"]]}

    return rows_to_batches(iter_pieces(), PIECE_SCHEMA)


def _find_candidate_pieces(texts: DataFrame, window: int) -> DataFrame:
    """Return pieces with a repeated anchor hash, plus periodic runs as spans. No other window can be a duplicate."""
    anchors_and_spans = checkpoint_to_parquet(
        texts.mapInArrow(
            partial(_find_anchors, window=window), from_arrow_schema(ANCHOR_SCHEMA)
        ),
        "anchors",
    )
    anchors = anchors_and_spans.where("bucket IS NOT NULL")
    candidate_buckets = (
        anchors.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    extents = (
        lookup_join(anchors, candidate_buckets, ["bucket"], "inner")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct(*ANCHOR_SCHEMA.names)).alias("extents"))
    )
    pieces = texts.join(extents.hint("shuffle_hash"), ROW_KEY).mapInArrow(
        _extract_pieces, from_arrow_schema(PIECE_SCHEMA)
    )
    return checkpoint_to_parquet(pieces, "pieces").unionByName(
        anchors_and_spans.where("bucket IS NULL"), allowMissingColumns=True
    )


def _split_into_bands(row: dict, window: int, width: int) -> Iterator[dict]:
    """Split a piece's windows into bands of ``width`` anchor offsets, each keyed by the bytes its windows share."""
    piece, anchor = row["piece"], row["anchor"]
    last_window = len(piece) - window
    for low in range((anchor - last_window) // width * width, anchor + 1, width):
        high = min(low + width, _count_anchor_offsets(window)) - 1
        start = max(anchor - high, 0)
        end = min(anchor - low, last_window) + window
        common_bytes = piece[anchor - low : anchor - high + window]
        yield row | {
            "start": row["start"] + start,
            "end": row["start"] + end,
            "anchor": anchor - start,
            "bucket": xxhash.xxh3_64_intdigest(
                common_bytes, (row["bucket"] + low) % (1 << 64)
            )
            >> 1,
            "piece": piece[start:end],
        }


def _deduplicate_and_band(batches: Batches, window: int, width: int) -> Batches:
    """Emit duplicate pieces as spans and pass each distinct piece to :func:`_split_into_bands`. Input must be sorted."""

    def iter_rows() -> Iterator[dict]:
        for _, group in groupby(
            rows_of(batches), itemgetter("bucket", "anchor", "piece")
        ):
            yield from _split_into_bands(first := next(group), window, width)
            if second := next(group, None):
                yield from (
                    {name: row[name] for name in SPAN_SCHEMA.names}
                    for row in chain([first, second], group)
                )

    return rows_to_batches(iter_rows(), PIECE_SCHEMA)


def _split_large_buckets(
    pieces: DataFrame, window: int, bucket_limit: int
) -> DataFrame:
    """Rebucket the windows into at most ``bucket_limit`` pieces per bucket, returning removed duplicates as spans."""
    completed_parts = []
    width = _count_anchor_offsets(window)
    while True:
        salt_counts = (
            pieces.where("bucket IS NOT NULL")
            .groupBy("bucket")
            .agg(F.ceil(F.count("*") / bucket_limit).alias("shares"))
        )
        large_buckets = checkpoint_to_parquet(
            salt_counts.where("shares > 1"), "large_buckets"
        )
        if not large_buckets.count():
            return reduce(DataFrame.unionByName, completed_parts, pieces)
        large_buckets = broadcast_if_small(large_buckets)
        width = math.ceil(width / 8)
        completed_parts.append(pieces.join(large_buckets, "bucket", "left_anti"))
        banded_pieces = (
            pieces.join(large_buckets, "bucket")
            .repartition("bucket", F.pmod(F.xxhash64("tag", "start"), "shares"))
            .drop("shares")
            .sortWithinPartitions("bucket", "anchor", "piece")
            .mapInArrow(
                partial(_deduplicate_and_band, window=window, width=width),
                from_arrow_schema(PIECE_SCHEMA),
            )
        )
        pieces = checkpoint_to_parquet(banded_pieces, "pieces")


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup bucket-sorted pieces into batches of about :data:`PIECES_PER_SORT` rows without splitting a bucket."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        starts = group_bounds(batch["bucket"].to_numpy())[:-1]
        split_points = starts[group_bounds(starts // PIECES_PER_SORT)[:-1]]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(split_points)
        )
        remainder = [batch.slice(split_point) for split_point in split_points[-1:]]
    yield from remainder


def _find_repeated_spans(batches: Batches, window: int) -> Batches:
    """Yield the span from the first to the last duplicate window of each piece. They all overlap at the anchor."""
    for batch in _rebatch_by_bucket(batches):
        data, offsets = unpack_strings(batch["piece"])
        anchors = batch["anchor"].to_numpy()
        bounds = group_bounds(batch["bucket"].to_numpy())
        windows = sliding_window_view(np.pad(data, window), window)
        anchor_indices = offsets[:-1] + anchors
        forward = sort_suffixes(windows[anchor_indices + window], bounds)
        backward = sort_suffixes(windows[anchor_indices, ::-1], bounds)
        min_offsets = anchors - (np.diff(offsets) - window)
        bytes_before = np.full(len(batch), -1)
        bytes_after = np.zeros(len(batch), np.int64)
        for offset in range(min_offsets.min(), anchors.max() + 1):
            active_rows = np.flatnonzero((min_offsets <= offset) & (offset <= anchors))
            window_keys = (
                forward.classes(window - offset)[active_rows] << 32
                | backward.classes(offset)[active_rows]
            )
            _, codes, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            duplicate_rows = active_rows[counts[codes] > 1]
            bytes_before[duplicate_rows], bytes_after[duplicate_rows] = (
                offset,
                np.maximum(bytes_after[duplicate_rows], window - offset),
            )
        anchor_positions = batch["start"].to_numpy() + anchors
        spans = pa.record_batch(
            [
                batch["id"],
                batch["tag"],
                anchor_positions - bytes_before,
                anchor_positions + bytes_after,
            ],
            schema=SPAN_SCHEMA,
        )
        yield spans.filter(bytes_before >= 0)


def remove_repeated_bytes(
    documents: DataFrame, window: int = 400, bucket_limit: int = PIECES_PER_SORT
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs at another position in any document.

    All occurrences are removed, including overlapping ones. Matching uses the original input and never crosses
    document boundaries. ``bucket_limit`` bounds task memory and doesn't affect the output, which follows
    :func:`~hexmeter.llm.spans.remove_spans`: one row per input row, other columns unchanged, and no rows for an
    empty table. Null and empty texts are preserved, and long texts are never truncated. Ids are ignored: rows with
    equal or null ids are separate documents, so the text of a duplicate row counts as repeated.
    """
    if window < 1 or bucket_limit < 2:
        raise ValueError(
            "a window has at least one byte, and a bucket room for two pieces"
        )
    pieces = _split_large_buckets(
        _find_candidate_pieces(select_key_and_text(documents), window),
        window,
        bucket_limit,
    )
    spans = (
        pieces.where("bucket IS NOT NULL")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_repeated_spans, window=window), from_arrow_schema(SPAN_SCHEMA)
        )
        .union(pieces.where("bucket IS NULL").select(*SPAN_SCHEMA.names))
    )
    return remove_spans(
        documents, checkpoint_to_parquet(merge_spans(spans), "repeated_spans")
    )
