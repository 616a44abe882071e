"""Remove word sequences that occur in an earlier document, using a count-min sketch as a prefilter.

1. Build a sketch of the windows in each batch of a partition. The sketch is sharded by hash and the shard count
   scales with the corpus, so it never saturates and is never broadcast. It is shuffled in sparse form: one 32-bit
   key per window, which determines the window's cell in each row of the sketch.
2. One task per shard merges the sketches and estimates the counts. Count-min never underestimates, so a window
   with an estimate below 2 is unique and there are no false negatives.
3. A second pass extracts the candidate windows and groups them by their exact words. Each task deduplicates
   locally first, so even a window shared by a third of all documents adds little shuffle data.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexmeter.llm.batches import (
    WordBatch,
    group_bounds,
    to_list_array,
    mix64,
    positions_by_key,
    split_batches,
    unpack_strings,
)
from hexmeter.llm.corpus import ROW_KEY, select_key_and_text, checkpoint_to_parquet
from hexmeter.llm.spans import remove_spans, merge_spans
from hexmeter.session import get_task_slots
from hexmeter.task_rows import Batches

# At six bytes per word, each sketch row has three cells per window, for a false positive rate of about 0.5%.
SHARD_TEXT_BYTES = 16 << 20
SKETCH_WIDTH_BITS = 23
SKETCH_DEPTH = 4

SKETCH_SCHEMA = (
    "shard long, keys binary, keys_seen_twice binary, tags binary, steps binary"
)
POSITIONS_SCHEMA = "share long, tags binary, positions binary"


def _build_sketches(batches: Batches, window: int, shards: int) -> Batches:
    """Yield one row per batch and shard with its sparse sketch (counts capped at 2) and window start positions.

    The leading positions correspond to ``keys``. The rest are windows duplicated within the batch: they need no
    estimate and are partitioned by document, so that a frequent window doesn't skew its shard.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    empty_indices = np.zeros(0, np.int64)
    for batch in split_batches(batches, size=3 << 20):
        words = WordBatch(batch["text"])
        text_indices, firsts = words.windows(window)
        hashes = words.gram_hashes(range(window))[firsts]
        tags = batch["tag"].to_numpy()[text_indices]
        positions = firsts - words.offsets[text_indices]
        unique_hashes, codes, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        duplicate_hashes = unique_hashes[counts > 1]
        is_duplicate = counts[codes] > 1
        indices_by_shard = positions_by_key(
            np.where(is_duplicate, tags, (hashes >> 32).view(np.int64)) % shards
        )
        duplicates_by_shard = positions_by_key((duplicate_hashes >> 32) % shards)
        rows = []
        for shard in indices_by_shard.keys() | duplicates_by_shard.keys():
            indices = indices_by_shard.get(shard, empty_indices)
            singleton_indices = indices[~is_duplicate[indices]]
            indices = np.concatenate(
                [singleton_indices, indices[is_duplicate[indices]]]
            )
            rows.append(
                {
                    "shard": shard,
                    "keys": hashes[singleton_indices].astype(np.uint32).tobytes(),
                    "keys_seen_twice": duplicate_hashes[
                        duplicates_by_shard.get(shard, empty_indices)
                    ]
                    .astype(np.uint32)
                    .tobytes(),
                    "tags": compress(tags[indices].tobytes()),
                    "steps": compress(
                        np.diff(positions[indices], prepend=0)
                        .astype(np.int32)
                        .tobytes()
                    ),
                }
            )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def estimate_counts(
    keys: np.ndarray, duplicate_keys: np.ndarray, width_bits: int
) -> np.ndarray:
    """Merge sparse sketches into a count-min sketch, one row at a time, and estimate the count of each of ``keys``."""
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in (
        mix64(np.arange(1, SKETCH_DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        counters = np.zeros(1 << width_bits, np.uint32)
        cells = keys * multiplier >> 32 - width_bits
        np.add.at(counters, cells, np.uint32(1))
        np.add.at(
            counters, duplicate_keys * multiplier >> 32 - width_bits, np.uint32(2)
        )
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


def _unpack_array(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return unpack_strings(packed.combine_chunks())[0].view(dtype)


def _find_candidate_positions(
    sketches: pa.Table, width_bits: int, shards: int
) -> pa.Table:
    """Return a shard's window positions with an estimated count of at least 2, packed by document partition."""
    keys = _unpack_array(sketches["keys"], np.uint32)
    duplicate_keys = _unpack_array(sketches["keys_seen_twice"], np.uint32)
    is_candidate = estimate_counts(keys, duplicate_keys, width_bits) > 1
    ends = np.cumsum(pc.binary_length(sketches["keys"]).to_numpy() // keys.itemsize)
    decompress, tags, positions = zstandard.ZstdDecompressor().decompress, [], []
    for key_mask, packed_tags, packed_deltas in zip(
        np.split(is_candidate, ends[:-1]), sketches["tags"], sketches["steps"]
    ):
        row_positions = np.cumsum(
            np.frombuffer(decompress(packed_deltas.as_py()), np.int32), dtype=np.int32
        )
        position_mask = np.concatenate(
            [key_mask, np.ones(len(row_positions) - len(key_mask), bool)]
        )
        tags.append(
            np.frombuffer(decompress(packed_tags.as_py()), np.int64)[position_mask]
        )
        positions.append(row_positions[position_mask])
    tags, positions = np.concatenate(tags), np.concatenate(positions)
    rows = [
        {
            "share": partition_id,
            "tags": tags[indices].tobytes(),
            "positions": positions[indices].tobytes(),
        }
        for partition_id, indices in positions_by_key(tags % shards).items()
    ]
    return pa.Table.from_pylist(rows)


def _group_by_document(share: pa.Table) -> pa.Table:
    tags = _unpack_array(share["tags"], np.int64)
    positions = _unpack_array(share["positions"], np.int32)
    order = np.argsort(tags)
    bounds = group_bounds(tags[order])
    return pa.table(
        {
            "tag": tags[order[bounds[:-1]]],
            "positions": to_list_array(positions[order], bounds),
        }
    )


def find_candidate_windows(
    texts: DataFrame, window: int, width_bits: int = SKETCH_WIDTH_BITS
) -> DataFrame:
    """Return the starting word ``positions`` of candidate duplicate windows for each ``tag`` in the keyed texts."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(
        get_task_slots(texts.sparkSession), math.ceil(text_bytes / SHARD_TEXT_BYTES)
    )
    return (
        texts.mapInArrow(
            partial(_build_sketches, window=window, shards=shards), SKETCH_SCHEMA
        )
        .repartition(shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda sketches: _find_candidate_positions(sketches, width_bits, shards),
            POSITIONS_SCHEMA,
        )
        .groupBy("share")
        .applyInArrow(_group_by_document, "tag long, positions array<int>")
    )


def _find_consecutive_runs(
    text_indices: np.ndarray, firsts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first window and last window of each consecutive run. The windows must be sorted."""
    bounds = group_bounds(firsts + text_indices - np.arange(len(firsts)))
    return text_indices[bounds[:-1]], firsts[bounds[:-1]], firsts[bounds[1:] - 1]


def _extract_passages(batches: Batches, window: int) -> Batches:
    """Yield the text covered by each run of candidate windows, with its starting byte offset."""
    for batch in split_batches(batches):
        words = WordBatch(batch["text"])
        text_indices = np.repeat(
            np.arange(len(batch)), batch["positions"].value_lengths()
        )
        positions = batch["positions"].flatten().to_numpy()
        in_bounds = positions + window <= words.counts[text_indices]
        firsts, unique_indices = np.unique(
            (words.offsets[text_indices] + positions)[in_bounds], return_index=True
        )
        text_indices, firsts, lasts = _find_consecutive_runs(
            text_indices[in_bounds][unique_indices], firsts
        )
        data, starts, ends = (
            words.data.tobytes(),
            words.starts[firsts],
            words.ends[lasts + window - 1],
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(text_indices),
                "tag": batch["tag"].take(text_indices),
                "start": (starts - words.text_starts[text_indices]).astype(np.int32),
                "text": pa.array(
                    [data[start:end] for start, end in zip(starts, ends)], pa.binary()
                ),
            }
        )


def _extract_windows(batches: Batches, window: int) -> Batches:
    """Yield ``words`` (null if this task saw them in an earlier document) and ``spans`` per document and window.

    Each span packs an occurrence's start byte offset into the upper 32 bits and its end offset into the lower 32.
    """
    frequent_phrases = pa.array([], pa.binary())
    frequent_min_ids = np.zeros(0, np.int64)
    for batch in split_batches(batches, size=512 << 10):
        words = WordBatch(batch["text"])
        text_indices, firsts = words.windows(window)
        phrases = pa.array(words.phrases(firsts, firsts + window), pa.binary())
        encoded = pc.dictionary_encode(pa.concat_arrays([frequent_phrases, phrases]))
        codes = encoded.indices.to_numpy()
        ids = batch["id"].to_numpy()[text_indices]
        min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, codes, np.concatenate([frequent_min_ids, ids]))
        repeated_codes = np.flatnonzero(np.bincount(codes) > 1)
        codes = codes[len(frequent_phrases) :]
        is_duplicate = ids > min_ids[codes]
        frequent_phrases = encoded.dictionary.take(repeated_codes)
        frequent_min_ids = min_ids[repeated_codes]

        tags = batch["tag"].to_numpy()
        byte_shifts = batch["start"].to_numpy() - words.text_starts[:-1]
        group_keys = (
            codes.astype(np.int64) << 32
            | np.unique(tags, return_inverse=True)[1][text_indices]
        )
        unresolved = np.flatnonzero(~is_duplicate)[
            np.argsort(group_keys[~is_duplicate])
        ]
        bounds = group_bounds(group_keys[unresolved])
        unresolved_groups = (
            text_indices[unresolved],
            firsts[unresolved],
            firsts[unresolved],
            bounds,
            phrases.take(unresolved[bounds[:-1]]),
        )
        runs = _find_consecutive_runs(text_indices[is_duplicate], firsts[is_duplicate])
        duplicate_runs = (
            *runs,
            np.arange(len(runs[0]) + 1),
            pa.nulls(len(runs[0]), pa.binary()),
        )
        for source_rows, first, last, list_offsets, row_phrases in (
            unresolved_groups,
            duplicate_runs,
        ):
            starts = words.starts[first] + byte_shifts[source_rows]
            ends = words.ends[last + window - 1] + byte_shifts[source_rows]
            keys = batch.select(ROW_KEY).take(source_rows[list_offsets[:-1]])
            yield keys.append_column(
                "spans", to_list_array(starts << 32 | ends, list_offsets)
            ).append_column("words", row_phrases)


def remove_seen_windows(
    documents: DataFrame, window: int = 13, width_bits: int = SKETCH_WIDTH_BITS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly; matching uses the original input. ``width_bits`` sets
    the sketch shard width and affects only performance. The output follows :func:`~hexmeter.llm.spans.remove_spans`:
    one row per input row, other columns unchanged, and no rows for an empty table. Null and empty texts are
    preserved, and long texts are never truncated. Rows with equal ids, including duplicate rows, are not
    deduplicated against each other; null ids sort last.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_key_and_text(documents)
    candidates = checkpoint_to_parquet(
        find_candidate_windows(texts, window, width_bits), "candidate_windows"
    )
    passages = texts.join(candidates.hint("shuffle_hash"), "tag").mapInArrow(
        partial(_extract_passages, window=window),
        "id long, tag long, start int, text binary",
    )
    # Co-locate identical passages, lowest id first. Range partitioning still splits a hot passage across tasks.
    sort_keys = [F.xxhash64("text"), "id", "tag"]
    windows = (
        checkpoint_to_parquet(passages, "passages")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_extract_windows, window=window),
            "id long, tag long, spans array<long>, words binary",
        )
        .withColumn("settled_in", F.when(F.col("words").isNull(), F.col("tag")))
    )
    min_id = F.min("id").over(Window.partitionBy("words", "settled_in"))
    duplicates = windows.withColumn("earliest", min_id).filter(
        "words IS NULL OR id > earliest"
    )
    spans = duplicates.withColumn("span", F.explode("spans")).selectExpr(
        *ROW_KEY,
        "int(shiftright(span, 32)) AS start",
        f"int(span & {0xFFFFFFFF}) AS end",
    )
    return remove_spans(
        documents, checkpoint_to_parquet(merge_spans(spans), "seen_spans")
    )
