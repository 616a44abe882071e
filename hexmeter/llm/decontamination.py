"""Detect benchmark passages in training documents using spaced seeds, allowing for word substitutions.

A seed mask hashes the words at its 1 positions and ignores those at its 0 positions. The masks are *lossless*: for
any placement of the allowed substitutions, some mask fits in the window with no 1 on a substituted word. Training
and benchmark seeds are joined on their hashes, and each candidate match is verified against the surrounding words.

A fixed-size Bloom filter removes nearly all training seeds before that shuffle, with no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmeter.llm.batches import WordBatch, to_list_array, split_batches
from hexmeter.llm.corpus import (
    ROW_KEY,
    select_id_and_text,
    select_key_and_text,
    row_key,
    checkpoint_to_parquet,
    text,
    anti_join_by_row_key,
)
from hexmeter.operators.joins import many_to_many_join
from hexmeter.task_rows import Batches

BLOOM_INDEX_BITS = 27
BLOOM_HASH_SHIFTS = (0, 32)
SEEDS_PER_BATCH = 10_000

LETTERS_AND_DIGITS = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Unicode ranges for Latin-1, general and CJK punctuation and spaces.
UNICODE_SEPARATORS = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"

SEED_SCHEMA = "seed long, position long, n_words long, context array<binary>"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    A benchmark item shorter than the window must match exactly and in full. Items with fewer than ``min_words``
    words are ignored because they are too generic to indicate contamination.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.places
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )
        if self.window - self.reach > self.min_words:
            raise ValueError(f"no mask fits an item of {self.min_words} words")

    @property
    def places(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """Maximum distance in words from the start of a window to the start of a seed inside it."""
        return self.window - 1 - min(offsets[-1] for offsets in self.places)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    candidates = np.arange(len(seeds))
    for shift in BLOOM_HASH_SHIFTS:
        bits = (seeds >> shift).astype(np.int32) & (1 << BLOOM_INDEX_BITS) - 1
        hits = np.flatnonzero(bloom[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
        candidates, seeds = candidates[hits], seeds[hits]
    return candidates


def _generate_seeds(
    batches: Batches, overlap: OverlapConfig, bloom: Broadcast | None = None
) -> Batches:
    """Yield one row per mask and word position, with context words null-padded at the text boundaries."""
    context_offsets = np.arange(-overlap.reach, overlap.window)
    for batch in split_batches(batches):
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(batch["text"], UNICODE_SEPARATORS, " ")
        )
        words = WordBatch(normalized, LETTERS_AND_DIGITS)
        word_strings = words.strings()
        for mask_index, mask_offsets in enumerate(overlap.places):
            seeds = words.gram_hashes(mask_offsets, mask_index)
            candidates = (
                _probe_bloom_filter(bloom.value, seeds)
                if bloom
                else np.arange(len(seeds))
            )
            for start in range(0, len(candidates), SEEDS_PER_BATCH):
                seed_starts = candidates[start : start + SEEDS_PER_BATCH]
                row_indices = np.searchsorted(words.offsets, seed_starts, "right") - 1
                text_starts = words.offsets[row_indices]
                text_ends = words.offsets[row_indices + 1]
                context_indices = seed_starts[:, None] + context_offsets
                out_of_bounds = (context_indices < text_starts[:, None]) | (
                    context_indices >= text_ends[:, None]
                )
                context = word_strings.take(
                    pa.array(context_indices.ravel(), mask=out_of_bounds.ravel())
                )
                columns = {
                    name: batch[name].take(row_indices)
                    for name in batch.column_names
                    if name != "text"
                } | {
                    "seed": seeds[seed_starts].view(np.int64),
                    "position": seed_starts - text_starts,
                    "n_words": text_ends - text_starts,
                    "context": to_list_array(
                        context, np.arange(len(seed_starts) + 1) * len(context_offsets)
                    ),
                }
                yield pa.record_batch(columns).filter(
                    seed_starts + mask_offsets[-1] < text_ends
                )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the seeds. It takes 16 MiB regardless of benchmark size."""
    bits = F.array(
        *[
            F.shiftright("seed", shift).bitwiseAND((1 << BLOOM_INDEX_BITS) - 1)
            for shift in BLOOM_HASH_SHIFTS
        ]
    )
    bits_by_block = seeds.select(F.explode(bits).alias("bit")).groupBy(
        F.shiftright("bit", 6)
    )
    block_indices, values = (
        bits_by_block.agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
        .columns
    )
    bloom = np.zeros(1 << BLOOM_INDEX_BITS - 6, "<i8")
    bloom[block_indices.to_numpy()] = values.to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bloom.view(np.uint8))


def find_overlapping_windows(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return verified windows as row key, ``item_id``, ``start`` word index and ``length``. May contain duplicates."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"),
        F.make_valid_utf8(text()).alias("text"),
    )
    # Deduplicate shared passages, keeping the smallest item_id, so boilerplate doesn't cause join fan-out.
    benchmark_seeds = checkpoint_to_parquet(
        items.mapInArrow(
            partial(_generate_seeds, overlap=overlap), f"item_id long, {SEED_SCHEMA}"
        )
        .filter(F.col("n_words") >= overlap.min_words)
        .withColumn("length", F.least("n_words", F.lit(overlap.window)).cast("int"))
        .groupBy("seed", "length", F.col("context").alias("item_context"))
        .agg(F.min("item_id").alias("item_id")),
        "benchmark_seeds",
    )
    generate_candidates = partial(
        _generate_seeds, overlap=overlap, bloom=_build_bloom_filter(benchmark_seeds)
    )
    texts = select_key_and_text(documents).withColumn("text", F.make_valid_utf8("text"))
    training_seeds = checkpoint_to_parquet(
        texts.mapInArrow(generate_candidates, f"id long, tag long, {SEED_SCHEMA}"),
        "training_seeds",
    )
    max_mismatches = F.when(
        F.col("length") == overlap.window, overlap.substitutions
    ).otherwise(0)

    def is_match(shift: Column) -> Column:
        # If the window extends past either text, the sum is null and the window does not match.
        return (
            F.aggregate(
                F.slice("differs", shift + 1, F.col("length")),
                F.lit(0),
                lambda acc, x: acc + x,
            )
            <= max_mismatches
        )

    return (
        many_to_many_join(training_seeds, benchmark_seeds, ["seed"])
        .withColumn(
            "differs",
            F.zip_with(
                "context",
                "item_context",
                lambda doc_word, item_word: (doc_word != item_word).cast("int"),
            ),
        )
        .withColumn(
            "shift",
            F.explode(F.filter(F.sequence(F.lit(0), F.lit(overlap.reach)), is_match)),
        )
        .select(
            *ROW_KEY,
            "item_id",
            (F.col("position") + F.col("shift") - overlap.reach).alias("start"),
            "length",
        )
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlap_words`` and the smallest overlapping ``item_id`` per input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits, so
    matching ignores case, punctuation and spacing. Texts are never truncated. Null or empty texts on either side
    produce no matches, nor does an empty benchmark. Null ids and duplicate rows are processed like any other row,
    other columns are ignored, and empty input returns no rows.
    """
    word_position = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    overlap_stats = (
        find_overlapping_windows(documents, benchmark, overlap)
        .groupBy(*ROW_KEY, "start", "length")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("word", word_position)
        .groupBy(*ROW_KEY)
        .agg(F.count_distinct("word").alias("words"), F.min("item_id").alias("item_id"))
    )
    joined = (
        select_id_and_text(documents)
        .select(*row_key(), "doc_id")
        .join(overlap_stats, ROW_KEY, "left")
    )
    return joined.selectExpr(
        "doc_id",
        "words IS NOT NULL AS contaminated",
        "nvl(words, 0) AS n_overlap_words",
        "item_id",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    return anti_join_by_row_key(
        documents,
        find_overlapping_windows(documents, benchmark, overlap)
        .select(*ROW_KEY)
        .distinct(),
    )
