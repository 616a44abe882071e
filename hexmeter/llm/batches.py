"""Executor-side array helpers: Arrow batches as flat byte buffers with offsets, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hexmeter.task_rows import Batches

NOT_BLANK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def combine_hashes(
    hashes: np.ndarray, offsets: Iterable[int], seed: int = 0
) -> np.ndarray:
    """For each position, combine the ``hashes`` at the given ``offsets`` from it into one hash."""
    combined = np.full(len(hashes), seed, np.uint64)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined[: len(hashes[offset:])] += hashes[offset:]
    return mix64(combined)


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 to ``count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the end offset of the last one."""
    return np.cumulative_sum(lengths, include_initial=True)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal keys."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def positions_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct key to its indices in ascending order. ``keys`` must be small non-negative integers."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    return {
        int(keys[order[start]]): order[start:end]
        for start, end in pairwise(group_bounds(keys[order]))
    }


def unpack_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of :func:`unpack_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Batches:
    """Split batches at row boundaries so that each holds at most ``size`` bytes of ``column`` plus one value."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        for start, end in pairwise(group_bounds(offsets[:-1] // size)):
            yield batch.slice(start, end - start)


class WordBatch:
    """A batch of texts split into words, indexed across the batch. ``word_bytes`` marks the bytes that form words."""

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_BLANK) -> None:
        # Append a space to each text to separate its last word from the next text.
        self.data, self.text_starts = unpack_strings(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        self.inside = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        return pack_strings(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``length`` words within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )

    def phrases(self, firsts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each range from ``firsts`` to ``ends`` (exclusive), joined by single spaces."""
        data = self.data.copy()
        keep_mask = self.inside.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        normalized = data[keep_mask].tobytes()
        starts = lengths_to_offsets(self.ends - self.starts + 1)
        return [
            normalized[start:end]
            for start, end in zip(starts[firsts].tolist(), (starts[ends] - 1).tolist())
        ]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN_GAMMA
            ^ uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending, offset = np.flatnonzero(lengths > 8), 8
        while len(pending):
            remaining_bytes = lengths[pending] - offset
            blocks = (
                uint64_view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = pending[remaining_bytes > 8]
            offset = offset + 8
        return hashes

    def gram_hashes(self, offsets: Iterable[int], seed: int = 0) -> np.ndarray:
        """For each word, hash the n-gram at ``offsets`` from it. Hashes that extend past a text's end are invalid."""
        return combine_hashes(self.hashes, offsets, seed)


class WordCache:
    """Caches one result row per word, so that ``compute`` only runs on words that are new to this worker.

    When the cache is full, the most recently added half is evicted, because frequent words tend to appear early.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        capacity: int = 1_000_000,
        size: int = 32 << 20,
    ):
        self.compute = compute
        self.capacity = capacity
        self.size = size
        self.words = pa.array([], pa.binary())
        self.results = compute(self.words)

    def lookup(self, words: pa.Array) -> pa.Array:
        # Build the hash table from the batch's distinct words, since there are fewer of them than cached words.
        encoded = pc.dictionary_encode(words)
        matches = pc.index_in(self.words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        all_words = pa.concat_arrays([self.words, new_words])
        results = pa.concat_arrays([self.results, self.compute(new_words)])
        num_retained = len(all_words)
        while (
            num_retained > self.capacity or all_words[:num_retained].nbytes > self.size
        ):
            num_retained //= 2
        self.words, self.results = all_words[:num_retained], results[:num_retained]
        return results.take(cache_indices).take(encoded.indices)
