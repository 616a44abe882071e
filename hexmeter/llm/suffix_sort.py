"""Build a task-local suffix array with a merge sort that compares suffixes by their prefix hashes.

The longest common prefix (LCP) of two suffixes is found by binary search over their polynomial prefix hashes. The
next byte determines their order, so a comparison takes logarithmic time. The result is verified against the raw
bytes, and the sort is retried with another base after a hash collision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from hexmeter.llm.batches import mix64, powers


class SuffixArray(NamedTuple):
    order: np.ndarray
    # LCP array: the common prefix length of each suffix in ``order`` and its predecessor; -1 at the start of a group.
    shared: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return a class id per suffix, equal exactly when suffixes share a group and their first ``length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.shared < length)
        return class_ids


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, base: int) -> None:
        self.suffixes = suffixes
        self.depth = suffixes.shape[1]
        self.prefix_hashes = suffixes * powers(base, self.depth)
        np.cumsum(self.prefix_hashes, axis=1, out=self.prefix_hashes)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            probe_length = np.minimum(length + (1 << bit), self.depth)
            hashes_match = (
                self.prefix_hashes[left, probe_length - 1]
                == self.prefix_hashes[right, probe_length - 1]
            )
            length = np.where(hashes_match, probe_length, length)
        return length

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        first_mismatch = np.minimum(self.common_extension(left, right), self.depth - 1)
        left_bytes = self.suffixes[left, first_mismatch]
        right_bytes = self.suffixes[right, first_mismatch]
        return np.where(
            left_bytes == right_bytes, left < right, left_bytes < right_bytes
        )

    def merge_sort(self, bounds: np.ndarray) -> np.ndarray:
        """Merge sort all groups at once, bottom-up, ranking each suffix in the adjacent run by binary search."""
        sizes = np.diff(bounds)
        order = np.arange(bounds[-1])
        group_start = np.repeat(bounds[:-1], sizes)
        group_end = np.repeat(bounds[1:], sizes)
        for level in range(int(sizes.max() - 1).bit_length()):
            width = 1 << level
            midpoints = (
                group_start
                + (np.arange(len(order)) - group_start) // (2 * width) * (2 * width)
                + width
            )
            indices = np.flatnonzero(midpoints < group_end)
            midpoint = midpoints[indices]
            in_left = indices < midpoints[indices]
            other_run_start = np.where(in_left, midpoint, midpoint - width)
            low = other_run_start.copy()
            high = np.minimum(other_run_start + width, group_end[indices])
            while len(active := np.flatnonzero(low < high)):
                probe = (low[active] + high[active]) // 2
                is_before = self.precedes(order[probe], order[indices[active]])
                low[active[is_before]], high[active[~is_before]] = (
                    probe[is_before] + 1,
                    probe[~is_before],
                )
            order[
                np.where(in_left, indices, indices - width) + low - other_run_start
            ] = order[indices]
        return order


def _is_valid_suffix_array(suffixes: np.ndarray, suffix_array: SuffixArray) -> bool:
    """Check that every suffix is present, adjacent suffixes are in order, and their LCP lengths are correct."""
    ranks = np.flatnonzero(suffix_array.shared >= 0)
    previous = suffixes[suffix_array.order[ranks - 1]]
    current = suffixes[suffix_array.order[ranks]]
    first_mismatch = (previous != current).argmax(axis=1)
    previous_bytes, current_bytes = (
        rows[np.arange(len(ranks)), first_mismatch] for rows in (previous, current)
    )
    lcp = np.where(previous_bytes == current_bytes, suffixes.shape[1], first_mismatch)
    is_complete = np.bincount(suffix_array.order, minlength=len(suffixes)).all()
    return bool(
        is_complete
        and (previous_bytes <= current_bytes).all()
        and (lcp == suffix_array.shared[ranks]).all()
    )


def generate_hash_bases() -> Iterator[int]:
    return (int(mix64(np.array([attempt], np.uint64))[0]) | 1 for attempt in count(1))


def sort_suffixes(
    suffixes: np.ndarray, bounds: np.ndarray, bases: Iterable[int] | None = None
) -> SuffixArray:
    """Sort ``suffixes``, rows of bytes truncated to the same length, within the groups delimited by ``bounds``."""
    for base in bases or generate_hash_bases():
        hashed = _HashedSuffixes(suffixes, base)
        order = hashed.merge_sort(bounds)
        lcp = hashed.common_extension(np.roll(order, 1), order)
        lcp[bounds[:-1]] = -1
        if _is_valid_suffix_array(suffixes, suffix_array := SuffixArray(order, lcp)):
            return suffix_array
    raise ValueError("the prefix hashes collide under every given base")
