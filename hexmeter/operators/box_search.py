"""Nearest-neighbour search within a single task, vectorised over a batch of query points.

Coordinates are arrays of shape (dimensions, count). An item is a point, or a bounding box with a representative
point inside it. Items are split recursively along their widest axis, as in a k-d tree, and a query descends only
into boxes that could contain something nearer than its best match so far.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np

Coordinates = Sequence[np.ndarray] | np.ndarray

# Per tree level: each box's lower and upper corners, and the index and coordinates of its representative item.
Levels = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

Norm = Callable[[Coordinates, Coordinates], np.ndarray]
SearchRadiusFn = Callable[[np.ndarray], np.ndarray]
SearchResult = tuple[np.ndarray, np.ndarray, np.ndarray]

# Batches are sized to fit in the CPU cache, and shrink when they would keep too many boxes open.
_POINTS_PER_BATCH = 4096
_MAX_OPEN_BOXES = 1 << 18


def squared_length(start: Coordinates, end: Coordinates) -> np.ndarray:
    return reduce(np.add, map(np.square, map(np.subtract, start, end)))


def longest_side(start: Coordinates, end: Coordinates) -> np.ndarray:
    return reduce(np.maximum, map(np.abs, map(np.subtract, start, end)))


def build_levels(
    coords: np.ndarray, low: np.ndarray | None = None, high: np.ndarray | None = None
) -> Levels:
    """Build a tree over one or more items, padded with duplicates to a power of two so that every split is even."""
    n_items = coords.shape[1]
    depth = max(n_items - 1, 1).bit_length()
    items = np.arange(1 << depth) * n_items >> depth
    for level in range(depth - 1):
        nodes = items.reshape(1 << level, -1)
        samples = coords.take(nodes[:, :: max(nodes.shape[1] // 32, 1)].T, axis=1)
        split_coords = coords.take(
            np.ptp(samples, axis=1).argmax(axis=0)[:, None] * n_items + nodes
        )
        items = np.take_along_axis(
            nodes, np.argpartition(split_coords, nodes.shape[1] // 2, axis=1), axis=1
        ).ravel()
    low, high = (
        (coords if corner is None else corner).take(items, axis=1)
        for corner in (low, high)
    )
    levels = []
    for height in range(depth):
        representatives = items[(1 << height) // 2 :: 1 << height].copy()
        levels.append(
            (low, high, representatives, coords.take(representatives, axis=1))
        )
        low, high = np.minimum(low[:, ::2], low[:, 1::2]), np.maximum(
            high[:, ::2], high[:, 1::2]
        )
    return levels[::-1]


def _traverse_levels(
    levels: Levels,
    points: np.ndarray,
    skip: np.ndarray,
    norm: Norm,
    radius_fn: SearchRadiusFn,
) -> SearchResult | None:
    """Traverse the tree for all points at once. Return None if a multi-point batch keeps too many boxes open."""
    n_points = points.shape[1]
    has_skips = (skip >= 0).any()
    best_distance = np.full(n_points, np.finfo(float).max)
    nearest = np.full(n_points, -1)
    point_idx, box_idx = np.arange(n_points), np.zeros(n_points, np.intp)
    for low, high, items, item_coords in levels:
        if len(point_idx) > _MAX_OPEN_BOXES and n_points > 1:
            return None
        point_idx, box_idx = np.concatenate((point_idx, point_idx)), np.concatenate(
            (2 * box_idx, 2 * box_idx + 1)
        )
        query, item_idx = [axis.take(point_idx) for axis in points], items.take(box_idx)
        distance = norm(query, [axis.take(box_idx) for axis in item_coords])
        if has_skips:
            distance[item_idx == skip.take(point_idx)] = np.inf
        np.minimum.at(best_distance, point_idx, distance)
        best_idx = np.flatnonzero(distance == best_distance.take(point_idx))
        best_pairs = point_idx.take(best_idx), item_idx.take(best_idx)
        nearest[best_pairs[0]] = best_pairs[1]
        box_distance = norm(
            query,
            [
                np.minimum(np.maximum(axis, lo.take(box_idx)), hi.take(box_idx))
                for axis, lo, hi in zip(query, low, high)
            ],
        )
        within_radius = np.flatnonzero(
            box_distance <= radius_fn(best_distance).take(point_idx)
        )
        point_idx, box_idx = point_idx.take(within_radius), box_idx.take(within_radius)
    np.minimum.at(nearest, *best_pairs)
    return nearest, point_idx, item_idx.take(within_radius)


def search(
    levels: Levels,
    points: np.ndarray,
    norm: Norm,
    radius_fn: SearchRadiusFn = np.asarray,
    skip: np.ndarray | None = None,
) -> SearchResult:
    """Return each point's nearest item, and the (point, item) pairs whose box is within the search radius.

    ``radius_fn`` maps the best distance so far to the radius beyond which boxes are pruned, both measured by
    ``norm``. The search is exact unless the radius is smaller than that distance. Ties go to the lowest item index.
    A point never matches its item in ``skip``, and gets -1 if there is no other item.
    """
    skip = np.full(points.shape[1], -1) if skip is None else skip
    results = [(np.zeros(0, np.intp),) * 3]
    offset = 0
    batch_size = _POINTS_PER_BATCH
    while offset < points.shape[1]:
        result = _traverse_levels(
            levels,
            points[:, offset : offset + batch_size],
            skip[offset : offset + batch_size],
            norm,
            radius_fn,
        )
        if result is None:
            batch_size = max(batch_size // 8, 1)
        else:
            results.append((result[0], result[1] + offset, result[2]))
            offset = offset + batch_size
            batch_size = min(batch_size + batch_size // 4 + 1, _POINTS_PER_BATCH)
    return tuple(map(np.concatenate, zip(*results)))
