"""What one task does with a branch of a tree: grow it from the rows that reach it, or send rows down it.

Features come as bin numbers, a row of them per example. Nodes are listed level by level, so the children of the
k-th node that splits are at places 2k + 1 and 2k + 2.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np

from hexmeter.learning.learners import Learner

# As many as MLlib gives a feature.
BINS = 32

NODE_FIELDS = ("feature", "last_bin", "value")

# The feature of a node that doesn't split.
LEAF = -1

# So many rows, or the histograms of a sixteenth as many nodes, stay in the processor's cache.
_ROWS_AT_ONCE = 1024

# So many rows stay there while a single feature of theirs is counted.
_COUNTED_AT_ONCE = 8192

# Above so many rows per node, a table of two features' joint bins saves more than it costs.
_PAIRED_ROWS = 400

# Most nodes of a deep tree have too few rows to be worth a histogram. They are padded to these sizes and sorted.
_SORTED_SIZES = (4, 8, 16)

# A sort key has the bin number above so many bits, and the row's place below.
_PLACE_BITS = 24

# The bins, labels and weights of the rows that a branch grows from.
Sample = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_bin_offsets(bin_counts: Sequence[int]) -> np.ndarray:
    """Where each feature's bins start in a histogram, and where it ends."""
    return np.append(0, np.cumsum(bin_counts, dtype=np.intp))


def _sums_by_cell(
    columns: np.ndarray, firsts: np.ndarray, amounts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    sums = np.zeros(len(sizes) * firsts[-1], complex)
    starts = (np.arange(len(sizes)) * firsts[-1]).repeat(sizes)
    for first in range(0, len(amounts), _COUNTED_AT_ONCE):
        its = slice(first, first + _COUNTED_AT_ONCE)
        start, amount = starts[its], amounts[its]
        if len(amount) < _ROWS_AT_ONCE:
            np.add.at(
                sums,
                (start[:, None] + firsts[:-1] + columns[:, its].T).ravel(),
                amount.repeat(len(columns)),
            )
        else:
            for cell, column in zip(firsts, columns[:, its]):
                np.add.at(sums[cell:], start + column, amount)
    return sums.reshape(len(sizes), firsts[-1])


def build_histograms(
    columns: np.ndarray, firsts: np.ndarray, amounts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Per node, the sum of ``amounts`` in each bin of each feature's column. The nodes take ``sizes`` rows in turn.

    An amount is a complex number, so that a row's weight and its weighted label are added up in a single pass.
    Large nodes count two features at once, a narrow and a wide one, and read both off the table of their joint bins.
    """
    if len(amounts) <= _PAIRED_ROWS * len(sizes):
        return _sums_by_cell(columns, firsts, amounts, sizes)
    counts, sums = np.diff(firsts), {}
    order = counts.argsort(kind="stable")
    pairs = math.ceil(len(counts) / 2)
    narrow, wide = order[:pairs], order[::-1][:pairs]
    joint_bins = columns[narrow] * counts[wide, None].astype(np.uint16) + columns[wide]
    joint_firsts = compute_bin_offsets(counts[narrow] * counts[wide])
    joint = _sums_by_cell(joint_bins, joint_firsts, amounts, sizes)
    for one, other, (first, end) in zip(narrow, wide, pairwise(joint_firsts)):
        table = joint[:, first:end].reshape(len(sizes), counts[one], counts[other])
        sums[one], sums[other] = table.sum(axis=2), table.sum(axis=1)
    return np.hstack([sums[feature] for feature in range(len(counts))])


def _gains(
    left: np.ndarray,
    excess: np.ndarray,
    weight: np.ndarray,
    possible: np.ndarray,
    least: int,
) -> np.ndarray:
    """Each split's gain per ``weight`` of its node, from the weight to its ``left`` and that side's ``excess``.

    The excess is the sum of the labels less their node's mean.
    """
    sides = weight - left
    sides *= left
    gains = np.square(excess)
    gains *= (possible & (sides >= least * (weight - least))).view(np.uint8)
    gains /= sides.clip(1, np.inf, out=sides)
    return gains


def best_splits(
    sums: np.ndarray,
    firsts: np.ndarray,
    total: np.ndarray,
    eligible: np.ndarray,
    least: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per histogram, of the splits that leave ``least`` on both sides: the best gain, its feature and last left bin."""
    feature = np.arange(len(firsts) - 1).repeat(firsts[1:] - firsts[:-1])
    below = sums.copy()
    weight = total.real[:, None].copy()
    nodes = np.arange(len(sums))
    filled = sums.real.copy() > 0
    below[:, firsts[1:-1]] -= total[:, None]
    # Arithmetic on one half of a complex array is slow, so it is done on copies.
    left = below.cumsum(axis=1, out=below).real.copy()
    excess = left * (-total.imag[:, None] / weight)
    excess += below.imag
    gains = _gains(
        left,
        excess,
        weight,
        filled if eligible.all() else filled & eligible.take(feature, axis=1),
        least,
    )
    best = gains.argmax(axis=1)
    empty = filled[
        nodes[:, None], np.minimum(best[:, None] + np.arange(1, BINS), firsts[-1] - 1)
    ].argmax(axis=1)
    return (
        gains[nodes, best] * total.real,
        feature[best],
        best + empty // 2 - firsts[feature[best]],
    )


def _find_splits_by_sorting(
    bins: np.ndarray,
    amounts: np.ndarray,
    total: np.ndarray,
    eligible: np.ndarray,
    least: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`best_splits` from the ``bins`` and ``amounts`` of equally many rows per node."""
    keys = bins.transpose(2, 0, 1).astype(np.uint32, order="C") << _PLACE_BITS
    keys |= np.arange(amounts.size, dtype=np.uint32).reshape(amounts.shape)
    keys.sort()
    keys = keys.transpose(2, 0, 1).copy()
    nodes = np.arange(len(total))
    ordered = keys >> _PLACE_BITS
    places = (keys[:-1] & (1 << _PLACE_BITS) - 1).astype(np.intp)
    centred = amounts.imag - amounts.real * (total.imag / total.real)[:, None]
    left = amounts.real.take(places)
    excess = centred.take(places)
    # Along so short an axis this is several times as fast as ``cumsum``.
    for before, after in chain(pairwise(left), pairwise(excess)):
        after += before
    gains = _gains(left, excess, total.real.copy(), ordered[:-1] < ordered[1:], least)
    by_feature = gains.max(axis=0) * eligible.T
    feature = by_feature.argmax(axis=0)
    place = gains[:, feature, nodes].argmax(axis=0)
    last_bin = (
        ordered[place, feature, nodes] + ordered[place + 1, feature, nodes] - 1
    ) // 2
    return by_feature[feature, nodes] * total.real, feature, last_bin


def sample_candidate_features(
    is_open: np.ndarray, width: int, part: Learner, random: np.random.Generator
) -> np.ndarray:
    """Per node, the features that it may split on."""
    eligible = is_open[:, None] & (
        np.arange(width) < math.ceil(part.column_share * width)
    )
    return eligible if part.column_share == 1 else random.permuted(eligible, axis=1)


def grow(
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    part: Learner,
    levels: int,
    random: np.random.Generator,
) -> dict[str, np.ndarray]:
    """Each node's ``feature``, ``last_bin`` on the left and mean ``value``, and the ``gains`` of each feature.

    ``weights`` say how often each row was drawn. As in MLlib, every draw counts towards the size of a leaf.
    """
    return grow_subtrees([(bins, labels, weights)], part, levels, random)[0]


def grow_subtrees(
    samples: Sequence[Sample], part: Learner, levels: int, random: np.random.Generator
) -> list[dict[str, np.ndarray]]:
    """:func:`grow` a branch from each sample, in the same steps: on a small one, a step costs more than its rows."""
    bins, labels, weights = map(np.concatenate, zip(*samples))
    sizes, centre = map(
        np.array, zip(*[(len(its), np.median(its)) for _, its, _ in samples])
    )
    bins, width, least, nodes = (
        np.ascontiguousarray(bins),
        bins.shape[1],
        part.min_samples_leaf,
        [],
    )
    amounts = weights * (1 + 1j * (labels - centre.repeat(sizes)))
    firsts = compute_bin_offsets(bins.max(axis=0) + 1)
    rows, branch, gains = (
        np.arange(len(labels)),
        np.arange(len(sizes)),
        np.zeros((len(sizes), width)),
    )
    # The histograms of the large nodes a level up, and for each larger child of these its place among them.
    # Only the smaller child is counted; the larger one has the rest of the histogram.
    above = np.zeros((0, firsts[-1]), complex)
    parent = np.full(len(sizes), -1)
    while len(sizes):
        starts = sizes.cumsum() - sizes
        label = labels.take(rows)
        total = np.add.reduceat(amounts.take(rows), starts)
        gain = np.zeros(len(sizes))
        feature = np.full(len(sizes), LEAF, np.int32)
        last_bin = np.zeros(len(sizes), np.int8)
        nodes.append(
            (branch, feature, last_bin, centre.take(branch) + total.imag / total.real)
        )
        if len(nodes) > levels:
            break
        varies = np.minimum.reduceat(label, starts) < np.maximum.reduceat(label, starts)
        is_open = varies & (total.real >= 2 * least)
        eligible = sample_candidate_features(is_open, width, part, random)
        large = is_open & (sizes > _SORTED_SIZES[-1])
        for its, places in _batch_small_nodes(sizes * is_open):
            members = rows.take(
                starts[its, None] + np.minimum(places, sizes[its, None] - 1)
            )
            padded = amounts.take(members) * (places < sizes[its, None])
            found = _find_splits_by_sorting(
                bins.take(members, axis=0), padded, total[its], eligible[its], least
            )
            gain[its], feature[its], last_bin[its] = found
        is_rest = large & (parent >= 0)
        needed = large.copy()
        needed[np.flatnonzero(is_rest) ^ 1] = True
        counted = sizes * (needed & ~is_rest)
        kept = [above[:0]]
        counted_rows = rows[(counted > 0).repeat(sizes)]
        ends = counted.cumsum()
        for its in _batch_sibling_nodes(np.flatnonzero(needed)):
            members = counted_rows[ends[its[0]] - counted[its[0]] : ends[its[-1]]]
            sums = build_histograms(
                bins.take(members, axis=0).T,
                firsts,
                amounts.take(members),
                counted[its],
            )
            rest = its[is_rest[its]]
            sums[is_rest[its]] = above[parent[rest]] - sums[its.searchsorted(rest ^ 1)]
            sums, its = sums[large[its]], its[large[its]]
            gain[its], feature[its], last_bin[its] = best_splits(
                sums, firsts, total[its], eligible[its], least
            )
            kept.append(sums)
        splits = gain > 0
        feature[~splits], last_bin[~splits] = LEAF, 0
        np.add.at(gains.ravel(), (branch * width + feature)[splits], gain[splits])
        branch = branch[splits].repeat(2)
        rows, sizes = _children(
            bins,
            rows[splits.repeat(sizes)],
            sizes[splits],
            feature[splits],
            last_bin[splits],
        )
        above = np.concatenate(kept)
        parent = np.full(len(sizes), -1)
        larger = np.arange(0, len(sizes), 2) + (sizes[1::2] > sizes[::2])
        parent[larger] = np.where(large, large.cumsum() - 1, -1)[splits]
    branch, *fields = map(np.concatenate, zip(*nodes))
    by_branch = [
        [field[branch == number] for field in fields] for number in range(len(samples))
    ]
    return [
        dict(zip(NODE_FIELDS, its), gains=gained)
        for its, gained in zip(by_branch, gains)
    ]


def _batch_small_nodes(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The nodes to sort, in batches of like size, each with the places of a padded node."""
    for smaller, size in pairwise([0, *_SORTED_SIZES]):
        nodes = np.flatnonzero((sizes > smaller) & (sizes <= size))
        at_once = _ROWS_AT_ONCE // size
        for first in range(0, len(nodes), at_once):
            yield nodes[first : first + at_once], np.arange(size)


def _batch_sibling_nodes(nodes: np.ndarray) -> Iterator[np.ndarray]:
    """Ascending ``nodes`` in batches that never part two siblings."""
    while len(nodes):
        end = nodes.searchsorted(nodes[: _ROWS_AT_ONCE // 16][-1] | 1, side="right")
        yield nodes[:end]
        nodes = nodes[end:]


def _children(
    bins: np.ndarray,
    rows: np.ndarray,
    sizes: np.ndarray,
    feature: np.ndarray,
    last_bin: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """The rows of nodes that split, in the order of their children, and how many each child has."""
    goes_right = bins.take(
        rows * bins.shape[1] + feature.repeat(sizes)
    ) > last_bin.repeat(sizes)
    child = (
        np.arange(0, 2 * len(sizes), 2, np.min_scalar_type(2 * len(sizes))).repeat(
            sizes
        )
        + goes_right
    )
    return rows.take(child.argsort(kind="stable")), np.bincount(child)


def traverse_tree(
    bins: np.ndarray, feature: np.ndarray, last_bin: np.ndarray, levels: list[int]
) -> Iterator[np.ndarray]:
    """The node that each row has reached after each of the ascending numbers of ``levels``."""
    splits = feature != LEAF
    left = np.where(splits, 2 * splits.cumsum() - 1, np.arange(len(splits)))
    feature = np.where(splits, feature, 0)
    last_bin = np.where(splits, last_bin, BINS).astype(np.uint8)
    node = np.zeros(len(bins), np.intp)
    starts = np.arange(len(bins)) * bins.shape[1]
    for done, wanted in pairwise([0, *levels]):
        for _ in range(wanted - done):
            node = left.take(node) + (
                bins.take(starts + feature.take(node)) > last_bin.take(node)
            )
        yield node
