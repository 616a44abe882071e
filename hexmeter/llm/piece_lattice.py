"""SentencePiece segmentation lattice with Viterbi and n-best A* search.

Nodes are character boundaries, and edges are scored pieces. The forward Viterbi pass computes the best score up to
each node. This is the exact cost-to-go for a search from the end, so backward A* expands no unnecessary nodes and
finds paths in score order.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hexmeter.llm.batches import lengths_to_offsets, concat_ranges, unpack_strings

SPACE_MARK = "▁"

# SentencePiece scores an unknown character this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

NO_PIECE = -1
CODE_POINT_BITS = 21


class Vocabulary:
    """A model's pieces, indexed by a dictionary and an array-backed trie, with the score and bytes of each id."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.unknown = processor.unk_id()
        self.prefix = " " * processor.normalize("a").startswith(SPACE_MARK)
        self.ids = {}
        self.byte_ids = np.full(256, NO_PIECE, np.int32)
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[surfaces[-1][0]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(b"")
            else:
                surfaces.append(piece.encode())
                self.ids[piece] = piece_id
        if NO_PIECE in self.byte_ids or any(
            " " in piece.lstrip(" ") for piece in self.ids
        ):
            raise ValueError(
                "the model needs byte fallback and pieces that stay within words"
            )
        self.surfaces, self.longest = pa.array(surfaces, pa.binary()), max(
            map(len, self.ids)
        )
        # The trailing -inf is the score for NO_PIECE (index -1).
        self.scores = np.array(
            [*map(processor.get_score, range(len(processor))), -np.inf]
        )
        self.scores[self.unknown] = (
            self.scores[list(self.ids.values())].min() - UNKNOWN_PENALTY
        )
        self.score_list = self.scores.tolist()

        prefixes = (
            dict.fromkeys(
                (piece[:end] for piece in self.ids for end in range(len(piece))),
                NO_PIECE,
            )
            | self.ids
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = sorted(
            (nodes[key[:-1]] << CODE_POINT_BITS | ord(key[-1]), node)
            for key, node in nodes.items()
            if key
        )
        self.steps, self.step_targets = np.array(
            [*transitions, (np.iinfo(np.int64).max, 0)]
        ).T.copy()
        self.node_ids = np.array(list(prefixes.values()), np.int32)

    def spell(self, number: int, character: str) -> list[int]:
        """Return the token ids for an edge: its piece id, or byte fallback ids if the character is unknown."""
        return (
            [number]
            if number != self.unknown
            else self.byte_ids[list(character.encode())].tolist()
        )


def _build_lattice_edges(
    vocabulary: Vocabulary, code_points: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a matrix of piece ids indexed by last character and length minus one. Pieces never span words."""
    edges = np.full((len(code_points), vocabulary.longest), NO_PIECE, np.int32)
    is_word_end = np.zeros(len(code_points), bool)
    is_word_end[offsets[1:] - 1] = True
    positions = np.arange(len(code_points))
    nodes = np.zeros(len(code_points), np.int64)
    for length in range(vocabulary.longest):
        lookup_keys = nodes << CODE_POINT_BITS | code_points[positions]
        transition_indices = np.searchsorted(vocabulary.steps, lookup_keys)
        found = vocabulary.steps[transition_indices] == lookup_keys
        positions = positions[found]
        nodes = vocabulary.step_targets[transition_indices[found]]
        edges[positions, length] = vocabulary.node_ids[nodes]
        can_extend = ~is_word_end[positions]
        positions = positions[can_extend] + 1
        nodes = nodes[can_extend]
    edges[edges[:, 0] == NO_PIECE, 0] = vocabulary.unknown
    return edges


def viterbi(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Run a vectorized forward pass over a batch of non-empty words, one character position at a time.

    Returns the token ids of the best paths with their offsets, and each word's best and second-best score.
    """
    data = unpack_strings(words)[0]
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words.cast(pa.string())).to_numpy()
    offsets = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    edges = _build_lattice_edges(vocabulary, code_points, offsets)

    # A word has one more node than characters, so the node after character c of word w is c + w + 1.
    best = np.zeros(len(code_points) + len(words))
    second_best = np.full(len(code_points) + len(words), -np.inf)
    backpointers = np.zeros(len(code_points), np.int64)
    for position, n_active in enumerate(
        len(words) - np.cumsum(np.bincount(lengths))[:-1]
    ):
        active_words = longest_first[:n_active]
        rows = np.arange(n_active)
        char_indices = offsets[active_words] + position
        max_length = min(position + 1, vocabulary.longest)
        nodes = char_indices + active_words + 1
        edge_scores = vocabulary.scores[edges[char_indices, :max_length]]
        path_scores = best[nodes[:, None] - 1 - np.arange(max_length)] + edge_scores
        backpointers[char_indices] = best_edges = path_scores.argmax(axis=1)
        best[nodes], path_scores[rows, best_edges] = (
            path_scores[rows, best_edges],
            -np.inf,
        )
        second_best[nodes] = np.maximum(
            path_scores.max(axis=1),
            second_best[nodes - 1 - best_edges] + edge_scores[rows, best_edges],
        )

    is_piece_end = np.zeros(len(code_points), bool)
    char_indices = offsets[1:] - 1
    word_starts = offsets[:-1]
    while len(char_indices):
        is_piece_end[char_indices] = True
        char_indices = char_indices - backpointers[char_indices] - 1
        char_indices, word_starts = (
            char_indices[char_indices >= word_starts],
            word_starts[char_indices >= word_starts],
        )
    piece_ends = np.flatnonzero(is_piece_end)
    piece_ids = edges[piece_ends, backpointers[piece_ends]]

    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    is_unknown = piece_ids == vocabulary.unknown
    token_counts = np.where(is_unknown, np.diff(byte_offsets)[piece_ends], 1)
    ids = np.repeat(piece_ids, token_counts)
    ids[ids == vocabulary.unknown] = vocabulary.byte_ids[
        data[
            concat_ranges(
                byte_offsets[piece_ends[is_unknown]], token_counts[is_unknown]
            )
        ]
    ]
    last_nodes = offsets[1:] + np.arange(len(words))
    return (
        ids,
        lengths_to_offsets(token_counts)[np.searchsorted(piece_ends, offsets)],
        best[last_nodes],
        second_best[last_nodes],
    )


class _LatticeChain:
    """Concatenated lattices for a few words, with each node's forward Viterbi score stored in ``best``."""

    def __init__(self, vocabulary: Vocabulary, words: list[str]) -> None:
        self.vocabulary = vocabulary
        self.text = "".join(words)
        self.best = [0.0]
        self.word_starts = [0, *accumulate(map(len, words))]
        for node in range(1, len(self.text) + 1):
            self.best.append(max(self.arriving(node))[0])

    def word_at(self, node: int) -> int:
        return bisect(self.word_starts, node) - 1

    def arriving(self, node: int) -> list[tuple[float, int, int]]:
        """Return a node's incoming edges as (best score via the edge, start node, piece id) tuples."""
        ids = self.vocabulary.ids
        scores = self.vocabulary.score_list
        text = self.text
        best = self.best
        char_piece_id = ids.get(text[node - 1], self.vocabulary.unknown)
        edges = [(best[node - 1] + scores[char_piece_id], node - 1, char_piece_id)]
        for start in range(
            max(
                node - self.vocabulary.longest, self.word_starts[self.word_at(node - 1)]
            ),
            node - 1,
        ):
            if (piece_id := ids.get(text[start:node])) is not None:
                edges.append((best[start] + scores[piece_id], start, piece_id))
        return edges


def find_n_best_paths(
    vocabulary: Vocabulary, words: list[str], n_best: int
) -> Iterator[tuple[float, list[list[int]]]]:
    """Yield the top ``n_best`` segmentations in order as (score gap to the best, ids per word), using backward A*."""
    lattice = _LatticeChain(vocabulary, words)
    tie_breaker = count()
    # For equal losses, expand the node nearest the start first, so ties don't widen the search.
    frontier = [(0.0, len(lattice.text), next(tie_breaker), None)]
    while frontier:
        loss, node, _, path = frontier.pop(0)
        if node:
            for score, start, piece_id in lattice.arriving(node):
                insort(
                    frontier,
                    (
                        loss + (lattice.best[node] - score),
                        start,
                        next(tie_breaker),
                        (start, piece_id, path),
                    ),
                )
        else:
            ids, n_best = [[] for _ in words], n_best - 1
            while path:
                start, piece_id, path = path
                ids[lattice.word_at(start)] += vocabulary.spell(
                    piece_id, lattice.text[start]
                )
            yield loss, ids
        # The heuristic is exact, so each entry completes to a path with the same loss and worse entries can be pruned.
        del frontier[n_best:]
