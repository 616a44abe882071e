"""SentencePiece n-best encoding and decoding of documents, without a shuffle.

A segmentation's score is the sum of the model's piece scores. No piece crosses a word boundary, so a document's
lattice is a chain of word lattices, and each worker runs the forward pass once per distinct word. The n best paths
can differ from the best path only in the n - 1 words with the lowest regret (the score gap between a word's best
and second-best paths), so A* searches only those word lattices.

This matches SentencePiece's handling of unigram models. With a BPE model, whose scores are negative merge ranks, the
ids are valid and decode to the original text, but may differ from those produced by greedy merging.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hexmeter.llm.batches import (
    WordCache,
    to_list_array,
    lengths_to_offsets,
    pack_strings,
    split_batches,
    unpack_strings,
)
from hexmeter.llm.corpus import select_id_and_text, cache_per_worker
from hexmeter.llm.piece_lattice import Vocabulary, find_n_best_paths, viterbi
from hexmeter.task_rows import Batches

IDS_TYPE = pa.list_(pa.int32())
WORD_TYPE = pa.struct({"ids": IDS_TYPE, "score": pa.float64(), "regret": pa.float64()})
EDIT_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "piece_ids": IDS_TYPE})
ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece_ids": IDS_TYPE,
        "score": pa.float64(),
        "alternatives": pa.list_(
            pa.struct({"score": pa.float64(), "edits": pa.list_(EDIT_TYPE)})
        ),
        "round_trip": pa.bool_(),
    }
)


def _decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes, stripping the leading space added during encoding."""
    surfaces = vocabulary.surfaces.take(ids.flatten()).fill_null(b"")
    joined = pc.binary_join(
        to_list_array(
            surfaces, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ),
        b"",
    )
    prefix = vocabulary.prefix
    return pc.if_else(
        pc.starts_with(joined, prefix),
        pc.binary_replace_slice(joined, 0, len(prefix), ""),
        joined,
    )


class _Encoder:
    def __init__(self, model: bytes) -> None:
        self.vocabulary = Vocabulary(model)
        self.splits_lines = not any(
            "\n" in piece[:-1] or "\n" in piece[1:] for piece in self.vocabulary.ids
        )
        self.cache = WordCache(self._forward, capacity=500_000)

    def _forward(self, words: pa.Array) -> pa.Array:
        results = [pa.array([], WORD_TYPE)]
        for batch in split_batches([pa.record_batch({"text": words})], size=128 << 10):
            ids, offsets, best, second_best = viterbi(self.vocabulary, batch["text"])
            results.append(
                pa.StructArray.from_arrays(
                    [to_list_array(ids, offsets), best, best - second_best],
                    type=WORD_TYPE,
                )
            )
        return pa.concat_arrays(results)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries that no piece can cross; return the words and each text's word offsets."""
        prefixed = pc.binary_join_element_wise(self.vocabulary.prefix, texts, "")
        data, offsets = unpack_strings(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        if self.splits_lines:
            line_ends = np.flatnonzero(data == ord("\n"))
            is_boundary[line_ends] = is_boundary[line_ends + 1] = True
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return pack_strings(data, bounds), np.searchsorted(bounds, offsets)

    def _alternatives(
        self, words: list[str], spans: list[list[int]], ids: np.ndarray, limit: int
    ) -> list[tuple]:
        """Return the score loss and edits of the best alternatives to ``ids``, where ``spans`` locate the ``words``."""
        best_path = [ids[start:end].tolist() for start, end in spans]
        alternatives = (
            (loss, path)
            for loss, path in find_n_best_paths(self.vocabulary, words, limit + 1)
            if path != best_path
        )
        return [
            (
                loss,
                [
                    (*span, new)
                    for span, old, new in zip(spans, best_path, path)
                    if new != old
                ],
            )
            for loss, path in islice(alternatives, limit)
        ]

    def encode(self, batch: pa.RecordBatch, n_best: int) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.string())
        words, word_offsets = self._words(texts)
        encoded_words = self.cache.lookup(words)
        ids = encoded_words.field("ids").flatten().to_numpy()
        id_offsets = encoded_words.field("ids").offsets.to_numpy()
        word_scores = encoded_words.field("score").to_numpy()
        regrets = encoded_words.field("regret").to_numpy()
        scores, alternatives = [], []
        for start, end in pairwise(word_offsets.tolist()):
            limit, id_start = min(n_best - 1, end - start), id_offsets[start]
            candidate_indices = (
                start + np.sort(np.argpartition(regrets[start:end], limit - 1)[:limit])
                if limit
                else []
            )
            candidate_indices = [i for i in candidate_indices if regrets[i] < math.inf]
            spans = [
                (id_offsets[i : i + 2] - id_start).tolist() for i in candidate_indices
            ]
            candidate_words = [words[i].as_py().decode() for i in candidate_indices]
            doc_alternatives = self._alternatives(
                candidate_words, spans, ids[id_start:], n_best - 1
            )
            scores.append(float(word_scores[start:end].sum()))
            alternatives.append(
                [(scores[-1] - loss, edits) for loss, edits in doc_alternatives]
            )
        piece_ids = to_list_array(ids, id_offsets[word_offsets])
        round_trip = pc.equal(
            _decode_ids(self.vocabulary, piece_ids), texts.cast(pa.binary())
        )
        return pa.record_batch(
            [batch["doc_id"], piece_ids, scores, alternatives, round_trip],
            schema=ENCODED_SCHEMA,
        )


def _encode_batches(
    batches: Batches, encoder: Callable[[], _Encoder], n_best: int
) -> Batches:
    return (
        encoder().encode(batch, n_best)
        for batch in split_batches(batches, size=3 << 20)
    )


def encode_pieces(documents: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, best ``piece_ids`` and their ``score``, and the next-best ``alternatives``.

    Each alternative has a ``score`` and ``edits`` sorted by position. An edit's ``piece_ids`` replace those of the
    best segmentation from ``start`` to ``end`` (exclusive); :func:`explode_segmentations` applies the edits. The order
    of tied segmentations is unspecified. ``round_trip`` is true if the best ids decode to the original text.

    Texts are not normalised or truncated, and out-of-vocabulary characters fall back to byte pieces.
    Null and empty texts have no pieces and score 0. Null ids and duplicate rows are encoded normally, other
    columns are ignored, and empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("at least one segmentation must be asked for")
    encoder = cache_per_worker(
        documents.sparkSession, _Encoder, Path(model_file).read_bytes()
    )
    texts = select_id_and_text(documents).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(
        partial(_encode_batches, encoder=encoder, n_best=n_best),
        from_arrow_schema(ENCODED_SCHEMA),
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one row per document and 1-based ``rank``, with that segmentation's ``score`` and full ``piece_ids``."""
    edited_ids_sql = """aggregate(reverse(other.edits), piece_ids, (ids, edit) ->
                concat(slice(ids, 1, edit.start), edit.piece_ids, slice(ids, edit.end + 1, size(ids))))"""
    alternatives_sql = f"transform(alternatives, other -> struct(other.score AS score, {edited_ids_sql} AS piece_ids))"
    ranked = encoded.selectExpr(
        "doc_id",
        f"posexplode(concat(array(struct(score, piece_ids)), {alternatives_sql}))",
    )
    return ranked.selectExpr("doc_id", "pos + 1 AS rank", "col.*")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``piece_ids`` into a ``text`` column.

    Null lists, null ids and control ids decode to empty strings. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    vocabulary = cache_per_worker(
        encoded.sparkSession, Vocabulary, Path(model_file).read_bytes()
    )

    def decode(ids: pa.Array) -> pa.Array:
        return _decode_ids(vocabulary(), ids)

    return encoded.withColumn(
        "text",
        F.make_valid_utf8(F.arrow_udf(decode, "binary")("piece_ids").cast("string")),
    )
