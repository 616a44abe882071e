from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from hexmeter.llm import queries
from hexmeter.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    explode_segmentations,
)
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.samples import EDGE_CASE_ROWS, generate_prose
from tests.llm.sql import run_sql

# Appending this protobuf field to a serialised model sets its model type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model() -> str:
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


def enumerate_segmentation_scores(
    processor: SentencePieceProcessor, text: str
) -> Iterator[float]:
    if not text:
        yield 0.0
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                processor.get_score(piece_id) + suffix_score
                for suffix_score in enumerate_segmentation_scores(processor, text[end:])
            )


@pytest.mark.parametrize("n_best", [1, 3, 25])
def test_returns_n_best_segmentations_in_score_order(documents, model, n_best):
    processor = SentencePieceProcessor(model_file=model)
    texts = [
        "a",
        "unbelievable",
        "to be or not",
        "the the the",
        "in a b it on x",
        "wörld  é ",
    ]
    actual = sorted(
        to_tuples(
            explode_segmentations(
                encode_pieces(documents(list(enumerate(texts))), model, n_best)
            )
        )
    )
    for doc_id, text in enumerate(texts):
        segmentations = [(score, ids) for key, _, score, ids in actual if key == doc_id]
        expected = sorted(
            enumerate_segmentation_scores(processor, "▁" + text.replace(" ", "▁")),
            reverse=True,
        )[:n_best]
        assert (
            [score for score, _ in segmentations]
            == [sum(map(processor.get_score, ids)) for _, ids in segmentations]
            == expected
        )
        assert len({tuple(ids) for _, ids in segmentations}) == len(segmentations)
        assert {processor.decode(ids) for _, ids in segmentations} == {text}


# SentencePiece sums scores in float32, so it can't distinguish them after an out-of-vocabulary character.
@pytest.mark.parametrize(
    "text", ["Several words make another sentence with letters", "a𐍈\n"]
)
def test_matches_sentencepiece_unigram_n_best(documents, model, text):
    processor = SentencePieceProcessor(
        model_proto=Path(model).read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )
    actual = (
        explode_segmentations(encode_pieces(documents([(1, text)]), model, 5))
        .orderBy("rank")
        .collect()
    )
    assert [row.piece_ids for row in actual] == processor.nbest_encode(
        text, nbest_size=5
    )


def test_all_segmentations_round_trip_for_edge_cases_and_long_texts(documents, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_prose(1, 100_000)),
        (2, "onelongword" * 1000),
        (3, "  two  spaces \n\n end "),
        (4, "\n"),
    ]
    encoded_df = encode_pieces(documents(rows), model).cache()
    assert_rows_equal(
        encoded_df.select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id, _ in rows],
    )
    assert_rows_equal(
        encoded_df.filter("doc_id IN (900, 901)").drop("doc_id"),
        [([], 0.0, [], True)] * 2,
    )
    decoded_df = decode_pieces(explode_segmentations(encoded_df), model).select(
        "doc_id", "text"
    )
    assert set(to_tuples(decoded_df)) == {(doc_id, text or "") for doc_id, text in rows}


def test_decode_handles_nulls_control_ids_and_invalid_utf8(table, model):
    processor = SentencePieceProcessor(model_file=model)
    ids = [
        processor.bos_id(),
        *processor.encode("so it is"),
        None,
        processor.piece_to_id("<0xFF>"),
        processor.eos_id(),
    ]
    decoded_df = decode_pieces(
        table(
            "piece_ids array<int>, text string",
            (None, "old"),
            ([], "old"),
            (ids, "old"),
        ),
        model,
    )
    assert_rows_equal(decoded_df.select("text"), [("",), ("",), ("so it is�",)])


def test_empty_table(documents, model):
    assert encode_pieces(documents([]), model).collect() == []


def test_sentencepiece_decodes_query_output_to_original_text(
    spark, small_source, model
):
    processor = SentencePieceProcessor(model_file=model)
    actual = to_tuples(
        queries.sentence_pieces(spark, small_source).select("doc_id", "piece_ids")
    )
    expected = to_tuples(
        run_sql("SELECT doc_id, coalesce(text, '') FROM documents", small_source)
    )
    assert_rows_equal(
        [(doc_id, processor.decode(ids)) for doc_id, ids in actual], expected
    )
