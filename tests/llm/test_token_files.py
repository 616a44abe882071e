from __future__ import annotations

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hexmeter.llm import queries
from hexmeter.llm.rans import STATE_LOWER_BOUND, RansCoder, normalise_frequencies
from hexmeter.llm.token_files import (
    _TextEncoder,
    decode_block,
    encode_block,
    read_token_files,
    write_token_files,
)
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.samples import EDGE_CASE_ROWS, generate_prose
from tests.llm.sql import run_sql


@pytest.mark.parametrize("count", [0, 1, 511, 512, 100_003])
@pytest.mark.parametrize("symbols", [1, 2, 70_000])
def test_rans_coding_is_lossless_and_near_entropy_bound(count, symbols):
    tokens = np.random.default_rng(count).zipf(1.3, count) % symbols
    counts = np.bincount(tokens, minlength=symbols)
    frequencies = normalise_frequencies(counts)
    assert frequencies.sum() == 1 << STATE_LOWER_BOUND and frequencies[tokens].all()
    coder = RansCoder(frequencies)
    states, words = coder.encode(tokens)
    assert coder.decode(states, words, count).tolist() == tokens.tolist()
    assert 8 * words.nbytes <= 1.01 * np.log2(count / counts[tokens]).sum()


def test_decode_block_rejects_corrupt_bytes_and_wrong_frequency_table():
    tokens = np.arange(200) % 7
    coder = RansCoder(normalise_frequencies(np.bincount(tokens)))
    block = encode_block(coder, [5, None], [150, 50], tokens)
    doc_ids, lengths, decoded = decode_block(coder, block)
    assert (doc_ids.to_pylist(), lengths.tolist(), decoded.tolist()) == (
        [5, None],
        [150, 50],
        tokens.tolist(),
    )
    for offset in range(len(block)):
        with pytest.raises(ValueError):
            decode_block(
                coder, block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    with pytest.raises(ValueError):
        decode_block(RansCoder(normalise_frequencies(np.arange(1, 8))), block)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, documents, tmp_path, tight, name
):
    rows = [
        *EDGE_CASE_ROWS,
        (7, generate_prose(0, 50_000)),
        (8, "It's ΟΔΟΣ e ́x\x1c1 2 z\x85'll<|startoftext|>!"),
    ]
    rows += [(doc_id, generate_prose(doc_id, 50)) for doc_id in range(300, 100, -1)] + [
        (9, "x^2 ^ ^^ y")
    ]
    write_token_files(
        documents(rows),
        str(tmp_path),
        queries.get_tokenizer_path(name),
        end_id=2,
        block_text_bytes=3000,
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [
        *sorted(key for key, _ in rows if key is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        expected,
    )
    checkpoints = (
        spark.read.parquet(f"{tmp_path}/checkpoints")
        .orderBy("file", "offset")
        .collect()
    )
    assert len(checkpoints) > 20 and [row.start for row in checkpoints] == sorted(
        row.start for row in checkpoints
    )


def test_per_word_encoding_matches_full_text_encoding():
    path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    encoder = _TextEncoder(Path(path).read_text("utf-8"))
    rng = random.Random(0)
    fragments = [*"astZΣé1 \n'.,!-^<|\"(\u0301\u0338", "'ll", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encoder.wordwise and encoder.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_empty_table_writes_no_blocks_and_overwrite_is_rejected(
    spark, documents, tmp_path
):
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    write_token_files(documents([]), str(tmp_path), tokenizer_path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(EDGE_CASE_ROWS), str(tmp_path), tokenizer_path, end_id=2
        )


def test_query_matches_reference_tokenizer(spark, small_source):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in to_tuples(
        run_sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1", small_source
        )
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.token_files(spark, small_source), expected)
