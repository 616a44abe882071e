from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from hexmeter.llm import queries, suffix_dedup
from hexmeter.llm.corpus import select_key_and_text
from hexmeter.llm.suffix_dedup import remove_repeated_bytes
from hexmeter.llm.suffix_sort import generate_hash_bases, sort_suffixes
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_overlapping_rows,
    generate_prose,
)
from tests.llm.sql import run_sql


def brute_force_kept_runs(
    texts: list[str | None], window: int
) -> list[tuple[list[bytes], int]]:
    """Return the retained byte runs and the number of removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    result = []
    for data in encoded:
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                is_duplicate[start : start + window] = True
        runs = [
            (flag, bytes(byte for _, byte in run))
            for flag, run in groupby(zip(is_duplicate, data), lambda pair: pair[0])
        ]
        result.append(
            (
                [run for flag, run in runs if not flag],
                sum(bool(flag) for flag, _ in runs),
            )
        )
    return result


def assert_matches_brute_force(
    documents, rows: list[tuple], window: int, **options: int
) -> None:
    actual_df = remove_repeated_bytes(documents(rows), window, **options)
    expected = [
        (
            doc_id,
            text and "".join(run.decode(errors="ignore") for run in runs),
            b"".join(runs),
            span_count,
            *CONFLICTING_COLUMNS,
        )
        for (doc_id, text), (runs, span_count) in zip(
            rows, brute_force_kept_runs([text for _, text in rows], window)
        )
    ]
    assert_rows_equal(
        actual_df.selectExpr(
            "doc_id", "text", "kept_bytes", "size(removed)", *CONFLICTING_COLUMNS
        ),
        expected,
    )


def test_deduplicates_edge_case_long_and_periodic_texts(documents):
    long_text = generate_prose(5, 30_000)
    rows = [
        *generate_overlapping_rows(2, 60, 150),
        *EDGE_CASE_ROWS,
        (500, long_text),
        (501, long_text[60_000:70_000]),
    ]
    rows += [
        (502, "a" * 400),
        (503, "b" * 401),
        (504, "語ü" * 300),
        *[(505, generate_prose(9, 100))] * 2,
    ]
    assert_matches_brute_force(documents, rows, 400)


@pytest.mark.parametrize("window", [1, 7, 24])
def test_handles_spans_that_split_multibyte_characters(documents, window):
    rng = random.Random(window)
    alphabet = {1: [*map(chr, range(0x21, 0x800, 5))], 7: "abéè語誠😀😁", 24: "éè"}[
        window
    ]
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(3 * window + 2))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(documents, [*rows, *EDGE_CASE_ROWS], window)


def test_splitting_skewed_buckets_preserves_result(documents, tight):
    rng = random.Random(0)

    def generate_padding() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(30)))

    line = generate_prose(1, 30)[:34]
    passage = generate_prose(2, 30)[:70]
    rows = [
        (doc_id, generate_padding() + rng.choice([line, passage]) + generate_padding())
        for doc_id in range(300)
    ]
    assert_matches_brute_force(
        documents,
        [*rows, (400, "z" * 500), *[(401, generate_prose(3, 12))] * 30],
        40,
        bucket_limit=6,
    )


def test_periodic_text_does_not_produce_one_candidate_per_period(documents):
    rows = [(doc_id, f"{doc_id}" + "to and fro " * 3000) for doc_id in range(5)]
    assert suffix_dedup._find_candidate_pieces(
        select_key_and_text(documents(rows)), 400
    ).count() <= 5 * len(rows)
    assert_matches_brute_force(documents, rows, 400)


def test_sort_suffixes_sorts_within_groups_and_returns_lcp_array():
    suffixes = (
        np.random.default_rng(0)
        .choice([0, 255], (300, 13), p=[0.85, 0.15])
        .astype(np.uint8)
    )
    bounds = np.array([0, 1, 3, 40, 300])
    order, lcp = sort_suffixes(suffixes, bounds)
    for start, end in zip(bounds, bounds[1:]):
        sorted_suffixes = [bytes(row) for row in suffixes[order[start:end]]]
        assert sorted_suffixes == sorted(bytes(row) for row in suffixes[start:end])
        expected_lcp = [
            len(os.path.commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ]
        assert lcp[start:end].tolist() == [-1, *expected_lcp]


def test_sort_suffixes_detects_hash_collision_and_retries_with_next_base():
    # With base 1, a prefix hash is the sum of its bytes, so these two suffixes collide.
    suffixes = np.array([[2, 1, 5, 5], [1, 2, 5, 5]], np.uint8)
    bounds = np.array([0, 2])
    with pytest.raises(ValueError, match="collide"):
        sort_suffixes(suffixes, bounds, [1])
    order, lcp = sort_suffixes(suffixes, bounds, [1, next(generate_hash_bases())])
    assert (order.tolist(), lcp.tolist()) == ([1, 0], [-1, 0])


def test_empty_table(documents):
    assert remove_repeated_bytes(documents([])).collect() == []


def test_query_matches_brute_force(spark, small_source):
    rows = to_tuples(run_sql("SELECT doc_id, text FROM documents", small_source))
    expected = []
    for (doc_id, text), (runs, span_count) in zip(
        rows, brute_force_kept_runs([text for _, text in rows], 400)
    ):
        size = len((text or "").encode())
        kept_bytes = b"".join(runs)
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                span_count,
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert any(row[2] for row in expected)
    assert_rows_equal(queries.suffix_array_dedup(spark, small_source), expected)
