from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from hexmeter.llm import queries
from hexmeter.llm.corpus import select_key_and_text
from hexmeter.llm.substring_dedup import (
    find_candidate_windows,
    estimate_counts,
    remove_seen_windows,
)
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_overlapping_rows,
    generate_prose,
    words,
)
from tests.llm.sql import run_sql


def brute_force_kept_words(rows: list[tuple], window: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = words(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    ranked_rows = [(math.inf if key is None else key, key, text) for key, text in rows]
    min_ranks = {}
    result = []
    for rank, _, text in ranked_rows:
        for ngram in extract_ngrams(text):
            min_ranks[ngram] = min(rank, min_ranks.get(ngram, math.inf))
    for rank, doc_id, text in ranked_rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if min_ranks[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        result.append(
            (
                doc_id,
                [
                    word
                    for pos, word in enumerate(words(text))
                    if pos not in removed_positions
                ],
            )
        )
    return result


@pytest.mark.parametrize(("window", "width_bits"), [(13, 23), (3, 4), (1, 10)])
def test_matches_brute_force_regardless_of_sketch_collisions(
    documents, window, width_bits
):
    long_text = generate_prose(7, 150_000)
    rows = [
        *generate_overlapping_rows(1, 80, 40),
        *EDGE_CASE_ROWS,
        (500, long_text),
        (499, long_text[300_000:400_000]),
    ]
    rows += [(None, rows[0][1]), (600, "again " * 60), (601, "again\n" * 20)]
    actual = remove_seen_windows(documents(rows), window, width_bits).collect()
    assert_rows_equal(
        [(row.doc_id, words(row.text)) for row in actual],
        brute_force_kept_words(rows, window),
    )
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def test_keeps_frequent_passage_only_in_first_document(documents, tight):
    rows = [
        (i, f"{generate_prose(i, 5)}\n{generate_prose(-1000, 30)}  end{i}")
        for i in range(400)
    ]
    text_by_id = dict(
        remove_seen_windows(documents(rows)).select("doc_id", "text").collect()
    )
    assert text_by_id[0] == rows[0][1]
    assert_rows_equal(
        [(doc_id, words(text)) for doc_id, text in text_by_id.items()],
        brute_force_kept_words(rows, 13),
    )


def test_sketch_never_underestimates_counts():
    keys = np.random.default_rng(0).integers(0, 3000, 5000).astype(
        np.uint32
    ) * np.uint32(2654435761)
    exact_counts = Counter([*keys.tolist(), *keys[:40].tolist(), *keys[:40].tolist()])
    for width_bits in (2, 8, 20):
        assert (
            estimate_counts(keys, keys[:40], width_bits)
            >= [exact_counts[key] for key in keys.tolist()]
        ).all()


def test_sketch_prunes_unique_windows_before_second_pass(documents):
    rows = [(i, generate_prose(i, 500)) for i in range(40)] + [
        (99, generate_prose(3, 112))
    ]
    candidates = find_candidate_windows(
        select_key_and_text(documents(rows)), 13
    ).collect()
    assert 200 <= sum(len(row.positions) for row in candidates) < 210


def test_empty_tables_and_texts(documents):
    assert remove_seen_windows(documents([])).collect() == []
    result_df = remove_seen_windows(documents(EDGE_CASE_ROWS[:3])).select(
        "doc_id", "text", "removed"
    )
    assert_rows_equal(result_df, [(*row, []) for row in EDGE_CASE_ROWS[:3]])


def test_query_matches_sql(spark, source):
    assert_tables_equal(
        queries.substring_dedup(spark, source),
        run_sql(queries.SUBSTRING_DEDUP_SQL, source),
    )
