from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from hexmeter.llm import queries
from hexmeter.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    replace_words,
    generate_prose,
)
from tests.llm.sql import run_sql

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    vocab = {}

    def tokenize(text: str | None) -> np.ndarray:
        normalized_words = re.findall(r"[^\W_]+", (text or "").lower())
        return np.array(
            [vocab.setdefault(word, len(vocab)) for word in normalized_words]
        )

    items, result = [(item_id, tokenize(text)) for item_id, text in items], []
    for doc_id, text in rows:
        doc_tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = []
        for item_id, item_tokens in items:
            window_size = min(13, len(item_tokens))
            if 8 <= window_size <= len(doc_tokens):
                matches = doc_tokens[:, None] == item_tokens
                height, width = (
                    len(doc_tokens) - window_size + 1,
                    len(item_tokens) - window_size + 1,
                )
                match_counts = sum(
                    matches[i : i + height, i : i + width].view(np.uint8)
                    for i in range(window_size)
                )
                for start in np.flatnonzero(
                    (match_counts >= (11 if window_size == 13 else window_size)).any(
                        axis=1
                    )
                ):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.append(item_id)
        result.append(
            (
                doc_id,
                bool(matched_positions),
                len(matched_positions),
                min(set(matched_item_ids) - {None}, default=None),
            )
        )
    return result


def test_detects_overlap_with_any_two_substitutions_but_not_three(documents, table):
    item = " ".join(f"item{i}" for i in range(13))
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    passages = enumerate(replace_words(item, *positions) for positions in substitutions)
    rows = [
        (
            key,
            f"{generate_prose(key, key % 9)} {passage} {generate_prose(key, key % 4)}",
        )
        for key, passage in passages
    ]
    result_df = find_contamination(
        documents(rows), table(BENCHMARK_SCHEMA, (7, item))
    ).select("doc_id", "contaminated")
    assert_rows_equal(
        result_df,
        [
            (doc_id, len(positions) == 2)
            for doc_id, positions in enumerate(substitutions)
        ],
    )


def test_handles_edge_cases_short_items_and_skew(documents, table, any_limits):
    long_item = generate_prose(101, 40)
    short_item = generate_prose(102, 9)
    too_short_item = generate_prose(103, 7)
    items = [
        (1, long_item),
        (1, long_item),
        (0, long_item[:150]),
        (2, short_item),
        (3, too_short_item),
        (4, None),
        (5, ""),
    ]
    items.append((None, generate_prose(104, 20)))
    rows = [
        (1, long_item.upper().replace(" ", ",\n")),
        (2, f"so {short_item}."),
        (3, replace_words(short_item, 8)),
    ]
    rows += [
        (4, too_short_item),
        (5, generate_prose(1, 50_000) + " “" + long_item[100:]),
        (None, generate_prose(104, 15)),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (doc_id, f"{generate_prose(doc_id, 3)} {short_item}")
        for doc_id in range(200, 500)
    ] + [rows[1]]
    expected = brute_force_overlaps(rows, items)
    benchmark_df = table(BENCHMARK_SCHEMA, *items)
    assert [contaminated for _, contaminated, *_ in expected[:6]] == [
        True,
        True,
        False,
        False,
        True,
        True,
    ]
    assert_rows_equal(find_contamination(documents(rows), benchmark_df), expected)
    clean_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row, (_, contaminated, *_) in zip(rows, expected)
        if not contaminated
    ]
    assert_rows_equal(drop_contaminated(documents(rows), benchmark_df), clean_rows)


def test_empty_tables(documents, table):
    assert (
        find_contamination(
            documents([]), table(BENCHMARK_SCHEMA, (1, generate_prose(1, 20)))
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(EDGE_CASE_ROWS), table(BENCHMARK_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)


def test_config_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapConfig(masks=("1111101",))
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapConfig(min_words=5)


def test_query_matches_brute_force(spark, small_source):
    rows = to_tuples(run_sql("SELECT doc_id, text FROM documents", small_source))
    expected = brute_force_overlaps(
        rows, to_tuples(run_sql("SELECT item_id, text FROM benchmark", small_source))
    )
    assert any(contaminated for _, contaminated, *_ in expected)
    assert_rows_equal(queries.benchmark_decontamination(spark, small_source), expected)
