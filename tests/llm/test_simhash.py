from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pytest
import xxhash

from hexmeter.llm import queries
from hexmeter.llm.components import connected_components
from hexmeter.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    replace_words,
    generate_prose,
    words,
)
from tests.llm.sql import run_sql


def reference_fingerprint(text: str | None) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints: Iterable[int], radius: int) -> dict[int, set[int]]:
    unvisited, groups = set(fingerprints), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbors
            members.extend(neighbors)
        groups |= dict.fromkeys(members, set(members))
    return groups


def expected_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups((fingerprint for _, fingerprint in doc_fingerprints), 4)
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (key for key, other in docs_with_id if other in groups[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 3, 4])
def test_links_fingerprints_iff_within_hamming_radius(table, radius):
    rng = random.Random(radius)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(value - 2**63)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 7)))
    result_df = fingerprint_components(
        table("fingerprint long", *zip(fingerprints)), radius
    )
    assert_rows_equal(
        result_df,
        [
            (value, min(group))
            for value, group in brute_force_groups(fingerprints, radius).items()
            if value != min(group)
        ],
    )


def test_connected_components_handles_long_path_and_high_degree_node(table, tight):
    path = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (1000, leaf) for leaf in range(500, 900)
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 500) for node in [*range(501, 900), 1000]
    ]
    assert_rows_equal(
        connected_components(table("node long, root long", *edges)), expected
    )


def test_groups_edge_case_rows_and_keeps_one_row_per_group(documents):
    original = generate_prose(1, 3000)
    rows = [(50 - i, replace_words(original, 100 * i)) for i in range(12)] + [
        (70, generate_prose(2, 100_000))
    ]
    rows += [
        (71, original.replace("w", "W")),
        *((i, generate_prose(3, 50)) for i in range(100, 300)),
        *EDGE_CASE_ROWS,
    ]
    expected = expected_groups(rows)
    actual = to_tuples(near_duplicate_groups(documents(rows)))
    assert_rows_equal(
        [
            (doc_id, fingerprint % 2**64, canonical_id)
            for doc_id, fingerprint, canonical_id in actual
        ],
        expected,
    )

    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(rows, expected)
        if doc_id == canonical_id
    }
    assert len(canonical_rows) < 20
    assert_rows_equal(
        drop_near_duplicates(documents(rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in canonical_rows],
    )


def test_empty_table(documents):
    assert drop_near_duplicates(documents([])).collect() == []


def test_query_matches_brute_force(spark, source):
    expected = expected_groups(
        to_tuples(run_sql("SELECT doc_id, text FROM documents", source))
    )
    result_df = queries.simhash_near_dedup(spark, source)
    assert_rows_equal(
        result_df,
        [
            (doc_id, f"{fingerprint:016x}", canonical_id)
            for doc_id, fingerprint, canonical_id in expected
        ],
    )
