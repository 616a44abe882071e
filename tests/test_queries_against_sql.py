"""Tests comparing queries with their reference SQL, where defined, on unmodified, skewed and empty tables."""

from __future__ import annotations

import inspect
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hexmeter.queries.catalog import get_builtin_queries
from hexmeter.schemas import SOURCE_TYPES
from tests.compare import assert_tables_equal, run_sql

QUERIES = get_builtin_queries()
COMPANION_SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
SQL_BY_QUERY = {name: sql for name, sql in COMPANION_SQL.items() if sql}

# Per table: (columns set to a single hot value in about a third of the rows, non-nullable columns).
SKEWED_AND_NON_NULL_COLUMNS = {
    "hex_cells": ([], list(SOURCE_TYPES["hex_cells"])),
    "train_cells": (["hex_id"], []),
    "test_cells": (["hex_id"], []),
    "summary_hours": (["hex_id"], ["row_index", "loaded_at"]),
    "poi_counts": ([], ["hex_id"]),
    "poi_coordinates": (["category", "poi_lat"], []),
    "map_points": (["geometry"], ["point_id"]),
    "staged_files": ([], list(SOURCE_TYPES["staged_files"])),
    "feature_history": (["hex_id", "lat", "lon"], ["row_id", "refreshed_at"]),
    "run_predictions": (["hex_id"], ["run_name"]),
    "model_training_log": (
        ["model_name", "created_at"],
        [
            "uuid",
            "created_at",
            "model_name",
            "version_name",
            "metrics",
            "training_parameters",
        ],
    ),
    "registry_events": (
        ["model_name", "created_at"],
        ["event_id", "created_at", "model_name", "kind"],
    ),
}


@pytest.fixture(scope="module")
def skewed_source(small_source, tmp_path_factory):
    """Copy the small source tables, injecting random nulls and a hot key in about a third of the rows."""
    output_dir = tmp_path_factory.mktemp("skewed")
    rng = random.Random(1)
    hot_cell = run_sql(
        "SELECT min(hex_id) FROM train_cells JOIN hex_cells USING (hex_id)",
        small_source,
    )[0][0].as_py()
    for name, (skewed_columns, non_null_columns) in SKEWED_AND_NON_NULL_COLUMNS.items():
        original = pq.read_table(f"{small_source}/{name}.parquet")
        rows = original.to_pylist()
        hot_values = rows[len(rows) // 2] | {
            "hex_id": hot_cell,
            "model_name": "cost_model",
        }
        for row in rows:
            row |= (
                {column: hot_values[column] for column in skewed_columns}
                if rng.random() < 1 / 3
                else {}
            )
            row |= {
                column: None
                for column in row
                if column not in non_null_columns and rng.random() < 0.06
            }
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema),
            output_dir / f"{name}.parquet",
            row_group_size=40,
        )
    return str(output_dir)


def assert_query_matches_sql(spark, name, source):
    actual = QUERIES[name](spark, source)
    expected = run_sql(SQL_BY_QUERY[name], source)
    if "now()" in SQL_BY_QUERY[name]:
        timestamps = set(actual.toArrow()["created_at"].to_pylist())
        assert len(timestamps) <= 1 and all(
            datetime.now(UTC) - ts < timedelta(minutes=10) for ts in timestamps
        )
        actual = actual.drop("created_at")
        expected = expected.drop_columns("created_at")
    assert_tables_equal(actual, expected)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_source_tables(spark, source, name):
    assert_query_matches_sql(spark, name, source)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_skewed_tables_with_large_input_code_paths(spark, skewed_source, tight, name):
    assert_query_matches_sql(spark, name, skewed_source)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_empty_tables(spark, empty_source, name):
    assert_query_matches_sql(spark, name, empty_source)
