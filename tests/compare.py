"""Helpers for order-insensitive table comparison and for running the library's SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hexmeter.schemas import SOURCE_TYPES


def run_sql(sql: str, source: str, **overrides: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``source``, replacing any named in ``overrides``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_TYPES:
            if name in overrides:
                connection.register(name, overrides[name])
            else:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (index, float(f"{value:.7g}"))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows_equal(
    found: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    found = sorted(
        to_tuples(found) if isinstance(found, DataFrame) else found, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_tables_equal(found: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema)
    ]
    assert found.dtypes == expected_dtypes, f"{found.dtypes} != {expected_dtypes}"
    assert_rows_equal(found, to_tuples(expected))
