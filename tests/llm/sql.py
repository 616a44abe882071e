"""Run SQL in DuckDB against the corpus Parquet tables in a directory."""

from __future__ import annotations

import duckdb
import pyarrow as pa


def run_sql(sql: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()
