"""Reading source tables by name, and writing results as CSV."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hexmeter import folders
from hexmeter.operators.columns import (
    filter_equal,
    lower_case_columns,
    replace_nan_with_null,
)
from hexmeter.schemas import SOURCE_TYPES, to_ddl, quoted


def _open_table(
    spark: SparkSession, source: str, name: str, column_types: Mapping[str, str] | None
) -> DataFrame:
    if source.isidentifier() and spark.catalog.databaseExists(source):
        if spark.catalog.tableExists(f"{source}.{quoted(name)}"):
            return spark.table(f"{source}.{quoted(name)}")
    elif folders.exists(spark, location := f"{source}/{name}.parquet"):
        return (
            spark.read.schema(to_ddl(column_types)) if column_types else spark.read
        ).parquet(location)
    raise LookupError(f"unknown table {name!r} in {source}")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from ``source``, which is a catalog namespace or a folder of ``<name>.parquet`` tables.

    Standard Parquet tables are read with their declared schemas, which avoids a schema inference job.
    """
    return _open_table(spark, source, name, SOURCE_TYPES.get(name))


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source, name) for name in names]


def load_table(
    spark: SparkSession,
    source: str,
    name: str,
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Load all columns of any table, pushing down equality filters, lower-casing names and replacing NaN with null."""
    return replace_nan_with_null(
        lower_case_columns(
            filter_equal(_open_table(spark, source, name, None), filters or {})
        )
    )


def format_current_timestamp() -> str:
    """Format the current UTC time for use in file and version names."""
    return datetime.now(UTC).strftime("%Y_%m_%d_%H_%M_%S_%f")


def write_csv(df: DataFrame, output_folder: str, name: str) -> str:
    """Write CSV part files with headers to a new ``<name>_<timestamp>.csv`` folder, and return its location.

    Previous outputs are not overwritten.
    """
    location = f"{output_folder}/{name}_{format_current_timestamp()}.csv"
    df.write.csv(
        location,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return location
