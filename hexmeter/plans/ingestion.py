"""Load the stage's CSV files into typed raw tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.functions.csv_text import cast_field
from hexmeter.schemas import CSV_FOLDER_TYPES, quoted, text_literal
from hexmeter.session import checkpoint, map_concurrently
from hexmeter.sources.csv_files import (
    copy_by_name,
    filter_by_subfolder,
    infer_table_types,
    read_csv_text,
    get_rejected_records,
)
from hexmeter.sources.stage import Stage
from hexmeter.sources.stored import Namespace

log = logging.getLogger(__name__)

REJECTED_RECORDS_TABLE = "rejected_records"


def ingest_raw_tables(
    stage: Stage,
    raw_namespace: Namespace,
    subfolders: Sequence[str] = tuple(CSV_FOLDER_TYPES),
) -> dict[str, DataFrame]:
    """Overwrite one table in ``raw_namespace`` per subfolder, inferring the schema from all its files.

    Records with the wrong number of fields go to the ``rejected_records`` table. A subfolder without any header
    produces an empty table with the default schema. Each file is read and parsed once.
    """
    text_df = checkpoint(read_csv_text(stage, subfolders))
    inferred_schemas = infer_table_types(text_df)

    def ingest_table(table_name: str) -> DataFrame:
        if table_name == REJECTED_RECORDS_TABLE:
            df = get_rejected_records(text_df)
        else:
            schema = (
                inferred_schemas.get(table_name)
                or CSV_FOLDER_TYPES.get(table_name)
                or {"hex_id": "string"}
            )
            df = copy_by_name(filter_by_subfolder(text_df, table_name), schema)
        # Uploaded files are often tiny, so rebalance to avoid writing many small files.
        return raw_namespace.replace(table_name, df.hint("rebalance"))

    _, *tables = map_concurrently(
        stage.spark, ingest_table, [REJECTED_RECORDS_TABLE, *subfolders]
    )
    log.info("tables in %s: %s", raw_namespace.name, raw_namespace.tables())
    return dict(zip(subfolders, tables))


def conform_to_schema(
    stage: Stage, subfolder: str, df: DataFrame, schema: Mapping[str, str]
) -> DataFrame:
    """Select and cast a raw table's columns to match ``schema`` exactly; values that fail to parse become null.

    Type inference can lose the original text: a double doesn't distinguish ``3`` from ``3.0``. The subfolder's
    files are reread only in that case.
    """
    inferred_types, columns = dict(df.dtypes), []
    for name, data_type in schema.items():
        source_col = F.col(quoted(name)) if name in inferred_types else F.lit(None)
        if inferred_types.get(name, data_type) == data_type or (
            inferred_types[name],
            data_type,
        ) == ("bigint", "double"):
            columns.append(source_col.cast(data_type).alias(name))
        elif inferred_types[name] == "string":
            columns.append(cast_field(source_col, data_type).alias(name))
        else:
            return copy_by_name(read_csv_text(stage, [subfolder]), schema)
    return df.select(*columns)


def describe_table(table_name: str, df: DataFrame) -> DataFrame:
    """Profile a table to validate a load: one row per column with its type, row count, null count and numeric sum."""
    profile_exprs = [f"""(
            {text_literal(table_name)} AS table_name, {text_literal(column)} AS column_name, '{data_type}' AS data_type,
            count(*) AS row_count, count(*) - count({quoted(column)}) AS null_count,
            sum(double({quoted(column) if data_type in ("bigint", "double") else "NULL"})) AS value_sum
        )""" for column, data_type in df.dtypes]
    return df.agg(F.expr(f"array({', '.join(profile_exprs)}) AS lines")).select(
        F.inline("lines")
    )
