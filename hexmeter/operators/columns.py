"""Projections and filters with case-insensitive column name matching."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hexmeter.schemas import quoted

FLOAT_TYPES = ("double", "float")


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case. Raise ``ValueError`` if the new names collide."""
    names = [name.lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names collide when lower-cased: {duplicates}")
    return df.toDF(*names)


def match_columns(df: DataFrame, names: Iterable[str]) -> tuple[list[str], list[str]]:
    """Split ``names`` into matched columns, using their casing in ``df``, and missing names."""
    actual_names = {name.lower(): name for name in df.columns}
    requested_names = {name.lower(): name for name in names}
    matched = [
        actual_names[lower_name]
        for lower_name in requested_names
        if lower_name in actual_names
    ]
    return matched, [
        name
        for lower_name, name in requested_names.items()
        if lower_name not in actual_names
    ]


def require_column(df: DataFrame, name: str) -> str:
    """Resolve ``name`` to its casing in ``df``. Raise ``ValueError`` if the column is missing."""
    matched, _ = match_columns(df, [name])
    if not matched:
        raise ValueError(f"unknown column {name!r}; the table has {df.columns}")
    return matched[0]


def filter_equal(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep rows where every column in ``filters`` equals the given value. Nulls never match."""
    for name, value in filters.items():
        df = df.filter(F.col(quoted(require_column(df, name))) == F.lit(value))
    return df


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def drop_columns(
    df: DataFrame, names: Iterable[str], strict: bool = False
) -> DataFrame:
    """Drop the named columns. With ``strict``, raise ``ValueError`` if any is missing."""
    matched, missing = match_columns(df, names)
    if strict and missing:
        raise ValueError(f"can't drop unknown columns {missing}")
    return df.drop(*matched)


def get_numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def get_columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    return [name for name in df.columns if name.startswith(prefix)]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    columns = [(quoted(name), dtype) for name, dtype in df.dtypes]
    return df.selectExpr(
        *[
            f"nanvl({name}, NULL) AS {name}" if dtype in FLOAT_TYPES else name
            for name, dtype in columns
        ]
    )


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator so that Spark can't collapse the expressions on either side.

    Otherwise Spark inlines long expressions into every downstream filter and generates a method too large to JIT-compile.
    """
    return df.selectExpr("inline(array(struct(*)))")
