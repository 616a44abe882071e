"""Per-key sums, group statistics and column profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmeter.functions.numeric import zero_if_null
from hexmeter.operators.columns import drop_null_keys, replace_nan_with_null
from hexmeter.operators.joins import lookup_join
from hexmeter.schemas import quoted, text_literal


def sample_variance(value: Column | str) -> Column:
    """Return the sample variance: null for fewer than two values, and exactly 0 if all are equal."""
    return F.when((F.count(value) > 1) & (F.min(value) == F.max(value)), 0.0).otherwise(
        F.var_samp(value)
    )


GROUP_STATISTICS = {
    "mean": F.avg,
    "std": lambda value: F.sqrt(sample_variance(value)),
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "sum": lambda value: zero_if_null(F.sum(value)),
    "var": sample_variance,
}
DEFAULT_GROUP_STATISTICS = ("mean", "std", "min", "max", "count")


def sum_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum ``columns`` per non-null key, treating missing values as 0, and compute any ``extra_aggs``."""
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in map(quoted, columns)
    ]
    return (
        replace_nan_with_null(drop_null_keys(df, keys))
        .groupBy(*keys)
        .agg(*sum_exprs, *extra_aggs)
    )


def with_group_statistics(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    statistics: Sequence[str] = DEFAULT_GROUP_STATISTICS,
) -> DataFrame:
    """Add ``<column>_<statistic>_by_<keys>`` to every row. Rows with a null key belong to no group.

    The groups are aggregated and joined back, because a window would send all rows of a hot key to one task.
    """
    unknown = sorted(set(statistics) - set(GROUP_STATISTICS))
    if unknown:
        raise ValueError(
            f"unknown statistics {unknown}; choose from {list(GROUP_STATISTICS)}"
        )
    aggregates = [
        GROUP_STATISTICS[name](column).alias(f"{column}_{name}_by_{'_'.join(keys)}")
        for name in statistics
    ]
    return lookup_join(
        df, replace_nan_with_null(df).groupBy(*keys).agg(*aggregates), keys
    )


def unpivot_features(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature``, ``value`` rows, dropping null and NaN values."""
    names_sql = ", ".join(map(text_literal, columns))
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    exploded_df = df.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (_index, value)"
    )
    non_missing_df = exploded_df.filter("value IS NOT NULL AND NOT isnan(value)")
    return non_missing_df.selectExpr(
        *id_cols, f"array({names_sql})[_index] AS feature", "value"
    )


def add_missing_keys(
    df: DataFrame, key_col: str, expected_keys: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each of ``expected_keys`` missing from ``df``, which has at most one row per key."""
    keys_df = df.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(text_literal, expected_keys))})) AS {key_col}"
    )
    return keys_df.join(F.broadcast(df), key_col, "left")


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count null and NaN values per column in one pass; the row named ``*`` covers the whole table."""
    names_sql = ", ".join(map(text_literal, df.columns))
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(name)})" for name in df.columns
    )
    counts_df = replace_nan_with_null(df).agg(
        F.count("*").alias("size"), F.expr(f"array({null_counts_sql}) AS gaps")
    )
    per_column_sql = (
        f"zip_with(array({names_sql}), gaps, (name, gap) -> (name, size, gap))"
    )
    overall_sql = f"('*' AS name, size * {len(df.columns)} AS size, aggregate(gaps, 0L, (sum, gap) -> sum + gap) AS gap)"
    exploded_df = counts_df.selectExpr(
        f"inline(array_append({per_column_sql}, {overall_sql}))"
    )
    profile_df = exploded_df.toDF("column_name", "value_count", "missing_count")
    return profile_df.withColumn(
        "missing_share", F.try_divide("missing_count", "value_count")
    )
