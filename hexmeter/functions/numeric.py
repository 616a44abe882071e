"""Numeric helpers that treat both null and NaN as missing values."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null.

    Applied at pipeline boundaries because Spark sorts NaN above every number and propagates it through sums.
    """
    return F.nanvl(value, F.lit(None).cast("double"))


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def clip(value: Column | str, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip a value to ``[low, high]``. Null and NaN return null rather than a bound."""
    number = nan_to_null(value)
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def row_sum(values: Iterable[Column | str]) -> Column:
    """Return the sum across columns, or null if any of them is null."""
    return reduce(operator.add, map(as_column, values))


def row_count(values: Sequence[Column | str]) -> Column:
    """Count the non-null values across columns."""
    return row_sum(as_column(value).isNotNull().cast("int") for value in values)


def row_min(values: Sequence[Column | str]) -> Column:
    """Return the minimum non-null value across columns."""
    return F.least(*values, F.lit(None))


def row_max(values: Sequence[Column | str]) -> Column:
    """Return the maximum non-null value across columns."""
    return F.greatest(*values, F.lit(None))


def row_mean(values: Sequence[Column | str]) -> Column:
    """Return the mean of the non-null values across columns, or null if there are none."""
    return F.try_divide(row_sum(map(zero_if_null, values)), row_count(values))


def row_variance(values: Sequence[Column | str]) -> Column:
    """Return the sample variance of the non-null values across columns, or 0 if there are fewer than two."""
    mean = row_mean(values)
    non_null_count = row_count(values)
    sum_of_squares = row_sum(
        zero_if_null(F.pow(as_column(value) - mean, 2)) for value in values
    )
    return sum_of_squares / F.greatest(non_null_count - 1, F.lit(1))
