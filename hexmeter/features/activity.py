"""Per-cell activity volume and timing features derived from device activity reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexmeter.functions.numeric import row_max, row_variance
from hexmeter.functions.times import week_start
from hexmeter.operators.statistics import sum_per_key
from hexmeter.schemas import (
    ACTIVITY_COLUMNS,
    COUNT_COLUMNS,
    WEEKDAY_HOURS,
    WEEKEND_HOURS,
    quoted,
)

HOUR_COLUMNS = ("total_hours", *WEEKDAY_HOURS, *WEEKEND_HOURS)
TIMES_OF_DAY = ("early_morning", "morning", "afternoon", "evening")

# Maps each time bucket to the columns that it sums.
BUCKETS = {
    **dict(zip(TIMES_OF_DAY, zip(WEEKDAY_HOURS, WEEKEND_HOURS))),
    "weekday_activity": WEEKDAY_HOURS,
    "weekend_activity": WEEKEND_HOURS,
    "daytime_activity": ("morning", "afternoon"),
    "nighttime_activity": ("early_morning", "evening"),
}
RATIOS = {bucket: bucket.removesuffix("_activity") + "_ratio" for bucket in BUCKETS}

# Epsilon added to total hours to avoid division by zero, so that inactive cells have ratios of 0.
HOURS_FLOOR = 1e-5


def aggregate_activity_by_cell(
    reports: DataFrame, columns: Sequence[str] = ACTIVITY_COLUMNS, *extra_aggs: Column
) -> DataFrame:
    """Sum the reports per cell, treating missing values as 0. Supports batch and streaming input."""
    return sum_per_key(reports, ["hex_id"], columns, *extra_aggs)


def _bucket_sum_exprs(buckets: Sequence[str]) -> list[str]:
    return [f"{' + '.join(BUCKETS[bucket])} AS {bucket}" for bucket in buckets]


def aggregate_activity_by_week(reports: DataFrame) -> DataFrame:
    """Count reports and sum total, weekday and weekend hours per cell and ``week_start``.

    Supports batch and streaming input.
    """
    with_week = reports.withColumn("week_start", week_start("observed_at"))
    weekly_totals = sum_per_key(
        with_week,
        ["hex_id", "week_start"],
        HOUR_COLUMNS,
        F.count("*").alias("report_count"),
    )
    bucket_exprs = _bucket_sum_exprs(["weekday_activity", "weekend_activity"])
    return weekly_totals.selectExpr(
        "hex_id", "week_start", "report_count", "total_hours", *bucket_exprs
    )


def with_activity_buckets(cells: DataFrame) -> DataFrame:
    """Add ``has_activity``, ``missing`` and the time buckets. Expects summed hours, null for cells without reports."""
    flags = (
        "int(total_hours IS NOT NULL) AS has_activity",
        "int(total_hours IS NULL) AS missing",
    )
    times_of_day = cells.selectExpr("*", *flags, *_bucket_sum_exprs(TIMES_OF_DAY))
    return times_of_day.selectExpr(
        "*",
        *_bucket_sum_exprs(
            [bucket for bucket in BUCKETS if bucket not in TIMES_OF_DAY]
        ),
    )


def with_activity_ratios(cells: DataFrame) -> DataFrame:
    """Smooth ``total_hours`` by an epsilon, then add each bucket's ratio and the time-of-day peak and variance."""
    smoothed = cells.withColumn(
        "total_hours", F.expr(f"coalesce(total_hours, 0) + {HOURS_FLOOR}D")
    )
    ratios = smoothed.selectExpr(
        "*",
        *[
            f"try_divide({name}, total_hours) AS {ratio}"
            for name, ratio in RATIOS.items()
        ],
    )
    return ratios.withColumns(
        {
            "peak_activity": row_max(TIMES_OF_DAY),
            "activity_variance": row_variance(TIMES_OF_DAY),
        }
    )


def with_poi_density(
    cells: DataFrame, count_columns: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Zero-fill the POI ``count_columns`` and add ``missing_external``, ``total_poi`` and POIs per device hour.

    A null in the first count column means the data provider doesn't cover the cell. Cells without reports default to
    one hour.
    """
    filled = cells.selectExpr(
        *[quoted(name) for name in cells.columns if name not in count_columns],
        *[f"coalesce({name}, 0) AS {name}" for name in map(quoted, count_columns)],
        f"int({quoted(count_columns[0])} IS NULL) AS missing_external",
    )
    totals = filled.selectExpr(
        "*", f"{' + '.join(map(quoted, count_columns))} AS total_poi"
    )
    return totals.selectExpr(
        "*", "try_divide(total_poi, coalesce(total_hours, 1) + 1) AS poi_density"
    )
