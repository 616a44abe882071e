"""Point-in-time snapshots of a feature history table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.operators.columns import drop_null_keys, replace_nan_with_null
from hexmeter.operators.ordered import with_previous_value, with_running_totals
from hexmeter.operators.ranking import get_latest_per_key
from hexmeter.schemas import CELL_KEY, LABEL

# The latest refresh of a cell takes precedence; within a refresh, the last row written does.
HISTORY_ORDER = ("refreshed_at", "row_id")


def get_latest_records(history: DataFrame, keys: Sequence[str] = CELL_KEY) -> DataFrame:
    """Return the full latest record for each key, with NaN replaced by null.

    Without a ``row_id`` column, ties are broken by the remaining columns in descending order.
    """
    order_by = (
        HISTORY_ORDER
        if "row_id" in history.columns
        else ["refreshed_at", *history.drop("refreshed_at").columns]
    )
    return replace_nan_with_null(
        get_latest_per_key(drop_null_keys(history, keys), keys, order_by)
    )


def get_snapshot_as_of(
    history: DataFrame, as_of: datetime, keys: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Apply :func:`get_latest_records` to rows refreshed at or before ``as_of``. Naive datetimes are read as UTC."""
    return get_latest_records(
        history.filter(
            F.col("refreshed_at") <= as_of.replace(tzinfo=as_of.tzinfo or UTC)
        ),
        keys,
    )


def summarise_snapshots(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the cell count, labelled cell count, mean label and mean hours for each distinct ``snapshot_date``.

    Snapshots are not materialised. Each refresh contributes a delta from the cell's previous record, and the
    running total of the deltas is read at each date, so the work doesn't multiply with the number of dates.
    """
    metrics = {
        "cells": "1L",
        "labelled_cells": f"bigint({LABEL} IS NOT NULL)",
        "labels": f"coalesce({LABEL}, 0)",
        "active_cells": "bigint(total_hours IS NOT NULL)",
        "hours": "coalesce(total_hours, 0)",
    }
    refreshes = get_latest_records(
        history.select("hex_id", *HISTORY_ORDER, LABEL, "total_hours"),
        ["hex_id", "refreshed_at"],
    )
    state_fields = ", ".join(f"{expr} AS {name}" for name, expr in metrics.items())
    states = refreshes.selectExpr(
        "hex_id", "refreshed_at AS snapshot_date", f"struct({state_fields}) AS now"
    )
    deltas = with_previous_value(
        states, ["hex_id"], ["snapshot_date"], "now", "before"
    ).selectExpr(
        "snapshot_date",
        *[f"now.{name} - coalesce(before.{name}, 0) AS {name}" for name in metrics],
    )
    requested_dates = drop_null_keys(dates, ["snapshot_date"]).selectExpr(
        "snapshot_date", "true AS asked"
    )
    timeline = (
        deltas.unionByName(requested_dates, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            F.max("asked").alias("asked"),
            *[F.sum(name).alias(f"more_{name}") for name in metrics],
        )
    )
    totals = with_running_totals(
        timeline, [], ["snapshot_date"], {name: f"more_{name}" for name in metrics}
    )
    return totals.filter("asked").selectExpr(
        "snapshot_date",
        "cells",
        "labelled_cells",
        "try_divide(labels, labelled_cells) AS mean_label",
        "try_divide(hours, active_cells) AS mean_total_hours",
    )
