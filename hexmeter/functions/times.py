"""Calendar features and timestamp parsing. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexmeter.functions.numeric import as_column, flag

DEFAULT_PARTS = (
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "quarter",
    "day_of_month",
)
ALL_PARTS = (*DEFAULT_PARTS, "week_of_year", "is_month_start", "is_month_end")

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def _micros_into_day(timestamp: Column | str) -> Column:
    return F.pmod(F.unix_micros(timestamp), F.lit(_DAY_MICROS))


def utc_date(timestamp: Column | str) -> Column:
    midnight_micros = F.unix_micros(timestamp) - _micros_into_day(timestamp)
    return F.date_from_unix_date((midnight_micros / _DAY_MICROS).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its week (Monday 00:00)."""
    day = utc_date(timestamp)
    return F.timestamp_micros(
        (F.unix_date(day) - F.weekday(day)).cast("bigint") * _DAY_MICROS
    )


def calendar_parts(
    timestamp: Column | str, parts: Sequence[str] = DEFAULT_PARTS
) -> dict[str, Column]:
    """Return the requested calendar features.

    Weeks are ISO weeks starting on Monday (day 0). Flags are 0 for a null timestamp.
    """
    unknown = sorted(set(parts) - set(ALL_PARTS))
    if unknown:
        raise ValueError(
            f"unknown calendar parts {unknown}; choose from {list(ALL_PARTS)}"
        )
    day = utc_date(timestamp)
    expressions = {
        "hour": (_micros_into_day(timestamp) / _HOUR_MICROS).cast("int"),
        "day_of_week": F.weekday(day),
        "month": F.month(day),
        "is_weekend": flag(F.weekday(day) >= 5),
        "quarter": F.quarter(day),
        "day_of_month": F.dayofmonth(day),
        "week_of_year": F.weekofyear(day),
        "is_month_start": flag(F.dayofmonth(day) == 1),
        "is_month_end": flag(day == F.last_day(day)),
    }
    return {part: expressions[part] for part in parts}


def parse_utc(text: Column, separator: str) -> Column:
    """Parse exactly ``yyyy-MM-dd<separator>HH:mm:ss``, returning null for other formats and invalid dates."""
    matches_format = text.rlike(rf"\A{_DATE}{separator}{_TIME}\z")
    return F.when(matches_format, F.concat(text, F.lit("Z"))).try_cast("timestamp")


def parse_instant(text: Column | str, strict: bool = False) -> Column:
    """Parse a date, or a date and time separated by ``T`` or a space, with an optional ``Z`` or ``[+-]HH:mm``.

    Invalid input returns null, or fails the job if ``strict``. Null input returns null in both modes.
    """
    text = as_column(text)
    timestamp = (
        F.when(text.rlike(rf"\A{_DATE}[T ]{_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_DATE}[T ]{_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"\A{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .try_cast("timestamp")
    )
    if not strict:
        return timestamp
    parse_error = F.raise_error(F.concat(F.lit("unreadable time: "), text))
    return F.when(text.isNotNull() & timestamp.isNull(), parse_error).otherwise(
        timestamp
    )
