"""A latitude-longitude grid with ``2**level`` columns and rows, for areas without a cell lookup table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexmeter.functions.numeric import as_column

FINEST_LEVEL = 30


def grid_cell(
    lat: Column | str, lon: Column | str, level: int
) -> tuple[Column, Column]:
    """Return the grid column and row of a valid position.

    Latitude 90 maps to the last row and longitude 180 to the last column.
    """
    if not 0 <= level <= FINEST_LEVEL:
        raise ValueError(f"level must be from 0 to {FINEST_LEVEL}, not {level}")
    size = 1 << level
    normalised = (as_column(lon) + 180) / 360, (as_column(lat) + 90) / 180
    x, y = (
        F.when(coord >= 1, size - 1).otherwise(F.floor(coord * size)).cast("int")
        for coord in normalised
    )
    return x, y


def grid_centre(x: Column | str, y: Column | str, level: int) -> tuple[Column, Column]:
    """Return the latitude and longitude of a grid cell's centre."""
    size = 1 << level
    return (as_column(y) + 0.5) / size * 180 - 90, (
        as_column(x) + 0.5
    ) / size * 360 - 180


def grid_parent(
    x: Column | str, y: Column | str, levels_up: int
) -> tuple[Column, Column]:
    """Return the column and row of the parent cell ``levels_up`` levels coarser."""
    return F.shiftright(x, levels_up), F.shiftright(y, levels_up)


def grid_steps(
    x1: Column | str, y1: Column | str, x2: Column | str, y2: Column | str
) -> Column:
    """Return the Chebyshev distance between two grid cells (a diagonal move counts as one step)."""
    return F.greatest(
        F.abs(as_column(x1) - as_column(x2)), F.abs(as_column(y1) - as_column(y2))
    )


def z_order(x: Column, y: Column) -> Column:
    """Interleave the low 30 bits of two integers into a Morton code, so that sorting keeps nearby cells together."""

    def spread_bits(value: Column) -> Column:
        # Parsing the binary digits as base 4 inserts a zero bit before each one.
        return F.conv(F.bin(F.pmod(value, F.lit(1 << FINEST_LEVEL))), 4, 10).cast(
            "bigint"
        )

    return spread_bits(x) * 2 + spread_bits(y)
