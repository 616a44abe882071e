"""Hexagonal cell ids: 15 hex digits that encode a resolution, a base cell and one 3-bit digit per level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexmeter.functions.numeric import as_column

CELL_RESOLUTION = 8
FINEST_RESOLUTION = 15
RESOLUTION_SHIFT = 52
DIGIT_BITS = 3

_ID_LENGTH = 15
_HEX_DIGITS = "0123456789abcdef"


def is_well_formed(hex_id: Column | str) -> Column:
    """Check that an id has the resolution-8 format: 15 lower-case hex digits starting with 88."""
    return as_column(hex_id).rlike(r"\A88[0-9a-f]{13}\z")


def _valid_id_or_null(hex_id: Column | str) -> Column:
    return F.when(as_column(hex_id).rlike(r"\A[0-9a-f]{15}\z"), as_column(hex_id))


def hex_id_to_long(hex_id: Column | str) -> Column:
    """Convert an id to a long, returning null unless it is 15 lower-case hex digits."""
    return F.conv(_valid_id_or_null(hex_id), 16, 10).cast("bigint")


def cell_resolution(hex_id: Column | str) -> Column:
    return (
        F.shiftright(hex_id_to_long(hex_id), RESOLUTION_SHIFT)
        .bitwiseAND(15)
        .cast("int")
    )


def cell_parent(hex_id: Column | str, resolution: int) -> Column:
    """Return the id of the parent cell at a coarser ``resolution``.

    The parent id has that resolution as its second hex digit, and all bits of the finer levels set.
    """
    if not 0 <= resolution <= FINEST_RESOLUTION:
        raise ValueError(
            f"resolution must be from 0 to {FINEST_RESOLUTION}, not {resolution}"
        )
    nibbles, extra_bits = divmod(DIGIT_BITS * (FINEST_RESOLUTION - resolution), 4)
    masked_digits = "".join(
        _HEX_DIGITS[value | (1 << extra_bits) - 1] for value in range(16)
    )
    position = _ID_LENGTH - nibbles
    suffix = F.concat(
        F.translate(F.substring(hex_id, position, 1), _HEX_DIGITS, masked_digits),
        F.lit("f" * nibbles),
    )
    return F.overlay(
        F.overlay(_valid_id_or_null(hex_id), F.lit(_HEX_DIGITS[resolution]), 2),
        suffix,
        position,
    )


def parent_centre_cell(hex_id: Column | str, resolution: int) -> Column:
    """Return the resolution-8 centre child of a resolution-8 cell's parent at ``resolution``."""
    parent_bit, cell_bit = (
        1 << DIGIT_BITS * (FINEST_RESOLUTION - res)
        for res in (resolution, CELL_RESOLUTION)
    )
    return F.lower(F.hex(hex_id_to_long(hex_id).bitwiseAND(~(parent_bit - cell_bit))))
