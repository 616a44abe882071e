"""Typed accessors for JSON stored in variant columns.

Spark's casts are lenient: they coerce ``"3"`` and ``true`` to numbers. These accessors return null unless the
JSON value itself has the requested type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap the text as ``[<text>,<hash>]``. The hash parses as the second element only if the text is one value.

    Spark's parsers stop after the first value, so trailing content would otherwise go undetected.
    """
    return F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )


def parse_json(text: Column) -> Column:
    """Parse text as a variant, returning null if it isn't a single JSON value or has duplicate keys."""

    def verify_and_unwrap(items: Column) -> Column:
        return F.when(
            F.try_variant_get(items, "$[1]", "bigint") == F.xxhash64(text),
            get_item(items, 0),
        )

    # Bind the result through ``transform`` so the text is parsed once rather than once per reference.
    return F.transform(
        F.array(F.try_parse_json(_wrap_with_checksum(text))), verify_and_unwrap
    )[0]


def get_member(value: Column, key: str) -> Column:
    """Return an object member: SQL null if the key is missing, or a variant null if its value is JSON null."""
    return F.try_variant_get(value, f'$["{key}"]', "variant")


def get_item(value: Column, index: int) -> Column:
    """Return the array element at a zero-based index."""
    return F.try_variant_get(value, f"$[{index}]", "variant")


def as_object(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def as_number(value: Column) -> Column:
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def as_integer(value: Column) -> Column:
    """Return the value as a bigint, or null unless it is a number written without a fraction or exponent."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def numeric_members(value: Column) -> Column:
    """Return an object's numeric members as a map, or an empty map if the value isn't an object."""
    numbers = F.transform_values(as_object(value), lambda _, member: as_number(member))
    return F.coalesce(
        F.map_filter(numbers, lambda _, number: number.isNotNull()), F.create_map()
    )
