"""CSV field parsing and type inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexmeter.functions.times import parse_utc

# Field values parsed as null.
NULL_TOKENS = ("", "NULL", "null")

# Inferable column types, narrowest first, each mapped to its bit in a type bitmask.
TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4, "timestamp": 8}

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = rf"( *+{_QUOTED} *+|[^,]*+),"
_INTEGER = r"\A[+-]?\d++\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def _unquote(padded: Column) -> Column:
    field = F.trim(padded)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping padding and enclosing quotes.

    ``from_csv`` needs the number of fields in advance, which differs from file to file here.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return (
        F.when(line.contains('"'), F.transform(raw_fields, _unquote))
        .when(
            line.contains(" ,") | line.contains(", "), F.split(F.trim(line), " *+, *+")
        )
        .otherwise(F.split(F.trim(line), ","))
    )


def cast_field(field: Column, data_type: str = "string") -> Column:
    """Cast a field to ``data_type``, returning null for null tokens and invalid values."""
    if data_type == "string":
        return F.when(~field.isin(*NULL_TOKENS), field)
    if data_type == "bigint":
        return F.when(field.rlike(_INTEGER), field).try_cast("bigint")
    if data_type == "double":
        return F.when(field.rlike(_NUMBER), field).try_cast("double")
    if data_type == "boolean":
        return F.when(field.rlike(_BOOLEAN), field).try_cast("boolean")
    if data_type == "timestamp":
        return parse_utc(field, " ")
    raise ValueError(f"a CSV column can't be read as {data_type}")


def fitting_types(field: Column) -> Column:
    """Return a bitmask of the types a field can be cast to, or null for a null token, which matches any type."""
    type_mask = F.when(cast_field(field).isNull(), None)
    for data_type, bit in TYPE_BITS.items():
        wider_type_bit = TYPE_BITS["double"] if data_type == "bigint" else 0
        type_mask = type_mask.when(
            cast_field(field, data_type).isNotNull(), bit | wider_type_bit
        )
    return type_mask.otherwise(0)


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a :func:`fitting_types` bitmask, or ``string`` if it is 0 or null."""
    candidates = [
        F.when(type_mask.bitwiseAND(bit) != 0, data_type)
        for data_type, bit in TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))
