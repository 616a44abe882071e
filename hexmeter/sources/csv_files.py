"""Parsing, schema inference and validation for staged CSV files with differing headers.

Spark's CSV reader maps columns by position using a single header, so these files are read as text and their
fields are resolved against each file's own header. Every non-blank line is a record, and is rejected if its
field count differs from the header's. All files are read in byte-range splits, regardless of size.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hexmeter.functions.csv_text import (
    cast_field,
    fitting_types,
    narrowest_type,
    split_fields,
)
from hexmeter.limits import PART_BYTES, SPLIT_BYTES
from hexmeter.operators.columns import add_optimizer_barrier
from hexmeter.schemas import quoted
from hexmeter.sources.stage import Stage, decompressed, spread
from hexmeter.task_files import open_file
from hexmeter.task_rows import Batches, rows_to_batches, rows_of

REJECTED_SCHEMA = "file_path string, record string, field_count int, header_count int"

# More distinct column names than this indicates that the files have no header row.
MAX_COLUMNS = 10_000

_LINE_BREAK = re.compile(rb"[\r\n]")
_BYTE_ORDER_MARK = re.compile(rb"\A\xef\xbb\xbf")
_BLOCK_SCHEMA = pa.schema(
    {"file_path": pa.string(), "header": pa.binary(), "lines": pa.binary()}
)


def _find_last_line_break(data: bytes, end: int) -> int:
    return max(data.rfind(b"\n", 0, end), data.rfind(b"\r", 0, end))


def _read_blocks(
    stream: pa.NativeFile, size: int, length: int = sys.maxsize
) -> Iterator[bytes]:
    """Yield blocks split just before line breaks, stopping at the first break at or after byte ``length``."""
    chunks = []
    while data := stream.read(size):
        if final_break := _LINE_BREAK.search(data, max(length, 0)):
            chunks.append(data[: final_break.start()])
            break
        length -= len(data)
        if (break_offset := _find_last_line_break(data, len(data))) >= 0:
            yield b"".join([*chunks, data[:break_offset]])
            chunks, data = [], data[break_offset:]
        chunks.append(data)
    yield b"".join(chunks)


def _read_header(stream: pa.NativeFile) -> tuple[bytes | None, int]:
    """Return the first non-blank line and the byte offset at which it ends."""
    offset = 0
    for block in _read_blocks(stream, 4096):
        block = block if offset else _BYTE_ORDER_MARK.sub(b"\n\n\n", block)
        if match := re.search(rb"\S[^\r\n]*", block):
            return (
                block[_find_last_line_break(block, match.start()) + 1 : match.end()],
                offset + match.end(),
            )
        offset += len(block)
    return None, offset


def _read_range(
    location: str, file_path: str, start: int, end: int, size: int
) -> Iterator[dict]:
    """Yield blocks of the lines whose preceding line break is in the byte range ``[start, end)``.

    Compressed files are not splittable, so their first range yields all lines.
    """
    with open_file(f"{location}/{file_path}") as file:
        header, header_end = _read_header(decompressed(file))
        stream = decompressed(file)
        row = {"file_path": file_path, "header": header}
        if not start:
            yield row | {"lines": b""}
        if stream is file:
            length = end - file.seek(max(start, header_end))
        else:
            stream.read(header_end)
            length = 0 if start else sys.maxsize
        for block in _read_blocks(stream, size, length):
            if first_break := _LINE_BREAK.search(block):
                yield row | {"lines": block[first_break.end() :]}


def read_csv_files(stage: Stage, files_df: DataFrame) -> DataFrame:
    """Parse the listed CSV files into the DataFrame that the other functions in this module take as input.

    Each row represents a block of lines, with its ``file_path``, the ``header`` fields, the fields of the
    ``accepted`` records, and the ``rejected`` records. Every file produces at least one row.
    """
    location = stage.folder
    split_bytes = SPLIT_BYTES.of(files_df)
    size = PART_BYTES.of(files_df)

    def read_splits(batches: Batches) -> Batches:
        splits = (
            (row["file_path"], row["start"], row["start"] + split_bytes)
            for row in rows_of(batches)
        )
        return rows_to_batches(
            (
                block
                for split in splits
                for block in _read_range(location, *split, size)
            ),
            _BLOCK_SCHEMA,
        )

    lines = F.filter(
        F.split(F.col("lines").cast("string"), "[\r\n]+"),
        lambda line: line.rlike(r"\S"),
    )
    records = F.transform(
        lines,
        lambda line: F.struct(line.alias("record"), split_fields(line).alias("fields")),
    )
    header = F.coalesce(
        split_fields(F.make_valid_utf8(F.col("header").cast("string"))), F.array()
    )
    blocks_df = spread(files_df, split=True).mapInArrow(
        read_splits, from_arrow_schema(_BLOCK_SCHEMA)
    )
    return add_optimizer_barrier(
        blocks_df.select("file_path", header.alias("header"), records.alias("records"))
    ).selectExpr(
        "file_path",
        "header",
        "filter(records.fields, fields -> size(fields) = size(header)) AS accepted",
        "filter(records, line -> size(line.fields) <> size(header)) AS rejected",
    )


def read_csv_text(stage: Stage, subfolders: Sequence[str]) -> DataFrame:
    """Parse all files in ``subfolders`` with :func:`read_csv_files`."""
    return read_csv_files(stage, stage.files(subfolders))


def _folder_column() -> Column:
    return F.substring_index("file_path", "/", 1).alias("folder")


def filter_by_subfolder(parsed_df: DataFrame, subfolder: str) -> DataFrame:
    return parsed_df.where(_folder_column() == subfolder)


def _header_names() -> Column:
    return F.expr("transform(header, name -> lower(name))")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ``file_path``, ``record``, ``field_count`` and ``header_count`` of each rejected record."""
    rejected_df = parsed_df.selectExpr(
        "file_path", "size(header) AS header_count", "inline(rejected)"
    )
    return rejected_df.selectExpr(
        "file_path", "record", "size(fields) AS field_count", "header_count"
    )


def copy_by_name(
    parsed_df: DataFrame,
    column_types: Mapping[str, str],
    path_column: str | None = None,
) -> DataFrame:
    """Select and cast the accepted records to ``column_types``, matching column names case-insensitively.

    Missing columns and values that can't be cast become null. Extra columns are dropped.
    If ``path_column`` is set, the source file path is added as the first column under that name.
    """
    headers_df = parsed_df.select(
        "file_path", "accepted", _header_names().alias("names")
    )
    target_names = F.lit([name.lower() for name in column_types]).cast("array<string>")
    indices = F.transform(
        target_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    accepted_df = headers_df.withColumn("places", indices).select(
        "file_path", "places", F.explode("accepted").alias("fields")
    )
    field_exprs = [
        f"get(fields, places[{index}]) AS {quoted(name)}"
        for index, name in enumerate(column_types)
    ]
    typed_cols = [
        cast_field(F.col(quoted(name)), data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    path_cols = [F.col("_file_path").alias(path_column)] if path_column else []
    return add_optimizer_barrier(
        accepted_df.selectExpr("file_path AS _file_path", *field_exprs)
    ).select(*path_cols, *typed_cols)


def _profile_columns(parsed_df: DataFrame) -> DataFrame:
    """For each file and column, find the types compatible with all its values and whether it contains nulls.

    Values are deduplicated within each block's row, so each distinct value is checked once per block.
    """
    expr = "transform(header, (name, place) -> (name, array_distinct(transform(accepted, f -> f[place])) AS values))"
    distinct_df = parsed_df.selectExpr(
        "file_path", f"posexplode({expr}) AS (position, field)"
    )
    type_masks_df = add_optimizer_barrier(
        distinct_df.select(
            "file_path",
            "position",
            "field.name",
            F.transform("field.values", fitting_types).alias("fits"),
        )
    )
    return type_masks_df.groupBy("file_path", "position", "name").agg(
        F.expr(
            "bit_and(aggregate(array_compact(fits), int(NULL), (both, fit) -> nvl(both & fit, fit))) AS types"
        ),
        F.expr("bool_or(exists(fits, fit -> fit IS NULL)) AS has_nulls"),
    )


def infer_file_schemas(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file and column, with the narrowest type compatible with all its values."""
    return _profile_columns(parsed_df).select(
        "file_path",
        (F.col("position") + 1).alias("column_position"),
        F.nullif("name", F.lit("")).alias("column_name"),
        narrowest_type(F.col("types")).alias("data_type"),
        "has_nulls",
    )


def infer_table_types(parsed_df: DataFrame) -> dict[str, dict[str, str]]:
    """Infer a merged schema for each subfolder, lower-casing column names and skipping unnamed columns.

    Raises ``ValueError`` if a header has duplicate names after lower-casing.
    """
    profiles_df = (
        _profile_columns(parsed_df)
        .where("name <> ''")
        .withColumn("name", F.lower("name"))
    )
    per_file_df = profiles_df.groupBy("file_path", "name").agg(
        F.bit_and("types").alias("types"),
        F.avg("position").alias("position"),
        F.count("*").alias("uses"),
    )
    per_table_df = per_file_df.groupBy(_folder_column(), "name").agg(
        narrowest_type(F.bit_and("types")).alias("data_type"),
        F.avg("position").alias("position"),
        F.expr("min(file_path) FILTER (WHERE uses > 1) AS collides_in"),
    )
    columns = per_table_df.orderBy("position", "name").limit(MAX_COLUMNS + 1).collect()
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"the staged files name more than {MAX_COLUMNS} columns")
    table_types: dict[str, dict[str, str]] = {}
    for column in columns:
        if column.collides_in:
            raise ValueError(
                f"header names of {column.collides_in} collide when lower-cased: {column.name!r}"
            )
        table_types.setdefault(column.folder, {})[column.name] = column.data_type
    return table_types


def validate_files(
    stage: Stage, expected_schemas: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Validate each file against the expected schema of its subfolder, without loading it into a table."""
    parsed_df = read_csv_text(stage, list(expected_schemas))
    target_schemas = [
        F.when(
            _folder_column() == folder,
            F.map_from_arrays(F.lit(list(schema)), F.lit(list(schema.values()))),
        )
        for folder, schema in expected_schemas.items()
    ]
    blocks_df = parsed_df.withColumns(
        {"names": _header_names(), "target": F.coalesce(*target_schemas)}
    )
    blocks_df = add_optimizer_barrier(
        blocks_df.withColumn("types", F.expr("transform(names, name -> target[name])"))
    )

    def get_invalid_value(field: Column, data_type: Column) -> Column:
        type_names = sorted(
            {name for schema in expected_schemas.values() for name in schema.values()}
        )
        is_valid = F.coalesce(
            *[
                F.when(data_type == name, cast_field(field, name).isNotNull())
                for name in type_names
            ]
        )
        return F.when(~is_valid, cast_field(field))

    bad_values = F.flatten(
        F.transform(
            "accepted", lambda fields: F.zip_with(fields, "types", get_invalid_value)
        )
    )
    return blocks_df.groupBy(
        "file_path",
        F.expr("array_sort(array_except(map_keys(target), names)) AS missing_columns"),
        F.expr(
            "array_sort(array_except(array_remove(names, ''), map_keys(target))) AS extra_columns"
        ),
    ).agg(
        F.expr("sum(size(accepted)) AS accepted_records"),
        F.expr("sum(size(rejected)) AS rejected_records"),
        F.sum(F.size(F.array_compact(bad_values))).alias("bad_values"),
    )
