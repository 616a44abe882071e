"""Convert ARC archives to WARC 1.1 files with revisit records for duplicate payloads, and read WARC files.

Each task writes its own files, one gzip member per record. The ``files`` manifest table in the same folder lists only
the output of successful task attempts, so orphaned files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from io import BufferedReader
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hexmeter import folders
from hexmeter.llm.arc import GZIP_MAGIC, parse_archives, read_exactly, split_http
from hexmeter.llm.corpus import checkpoint_to_parquet
from hexmeter.operators.joins import lookup_join
from hexmeter.session import get_task_slots
from hexmeter.task_files import create_file, open_file
from hexmeter.task_rows import Batches, rows_to_batches, rows_of

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE = "application/http; msgtype=response"
WARCINFO = b"software: hexmeter\r\nformat: WARC File Format 1.1\r\ndescription: converted from ARC\r\n"

# Placeholders that ARC headers use for an unknown IP address or content type.
UNKNOWN_FIELD_VALUES = ("", "-", "0", "0.0.0.0", "no-type")

BYTES_PER_READ_TASK = 64 << 20

MANIFEST_SCHEMA = pa.schema(
    {"name": pa.string(), "n_records": pa.int64(), "size_bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_digest": pa.string(),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


class ConversionResult(NamedTuple):
    files: DataFrame
    # The ``archive``, ``offset`` and ``error`` of each parse failure that stopped an archive from being read further.
    damaged: DataFrame


def extract_http_field(name: str) -> Column:
    """Extract a field from the ``http_header`` of a capture or record, or null if it is missing or empty."""
    header = F.decode("http_header", "ISO-8859-1")
    return F.nullif(
        F.regexp_extract(header, rf"(?im)^\Q{name}\E:[ \t]*(.*?)[ \t]*$", 1), F.lit("")
    )


def _compute_digest(content: bytes) -> str:
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def _make_record_id(capture: dict) -> str:
    """Build a deterministic record ID, so a revisit can reference its original without reading that record."""
    name = (
        f"{capture['archive']}#{capture['offset']} {capture['date']} {capture['url']}"
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialise_record(headers: dict[str, str | None], block: bytes) -> bytes:
    all_headers = headers | {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _convert_capture(capture: dict) -> bytes:
    http_header = capture["http_header"]
    original = capture["original"]
    known_fields = {
        name: capture[name]
        for name in ("ip_address", "content_type")
        if capture[name] not in UNKNOWN_FIELD_VALUES
    }
    headers = {
        "WARC-Type": (
            "response"
            if http_header or capture["url"].startswith("dns:")
            else "resource"
        ),
        "WARC-Record-ID": _make_record_id(capture),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-IP-Address": known_fields.get("ip_address"),
        "WARC-Payload-Digest": _compute_digest(capture["payload"]),
        "Content-Type": (
            HTTP_RESPONSE
            if http_header
            else known_fields.get("content_type", "application/octet-stream")
        ),
    }
    if original is None or _make_record_id(original) == headers["WARC-Record-ID"]:
        return _serialise_record(headers, http_header + capture["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _make_record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return _serialise_record(headers | revisit_headers, http_header)


def _write_file(
    folder: str,
    first_capture: dict,
    remaining_captures: Iterable[dict],
    file_bytes: int,
    level: int,
) -> dict:
    file_id, n_records = uuid.uuid4(), 0
    name = f"{file_id.hex}.warc.gz"
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{file_id.urn}>",
        "WARC-Date": first_capture["date"],
    }
    warcinfo_headers |= {
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with create_file(f"{folder}/{name}") as stream:
        size_bytes = stream.write(
            gzip.compress(_serialise_record(warcinfo_headers, WARCINFO), level, mtime=0)
        )
        for capture in chain([first_capture], remaining_captures):
            size_bytes += stream.write(
                gzip.compress(_convert_capture(capture), level, mtime=0)
            )
            n_records += 1
            if size_bytes >= file_bytes:
                break
    return {"name": name, "n_records": n_records, "size_bytes": size_bytes}


def _write(batches: Batches, folder: str, file_bytes: int, level: int) -> Batches:
    captures = rows_of(batches)
    return rows_to_batches(
        (_write_file(folder, first, captures, file_bytes, level) for first in captures),
        MANIFEST_SCHEMA,
    )


def convert_archives(
    archives: DataFrame,
    folder: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    gzip_level: int = 1,
) -> ConversionResult:
    """Convert ARC ``archives`` (columns ``path`` and ``content``) to WARC files in a new ``folder``.

    Record IDs are derived from the archive, offset, URL and date. HTTP and DNS captures become response records and
    all others resource records, with SHA-1 block and payload digests. Payloads of at least ``min_revisit_bytes`` are
    deduplicated by SHA-256: the capture with the highest ``precedence`` keeps its payload and the rest become revisit
    records. ``precedence`` is an expression over :data:`~hexmeter.llm.arc.CAPTURE_SCHEMA` and defaults to the date;
    nulls rank lowest, and ties go to the later archive and offset. Only digests are compared, so payloads are shuffled
    only if there are too many duplicate digests to broadcast.

    Null and empty archives produce no records, and a null path is treated as empty. A corrupt archive is converted up
    to the parse error, which is reported. Duplicate input rows produce duplicate records. Payloads may be empty or of
    any length, extra columns are ignored, and empty input produces no files.
    """
    spark = archives.sparkSession
    folder = folders.qualify_path(spark, folder)
    parsed = checkpoint_to_parquet(parse_archives(archives), "captures")
    captures = parsed.where("error IS NULL")
    rank = F.struct(
        (F.col("date") if precedence is None else precedence).alias("rank"),
        "archive",
        "offset",
    )
    capture_key = F.struct("archive", "offset", "date", "url")
    originals = (
        captures.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_sha256")
        .agg(
            F.count("*").alias("copies"), F.max_by(capture_key, rank).alias("original")
        )
        .where("copies > 1")
    )
    write_partition = partial(
        _write, folder=folder, file_bytes=file_bytes, level=gzip_level
    )
    manifest = lookup_join(captures, originals, ["payload_sha256"]).mapInArrow(
        write_partition, from_arrow_schema(MANIFEST_SCHEMA)
    )
    manifest.write.parquet(f"{folder}/files")
    return ConversionResult(
        _read_manifest(spark, folder),
        parsed.where("error IS NOT NULL").select("archive", "offset", "error"),
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).parquet(
        f"{folder}/files"
    )


def _sha1_to_hex(labelled_digest: str | None) -> str | None:
    algorithm, _, value = (labelled_digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def parse_warc(stream: BinaryIO, path: str) -> Iterator[dict]:
    """Yield the records of an uncompressed WARC stream, validating framing and SHA-1 block digests."""
    while line := stream.readline():
        headers = _read_headers(stream)
        if (
            not line.startswith(b"WARC/")
            or not headers.get("content-length", "").isdigit()
        ):
            raise ValueError(f"{path}: not the header of a WARC record")
        block = read_exactly(stream, int(headers["content-length"]))
        actual_digest = hashlib.sha1(block, usedforsecurity=False).hexdigest()
        if stream.read(4) != b"\r\n\r\n" or _sha1_to_hex(
            headers.get("warc-block-digest")
        ) not in (None, actual_digest):
            raise ValueError(
                f"{path}: record {headers.get('warc-record-id')} is damaged"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        http_header, payload = split_http(block) if is_http else (b"", block)
        yield {
            "file": path,
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "refers_to_id": headers.get("warc-refers-to"),
            "url": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "headers": headers,
            "payload_digest": _sha1_to_hex(headers.get("warc-payload-digest")),
            "http_header": http_header,
            "payload": payload,
        }


def _read_file(location: str) -> Iterator[dict]:
    with open_file(location) as raw:
        is_gzipped = raw.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        raw.seek(0)
        stream = pa.input_stream(raw, compression="gzip" if is_gzipped else None)
        yield from parse_warc(BufferedReader(stream, 1 << 20), location)


def _read(batches: Batches) -> Batches:
    return rows_to_batches(
        (record for row in rows_of(batches) for record in _read_file(row["location"])),
        RECORD_SCHEMA,
    )


def read_warc_files(files: DataFrame) -> DataFrame:
    """Stream records from plain or gzipped WARC files, listed by fully qualified ``location`` and ``size_bytes``."""
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    n_partitions = max(
        get_task_slots(files.sparkSession), total_bytes // BYTES_PER_READ_TASK
    )
    return (
        files.select("location")
        .repartition(n_partitions)
        .mapInArrow(_read, from_arrow_schema(RECORD_SCHEMA))
    )


def read_converted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by :func:`convert_archives`, excluding ``warcinfo`` records."""
    folder = folders.qualify_path(spark, folder)
    files = _read_manifest(spark, folder).withColumn(
        "location", F.concat(F.lit(f"{folder}/"), "name")
    )
    return read_warc_files(files).where("record_type != 'warcinfo'")


def resolve_revisits(records: DataFrame, **columns: Column) -> DataFrame:
    """Select each record's type and ``columns``, plus an ``original`` struct with the revisited record's ``columns``."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    projected = checkpoint_to_parquet(
        records.select("record_type", "record_id", "refers_to_id", *aliased_columns),
        "records",
    )
    originals = (
        projected.select(
            F.col("record_id").alias("refers_to_id"),
            F.struct(*columns).alias("original"),
        )
        .join(projected.select("refers_to_id").distinct(), "refers_to_id")
        .dropDuplicates(["refers_to_id"])
    )
    return lookup_join(projected, originals, ["refers_to_id"]).drop(
        "record_id", "refers_to_id"
    )
