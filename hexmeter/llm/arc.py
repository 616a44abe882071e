"""Reader for the legacy ARC web archive format, versions 1 and 2, uncompressed or gzipped.

A record consists of a header line, a content block whose length is the header's last field, and a newline. The first
record describes the file and starts with the version, which determines the fields of the other header lines.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hexmeter.task_rows import Batches, rows_to_batches, rows_of

# Header line patterns by version. Version 1: URL, IP address, date, content type and length. Version 2 adds the result
# code, checksum, location, offset and file name before the length. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS = rb"(?P<url>.+?) (?P<ip_address>\S+) (?P<date>\d{12}|\d{14,17}) (?P<content_type>.*?)"
HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + rb" (?P<length>\d+)\r?\n"),
    2: re.compile(
        _COMMON_FIELDS
        + rb" (?P<status>\S+) (?P<checksum>\S+) \S+ \S+ \S+ (?P<length>\d+)\r?\n"
    ),
}
HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
GZIP_MAGIC = b"\x1f\x8b"

CAPTURE_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "arc_version": pa.int32(),
        "url": pa.string(),
        "ip_address": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "http_header": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.binary(),
        "error": pa.string(),
    }
)


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length can't cause an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, 16 << 20)))
        if not chunks[-1]:
            raise ValueError("the archive ends before the declared length of a record")
        length -= len(chunks[-1])
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP header (including the closing blank line; empty for other protocols) and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = match.end() if (match := HTTP_HEADER_END.search(block)) else len(block)
    return block[:header_end], block[header_end:]


def _parse_header(line: bytes, version: int) -> dict[str, str]:
    if not (match := HEADER_PATTERNS[version].fullmatch(line)):
        raise ValueError(f"not a header line of ARC version {version}")
    return {
        name: value.decode(errors="replace").replace("\r", " ")
        for name, value in match.groupdict().items()
    }


def _read_version(stream: BinaryIO, line: bytes) -> int:
    block = read_exactly(stream, int(_parse_header(line, 1)["length"]))
    if block[:2] not in (b"1 ", b"2 "):
        raise ValueError("unknown ARC version")
    return int(block[:1])


def _read_capture(stream: BinaryIO, line: bytes, version: int | None) -> dict:
    if version is None:
        raise ValueError("the archive doesn't start with a version block")
    header = _parse_header(line, version)
    http_header, payload = split_http(read_exactly(stream, int(header["length"])))
    if stream.readline(2).strip():
        raise ValueError("a record goes on beyond its declared length")
    date = header["date"].ljust(14, "0")
    return {
        "arc_version": version,
        "url": header["url"].replace(" ", "%20"),
        "ip_address": header["ip_address"],
        "date": datetime.fromisoformat(f"{date[:8]}T{date[8:14]}").isoformat() + "Z",
        "content_type": header["content_type"],
        "http_header": http_header,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha256": hashlib.sha256(payload).digest(),
    }


def parse_archive(path: str, content: bytes) -> Iterator[dict]:
    """Yield the captures in an archive. At the first corrupt record, yield one row with an ``error`` and stop."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    version, offset = None, 0
    try:
        while line := stream.readline():
            if line.startswith(b"filedesc://"):
                version = _read_version(stream, line)
            elif line.strip():
                yield {"archive": path, "offset": offset} | _read_capture(
                    stream, line, version
                )
            offset = stream.tell()
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"archive": path, "offset": offset, "error": str(error)}


def _parse_archive_batches(batches: Batches) -> Batches:
    archives = (
        parse_archive(row["path"] or "", row["content"] or b"")
        for row in rows_of(batches)
    )
    return rows_to_batches(
        (capture for archive in archives for capture in archive), CAPTURE_SCHEMA
    )


def parse_archives(archives_df: DataFrame) -> DataFrame:
    """Parse archives (``path``, ``content``) into one row per record; ``offset`` is in uncompressed bytes."""
    return archives_df.select("path", "content").mapInArrow(
        _parse_archive_batches, from_arrow_schema(CAPTURE_SCHEMA)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read ARC files recursively, one row per file because the format has no index. Crawlers cap files at 100 MB."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{arc,arc.gz}"
    )
    return reader.load(folder).select("path", "content")
