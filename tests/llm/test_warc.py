from __future__ import annotations

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from hexmeter.llm.arc import parse_archive, read_archives
from hexmeter.llm.warc import (
    convert_archives,
    parse_warc,
    read_converted_records,
    resolve_revisits,
)
from tests.compare import assert_rows_equal

ARCHIVE_SCHEMA = "path string, content binary"

# Synthetic archives, handwritten to follow the ARC specification.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-type: text/html\r\n\r\n"
ARC_V1_HEADER = (
    b"filedesc://one.arc 0 19960923142103 text/plain 67\n"
    b"1 0 Tests\nURL IP-address Archive-date Content-type Archive-length\n\n"
)
ARC_V2_CONTENT = (
    b"filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc 112\n"
    b"2 0 Tests\n"
    b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n\n"
    b"http://example.org/a b 192.0.2.7 199611041421 text/html; charset=x 200 fac0 - 187 two.arc 46\n"
    + HTTP_HEADER
    + b"hi\n"
    b"ftp://example.org/f 192.0.2.7 19961104142103 no-type - - - 320 two.arc 4\nf\n\nf\n"
)


def record(url_path: object, payload: bytes, year: int = 2001) -> bytes:
    block = HTTP_HEADER + payload
    return (
        f"http://example.org/{url_path} 192.0.2.1 {year}0203040506 text/html {len(block)}\n".encode()
        + block
        + b"\n"
    )


def test_converts_gzipped_v1_and_uncompressed_v2_to_equivalent_warc_records(
    spark, tmp_path
):
    nested_payload = record("inner", b"\x00\xff") + b"\r\n\r\nWARC/1.1\r\n"
    (tmp_path / "arc").mkdir()
    members = map(
        gzip.compress, [ARC_V1_HEADER, record(1, nested_payload), record(2, b"")]
    )
    (tmp_path / "arc/one.arc.gz").write_bytes(b"".join(members))
    (tmp_path / "arc/two.arc").write_bytes(ARC_V2_CONTENT)
    runs = []
    for output_dir in (f"{tmp_path}/first run", f"{tmp_path}/second run"):
        assert (
            convert_archives(
                read_archives(spark, f"{tmp_path}/arc"), output_dir
            ).damaged.collect()
            == []
        )
        runs.append(
            {
                row.url: row
                for row in read_converted_records(spark, output_dir).collect()
            }
        )
    expected = [
        (
            "http://example.org/1",
            "response",
            "2001-02-03T04:05:06Z",
            HTTP_HEADER,
            nested_payload,
        ),
        ("http://example.org/2", "response", "2001-02-03T04:05:06Z", HTTP_HEADER, b""),
        (
            "http://example.org/a%20b",
            "response",
            "1996-11-04T14:21:00Z",
            HTTP_HEADER,
            b"hi",
        ),
        ("ftp://example.org/f", "resource", "1996-11-04T14:21:03Z", b"", b"f\n\nf"),
    ]
    actual = [
        (url, row.record_type, row.date, row.http_header, row.payload)
        for url, row in runs[0].items()
    ]
    assert_rows_equal(actual, expected)
    assert all(
        row.payload_digest == hashlib.sha1(row.payload).hexdigest()
        for row in runs[0].values()
    )
    assert runs[0]["ftp://example.org/f"].headers["warc-ip-address"] == "192.0.2.7"
    first_ids, second_ids = (
        {row.record_id: url for url, row in run.items()} for run in runs
    )
    assert first_ids == second_ids and len(first_ids) == 4


def test_large_payload_dedup_keeps_latest_copy_and_writes_revisit_records(
    spark, table, tmp_path, any_limits
):
    payloads = [b"h" * 1000] * 400 + [b"s" * 999] * 2 + [b"long" * 1_000_000]
    records = [record(i, payload, 1600 + i) for i, payload in enumerate(payloads)]
    archives_df = table(
        ARCHIVE_SCHEMA,
        *(
            (f"{part}.arc", ARC_V1_HEADER + b"".join(records[part::3]))
            for part in range(3)
        ),
    )
    result = convert_archives(
        archives_df.withColumn("payload", F.lit("clash")),
        str(tmp_path),
        file_bytes=20_000,
    )
    assert result.files.count() > 3
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(
        next(tmp_path.glob("*.warc.gz")).read_bytes()
    )
    page = F.substring_index("url", "/", -1).cast("int")
    actual_df = resolve_revisits(
        read_converted_records(spark, str(tmp_path)),
        page=page,
        size=F.length("payload"),
    )
    expected = [("revisit", i, 0, 399, 1000) for i in range(399)]
    expected += [("response", i, len(payloads[i]), None, None) for i in range(399, 403)]
    assert_rows_equal(
        actual_df.selectExpr(
            "* EXCEPT (original)", "original.page AS of", "original.size AS full"
        ),
        expected,
    )


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    ("tail", "error"),
    [
        (record(2, b"cut off")[:-4], "ends before"),
        (
            record(2, b"too long").replace(b"long", b"looooong"),
            "beyond its declared length",
        ),
        (b"no header line\n", "not a header line"),
        (record(2, b"").replace(b"0203", b"1399"), "month"),
        (ARC_V1_HEADER.replace(b"\n1 0", b"\n3 0"), "unknown ARC version"),
    ],
)
def test_parse_archive_reports_corruption_and_keeps_preceding_records(tail, error):
    valid_prefix = ARC_V1_HEADER + record(1, b"fine")
    valid_row, error_row = parse_archive("a.arc", valid_prefix + tail)
    assert (
        valid_row["payload"] == b"fine"
        and error_row["offset"] == len(valid_prefix)
        and error in error_row["error"]
    )


def test_handles_null_empty_truncated_and_duplicate_archives_and_empty_input(
    spark, table, tmp_path
):
    archives = [(None, ARC_V2_CONTENT), ("null.arc", None), ("empty.arc", b"")]
    archives += [("cut.arc.gz", gzip.compress(ARC_V2_CONTENT)[:20])]
    archives += [("twice.arc", ARC_V1_HEADER + record(1, b"x" * 2000))] * 2
    result = convert_archives(table(ARCHIVE_SCHEMA, *archives), f"{tmp_path}/odd")
    assert_rows_equal(result.damaged.select("archive", "offset"), [("cut.arc.gz", 0)])
    assert (
        read_converted_records(spark, f"{tmp_path}/odd")
        .filter("length(payload) > 0")
        .count()
        == 4
    )
    assert (
        convert_archives(table(ARCHIVE_SCHEMA), f"{tmp_path}/none").files.collect()
        == []
    )
    assert read_converted_records(spark, f"{tmp_path}/none").collect() == []


def test_parse_warc_validates_block_digest(table, tmp_path):
    convert_archives(
        table(ARCHIVE_SCHEMA, ("a.arc", ARC_V1_HEADER + record(1, b"some words"))),
        str(tmp_path),
    )
    content = gzip.decompress(next(tmp_path.glob("*.warc.gz")).read_bytes())
    assert [row["record_type"] for row in parse_warc(io.BytesIO(content), "a")] == [
        "warcinfo",
        "response",
    ]
    with pytest.raises(ValueError, match="damaged"):
        list(parse_warc(io.BytesIO(content.replace(b"some words", b"same words")), "a"))
