"""Tests for ARC parsing and ARC-to-WARC conversion, using synthetic valid and corrupt archives."""

import base64
import gzip
import hashlib
import uuid
import zlib

from cupel.llm.arc import read_arc, scan_archives
from cupel.llm.warc import convert_to_warc, read_warc
from tests.support import assert_same_rows, rows

DDL = "path string, content binary"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Contains bytes that look like a record terminator followed by a new header line.
PAYLOAD_WITH_FAKE_HEADER = b"\x00\xff\r\n\r\n\nhttp://example.com/fake 192.0.2.1 19990101000000 text/html 3\nabc\n"


def make_arc_record(
    url: str, block: bytes, date: str = "19961104142103", more: str = ""
) -> bytes:
    return (
        f"{url} 192.0.2.7 {date} text/html{more} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://a.arc",
        b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n",
    ),
    make_arc_record(
        "http://example.com/a b",
        HTTP_HEADER + PAYLOAD_WITH_FAKE_HEADER,
        date="20000101000000",
    ),
    make_arc_record(
        "ftp://example.com/file", PAYLOAD_WITH_FAKE_HEADER, date="199611041421"
    ),
    make_arc_record("http://example.com/empty", HTTP_HEADER),
]
ARC_V2_RECORDS = [
    make_arc_record("filedesc://b.arc", b"2 0 Example\n", more=" 200 - - 0 b.arc"),
    make_arc_record(
        "http://example.com/earlier",
        HTTP_HEADER + PAYLOAD_WITH_FAKE_HEADER,
        more=" 302 fac06 http://example.com/to 77 b.arc",
    ),
    make_arc_record("http://example.com/void", HTTP_HEADER, more=" 200 - - 300 b.arc"),
    make_arc_record(
        "http://example.com/long",
        HTTP_HEADER + b"long " * 10**6,
        more=" 200 - - 400 b.arc",
    ),
]


def test_parses_headers_by_version_and_blocks_by_declared_length(frame):
    archives = [
        ("a", b"".join(ARC_V1_RECORDS)),
        ("b", b"".join(map(gzip.compress, ARC_V2_RECORDS[:2]))),
        ("c", b""),
        ("d", None),
    ]
    records = read_arc(frame(DDL, archives)).filter("url NOT LIKE 'filedesc:%'")
    expected = [
        (
            1,
            "http://example.com/a b",
            None,
            None,
            HTTP_HEADER,
            PAYLOAD_WITH_FAKE_HEADER,
        ),
        (1, "ftp://example.com/file", None, None, b"", PAYLOAD_WITH_FAKE_HEADER),
        (1, "http://example.com/empty", None, None, HTTP_HEADER, b""),
        (
            2,
            "http://example.com/earlier",
            "302",
            "http://example.com/to",
            HTTP_HEADER,
            PAYLOAD_WITH_FAKE_HEADER,
        ),
    ]
    assert_same_rows(
        records.select("version", "url", "status", "location", "http_head", "payload"),
        expected,
    )


def test_converted_files_round_trip_ids_dates_types_and_digests(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (tmp_path / "in/b.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    output_dir = str(tmp_path / "out put")
    report = convert_to_warc(
        scan_archives(spark, str(tmp_path / "in")), output_dir, min_revisit_bytes=1
    )
    records = read_warc(scan_archives(spark, output_dir)).collect()

    assert_same_rows(
        [(row.url, row.record_type, row.date, row.payload_digest) for row in records],
        [
            *[(None, "warcinfo", "1996-11-04T14:21:03Z", None)] * 2,
            (
                "http://example.com/a%20b",
                "revisit",
                "2000-01-01T00:00:00Z",
                sha1(PAYLOAD_WITH_FAKE_HEADER),
            ),
            (
                "ftp://example.com/file",
                "resource",
                "1996-11-04T14:21:00Z",
                sha1(PAYLOAD_WITH_FAKE_HEADER),
            ),
            ("http://example.com/empty", "response", "1996-11-04T14:21:03Z", sha1(b"")),
            (
                "http://example.com/earlier",
                "response",
                "1996-11-04T14:21:03Z",
                sha1(PAYLOAD_WITH_FAKE_HEADER),
            ),
            ("http://example.com/void", "response", "1996-11-04T14:21:03Z", sha1(b"")),
            (
                "http://example.com/long",
                "response",
                "1996-11-04T14:21:03Z",
                sha1(b"long " * 10**6),
            ),
        ],
    )
    assert all(
        row.block_digest == sha1(row.http_head + row.payload) and not row.problem
        for row in records
    )
    (revisit,) = (row for row in records if row.refers_to)
    assert revisit.payload == b""
    assert [row.url for row in records if row.record_id == revisit.refers_to] == [
        "http://example.com/earlier"
    ]

    for row in report.collect():
        assert (
            row.record_id
            == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{row.path}#{row.position}').urn}>"
        )
        (warc_path,) = tmp_path.glob(f"out put/*/{row.warc_file}")
        gzip_member = zlib.decompressobj(31).decompress(
            warc_path.read_bytes()[row.warc_offset :]
        )
        assert gzip_member.startswith(b"WARC/1.1\r\n") and gzip_member.endswith(
            b"\r\n\r\n"
        )
        assert f"WARC-Record-ID: {row.record_id}".encode() in gzip_member


def test_reports_corrupt_records_and_converts_valid_ones(spark, frame, tmp_path):
    valid_record = make_arc_record("http://example.com/good", HTTP_HEADER + b"good")
    corrupt_archives = [
        ("noise", ARC_V1_RECORDS[0] + b"stray\n\nlines\n" + valid_record),
        ("cut", ARC_V1_RECORDS[0] + valid_record[:-3]),
        (
            "date",
            ARC_V1_RECORDS[0]
            + make_arc_record(
                "http://example.com/when", HTTP_HEADER, date="19961304142103"
            ),
        ),
        ("mixed", ARC_V2_RECORDS[0] + valid_record),
        ("gzip", gzip.compress(ARC_V1_RECORDS[0]) + gzip.compress(valid_record)[:20]),
    ]
    edge_cases = [corrupt_archives[0], (None, valid_record), ("null", None)]
    archives = frame(
        f"{DDL}, position int", [(*row, 0) for row in corrupt_archives + edge_cases]
    )
    report = convert_to_warc(archives, str(tmp_path))
    errors = [
        "no header line",
        "shorter than declared",
        "impossible date",
        "no header line of version 2",
    ]
    expected = zip(dict(corrupt_archives), [*errors, "broken compression"])
    assert_same_rows(
        report.filter("problem IS NOT NULL").select("path", "problem"), expected
    )
    written = read_warc(scan_archives(spark, str(tmp_path))).filter(
        "record_type != 'warcinfo'"
    )
    assert rows(written.select("payload")) == [(b"good",)]


def test_corrupt_warc_file_ends_with_error_row(frame):
    valid_record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    records = read_warc(
        frame(
            DDL,
            [
                ("a", valid_record + valid_record[:-5]),
                ("b", b"no archive"),
                ("c", None),
            ],
        )
    )
    expected = [
        ("a", b"ok", None),
        ("a", None, "shorter than declared"),
        ("b", None, "no record header"),
    ]
    assert_same_rows(records.select("path", "payload", "problem"), expected)


def test_empty_input_produces_empty_output(spark, frame, tmp_path):
    assert convert_to_warc(frame(DDL, []), str(tmp_path)).isEmpty()
    assert read_warc(scan_archives(spark, str(tmp_path))).isEmpty()
