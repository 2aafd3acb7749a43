"""Tests for ARC to WARC conversion. All captures and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.errors import OutputExistsError
from tallymill.llm.archive_records import CorruptRecord, parse_arc, parse_warc, to_warc
from tallymill.llm.archives import convert_archives, read_warc
from tests.support import rows, write_files

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload containing bytes that look like ARC and WARC records.
EDGE_CASE_PAYLOAD = b"\xff\0\nhttp://x.example/ 1.2.3.4 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"


def make_arc_record(version, url, block, date=b"19961104142103", address=b"192.0.2.1"):
    v2_fields = (
        b"200 0cc175b9c0f1b6a831c399e269772661 - 209 old.arc " if version == 2 else b""
    )
    return b"%b %b %b text/html %b%d\n%b\n" % (
        url,
        address,
        date,
        v2_fields,
        len(block),
        block,
    )


def make_arc_file(version, *captures):
    block = b"%d 0 Example Archive\nURL IP-address ...\n" % version
    version_block = make_arc_record(
        version, b"filedesc://old.arc", block, address=b"0.0.0.0"
    )
    return [
        version_block,
        *(make_arc_record(version, *capture) for capture in captures),
    ]


def parse_arc_chunks(*chunks):
    return list(parse_arc(io.BufferedReader(io.BytesIO(b"".join(chunks)))))


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def test_version_block_sets_format_of_subsequent_records():
    records = parse_arc_chunks(
        *make_arc_file(
            1, (b"http://a.example/with space", HTTP_OK_HEADER + EDGE_CASE_PAYLOAD)
        ),
        *make_arc_file(2, (b"http://b.example/a b c", b"", b"199701021530")),
    )
    assert [
        (record.url, record.date.isoformat(), record.block) for record in records[1::2]
    ] == [
        (
            b"http://a.example/with space",
            "1996-11-04T14:21:03",
            HTTP_OK_HEADER + EDGE_CASE_PAYLOAD,
        ),
        (b"http://b.example/a b c", "1997-01-02T15:30:00", b""),
    ]


@pytest.mark.parametrize("version", [1, 2])
def test_parses_content_type_with_spaces_between_parameters(version):
    content_type = 'text/plain; charset="utf-8"; format=flowed'
    version_block, capture = make_arc_file(version, (b"ftp://a.example/f", b"x"))
    record = parse_arc_chunks(
        version_block, capture.replace(b"text/html", content_type.encode())
    )[1]
    assert (record.url, record.block) == (b"ftp://a.example/f", b"x")
    assert to_warc(record, "old.arc").fields["Content-Type"] == content_type


def test_parses_folded_warc_header_as_single_value():
    header = b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nContent-Length: 1\r\nX-Note: a\r\n\tb: c\r\n"
    (record,) = parse_warc(io.BytesIO(header + b"\r\nx\r\n\r\n"))
    assert record.fields == {
        "warc-type": "resource",
        "content-length": "1",
        "x-note": "a b: c",
    }
    assert record.payload == b"x"


def test_converted_record_matches_expected_bytes():
    converted = to_warc(
        parse_arc_chunks(
            *make_arc_file(1, (b"http://a.example/caf\xe9 1", HTTP_OK_HEADER + b"hi"))
        )[1],
        "old.arc",
    )
    record_id = converted.fields["WARC-Record-ID"]
    assert record_id.startswith("<urn:uuid:")
    header = (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {record_id}\r\n"
        "WARC-Date: 1996-11-04T14:21:03Z\r\nContent-Type: application/http; msgtype=response\r\n"
        f"WARC-Target-URI: http://a.example/caf%E9%201\r\nWARC-Payload-Digest: {sha1(b'hi')}\r\n"
        f"WARC-IP-Address: 192.0.2.1\r\nWARC-Block-Digest: {sha1(HTTP_OK_HEADER + b'hi')}\r\n"
        "Content-Length: 35\r\n\r\n"
    )
    assert converted.encode() == header.encode() + HTTP_OK_HEADER + b"hi\r\n\r\n"
    with pytest.raises(ValueError, match="cut short"):
        list(parse_warc(io.BytesIO(converted.encode()[:-6])))


@pytest.mark.parametrize(
    "damaged",
    [
        b"no header\nnor this\n",
        make_arc_record(1, b"http://a.example/", b"x", date=b"19961341000000"),
        b"http://a.example/ 192.0.2.1 19961104142103 text/html 2\nlonger than declared\n",
    ],
)
def test_parsing_resumes_after_corrupt_record(damaged):
    records = parse_arc_chunks(
        *make_arc_file(1), damaged, make_arc_record(1, b"http://b.example/", b"fine")
    )
    assert [isinstance(record, CorruptRecord) for record in records] == [
        False,
        True,
        False,
    ]
    assert records[1].offset == len(make_arc_file(1)[0]) and records[2].block == b"fine"


def test_round_trip_deduplicates_payloads(spark, tmp_path, as_if_large):
    long_page = b"<p>long</p>" * 300_000
    older_arc = make_arc_file(
        1,
        (b"http://a.example/", HTTP_OK_HEADER + EDGE_CASE_PAYLOAD),
        (b"ftp://a.example/f", EDGE_CASE_PAYLOAD),
    )
    newer_arc = make_arc_file(
        2,
        *[(b"http://b.example/", HTTP_OK_HEADER + EDGE_CASE_PAYLOAD, b"20010203040506")]
        * 120,
        (b"http://c.example/", HTTP_OK_HEADER + long_page),
        (b"http://d.example/", HTTP_OK_HEADER),
        (b"http://e.example/", HTTP_OK_HEADER),
    )
    files = {
        "z/early.arc": b"".join(older_arc),
        "late.arc.gz": b"".join(map(gzip.compress, newer_arc)),
        "empty.arc": b"",
        "notes.txt": b"no archive",
    }
    input_dir = write_files(tmp_path / "in", files)
    report_df = convert_archives(
        spark, input_dir, tmp_path / "out", min_revisit_bytes=1
    )
    assert rows(report_df) == [
        ("empty.arc", 0, 0, 0),
        ("late.arc.gz", 124, 120, 0),
        ("z/early.arc", 3, 0, 0),
    ]

    records = read_warc(spark, tmp_path / "out").collect()
    assert len({row.record_id for row in records}) == len(records) == 127
    uri_by_id = {row.record_id: row.uri for row in records}
    assert {
        (
            row.uri,
            row.record_type,
            bytes(row.payload),
            row.payload_digest,
            uri_by_id.get(row.refers_to),
        )
        for row in records
        if row.record_type != "warcinfo"
    } == {
        (
            "http://a.example/",
            "response",
            EDGE_CASE_PAYLOAD,
            sha1(EDGE_CASE_PAYLOAD),
            None,
        ),
        (
            "ftp://a.example/f",
            "resource",
            EDGE_CASE_PAYLOAD,
            sha1(EDGE_CASE_PAYLOAD),
            None,
        ),
        (
            "http://b.example/",
            "revisit",
            b"",
            sha1(EDGE_CASE_PAYLOAD),
            "http://a.example/",
        ),
        ("http://c.example/", "response", long_page, sha1(long_page), None),
        ("http://d.example/", "response", b"", sha1(b""), None),
        ("http://e.example/", "response", b"", sha1(b""), None),
    }

    convert_archives(spark, input_dir, tmp_path / "again", min_revisit_bytes=1)
    first_path, second_path = (
        (tmp_path / run / "late.arc.gz.warc.gz") for run in ("out", "again")
    )
    assert first_path.read_bytes() == second_path.read_bytes()
    with pytest.raises(OutputExistsError):
        convert_archives(spark, input_dir, tmp_path / "out")


def test_precedence_selects_record_that_keeps_payload(spark, tmp_path):
    captures = [
        (b"http://a.example/" + b"x" * size, HTTP_OK_HEADER) for size in (1, 3, 2)
    ]
    input_dir = write_files(
        tmp_path / "in", {"a.arc": b"".join(make_arc_file(1, *captures))}
    )
    convert_archives(spark, input_dir, tmp_path / "out", precedence=-F.length("uri"))
    responses_df = read_warc(spark, tmp_path / "out").filter("record_type = 'response'")
    assert rows(responses_df.select("uri")) == [("http://a.example/xxx",)]


def test_corrupt_archive_fails_job_unless_lenient(spark, tmp_path):
    valid_arc = b"".join(
        make_arc_file(
            1,
            (b"http://a.example/", HTTP_OK_HEADER + b"1"),
            (b"http://b.example/", HTTP_OK_HEADER + b"2"),
        )
    )
    truncated_gzip = gzip.compress(valid_arc) + gzip.compress(valid_arc)[:12]
    input_dir = write_files(
        tmp_path / "in", {"cut.arc": valid_arc[:-3], "cut.arc.gz": truncated_gzip}
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="is damaged at byte"):
        convert_archives(spark, input_dir, tmp_path / "out")
    report_df = convert_archives(spark, input_dir, tmp_path / "out", lenient=True)
    assert rows(report_df) == [("cut.arc", 2, 0, 1), ("cut.arc.gz", 3, 1, 1)]


def test_empty_input_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert convert_archives(spark, tmp_path / "in", tmp_path / "out").collect() == []
    assert read_warc(spark, tmp_path / "out").collect() == []
