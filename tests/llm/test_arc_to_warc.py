"""Tests that convert hand-written ARC files to WARC and read the output back.

All captures, including the corrupted ones, are synthetic.
"""

import gzip
import uuid
import zlib
from pathlib import Path

import pytest

from tallyhouse.llm import archives
from tallyhouse.llm.arc_to_warc import convert
from tallyhouse.llm.archive_formats import arc_records, warc_records
from tests.llm.corpora import sha256, table
from tests.support import NO_BROADCAST_CONF, at, collect_sorted_rows, settings

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"

# Mimics a record terminator and record headers, and is not valid UTF-8.
EDGE_CASE_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://x.example/ 1.1.1.1 20010101000000 text/html 5\n\xff\0"
    * 3
)


def build_arc_record(
    url: str, date: str, block: bytes, extra_fields: str = ""
) -> bytes:
    return (
        f"{url} 192.0.2.7 {date} text/html{extra_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file_header(version: int) -> bytes:
    extra_fields = " 200 - - 0 a.arc" * (version == 2)
    block = b"%d 0 Origin\nURL ...\n" % version
    return build_arc_record("filedesc://a.arc", "19990101000000", block, extra_fields)


def run_arc_conversion(spark, output_dir: Path, files: dict):
    df = table(spark, "archive string, content binary", list(files.items()))
    errors = collect_sorted_rows(convert(df, str(output_dir / "warc")))
    records_df = archives.parse_warc(
        archives.read_files(spark, str(output_dir / "warc"))
    )
    return records_df.toArrow().to_pylist(maps_as_pydicts="strict"), errors


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, tmp_path):
    later_capture = build_arc_record(
        "http://b.example/with space",
        "20020304050607",
        HTTP_HEADERS + EDGE_CASE_PAYLOAD,
    )
    v1_content = (
        make_arc_file_header(1)
        + later_capture
        + build_arc_record("dns:b.example", "200203040506", b"address")
    )
    v2_records = [
        make_arc_file_header(2),
        build_arc_record(
            "http://a.example/",
            "20010203040506",
            HTTP_HEADERS + EDGE_CASE_PAYLOAD,
            " 200 c0ffee - 77 a.arc",
        ),
        build_arc_record(
            "http://c.example/", "20010101000000", HTTP_HEADERS, " 204 - - 0 a.arc"
        ),
        build_arc_record(
            "http://d.example/", "20010101000000", HTTP_HEADERS, " 204 - - 0 a.arc"
        ),
    ]
    files = {
        "one.arc": v1_content,
        "two.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    with settings(spark, NO_BROADCAST_CONF):
        records, errors = run_arc_conversion(spark, tmp_path, files)
    assert not errors and all(record["intact"] for record in records)
    assert sorted(
        (record["record_type"], record["url"] or "") for record in records
    ) == [
        ("resource", "dns:b.example"),
        *(("response", f"http://{name}.example/") for name in "acd"),
        ("revisit", "http://b.example/with%20space"),
        *[("warcinfo", "")] * 2,
    ]
    records_by_url = {record["url"]: record for record in records}
    original = records_by_url["http://a.example/"]
    revisit = records_by_url["http://b.example/with%20space"]
    assert (original["http_headers"], original["payload"]) == (
        HTTP_HEADERS,
        EDGE_CASE_PAYLOAD,
    )
    assert original["captured_at"] == at("2001-02-03T04:05:06")
    assert original["headers"]["arc-checksum"] == "c0ffee"
    assert records_by_url["dns:b.example"]["captured_at"] == at("2002-03-04T05:06:00")
    assert (revisit["http_headers"], revisit["payload"]) == (HTTP_HEADERS, b"")
    assert revisit["refers_to"] == original["record_id"]
    assert (
        revisit["headers"]["warc-payload-digest"]
        == f"sha256:{sha256(EDGE_CASE_PAYLOAD)}"
    )
    record_location = f"one.arc#{len(make_arc_file_header(1))}"
    assert (
        revisit["record_id"]
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_location).urn}>"
    )


def test_revisits_require_100_bytes_and_break_ties_by_offset(spark, tmp_path):
    captures = [
        build_arc_record(
            f"http://{size}.example/{copy_index}",
            "20010101000000",
            HTTP_HEADERS + b"x" * size,
        )
        for size in (99, 100)
        for copy_index in range(3)
    ]
    records, _ = run_arc_conversion(spark, tmp_path, {"a.arc": b"".join(captures)})
    revisit_urls = sorted(
        record["url"] for record in records if record["record_type"] == "revisit"
    )
    assert (len(records), revisit_urls) == (
        6,
        ["http://100.example/1", "http://100.example/2"],
    )


def test_reports_corruption_and_preserves_valid_records(spark, tmp_path):
    valid_record = build_arc_record(
        "http://good.example/", "20019999000000", HTTP_HEADERS + b"page"
    )
    files = {
        "garbled": b"no header\nat all\n" + valid_record,
        "cut": valid_record + valid_record[:-3],
        "torn": gzip.compress(valid_record) + gzip.compress(valid_record)[:20],
        "empty": b"",
        None: None,
    }
    records, errors = run_arc_conversion(spark, tmp_path, files)
    assert errors == [
        ("cut", len(valid_record), "truncated"),
        ("garbled", 0, "unreadable header"),
        ("torn", len(valid_record) - 1, "broken compression"),
    ]
    actual = [
        (record["payload"], "warc-truncated" in record["headers"]) for record in records
    ]
    assert sorted(actual) == [(b"pa", True), *[(b"page", False)] * 3]
    assert {record["captured_at"] for record in records} == {at("1970-01-01")}


def test_empty_input_produces_no_records(spark, tmp_path):
    assert run_arc_conversion(spark, tmp_path, {}) == ([], [])


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    records = [b"first", EDGE_CASE_PAYLOAD, b"x" * (2**24 + 5), b"last"]
    df = table(spark, "record binary", [(None,), *zip(records)]).coalesce(1)
    archives.write_records(df, str(tmp_path / "out"), ".warc.gz", preamble=b"opening")
    (output_file,) = (tmp_path / "out").glob("*.warc.gz")
    remaining_bytes = output_file.read_bytes()
    members = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining_bytes))
        assert decompressor.eof
        remaining_bytes = decompressor.unused_data
    assert [member for member in members if member] == [b"opening", *records]


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_parses_header_variants_from_other_tools(line_end):
    arc_header = b"http://a.example/a b 0.0.0.0 19961104142103 text/html; charset=x 3"
    (record,) = arc_records(arc_header + line_end + b"abc")
    assert (record.headers["URL"], record.payload) == ("http://a.example/a b", b"abc")
    warc_lines = (
        b"WARC/1.0",
        b"content-LENGTH:2",
        b"Note: folded",
        b"\tline",
        b"",
        b"hi",
    )
    (record,) = warc_records(line_end.join(warc_lines))
    assert (record.headers["note"], record.payload) == ("folded line", b"hi")
