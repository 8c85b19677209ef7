"""Streaming record parsers for plain or gzipped ARC and WARC files.

Both formats declare each record's length in its header, so content is never scanned for delimiters.
Corrupt data is reported as a record with a `problem`, and parsing resumes at the next valid header.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

# The fields of a record's header line in each version of the ARC format.
ARC_FIELDS = {
    1: ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    2: (
        *(
            "URL",
            "IP-address",
            "Archive-date",
            "Content-type",
            "Result-code",
            "Checksum",
        ),
        *("Location", "Offset", "Filename", "Archive-length"),
    ),
}
ARC_DESCRIPTION_SCHEME = "filedesc://"

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the date field.
_ARC_HEADER_PATTERNS = {
    version: re.compile(
        r"(.+?) (\S+) ([0-9]{12}|[0-9]{14,17}) (.*?)"
        + r" (\S+)" * (len(fields) - len(ARC_FIELDS[1]))
        + r" ([0-9]{1,18})"
    )
    for version, fields in ARC_FIELDS.items()
}
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LINE_BYTES = 2**16
_READ_CHUNK_BYTES = 2**20


class Record(NamedTuple):
    """An ARC or WARC record. `offset` is its byte offset in the uncompressed file."""

    offset: int
    headers: dict[str, str] | None = None
    http_headers: bytes | None = None
    payload: bytes | None = None
    problem: str | None = None


RECORD_SCHEMA = "offset long, headers map<string, string>, http_headers binary, payload binary, problem string"


def arc_records(content: bytes) -> Iterator[Record]:
    """Yield an ARC file's records. Each file description sets the version for later headers."""
    return _read_records_safely(_read_arc, content)


def warc_records(content: bytes) -> Iterator[Record]:
    """Yield a WARC file's records, with header names lowercased."""
    return _read_records_safely(_read_warc, content)


def _read_records_safely(
    reader: Callable[[BinaryIO], Iterator[Record]], content: bytes
) -> Iterator[Record]:
    stream, offset = io.BytesIO(content), 0
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for record in reader(stream):
            offset = stream.tell()
            yield record
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield Record(offset, problem="broken compression")


def _scan_header_lines[T](
    stream: BinaryIO, parse_header: Callable[[str], T | None]
) -> Iterator[tuple[int, T | None]]:
    """Yield (offset, parsed first line) per record, and (offset, None) once per corrupt region."""
    in_corrupt_region = False
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.isspace():
            parsed = parse_header(line.decode(errors="replace").rstrip("\r\n"))
            if parsed or not in_corrupt_region:
                yield stream.tell() - len(line), parsed
            in_corrupt_region = not parsed


def _read_record_block(
    stream: BinaryIO, offset: int, headers: dict, length: int, is_http: bool
) -> Record:
    """Read a record's block in chunks, since a corrupt header may declare an arbitrary length."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    block, payload_start = b"".join(chunks), 0
    if is_http and block.startswith(b"HTTP/"):
        blank_line = _END_OF_HTTP_HEADERS.search(block)
        payload_start = blank_line.end() if blank_line else len(block)
    return Record(
        offset,
        headers,
        block[:payload_start],
        block[payload_start:],
        "truncated" if length else None,
    )


def _read_arc(stream: BinaryIO) -> Iterator[Record]:
    version = 1

    def parse_header(line: str) -> dict[str, str] | None:
        # A file description's header precedes its version declaration, so try both versions.
        for candidate in (
            (2, 1) if line.startswith(ARC_DESCRIPTION_SCHEME) else (version,)
        ):
            if match := _ARC_HEADER_PATTERNS[candidate].fullmatch(line):
                return dict(zip(ARC_FIELDS[candidate], match.groups(), strict=True))
        return None

    for offset, headers in _scan_header_lines(stream, parse_header):
        if not headers:
            yield Record(offset, problem="unreadable header")
            continue
        is_http = headers["URL"].lower().startswith(("http:", "https:"))
        record = _read_record_block(
            stream, offset, headers, int(headers["Archive-length"]), is_http
        )
        if headers["URL"].startswith(ARC_DESCRIPTION_SCHEME):
            version = 2 if record.payload.startswith(b"2 ") else 1
        yield record


def _read_warc(stream: BinaryIO) -> Iterator[Record]:
    for offset, version_match in _scan_header_lines(
        stream, re.compile(r"WARC/[0-9]+\.[0-9]+").fullmatch
    ):
        headers = _read_header_fields(stream) if version_match else {}
        if re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
            is_http = headers.get("content-type", "").startswith("application/http")
            yield _read_record_block(
                stream, offset, headers, int(headers["content-length"]), is_http
            )
        else:
            yield Record(offset, problem="unreadable header")


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse "name: value" headers up to a blank line, unfolding indented continuation lines."""
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip():
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields
