"""Record parsing and conversion for ARC (versions 1 and 2) and WARC 1.1 (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# A header line contains the URL, IP address, date, content type and length. Version 2 adds the
# result code, checksum, location, offset and file name before the length. Legacy URLs may contain
# spaces, and a content type may have a space before each parameter.
_ARC_HEADER_PREFIX = (
    rb"(?P<url>.+?) (?P<address>\S+) (?P<date>\d{12}(?:\d\d)?)\d* "
    rb"(?P<content_type>\S+(?:(?<=;) [\w-]+=\S+)*) "
)
_ARC_HEADER_SUFFIX = rb"(?P<length>\d{1,18})\r?\n"
_ARC_HEADERS = {
    1: re.compile(_ARC_HEADER_PREFIX + _ARC_HEADER_SUFFIX),
    2: re.compile(_ARC_HEADER_PREFIX + rb"\S+ \S+ \S+ \d+ \S+ " + _ARC_HEADER_SUFFIX),
}
_VERSION_BLOCK = b"filedesc:"
_UNKNOWN_ADDRESSES = (b"0", b"0.0.0.0", b"-")
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE = "application/http; msgtype=response"
_END_OF_HEADERS = re.compile(rb"\n\r?\n")
_MAX_LINE_BYTES = 1 << 26
_READ_CHUNK_BYTES = 1 << 24


class ArcRecord(NamedTuple):
    offset: int
    url: bytes
    address: bytes
    date: datetime
    content_type: bytes
    block: bytes


class CorruptRecord(NamedTuple):
    """The byte offset and cause of a parse failure in an ARC file."""

    offset: int
    reason: str


class WarcRecord(NamedTuple):
    fields: Mapping[str, str]
    http_headers: bytes
    payload: bytes

    def as_revisit(self, record_id: str, uri: str, date: str) -> WarcRecord:
        """Return a revisit record that omits the payload and references the original record."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": uri,
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
        return WarcRecord({**self.fields, **revisit_fields}, self.http_headers, b"")

    def encode(self) -> bytes:
        block = self.http_headers + self.payload
        fields = {
            **self.fields,
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptRecord]:
    """Parse one or more concatenated ARC files using each record's declared length.

    Each version block determines the format of subsequent headers. A corrupt section is reported
    once, and parsing resumes at the next valid header line.
    """
    offset, version, in_sync = 0, None, True
    while line := stream.readline(_MAX_LINE_BYTES):
        start, offset = offset, offset + len(line)
        if line.isspace():
            continue
        is_version_block = line.startswith(_VERSION_BLOCK)
        header = _parse_header(line, (2, 1) if is_version_block else (version,))
        if header is None:
            if in_sync:
                yield CorruptRecord(start, "invalid header line")
            in_sync = False
            continue
        *fields, length = header
        block = _read_up_to(stream, length)
        offset += len(block)
        in_sync = len(block) == length and (
            is_version_block or stream.peek(1)[:1] in (b"", b"\n", b"\r")
        )
        if is_version_block:
            version = int(block[:1]) if block[:1].isdigit() else None
        yield (
            ArcRecord(start, *fields, block)
            if in_sync
            else CorruptRecord(start, "wrong length")
        )


def to_warc(record: ArcRecord, archive_path: str) -> WarcRecord:
    """Convert an ARC record to WARC.

    The record ID is derived from the path, offset, date and URI, so it is stable across reruns.
    """
    uri = quote(record.url, _URI_PUNCTUATION)
    date = record.date.isoformat() + "Z"
    record_key = f"{archive_path}#{record.offset} {date} {uri}"
    scheme = uri.partition(":")[0].lower()
    is_http = scheme in ("http", "https") and record.block.startswith(b"HTTP/")
    fields = {
        "WARC-Type": "response" if is_http or scheme == "dns" else "resource",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_key)}>",
        "WARC-Date": date,
        "Content-Type": (
            _HTTP_RESPONSE if is_http else quote(record.content_type, '/;=+ "')
        ),
    }
    if record.url.startswith(_VERSION_BLOCK):
        return WarcRecord({**fields, "WARC-Type": "warcinfo"}, b"", record.block)
    http_headers, payload = (
        _split_http(record.block) if is_http else (b"", record.block)
    )
    fields |= {"WARC-Target-URI": uri, "WARC-Payload-Digest": digest(payload)}
    if record.address not in _UNKNOWN_ADDRESSES:
        fields["WARC-IP-Address"] = quote(record.address, ":")
    return WarcRecord(fields, http_headers, payload)


def parse_warc(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield WARC records with lowercase field names, raising `ValueError` on corrupt input."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {line[:40]!r}")
        fields = _parse_fields(stream)
        length = int(fields.get("content-length", -1))
        block = _read_up_to(stream, length)
        if len(block) != length:
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is cut short"
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        yield WarcRecord(fields, *(_split_http(block) if is_http else (b"", block)))


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line. Leading whitespace marks a continuation line."""
    fields, name = {}, None
    while line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip():
        if name is not None and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.lstrip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.lstrip()
    return fields


def _parse_header(line: bytes, versions: tuple[int | None, ...]) -> tuple | None:
    for version in versions:
        if version in _ARC_HEADERS and (match := _ARC_HEADERS[version].fullmatch(line)):
            digits = match["date"].decode()
            try:
                date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}")
            except ValueError:
                return None
            return (
                match["url"],
                match["address"],
                date,
                match["content_type"],
                int(match["length"]),
            )
    return None


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    match = _END_OF_HEADERS.search(block)
    header_end = match.end() if match else len(block)
    return block[:header_end], block[header_end:]


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks to avoid preallocating memory for a corrupt length."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
