"""Parse ARC (versions 1 and 2) records, and parse and serialize WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

DAMAGED = "damaged"

# Header line patterns by ARC version. Legacy crawlers left unescaped spaces in URLs and media types.
_LEADING_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:-]+) (?P<date>\d{14}) (?P<media_type>.*?)"
)
_ARC_HEADERS = {
    b"1": re.compile(_LEADING_FIELDS + rb" (?P<length>\d{1,9})\r?\n"),
    b"2": re.compile(
        _LEADING_FIELDS + rb" (?:\d{1,3}|-) \S+ \S+ \d+ \S+ (?P<length>\d{1,9})\r?\n"
    ),
}
_MAX_HEADER_LINE_BYTES = 2**16
_HTTP_HEADERS_END = re.compile(rb"\r?\n\r?\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Capture:
    """A parsed ARC record with its target WARC record type, or a marker for the start of a corrupt region.

    ``offset`` is in uncompressed bytes. The content block is ``http_headers`` followed by ``payload``.
    """

    file: str
    offset: int
    record_type: str
    url: str | None = None
    ip_address: str | None = None
    date: str | None = None
    media_type: str | None = None
    http_headers: bytes = b""
    payload: bytes = b""
    is_truncated: bool = False

    @property
    def record_id(self) -> str:
        """Deterministic ID derived from the file and offset, so it is stable across task retries and reruns."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.file}#{self.offset}').urn}>"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def read_arc(path: str, content: bytes) -> Iterator[Capture]:
    """Yield the records of a plain or gzipped ARC file.

    After corrupt data, parsing resumes at the next header line. A record cut off by EOF is kept
    and flagged as truncated. A corrupt gzip stream ends the file with a ``DAMAGED`` marker.
    """
    stream = _open_stream(content)
    offset = 0
    header_pattern = _ARC_HEADERS[b"1"]
    in_corrupt_region = False
    try:
        while line := stream.readline(_MAX_HEADER_LINE_BYTES):
            # The filedesc header is read before the version is known; the version 1 pattern matches both versions.
            is_filedesc = line.startswith(b"filedesc:")
            fields = (_ARC_HEADERS[b"1"] if is_filedesc else header_pattern).fullmatch(
                line
            )
            if fields and (date := _to_iso_date(fields["date"])):
                block = stream.read(int(fields["length"]))
                if is_filedesc:
                    header_pattern = _ARC_HEADERS.get(block[:1], header_pattern)
                yield _build_capture(path, offset, fields, date, block)
                offset, in_corrupt_region = offset + len(block), False
            elif line.strip() and not in_corrupt_region:
                yield Capture(path, offset, DAMAGED)
                in_corrupt_region = True
            offset += len(line)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield Capture(path, offset, DAMAGED)


def build_warc_record(
    capture: Capture, original: Mapping[str, str] | None = None
) -> bytes:
    """Serialize a capture as a WARC record, or as a revisit record with no payload if ``original`` is given."""
    block = capture.http_headers + (b"" if original else capture.payload)
    fields = {
        "WARC-Type": "revisit" if original else capture.record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
    }
    if capture.record_type != "warcinfo":
        fields["WARC-Target-URI"] = capture.url
        fields["WARC-IP-Address"] = capture.ip_address
        fields["WARC-Payload-Digest"] = (
            f"sha1:{original['payload_digest'] if original else digest(capture.payload)}"
        )
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = original["date"]
    fields["WARC-Truncated"] = (
        "length" if original else "unspecified" if capture.is_truncated else None
    )
    fields["WARC-Block-Digest"] = f"sha1:{digest(block)}"
    fields["Content-Type"] = (
        "application/http; msgtype=response"
        if capture.http_headers
        else capture.media_type
    )
    fields["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercase names) and block of each record in a plain or gzipped WARC file."""
    stream = _open_stream(content)
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version_line[:40]!r}.")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off.")
        yield fields, block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the status line) and body. Non-HTTP blocks are all body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HTTP_HEADERS_END.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _open_stream(content: bytes) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )


def _to_iso_date(digits: bytes) -> str | None:
    try:
        return (
            datetime.fromisoformat(
                (digits[:8] + b"T" + digits[8:]).decode()
            ).isoformat()
            + "Z"
        )
    except ValueError:
        return None


def _build_capture(
    path: str, offset: int, fields: re.Match, date: str, block: bytes
) -> Capture:
    url = quote(fields["url"], string.punctuation)
    ip_address = fields["ip"].decode()
    media_type = quote(fields["media_type"], string.punctuation + " ")
    headers, payload = split_http(block)
    if url.startswith("filedesc:"):
        record_type, media_type = "warcinfo", "text/plain"
    else:
        record_type = "response" if headers or url.startswith("dns:") else "resource"
    return Capture(
        path,
        offset,
        record_type,
        url,
        ip_address if ip_address.strip("0.-") else None,
        date,
        media_type if "/" in media_type else "application/octet-stream",
        headers,
        payload,
        is_truncated=len(block) < int(fields["length"]),
    )
