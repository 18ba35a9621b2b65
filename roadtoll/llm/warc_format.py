"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension header that holds the id of the record's source row.
PAGE_ID_FIELD = "WARC-Page-ID"

# A gzip member ends with its little-endian uncompressed size, so below 16 MiB its last byte is 0.
GZIP_MEMBER_BYTES = 1 << 23
GZIP_MEMBER_LAST_BYTE = "\0"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    headers: Mapping[str, str | None], payload: bytes, payload_size: int
) -> bytes:
    """Serialize an HTTP response record into its own gzip members, so that readers can seek to it.

    Null headers are omitted, and control characters in the others are percent-encoded.
    """
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (payload_size, payload)
    )
    headers = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    non_null_headers = {
        name: value for name, value in headers.items() if value is not None
    }
    lines = (
        f"{name}: {_escape_control_chars(value)}\r\n"
        for name, value in non_null_headers.items()
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % ("".join(lines).encode(), block)
    members = (
        record[start : start + GZIP_MEMBER_BYTES]
        for start in range(0, len(record), GZIP_MEMBER_BYTES)
    )
    return b"".join(zlib.compress(member, 1, 16 + zlib.MAX_WBITS) for member in members)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and payload from a plain or gzip file."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {line[:20]!r}.")
        headers, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        length = int(headers.get("content-length", "-1"))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("A record is cut short.")
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield headers, block


def _escape_control_chars(value: str) -> str:
    if value.isprintable():
        return value
    return re.sub(r"[\x00-\x1F\x7F]", lambda match: quote(match[0]), value)
