"""The subset of the WARC 1.1 format (ISO 28500) needed for response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "X-Page-ID"

_END_OF_HEADERS = b"\r\n\r\n"


def encode_base32(data: bytes) -> str:
    return base64.b32encode(data).decode()


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32."""
    return encode_base32(hashlib.sha1(data).digest())


def record_id(key: bytes) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=key, version=5)}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters so that the URL is safe in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def build_http_headers(payload_bytes: int) -> bytes:
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode()
        + _END_OF_HEADERS
    )


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_END_OF_HEADERS)[2]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest and omitting null fields."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    all_fields = {**fields, **computed_fields}
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return b"".join([header, _END_OF_HEADERS, block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ``ValueError`` if the archive is malformed or truncated.
    """
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, None
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t" and name:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block
