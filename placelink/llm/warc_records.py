"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Custom header that links a record back to its source row.
PAGE_ID_HEADER = "Page-ID"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END_OF_SECTION = b"\r\n\r\n"


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format (``sha1:<base32>``)."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def target_uri(url: str | None, page_id: int | None) -> str:
    """Return the URL with header-unsafe characters percent-encoded, or a placeholder URN if there is no URL."""
    return (
        quote(url, safe=string.punctuation)
        if url
        else f"urn:page:{'unknown' if page_id is None else page_id}"
    )


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id (UUIDv5) derived from ``key_parts``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def format_http_headers(content_type: str, payload: bytes) -> bytes:
    """Return the status line and headers of an HTTP 200 response for this payload."""
    return _format_section(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Content-Length": len(payload)},
    )


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP body from a response record's content block."""
    return block.partition(_END_OF_SECTION)[2]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its block digest and content length. Fields set to ``None`` are omitted."""
    computed_fields = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return b"".join(
        [
            _format_section("WARC/1.1", {**fields, **computed_fields}),
            block,
            _END_OF_SECTION,
        ]
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block. Raise ``ValueError`` on truncation or digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields.get("Content-Length", 0)))
        is_complete = stream.read(len(_END_OF_SECTION)) == _END_OF_SECTION
        if not is_complete or labelled_digest(block) != fields.get("WARC-Block-Digest"):
            raise ValueError(f"The record {fields.get('WARC-Record-ID')} is damaged")
        yield fields, block


def _format_section(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _END_OF_SECTION
