"""Serialize and parse individual WARC 1.1 response and revisit records."""

import base64
import gzip
import hashlib
import re
import string
from datetime import datetime
from urllib.parse import quote

from skyledger.llm.zip_directory import CorruptArchiveError

# The standard WARC profile for a revisit record that omits a duplicate payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b"
_GZIP_LEVEL = 4
_PAGE_RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")


def target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode the URL for use in a header, falling back to a URN built from the page id."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page_id: int, uri: str, captured_at: datetime, payload: bytes, refers_to: int | None
) -> bytes:
    """Serialize a response as one gzip member, or a payload-free revisit given ``refers_to``."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{refers_to}>",
        }
    record = _format_headers("WARC/1.1", fields) + block + _BLANK_LINE
    return gzip.compress(record, _GZIP_LEVEL, mtime=0)


def parse_record(raw: bytes) -> dict[str, object]:
    """Parse a plain or gzipped record into columns, verifying any payload against its digest."""
    record = gzip.decompress(raw) if raw.startswith(_GZIP_SIGNATURE) else raw
    fields, body = _parse_headers(record)
    if not record.startswith(b"WARC/") or "content-length" not in fields:
        raise CorruptArchiveError("an index entry does not point at a WARC record")
    block = body[: int(fields["content-length"])]
    if len(block) < int(fields["content-length"]):
        raise CorruptArchiveError("a record is cut short")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = _parse_headers(block) if is_http else ({}, block)

    algorithm, _, expected = fields.get("warc-payload-digest", "").partition(":")
    digest = (
        expected.upper()
        if algorithm.lower() == "sha1" and len(expected) == 32
        else None
    )
    if fields.get("warc-type") == "revisit":
        size = (
            int(http_headers["content-length"])
            if http_headers.get("content-length", "").isdecimal()
            else None
        )
        payload = None
    else:
        size = len(payload)
        expected = digest
        digest = payload_digest(payload)
        if expected not in (None, digest):
            raise CorruptArchiveError(
                f"{fields.get('warc-record-id')} fails its payload digest"
            )
    return {
        "page_id": _parse_page_id(fields.get("warc-record-id")),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_page_id(fields.get("warc-refers-to")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _format_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_page_id(record_id: str | None) -> int | None:
    match = _PAGE_RECORD_ID.fullmatch(record_id or "")
    return int(match[1]) if match else None
