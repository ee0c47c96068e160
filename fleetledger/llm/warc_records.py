"""Serialize and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from urllib.parse import quote

# The standard WARC profile for a revisit record whose payload duplicates an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_FALLBACK_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

GZIP_BITS = 16 + zlib.MAX_WBITS


def build_record_headers(page: dict, date: str) -> dict[str, str]:
    """Build WARC headers from a page's ``page_id``, ``url`` and ``payload``, as a revisit if ``original`` is set."""
    digest = payload_digest(page["payload"])
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _build_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _build_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return {name: str(value) for name, value in headers.items() if value is not None}


def format_record(headers: dict[str, str], payload: bytes) -> bytes:
    """Serialize a record. A revisit omits the payload but keeps the HTTP headers, which include its length."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if headers["WARC-Type"] == "response":
        block += payload
    headers = headers | {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(data: bytes) -> dict:
    """Parse one plain or gzipped record. Raise ``ValueError`` on a truncated record or a digest mismatch."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_BITS)
    if not data.startswith(b"WARC/"):
        raise ValueError("no WARC record begins here")
    headers, body = _split_headers(data)
    length = int(headers["content-length"])
    if len(body) < length:
        raise ValueError("the WARC record is cut off")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers(body[:length]) if is_http else ({}, body[:length])
    )
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    declared_digest = (
        declared_digest if algorithm == "sha1" and len(declared_digest) == 32 else None
    )
    if headers["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if declared_digest not in (None, digest):
            raise ValueError("the payload does not match its digest")
    return {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_target_uri(page: dict) -> str:
    return quote(page["url"] or _FALLBACK_URL, safe=_URI_SAFE_CHARACTERS)


def _build_record_id(page: dict, digest: str) -> str:
    name = f"{_build_target_uri(page)} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
