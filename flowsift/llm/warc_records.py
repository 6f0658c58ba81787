"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Mapping
from hashlib import sha1
from string import punctuation
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, refers_to_url string,"
    " payload_bytes long, payload_digest string, payload binary"
)
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as is conventional in web archives."""
    return b32encode(sha1(payload).digest()).decode()


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _target_uri(page: Mapping[str, Any]) -> str:
    return quote(page["url"] or NO_URL, safe=punctuation)


def _record_id(page: Mapping[str, Any], warc_date: str) -> str:
    name = f"{warc_date} {page['page_id']} {page['url']}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def serialize_record(
    page: Mapping[str, Any], warc_date: str, compression_level: int
) -> bytes:
    """Serialize (`page_id`, `url`, `payload`) as a response, or a revisit if `original` is set."""
    payload = page["payload"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, warc_date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        compression_level,
        mtime=0,
    )


def parse_record(gzip_member: bytes) -> dict[str, Any]:
    """Parse a gzipped record into a `RECORD_SCHEMA` row, verifying response digest and length."""
    warc_headers, body = _parse_headers(gzip.decompress(gzip_member))
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http_headers["Content-Length"])
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and (payload_digest(payload), len(payload)) != (digest, size):
        raise ValueError(
            f"the payload of record {warc_headers['WARC-Record-ID']} is damaged"
        )

    def get_int_header(name: str) -> int | None:
        return int(warc_headers[name]) if name in warc_headers else None

    return {
        "page_id": get_int_header("Page-ID"),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "refers_to_url": warc_headers.get("WARC-Refers-To-Target-URI"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
