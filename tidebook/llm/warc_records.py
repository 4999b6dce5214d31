"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from typing import Any
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def hex_to_base32(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def build_warcinfo_record(file_name: str, warc_date: str, level: int) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": warc_date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tidebook\r\nformat: WARC File Format 1.1\r\n", level
    )


def build_page_record(page: dict[str, Any], warc_date: str, level: int) -> bytes:
    """Build a response record with the page's ``payload``, or a headers-only revisit if ``original`` is set.

    Pages flagged ``is_cited`` get a deterministic record ID so that revisits can reference it. Other IDs are random.
    """
    original = page["original"]
    payload = page["payload"]
    id_parts = (
        (page["page_id"], page["url"], page["sha1"])
        if page.get("is_cited")
        else (uuid.uuid4(),)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(*id_parts),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{hex_to_base32(page['sha1'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        original_record_id = _make_record_id(
            original["page_id"], original["url"], page["sha1"]
        )
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_record_id if original["is_unique"] else None,
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _serialize_record(
        headers, http_headers if original else http_headers + payload, level
    )


def parse_page_record(gzip_member: bytes | memoryview) -> dict[str, Any]:
    """Parse a response or revisit record. Raises ``ValueError`` on a payload length or digest mismatch."""
    headers, body = _split_headers_and_body(zlib.decompress(gzip_member, _GZIP_WBITS))
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["content-length"])]
    )
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    size = int(http_headers["content-length"])
    is_response = headers["warc-type"] == "response"
    if is_response and (
        len(payload),
        hex_to_base32(hashlib.sha1(payload).hexdigest()),
    ) != (size, digest):
        raise ValueError(
            f"the payload of record {headers['warc-record-id']} is damaged"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "record_type": headers["warc-type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if is_response else None,
    }


def _make_record_id(*id_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(id_parts)).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _serialize_headers(start_line: str, headers: dict[str, Any]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _serialize_record(headers: dict[str, Any], body: bytes, level: int) -> bytes:
    header_bytes = _serialize_headers(
        "WARC/1.1", headers | {"Content-Length": len(body)}
    )
    return gzip.compress(header_bytes + body + _BLANK_LINE, level, mtime=0)


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body
