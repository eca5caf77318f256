"""Serialise and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# Placeholder for a null URL, since the format requires a target URI.
_NO_URL = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = b"WARC/1.1\r\n"
_GZIP_WBITS = 31


class Capture(NamedTuple):
    """Page metadata without the payload. The record id is derived from the unique ``key``."""

    key: bytes
    page_id: int | None
    url: str | None


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(key: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, key.hex()).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode control characters so that a URL cannot terminate its header line."""
    if url is None:
        return _NO_URL
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", url)


def _build_gzip_member(
    record_type: str, key: bytes, date: str, fields: dict, block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
    } | fields
    headers |= {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"%s%s\r\n%s\r\n\r\n" % (_VERSION, lines.encode(), block)
    return zlib.compress(record, wbits=_GZIP_WBITS)


def build_warcinfo_member(file_prefix: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    block = b"software: slopewise\r\nformat: WARC File Format 1.1\r\n"
    fields = {"Content-Type": "application/warc-fields"}
    return _build_gzip_member("warcinfo", file_prefix.encode(), date, fields, block)


def build_page_member(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit with only HTTP headers if ``original`` is given."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _build_gzip_member(
            "response", page.key, date, fields, http_headers + payload
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original.key),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member("revisit", page.key, date, fields, http_headers)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records from a decompressed stream.

    Raises ``ValueError`` on a digest mismatch.
    """
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"not the start of a WARC 1.1 record: {version[:40]!r}")
        headers = {}
        while line := stream.readline().removesuffix(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(len(b"\r\n\r\n"))
        _verify_digest(headers, "WARC-Block-Digest", block)
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: dict, block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = headers["WARC-Type"] == "response"
    url = headers["WARC-Target-URI"]
    if is_response:
        _verify_digest(headers, "WARC-Payload-Digest", payload)
    page_id, refers_to = map(headers.get, ("WARC-Page-ID", "WARC-Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": None if url == _NO_URL else url,
        "record_type": headers["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http_headers)[1]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": refers_to and int(refers_to),
    }


def _verify_digest(headers: dict, header_name: str, content: bytes) -> None:
    if headers[header_name] != f"sha1:{sha1_base32(content)}":
        raise ValueError(
            f"{header_name} does not match in record {headers['WARC-Record-ID']}"
        )
