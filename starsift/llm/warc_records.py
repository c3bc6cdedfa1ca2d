"""Serialise and parse WARC records and the CDXJ index lines that point to them."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Mapping

from pyarrow import fs

RESPONSE, REVISIT = "response", "revisit"

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_COMPRESSION_LEVEL = 3
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER = re.compile(r"^([^\s:]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_URL_PARTS = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?/?([^#]*)"
)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style URI, which is not percent-encoded."""
    root, path = re.fullmatch(r"([\w+.-]+:(?://[^/]*)?)?(.*)", uri, re.DOTALL).groups(
        "file:"
    )
    if root.startswith("file:"):
        return fs.LocalFileSystem(), path
    file_system, base_path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))
    return file_system, base_path.rstrip("/") + path


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record as its own gzip member to allow random access. Headers set to ``None`` are omitted."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(
        b"".join([header_bytes, block, b"\r\n\r\n"]), _COMPRESSION_LEVEL, GZIP_WBITS
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers, keyed by lowercase name, and its payload without any HTTP headers."""
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WBITS)
    header_bytes, body = _split_headers_and_body(data)
    headers = {
        name.lower(): " ".join(value.split())
        for name, value in _HEADER.findall(header_bytes.decode(errors="replace"))
    }
    if not header_bytes.startswith(b"WARC/") or not 0 <= (
        size := int(headers.get("content-length", -1))
    ) <= len(body):
        raise ValueError(
            "the index points to something that is not a whole WARC record"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, _split_headers_and_body(body[:size])[1] if is_http else body[:size]


def format_index_line(url: str, timestamp: str, **fields: object) -> str:
    """Format a CDXJ line. The SURT-style key reverses the host name so that a site's pages sort together."""
    key = url.lower()
    if url_match := _URL_PARTS.match(key):
        host, port, path = url_match.groups("")
        key = f"{','.join(reversed(host.split('.')))}{port})/{path}"
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Parse a CDXJ line into its JSON fields plus ``timestamp``. Return ``None`` for blank and metadata lines."""
    if not line.strip() or line.startswith(b"!"):
        return None
    _, timestamp, fields_json = line.decode(errors="replace").split(" ", 2)
    return json.loads(fields_json) | {"timestamp": timestamp}


def _split_headers_and_body(data: bytes) -> tuple[bytes, bytes]:
    separator = _BLANK_LINE.search(data)
    return data[: separator.start()], data[separator.end() :]
