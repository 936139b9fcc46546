"""Serialize and parse WARC 1.1 records (ISO 28500), and compute payload digests."""

import gzip
import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.archives.zip_directory import ArchiveError
from tillhouse.llm.expressions import let

# Extension header that preserves the page ID in the archive.
PAGE_ID_HEADER = "WARC-Page-ID"

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LINE_BYTES = 1 << 24
# The base32 alphabets used by Spark and by RFC 4648, respectively.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32 (eight characters per ten hex digits)."""

    def to_base32(digest: Column) -> Column:
        parts = (
            F.conv(F.substring(digest, 1 + offset, 10), 16, 32)
            for offset in range(0, 40, 10)
        )
        return F.translate(
            F.concat(*(F.lpad(part, 8, "0") for part in parts)), _DIGITS, _BASE32
        )

    return let(F.sha1(payload), to_base32)


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def decompress_if_gzipped(stream: io.BufferedReader) -> BinaryIO:
    """Wrap a stream of gzip members in a decompressor; return other streams unchanged."""
    return (
        gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == _GZIP_MAGIC else stream
    )


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"A record starts with {line[:20]!r}")
        fields = _read_headers(stream)
        length = fields.get("content-length", "")
        block = stream.read(int(length)) if length.isdecimal() else None
        if block is None or len(block) < int(length):
            raise ArchiveError(f"Record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def parse_http_response(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP response into status, headers and body, decoding chunked transfer encoding."""
    stream = io.BytesIO(block)
    status = b"".join(stream.readline().split()[1:2])
    headers = _read_headers(stream)
    body = stream.read()
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    return int(status) if status.isdigit() and len(status) == 3 else None, headers, body


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it isn't chunked.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)
