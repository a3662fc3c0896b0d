"""Serialize WARC records (ISO 28500) and parse them from a stream."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = b"WARC/1.1"
RECORD_END = b"\r\n\r\n"
_READ_CHUNK_BYTES = 2**20


class CorruptArchiveError(Exception):
    """Raised when a stream contains a malformed or truncated WARC record."""


class WarcRecord(NamedTuple):
    """A record's raw header, its fields keyed by lowercase name, and its content block in chunks."""

    head: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None. Fields must not contain line breaks."""
    field_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([VERSION, header.encode(), block, RECORD_END])


def _read_block(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        if not (chunk := stream.read(min(size, _READ_CHUNK_BYTES))):
            raise CorruptArchiveError("a record is cut short")
        size -= len(chunk)
        yield chunk


def _read_header(stream: BinaryIO, first_line: bytes) -> tuple[bytes, dict[str, str]]:
    header = bytearray(first_line)
    fields = {}
    name = None
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise CorruptArchiveError("a record's head does not end")
        header += line
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            key, _, value = text.partition(":")
            fields[name := key.strip().lower()] = value.strip()
    return bytes(header + line), fields


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream. Consume each block before the next record."""
    while line := stream.readline(_READ_CHUNK_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with its version")
        header, fields = _read_header(stream, line)
        content_length = fields.get("content-length", "")
        if not (content_length.isdecimal() and len(content_length) < 20):
            raise CorruptArchiveError("a record has no valid Content-Length")
        yield WarcRecord(header, fields, _read_block(stream, int(content_length)))


def read_payload(record: WarcRecord) -> bytes:
    """Read the record's content block, stripping the HTTP header if present."""
    block = b"".join(record.block)
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block
