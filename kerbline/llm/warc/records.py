"""Serialize and parse WARC records, and map their fields to columns."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Header fields with a dedicated column. All others go into the `headers` map, keyed by lower-case name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
MANDATORY_COLUMNS = ("record_type", "record_id", "date")
BLOCK_COLUMNS = ("http_headers", "payload")

_MAX_LINE_BYTES = 1 << 24
_MAX_TRAILER_BYTES = 1 << 10
_CHUNK_BYTES = 1 << 20
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_FIELD_NAME = re.compile(r"[!-9;-~]+")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class WarcError(ValueError):
    """Raised when an archive is malformed or a row cannot be serialized as a record."""


# Read errors that indicate corrupt data, as opposed to I/O failures.
CORRUPTION_ERRORS = (WarcError, EOFError, gzip.BadGzipFile, zlib.error)


def serialize_record(row: Mapping) -> bytes:
    """Serialize a row as a WARC record. The block is the payload, preceded by `http_headers` and a blank line if set.

    Control characters in header values are percent-encoded to prevent header injection.
    """
    if missing := [name for name in MANDATORY_COLUMNS if not row.get(name)]:
        raise WarcError(f"A record needs {' and '.join(missing)}")
    http_headers = row.get("http_headers")
    block = (b"" if http_headers is None else http_headers.encode() + b"\r\n\r\n") + (
        row.get("payload") or b""
    )
    fields = [(field, row.get(column)) for column, field in HEADER_COLUMNS.items()]
    fields += [
        *dict(row.get("headers") or ()).items(),
        ("Content-Length", str(len(block))),
    ]
    lines = ["WARC/1.1"]
    for field, value in fields:
        if not _FIELD_NAME.fullmatch(field):
            raise WarcError(f"{field!r} cannot be the name of a header field")
        if value is not None:
            lines.append(
                f"{field}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), value)}"
            )
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def read_records(
    stream: BinaryIO,
    predicate: Callable[[dict], bool],
    with_blocks: bool,
    single: bool = False,
) -> Iterator[dict]:
    """Yield the records whose headers satisfy `predicate`.

    Blocks that are not needed are skipped. If the stream holds a `single` record, reading stops early instead.
    """
    while (record := _read_headers(stream)) is not None:
        length = record["content_length"]
        is_match = predicate(record)
        if is_match and with_blocks:
            block = b"".join(_read_chunks(stream, length))
            record["http_headers"], record["payload"] = _split_block(
                block, record["content_type"]
            )
        elif single:
            yield from [record] if is_match else []
            return
        else:
            for _ in _read_chunks(stream, length):
                pass
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise WarcError(
                f"The block of {record['record_id']} does not end after {length} bytes"
            )
        # Reading to EOF also makes a compressed stream verify its checksum before the record is yielded.
        if single and stream.read(_MAX_TRAILER_BYTES).strip():
            raise WarcError(
                f"The record {record['record_id']} is not alone where the index puts it"
            )
        if is_match:
            yield record


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield up to `length` bytes in chunks, since a corrupt header may declare far more than the file or memory holds."""
    while length and (chunk := stream.read(min(length, _CHUNK_BYTES))):
        length -= len(chunk)
        yield chunk


def _read_headers(stream: BinaryIO) -> dict | None:
    while (version := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise WarcError(f"A record cannot start with {version[:40]!r}")
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not (length := fields.pop("content-length", "")).isdecimal():
        raise WarcError(
            f"The record {fields.get('warc-record-id')} has no valid Content-Length"
        )
    columns = {
        column: fields.pop(field.lower(), None)
        for column, field in HEADER_COLUMNS.items()
    }
    return {**columns, "content_length": int(length), "headers": fields}


def _split_block(block: bytes, content_type: str | None) -> tuple[str | None, bytes]:
    """Split an HTTP block into its headers and raw body. Any other block is returned whole as the payload."""
    if not (content_type or "").lower().startswith("application/http"):
        return None, block
    headers, *body = _BLANK_LINE.split(block, maxsplit=1)
    return headers.decode(errors="replace"), b"".join(body)
