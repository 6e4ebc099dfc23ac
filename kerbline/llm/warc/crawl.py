"""Extract web pages from crawl archives by decoding the raw HTTP responses."""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.arrays import PIECE_BYTES
from kerbline.llm.warc.source import DAMAGED_RECORD_TYPE, read_warc

MAX_INFLATED_BYTES = 64 << 20

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these encodings as their supersets, and pages rely on that.
_ENCODING_OVERRIDES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}

_CHARSET = r"""charset\s*=\s*["']?([\w.:-]+)"""
_META_BYTES = 1024
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_TEXT_COLUMNS = ("record_id", "url", "date", "file", "html", "error")


def read_crawl(
    spark: SparkSession, path: str, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Return one row per HTTP 200 response with an HTML content type: `page_id`, `url`, `date`, `file`, `html`, `error`.

    `page_id` is a hash of the record id. Requests, revisits and other records are skipped based on their headers.
    Failures are never dropped silently: a corrupt record, or a body that cannot be decoded or decompresses to
    more than `max_inflated_bytes`, produces a row with a null `html` and the reason in `error`.
    """
    columns = [
        "record_type",
        "record_id",
        "target_uri",
        "date",
        "file",
        "error",
        "http_headers",
        "payload",
    ]
    records = read_warc(
        spark,
        path,
        columns,
        F.col("record_type").isin("response", DAMAGED_RECORD_TYPE),
        report_damage=True,
    )
    headers = F.col("http_headers")
    is_page = headers.rlike(r"^HTTP/\S+ +200\b") & headers.rlike(
        r"(?im)^content-type:[ \t]*(text/html|application/xhtml)"
    )
    filtered = records.filter(
        is_page | (F.col("record_type") == DAMAGED_RECORD_TYPE)
    ).withColumnRenamed("target_uri", "url")
    schema = ", ".join(f"{name} string" for name in _TEXT_COLUMNS)
    pages = filtered.mapInArrow(
        partial(_decode_batches, limit=max_inflated_bytes), schema
    )
    return pages.selectExpr(
        "if(record_id IS NULL, NULL, xxhash64(record_id)) AS page_id",
        *_TEXT_COLUMNS[1:],
    )


def decode_response_body(
    headers: str, body: bytes, limit: int = MAX_INFLATED_BYTES
) -> str:
    """Decode an HTTP body to text. A truncated body returns the content that was received.

    Some crawlers store decoded bodies but keep the original headers, so chunked and gzip encodings are only
    decoded if the body actually uses them.
    """
    for encoding in reversed(
        [
            *_parse_encodings(headers, "content-encoding"),
            *_parse_encodings(headers, "transfer-encoding"),
        ]
    ):
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding in ("gzip", "x-gzip"):
            body = (
                _decompress(body, 16 + zlib.MAX_WBITS, limit)
                if body.startswith(b"\x1f\x8b")
                else body
            )
        elif encoding == "deflate":
            # Servers send deflate with or without the two-byte zlib header.
            has_zlib_header = (
                len(body) > 1
                and body[0] % 16 == zlib.DEFLATED
                and int.from_bytes(body[:2]) % 31 == 0
            )
            body = _decompress(
                body, zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS, limit
            )
        elif encoding != "identity":
            raise ValueError(f"The coding {encoding} is not supported")
    return _decode_text(headers, body)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(dict.fromkeys(_TEXT_COLUMNS, pa.string()))
    for batch in batches:
        buffer, size = [], 0
        for record in batch.to_pylist():
            buffer.append(
                record
                if record["record_type"] == DAMAGED_RECORD_TYPE
                else record | _try_decode_response(record, limit)
            )
            size += len(buffer[-1].get("html", ""))
            if size >= PIECE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _try_decode_response(response: dict, limit: int) -> dict:
    try:
        return {
            "html": decode_response_body(
                response["http_headers"], response["payload"], limit
            ),
            "error": None,
        }
    except (ValueError, zlib.error) as error:
        return {"error": str(error)}


def _get_header(headers: str, name: str) -> str:
    return ",".join(re.findall(rf"(?im)^{name}:(.*)", headers))


def _parse_encodings(headers: str, name: str) -> list[str]:
    return re.findall(r"[^\s,]+", _get_header(headers, name).lower())


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while offset < len(body) and (size_match := _CHUNK_SIZE.match(body, offset)):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def _decompress(body: bytes, wbits: int, limit: int) -> bytes:
    content = zlib.decompressobj(wbits).decompress(body, limit + 1)
    if len(content) > limit:
        raise ValueError(f"The body inflates to more than {limit} bytes")
    return content


def _decode_text(headers: str, body: bytes) -> str:
    """Decode using the charset from the BOM, Content-Type header or meta tag, falling back to UTF-8, then Windows-1252."""
    charsets = [
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charsets += re.findall(f"(?i){_CHARSET}", _get_header(headers, "content-type"))
    charsets += re.findall(
        f"(?i)<meta[^>]*{_CHARSET}", body[:_META_BYTES].decode("latin-1")
    )
    for charset in charsets:
        with suppress(LookupError, ValueError):
            encoding = codecs.lookup(charset).name
            # Some codecs can emit lone surrogates, which are invalid in Spark strings.
            return (
                body.decode(_ENCODING_OVERRIDES.get(encoding, encoding), "replace")
                .encode(errors="replace")
                .decode()
            )
    try:
        return body.decode()
    except UnicodeDecodeError as error:
        # Text truncated in the middle of its last character is still treated as UTF-8.
        return body.decode(
            "utf-8" if error.reason == "unexpected end of data" else "cp1252", "replace"
        )
