"""Deduplicated page archives: each payload is stored once and duplicates are written as revisit records."""

from __future__ import annotations

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.storage import materialize
from kerbline.llm.warc.source import read_warc, write_warc

PAGE_ID_FIELD = "WARC-Page-ID"

# The WARC 1.1 profile URI for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets of Spark's conv() and of RFC 4648.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def base32(sha1_hex: Column | str) -> Column:
    """Convert a hex SHA-1 digest to the upper-case Base32 used in WARC files. Ten hex digits map to eight characters."""
    groups = [
        F.lpad(F.conv(F.substring(sha1_hex, start + 1, 10), 16, 32), 8, "0")
        for start in range(0, 40, 10)
    ]
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest id is written as the response
    and higher ids as revisits. Rows with a null id and duplicates of the response row are also written as responses.
    A null `html` becomes an empty payload, a null `url` is stored as about:blank, and other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    originals = materialize(
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
    )
    is_revisit = F.coalesce(F.col("page_id") > F.col("original"), F.lit(False))
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    fields = {
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    columns = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": _record_id("page_id"),
        "date": F.lit(
            (captured or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        "target_uri": F.coalesce("url", F.lit("about:blank")),
        "refers_to": F.when(is_revisit, _record_id("original")),
        "payload_digest": F.concat(F.lit("sha1:"), base32("sha1")),
        "content_type": F.lit("application/http; msgtype=response"),
        "headers": F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values())),
        "http_headers": F.concat(
            F.lit(header_prefix), F.length("payload").cast("string")
        ),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    records = rows.join(originals, "sha1", "left").select(
        *[value.alias(name) for name, value in columns.items()]
    )
    write_warc(records, path)


def archive_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each archived page's payload length and digest, computed from the stored bytes, and the page it refers to.

    Only responses are decoded. For revisits only the headers are read; the length and digest come from the
    referenced response, or are null if it is missing from the archive.
    """
    responses = _records(spark, path, "response", "payload").select(
        "page_id",
        "record_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    pages = _with_revisits(
        materialize(responses),
        _records(spark, path, "revisit"),
        "payload_bytes",
        "sha1",
    )
    return pages.select(
        "page_id",
        "payload_bytes",
        base32("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return the `page_id`, `url` and `html` of every archived page."""
    responses = _records(spark, path, "response", "payload").withColumn(
        "html", F.col("payload").cast("string")
    )
    pages = _with_revisits(
        materialize(responses.drop("payload", "refers_to")),
        _records(spark, path, "revisit"),
        "html",
    )
    return pages.select("page_id", F.col("target_uri").alias("url"), "html")


def _record_id(page_id_column: str) -> Column:
    """Build a deterministic record id from the page id and payload digest, so a revisit can reference its response."""
    return F.concat(
        F.lit("<urn:page:"), F.concat_ws(":", page_id_column, "sha1"), F.lit(">")
    )


def _records(
    spark: SparkSession, path: str, record_type: str, *block_columns: str
) -> DataFrame:
    columns = [
        "record_type",
        "record_id",
        "refers_to",
        "target_uri",
        "headers",
        *block_columns,
    ]
    records = read_warc(spark, path, columns, where=F.col("record_type") == record_type)
    page_id = F.try_element_at("headers", F.lit(PAGE_ID_FIELD.lower())).try_cast("long")
    return records.withColumn("page_id", page_id).drop("headers", "record_type")


def _with_revisits(
    responses: DataFrame, revisits: DataFrame, *shared_columns: str
) -> DataFrame:
    """Union responses and revisits. Each revisit gets its response's `shared_columns`, and that page id as `refers_to`."""
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original", *shared_columns
    )
    # Materialize so that Spark can split skewed join partitions when many pages revisit the same response.
    resolved = revisits.join(
        materialize(originals.dropDuplicates(["refers_to"])), "refers_to", "left"
    )
    resolved = resolved.withColumns(
        {"record_type": F.lit("revisit"), "refers_to": F.col("original")}
    )
    return responses.withColumn("record_type", F.lit("response")).unionByName(
        resolved, allowMissingColumns=True
    )
