"""Tests for reading WARC archives as written by crawlers. All records and corruption are synthetic."""

import gzip
import re
import zlib

import pytest
from pyspark.sql import datasource

from kerbline.llm.extraction.articles import extract_articles
from kerbline.llm.warc.crawl import read_crawl, decode_response_body
from kerbline.llm.warc.files import index_archives
from kerbline.llm.warc.records import WarcError, serialize_record
from tests.llm.support import random_text
from tests.llm.test_warc import THIRD_PARTY_WARC, read_partitions_locally

HTTP_OK_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html"
TEXT = "<p>Crème brûlée – 5 €</p>"
TEXT_BYTES = TEXT.encode()


def make_warc_record(
    number, payload, http_headers=HTTP_OK_HEADERS, kind="response", **headers
):
    fields = {
        "record_type": kind,
        "record_id": f"<urn:{number}>",
        "date": "2025-01-01T00:00:00Z",
    }
    fields |= {
        "target_uri": f"http://h/{number}",
        "content_type": "application/http",
        "headers": headers,
    }
    return serialize_record(
        {**fields, "http_headers": http_headers, "payload": payload}
    )


def chunked(body):
    return b"5;note=x\r\n%s\r\n%X\r\n%s\r\n0\r\nTrailer: y\r\n\r\n" % (
        body[:5],
        len(body) - 5,
        body[5:],
    )


def flatten_partitions(partitions):
    return [tuple(row.values()) for partition in partitions for row in partition]


@pytest.mark.parametrize(
    "more_head, body",
    [
        ("", TEXT_BYTES),
        ("", TEXT.encode("cp1252")),
        ("; charset=ISO-8859-1", TEXT.encode("cp1252")),
        ("; charset=no-such-thing", TEXT_BYTES),
        ("; charset=hex", TEXT_BYTES),
        ("; charset=koi8-r", TEXT.encode("utf-8-sig")),
        ("", TEXT.encode("utf-16")),
        ("\r\nTransfer-Encoding: chunked", chunked(TEXT_BYTES)),
        (
            "\r\ncontent-encoding: GZIP\r\nTransfer-Encoding: chunked",
            chunked(gzip.compress(TEXT_BYTES, mtime=0)),
        ),
        ("\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked", TEXT_BYTES),
        ("\r\nContent-Encoding: deflate", zlib.compress(TEXT_BYTES)),
        ("\r\nContent-Encoding: deflate", zlib.compress(TEXT_BYTES, wbits=-15)),
    ],
)
def test_decodes_body_across_charsets_and_encodings(more_head, body):
    assert decode_response_body(HTTP_OK_HEADERS + more_head, body) == TEXT


def test_header_charset_overrides_meta_tag_and_truncated_bodies_decode_partially():
    page = '<meta charset="koi8-r"><p>Привет'
    assert decode_response_body(HTTP_OK_HEADERS, page.encode("koi8-r")) == page
    assert (
        decode_response_body(f"{HTTP_OK_HEADERS}; charset=utf-8", page.encode()) == page
    )
    assert (
        decode_response_body(HTTP_OK_HEADERS, "é€".encode()[:-1])
        == "é\N{REPLACEMENT CHARACTER}"
    )
    assert (
        decode_response_body(
            f"{HTTP_OK_HEADERS}\r\nTransfer-Encoding: chunked",
            b"2\r\nab\r\n" + b"f" * 30 + b"\r\ncd",
        )
        == "abcd"
    )
    assert (
        decode_response_body(f"{HTTP_OK_HEADERS}\r\nContent-Encoding: deflate", b"")
        == ""
    )


def test_indexed_archives_are_partitioned_and_return_same_records(spark, tmp_path):
    embedded_warcs = THIRD_PARTY_WARC + gzip.compress(THIRD_PARTY_WARC)
    records = [
        make_warc_record(number, embedded_warcs + random_text(number, 9000).encode())
        for number in range(12)
    ]
    gzip_members = b"".join(map(gzip.compress, records))
    files = {
        "cut.warc.gz": gzip_members[:-20],
        "empty.warc": b"",
        "members.warc.gz": gzip_members,
        "plain.warc": b"".join(records) + b"\r\n",
        "whole.warc.gz": gzip.compress(b"".join(records)),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    schema = "record_id string, payload binary"
    expected = flatten_partitions(
        read_partitions_locally(tmp_path / "plain.warc", schema)
    )

    record_counts = [
        row.records
        for row in index_archives(spark, str(tmp_path)).orderBy("file").collect()
    ]
    assert record_counts == [None, 0, 12, 12, None]
    for name, is_split in (
        ("members.warc.gz", True),
        ("plain.warc", True),
        ("whole.warc.gz", False),
    ):
        partitions = read_partitions_locally(
            tmp_path / name, schema, partition_bytes=50_000
        )
        assert (
            flatten_partitions(partitions) == expected
            and (len(partitions) > 3) == is_split
        )
    assert index_archives(spark, str(tmp_path / "plain.warc")).isEmpty()

    (tmp_path / "plain.warc").write_bytes(records[0])
    with pytest.raises(WarcError, match="index"):
        read_partitions_locally(tmp_path / "plain.warc", schema)


def test_corruption_skips_one_record_with_index_and_rest_of_file_without(
    spark, tmp_path
):
    valid_archive = b"".join(
        gzip.compress(make_warc_record(number, b"page %d" % number), 0)
        for number in range(3)
    )
    (tmp_path / "indexed.warc.gz").write_bytes(valid_archive)
    index_archives(spark, str(tmp_path))
    # This corruption is detectable only by the checksum.
    (tmp_path / "indexed.warc.gz").write_bytes(
        valid_archive.replace(b"page 1", b"page 7")
    )
    (tmp_path / "other.warc").write_bytes(
        make_warc_record(0, b"page 0") + b"junk\r\n" + make_warc_record(2, b"page 2")
    )

    schema, (first, last) = "record_type string, payload binary", [
        ("response", b"page %d" % n) for n in (0, 2)
    ]
    indexed_partitions = read_partitions_locally(
        tmp_path / "indexed.warc.gz", schema, report_damage=True
    )
    assert flatten_partitions(indexed_partitions) == [first, ("damaged", None), last]
    assert flatten_partitions(
        read_partitions_locally(tmp_path / "other.warc", schema, report_damage=True)
    ) == [first, ("damaged", None)]


def test_arbitrary_header_columns_support_predicate_pushdown(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record(1, b"", **{"WARC-Truncated": "length"})
        + make_warc_record(2, b"")
    )
    schema = "record_id string, warc_truncated string"
    column_path = ("warc_truncated",)
    assert flatten_partitions(
        read_partitions_locally(
            tmp_path, schema, [datasource.EqualTo(column_path, "length")]
        )
    ) == [("<urn:1>", "length")]
    assert flatten_partitions(
        read_partitions_locally(tmp_path, schema, [datasource.IsNull(column_path)])
    ) == [("<urn:2>", None)]


def test_read_crawl_returns_extractable_pages_and_reports_errors(spark, tmp_path):
    gzip_headers = f"{HTTP_OK_HEADERS}\r\nContent-Encoding: gzip"
    records = [
        make_warc_record(
            0, gzip.compress(b"<nav>Home</nav>" + TEXT_BYTES), gzip_headers
        ),
        make_warc_record(1, gzip.compress(b" " * 5000), gzip_headers),
        make_warc_record(2, b"?", f"{HTTP_OK_HEADERS}\r\nContent-Encoding: br"),
        make_warc_record(
            3, TEXT_BYTES, HTTP_OK_HEADERS.replace("200 OK", "404 Not Found")
        ),
        make_warc_record(
            4, b"GIF89a", HTTP_OK_HEADERS.replace("text/html", "image/gif")
        ),
        make_warc_record(5, b"", kind="revisit"),
        make_warc_record(6, TEXT_BYTES)[:-9],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    pages_df = read_crawl(spark, str(tmp_path), max_inflated_bytes=1000)
    corrupt, valid, oversized, unsupported = sorted(
        extract_articles(pages_df).collect(), key=lambda row: row.url or ""
    )

    assert (valid.url, valid.text, valid.error) == (
        "http://h/0",
        "Crème brûlée – 5 €",
        None,
    )
    assert (
        len({valid.page_id, oversized.page_id, unsupported.page_id}) == 3
        and corrupt.page_id is None
    )
    for row, expected_error in (
        (corrupt, "<urn:6>"),
        (oversized, "1000 bytes"),
        (unsupported, "br"),
    ):
        assert (
            row.html is None
            and expected_error in row.error
            and row.file.endswith("a.warc")
        )


@pytest.mark.parametrize(
    "columns", ["record_type string", "record_type string, payload binary"]
)
@pytest.mark.parametrize("digits", [15, 30])
def test_oversized_content_length_is_reported_as_corrupt_without_allocating(
    spark, tmp_path, columns, digits
):
    content = make_warc_record(0, b"") + re.sub(
        rb"(?<=Content-Length: )\d+", b"9" * digits, make_warc_record(1, b"")
    )
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(content))
    rows = flatten_partitions(
        read_partitions_locally(tmp_path, columns, report_damage=True)
    )
    assert [row[0] for row in rows] == ["response", "damaged"] * 2
