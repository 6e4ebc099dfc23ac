import base64
import gzip
import hashlib
import io
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from kerbline.llm.queries import page_archive_round_trip
from kerbline.llm.warc.pages import archive_manifest, archive_pages, restore_pages
from kerbline.llm.warc.records import WarcError, read_records, serialize_record
from kerbline.llm.warc.source import WarcReader, read_warc, write_warc
from tests.llm.support import (
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
RECORDS_SCHEMA = "record_type string, record_id string, date string, target_uri string, payload binary"

# Synthetic archive that mimics third-party output, with a folded header and lowercase header names.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nNote: one\r\n two\r\nContent-Length: 2\r\n\r\n"
    b"hi\r\n\r\nWARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:b>\r\ncontent-type: application/http\r\n"
    b"content-length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
)


def expected_manifest(pages):
    first_id_by_html, rows = {}, []
    for page_id, html in sorted((page_id, html or "") for page_id, html in pages):
        payload = html.encode()
        first_id = first_id_by_html.setdefault(html, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append(
            (
                page_id,
                len(payload),
                digest,
                *(("response", None) if first_id == page_id else ("revisit", first_id)),
            )
        )
    return sorted(rows, key=repr)


def read_partitions_locally(path, schema_ddl, filters=(), **options):
    """Return the rows of each partition without starting Spark's Python workers."""
    reader = WarcReader(str(path), StructType.fromDDL(schema_ddl), **options)
    assert reader.pushFilters(list(filters)) == []
    return [
        [row for batch in reader.read(partition) for row in batch.to_pylist()]
        for partition in reader.partitions()
    ]


@pytest.fixture(scope="module")
def records():
    record_types = ("resource", "metadata", "request")
    return [
        (
            record_types[index % 3],
            f"<urn:{index}>",
            "2025-01-01T00:00:00Z",
            f"http://h/{index}" if index % 5 else None,
        )
        + (
            THIRD_PARTY_WARC
            + gzip.compress(THIRD_PARTY_WARC, mtime=0)
            + random_text(index, 6000).encode(),
        )
        for index in range(30)
    ]


@pytest.fixture(scope="module", params=[0, 3], ids=["plain", "compressed"])
def archive(request, spark, records, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    write_warc(
        documents(spark, records, RECORDS_SCHEMA).coalesce(1),
        str(archive_dir),
        request.param,
        file_bytes=300_000,
    )
    return archive_dir


def test_round_trip_manifest_matches_input_pages(spark, medium_data):
    pages = [
        (row["page_id"], row["html"]) for row in read_table_rows(medium_data, "pages")
    ]
    assert collect_sorted_rows(
        page_archive_round_trip(spark, medium_data)
    ) == expected_manifest(pages)


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    long_html = "<p>é😀" + random_text(1, 300_000)
    rows = [
        (9, "http://a/", long_html),
        (3, "http://b/", long_html),
        (3, "http://b/", long_html),
        (12, "http://c/", long_html),
    ]
    rows += [
        (5, None, None),
        (4, "http://d/\r\nWARC-Type: forged", ""),
        (-1, "http://é/", THIRD_PARTY_WARC.decode()),
    ]
    pages_df = with_conflicting_columns(documents(spark, rows, PAGES_SCHEMA))
    archive_pages(pages_df, str(tmp_path), captured=datetime(2025, 1, 2, tzinfo=UTC))

    assert collect_sorted_rows(
        archive_manifest(spark, str(tmp_path))
    ) == expected_manifest((row[0], row[2]) for row in rows)
    sanitized_urls = {
        None: "about:blank",
        rows[5][1]: "http://d/%0D%0AWARC-Type: forged",
    }
    expected = [
        (page_id, sanitized_urls.get(url, url), html or "")
        for page_id, url, html in rows
    ]
    assert collect_sorted_rows(restore_pages(spark, str(tmp_path))) == sorted(
        expected, key=repr
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        archive_bytes.count(long_html.encode()) == 2
        and archive_bytes.count(b"WARC-Date: 2025-01-02T00:00:00Z\r\n") == 7
    )


def test_small_payloads_and_pages_without_an_id_are_never_revisits(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    archive_pages(
        documents(spark, rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    manifest_rows = collect_sorted_rows(
        archive_manifest(spark, str(tmp_path)), "page_id", "refers_to"
    )
    assert manifest_rows == [(1, None), (2, None), (3, None), (4, 3), (None, None)]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(documents(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert archive_manifest(spark, str(tmp_path / "new")).collect() == []


@pytest.mark.parametrize("partition_bytes", [10_000, 100_000, 10**9])
def test_every_record_is_in_exactly_one_partition(archive, records, partition_bytes):
    partitions = read_partitions_locally(
        archive, "record_id string, payload binary", partition_bytes=partition_bytes
    )
    assert sorted(
        tuple(row.values()) for partition in partitions for row in partition
    ) == sorted((row[1], row[4]) for row in records)
    files = [file for file in archive.iterdir() if file.suffix != ".offsets"]
    assert (
        len(partitions) == 1
        if partition_bytes == 10**9
        else len(partitions) > len(files) > 1
    )


def test_predicate_pushdown_matches_spark_filter(spark, archive, records, capsys):
    records_df = documents(spark, records, RECORDS_SCHEMA)
    header_predicate = "record_type IN ('resource', 'request') AND NOT endswith(target_uri, '2') AND record_id > '<urn:12'"
    for predicate in (
        "target_uri IS NULL AND length(payload) % 2 = 0",
        header_predicate,
    ):
        loaded_df = read_warc(spark, str(archive), records_df.columns, predicate)
        assert (
            collect_sorted_rows(loaded_df, "record_id")
            == collect_sorted_rows(records_df.filter(predicate), "record_id")
            != []
        )
    loaded_df.explain()
    assert not re.search(r"Filter .*(record_type|target_uri)", capsys.readouterr().out)


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_WARC)
    loaded_df = read_warc(spark, str(tmp_path), ["record_type"])
    union_df = loaded_df.filter("record_type = 'response'").union(
        loaded_df.filter("record_type = 'warcinfo'")
    )
    assert (
        collect_sorted_rows(union_df)
        == collect_sorted_rows(loaded_df)
        == [("response",), ("warcinfo",)]
    )


def test_pruned_and_filtered_blocks_are_not_decompressed(spark, records, tmp_path):
    write_warc(documents(spark, records[:1], RECORDS_SCHEMA), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    # Corrupt the end of the compressed block so that decompressing it fails.
    file.write_bytes(file.read_bytes()[:-2000] + b"\xff" * 2000)
    assert read_partitions_locally(tmp_path, "record_id string") == [
        [{"record_id": "<urn:0>"}]
    ]
    assert read_partitions_locally(
        tmp_path, "payload binary", [datasource.EqualTo(("record_type",), "response")]
    ) == [[]]
    with pytest.raises(WarcError, match=file.name):
        read_partitions_locally(tmp_path, "payload binary")


def test_reads_third_party_archives_without_an_index(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    (tmp_path / "_uncommitted.warc").write_bytes(THIRD_PARTY_WARC)
    response_filters = [datasource.EqualTo(("record_type",), "response")]
    partitions = read_partitions_locally(
        tmp_path,
        "http_headers string, payload binary",
        response_filters,
        partition_bytes=10,
    )
    assert partitions == [[{"http_headers": "HTTP/1.1 200 OK", "payload": b"body"}]] * 2
    assert read_partitions_locally(tmp_path / "a.warc", "headers map<string, string>")[
        0
    ][0] == {"headers": [("note", "one two")]}


@pytest.mark.parametrize(
    "broken",
    [
        THIRD_PARTY_WARC[:-10],
        b"junk\r\n" + THIRD_PARTY_WARC,
        THIRD_PARTY_WARC.replace(b"Length: 2", b"Length: x"),
    ],
)
def test_malformed_archive_raises_warc_error(broken):
    with pytest.raises(WarcError):
        list(read_records(io.BytesIO(broken), lambda _: True, with_blocks=False))


def test_serialize_record_rejects_missing_required_headers():
    with pytest.raises(WarcError, match="record_id and date"):
        serialize_record({"record_type": "resource"})
