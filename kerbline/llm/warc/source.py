"""The `warc` data source: `read_warc(spark, path)` and `write_warc(records, path)`.

Input partitions are planned from file sizes. Small files share a partition. A large file is split if it has an
offset index, which the writer creates and `index_archives` adds to files from other tools. Without an index, record
boundaries cannot be distinguished from payloads that look like records, so a single task reads the whole file.

Predicates on header columns are evaluated before a record's block is read, and blocks are read only if a
block column is selected. In an indexed file, skipping a block also avoids decompressing the rest of the record.

Paths are opened through PyArrow, which supports local or mounted folders and s3, gs, abfs or hdfs URIs.
"""

from __future__ import annotations

import gzip
import operator
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.warc.files import (
    INDEX_SUFFIX,
    indexed_records,
    list_archives,
    open_archive,
    open_store,
    write_index,
)
from kerbline.llm.warc.records import (
    BLOCK_COLUMNS,
    CORRUPTION_ERRORS,
    HEADER_COLUMNS,
    WarcError,
    read_records,
    serialize_record,
)

COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "headers": "map<string, string>",
    "http_headers": "string",
    "payload": "binary",
    "file": "string",
}
PARTITION_BYTES = 32 << 20
FILE_BYTES = 1 << 30

# The record type of the placeholder rows emitted for corrupt data.
DAMAGED_RECORD_TYPE = "damaged"

_BATCH_BYTES = 4 << 20

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
_NULL_TESTS = {datasource.IsNull: operator.is_, datasource.IsNotNull: operator.is_not}


def register(spark: SparkSession) -> None:
    """Register `format("warc")` and enable filter pushdown, which Spark requires for sources that implement `pushFilters`."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    partition_bytes: int = PARTITION_BYTES,
    report_damage: bool = False,
) -> DataFrame:
    """Read the records of one archive, or of all .warc and .warc.gz files under a folder.

    Any other header field can also be selected and filtered on as a column: `warc_ip_address` maps to WARC-IP-Address.

    A corrupt file raises an error. With `report_damage` it produces a DAMAGED_RECORD_TYPE row instead, with the reason
    in its `error` header. That row replaces one record of an indexed file, or the remainder of an unindexed file.

    Spark does not push column pruning down to Python sources, so pass `columns` to avoid reading the blocks.
    Only `where` is pushed down. Spark 4.1 reuses the predicates last pushed into a loaded Python source for
    all later queries on it, so when using `format("warc")` directly, reload the source for each condition.
    """
    register(spark)
    schema = ", ".join(f"{name} {COLUMNS.get(name, 'string')}" for name in columns)
    records = spark.read.load(
        path, "warc", schema, partitionBytes=partition_bytes, reportDamage=report_damage
    )
    # The non-deterministic filter prevents later filters from being pushed down.
    return records.where(where).where(F.spark_partition_id() >= 0)


def write_warc(
    records: DataFrame,
    path: str,
    compression_level: int = 3,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append archives of about `file_bytes` each to a folder. Each record is a gzip member unless `compression_level` is 0.

    Rows use the read schema, of which only `record_type`, `record_id` and `date` are required. Files get
    their final names only after all tasks have succeeded, so task retries do not create duplicates.
    """
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(
        path, compressionLevel=compression_level, fileBytes=file_bytes
    )


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = self.options.get("partitionBytes", PARTITION_BYTES)
        report_damage = self.options.get("reportDamage", "false")
        return WarcReader(
            self.options["path"],
            schema,
            int(partition_bytes),
            report_damage.lower() == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write with mode('append')"
            )
        compression_level = self.options.get("compressionLevel", 3)
        file_bytes = self.options.get("fileBytes", FILE_BYTES)
        return WarcWriter(self.options["path"], int(compression_level), int(file_bytes))


@dataclass(frozen=True)
class FileSplit:
    """A byte range of a file, covering the records that start within it. An unindexed file is a single split."""

    file: str
    indexed: bool
    start: int
    end: int


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int = PARTITION_BYTES,
        report_damage: bool = False,
    ) -> None:
        self.path = path
        self.schema = schema
        self.partition_bytes = partition_bytes
        self.report_damage = report_damage
        self.other_fields = {
            name: name.lower().replace("_", "-")
            for name in schema.names
            if name not in COLUMNS
        }
        self.filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        groups, size = [[]], 0
        for split in self._spans():
            if size and size + split.end - split.start > self.partition_bytes:
                groups.append([])
                size = 0
            groups[-1].append(split)
            size += split.end - split.start
        return [datasource.InputPartition(splits) for splits in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        buffer = []
        size = 0
        for record in chain.from_iterable(map(self._records, partition.value)):
            buffer.append(record)
            size += 1024 + len(record.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    def _spans(self) -> Iterator[FileSplit]:
        for file, size, indexed in list_archives(self.path):
            split_starts = range(0, size, self.partition_bytes) if indexed else [0]
            yield from (
                FileSplit(file, indexed, start, end)
                for start, end in pairwise([*split_starts, size])
            )

    def _records(self, split: FileSplit) -> Iterator[dict]:
        filesystem, _ = open_store(self.path)
        with open_archive(filesystem, split.file) as file:
            for raw_stream in (
                indexed_records(filesystem, split.file, file, split.start, split.end)
                if split.indexed
                else [file]
            ):
                for record in self._parsed(raw_stream, split):
                    yield {**self._with_other_fields(record), "file": split.file}

    def _parsed(self, raw_stream: BinaryIO, split: FileSplit) -> Iterator[dict]:
        stream = (
            gzip.GzipFile(fileobj=raw_stream, mode="rb")
            if split.file.endswith(".gz")
            else raw_stream
        )
        with_blocks = any(name in BLOCK_COLUMNS for name in self.schema.names)
        try:
            yield from read_records(
                stream, self._wanted, with_blocks, single=split.indexed
            )
        except CORRUPTION_ERRORS as error:
            if not self.report_damage:
                raise WarcError(f"{split.file}: {error}") from error
            error_record = {
                "record_type": DAMAGED_RECORD_TYPE,
                "headers": {"error": str(error)},
            }
            yield from filter(self._wanted, [error_record])

    def _with_other_fields(self, record: dict) -> dict:
        return record | {
            name: record["headers"].get(field)
            for name, field in self.other_fields.items()
        }

    def _wanted(self, record: dict) -> bool:
        headers = self._with_other_fields(record)
        return all(_evaluate_filter(predicate, headers) for predicate in self.filters)


@dataclass
class WrittenFiles(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """A writer that stages files with a leading underscore, which readers ignore, and renames them on commit."""

    def __init__(self, path: str, compression_level: int, file_bytes: int) -> None:
        self.path = path
        self.compression_level = compression_level
        self.file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, root = open_store(self.path)
        filesystem.create_dir(root)
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (
            self._stored(serialize_record(row))
            for rows in slices
            for row in rows.to_pylist()
        )
        names = []
        for first_record in records:
            name = f"{uuid.uuid4().hex}.warc{'.gz' if self.compression_level else ''}"
            offsets = [0]
            with filesystem.open_output_stream(
                f"{root}/_{name}", compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    offsets.append(offsets[-1] + file.write(record))
                    if offsets[-1] >= self.file_bytes:
                        break
            write_index(filesystem, f"{root}/_{name}{INDEX_SUFFIX}", offsets)
            names += [name + INDEX_SUFFIX, name]
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, root = open_store(self.path)
        filesystem.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, root = open_store(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(f"{root}/_{name}")

    def _stored(self, record: bytes) -> bytes:
        return (
            gzip.compress(record, self.compression_level, mtime=0)
            if self.compression_level
            else record
        )


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    is_supported = type(predicate) in _COMPARISONS or type(predicate) in _NULL_TESTS
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] not in (*BLOCK_COLUMNS, "headers", "file")
    )


def _evaluate_filter(predicate: datasource.Filter, headers: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning None for UNKNOWN."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, headers)
        return None if child_result is None else not child_result
    value = headers.get(predicate.attribute[0])
    if type(predicate) in _NULL_TESTS:
        return _NULL_TESTS[type(predicate)](value, None)
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )
