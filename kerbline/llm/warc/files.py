"""Archive file access, and the offset indexes that make an archive splittable across tasks.

An index is a sidecar file, `<name>.offsets`, containing the start offset of each record and the end offset of
the last one as little-endian 64-bit integers.
"""

from __future__ import annotations

import io
import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.storage import materialize
from kerbline.llm.warc.records import CORRUPTION_ERRORS, WarcError, read_records

INDEX_SUFFIX = ".offsets"


class Archive(NamedTuple):
    file: str
    size: int
    indexed: bool


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within it."""
    if re.match(r"\w+://", path) and not path.startswith("file:"):
        filesystem, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
        return filesystem, root.rstrip("/")
    return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))


def open_archive(filesystem: fs.FileSystem, file: str) -> io.BufferedReader:
    return io.BufferedReader(filesystem.open_input_file(file), 1 << 20)


def list_archives(path: str) -> list[Archive]:
    """List a single file, or all .warc and .warc.gz files under a folder, skipping path components starting with . or _."""
    filesystem, root = open_store(path)
    if filesystem.get_file_info(root).is_file:
        file_infos = filesystem.get_file_info([root, root + INDEX_SUFFIX])
        archives = file_infos[:1]
    else:
        file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        visible = (
            file
            for file in file_infos
            if file.is_file and not re.search("/[._]", file.path[len(root) :])
        )
        archives = [
            file for file in visible if file.path.endswith((".warc", ".warc.gz"))
        ]
    existing_paths = {file.path for file in file_infos if file.is_file}
    return sorted(
        Archive(file.path, file.size, file.path + INDEX_SUFFIX in existing_paths)
        for file in archives
    )


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index every unindexed archive, one task per file, and return each `file` with its `records` count.

    A file that is corrupt or not compressed per record gets no index and a null count, and remains unsplittable.
    Indexes are written atomically, so an interrupted job can safely be rerun.
    """
    files = pa.array(
        [archive.file for archive in list_archives(path) if not archive.indexed],
        pa.string(),
    )

    @F.arrow_udf("long")
    def build_indexes(archive_paths: pa.Array) -> pa.Array:
        filesystem, _ = open_store(path)
        return pa.array(
            [
                _add_index(filesystem, archive_path)
                for archive_path in archive_paths.to_pylist()
            ],
            pa.int64(),
        )

    files_df = spark.createDataFrame(
        pa.table({"file": files, "task": np.arange(len(files), dtype=np.int32)})
    )
    tasks = files_df.repartitionById(max(len(files), 1), "task")
    return materialize(
        tasks.select(
            "file", build_indexes.asNondeterministic()("file").alias("records")
        )
    )


def write_index(filesystem: fs.FileSystem, path: str, offsets: Sequence[int]) -> None:
    with filesystem.open_output_stream(path) as index:
        index.write(np.array(offsets, "<i8").tobytes())


def indexed_records(
    filesystem: fs.FileSystem,
    path: str,
    file: io.BufferedReader,
    split_start: int,
    split_end: int,
) -> Iterator[_BoundedReader]:
    """Yield a raw byte reader for each record that starts in [`split_start`, `split_end`).

    Raises `WarcError` if the index does not match the file size.
    """
    with filesystem.open_input_file(path + INDEX_SUFFIX) as index:
        offsets = np.frombuffer(index.read(), "<i8")
    if not len(offsets) or offsets[-1] != file.seek(0, io.SEEK_END):
        raise WarcError(f"{path} does not end where its index says")
    first, last = np.searchsorted(offsets, [split_start, split_end])
    for start, end in pairwise(offsets[first : last + 1].tolist()):
        file.seek(start)
        yield _BoundedReader(file, end - start)


def _add_index(filesystem: fs.FileSystem, path: str) -> int | None:
    with open_archive(filesystem, path) as file:
        try:
            end_offsets = list(
                _member_end_offsets(file)
                if path.endswith(".gz")
                else _record_end_offsets(file)
            )
        except CORRUPTION_ERRORS:
            return None
        # Trailing blank lines count as part of the last record.
        offsets = [0, *end_offsets][:-1] + [file.seek(0, io.SEEK_END)]
    temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}{INDEX_SUFFIX}"
    write_index(filesystem, temp_path, offsets)
    filesystem.move(temp_path, path + INDEX_SUFFIX)
    return len(end_offsets)


def _record_end_offsets(file: io.BufferedReader) -> Iterator[int]:
    return (file.tell() for _ in read_records(file, lambda _: True, with_blocks=False))


def _member_end_offsets(file: io.BufferedReader) -> Iterator[int]:
    while file.peek(1):
        records = read_records(
            io.BufferedReader(_GzipMemberReader(file)),
            lambda _: True,
            with_blocks=False,
        )
        if len(list(islice(records, 2))) != 1:
            raise WarcError("The file is not compressed record by record")
        yield file.tell()


class _BoundedReader:
    """A reader limited to the next `length` bytes of a file, so read-ahead stops at the record boundary."""

    def __init__(self, file: io.BufferedReader, length: int) -> None:
        self._file, self._end = file, file.tell() + length

    def read(self, size: int) -> bytes:
        return self._file.read(min(size, self._end - self._file.tell()))

    def readline(self, size: int) -> bytes:
        return self._file.readline(min(size, self._end - self._file.tell()))


class _GzipMemberReader(io.RawIOBase):
    """A reader that decompresses the next gzip member. Once exhausted, it leaves the file positioned at the member's end."""

    def __init__(self, file: io.BufferedReader) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(1 << 14)
            content = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise EOFError("The file ends within a compressed record")
        buffer[: len(content)] = content
        return len(content)
