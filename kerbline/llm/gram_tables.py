"""N-gram tables, hash-partitioned into shards of bounded size, with distributed aggregation and lookups.

A corpus has almost as many distinct n-grams as words, so one Spark row per n-gram is several times the
size of the text. N-grams are therefore shuffled and stored in packets: each packet is a row holding one task's
distinct n-grams for one shard as compressed columns. Packets are deduplicated and the shard key is the
whole n-gram, so frequent words and phrases do not cause skew.

N-grams are identified by a 64-bit hash of their word ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import GOLDEN_GAMMA, find_in_sorted, runs, mix64
from kerbline.llm.storage import materialize
from kerbline.sources.folders import passing_folder

# Equal-length arrays of 64-bit numbers: one id column per n-gram position, followed by the value columns.
Columns = list[np.ndarray]
LookupResult = dict[str, np.ndarray]

PACKET_SCHEMA = "shard int, data binary"
_REQUEST_SCHEMA = f"{PACKET_SCHEMA}, client long, lookup int"
_LARGE = 2**24 - 1


def pack_columns(columns: Columns) -> bytes:
    """Serialize and compress columns. Small values are split into byte planes; large values are stored in full."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [
        "".join(column.dtype.kind for column in columns).encode(),
        b" %d " % len(columns[0]),
    ]
    for column in columns:
        values = column.view(np.uint64)
        clipped = np.minimum(values, _LARGE).astype("<u4").view(np.uint8)
        for plane in (
            clipped[0::4],
            clipped[1::4],
            clipped[2::4],
            values[values >= _LARGE],
        ):
            parts += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def unpack_columns(data: bytes) -> Columns:
    dtype_kinds, num_rows, compressed = data.split(b" ", 2)
    raw = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(compressed), np.uint8
    )
    columns = []
    for kind in dtype_kinds.decode():
        planes, raw = np.split(raw, [3 * int(num_rows)])
        low, middle, high = planes.reshape(3, -1).astype(np.uint32)
        values = (low | middle << 8 | high << 16).astype(np.uint64)
        overflow_indices = np.flatnonzero(values == _LARGE)
        overflow_bytes, raw = np.split(raw, [8 * len(overflow_indices)])
        values[overflow_indices] = overflow_bytes.view("<u8")
        columns.append(values.view(f"{kind}8"))
    return columns


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _keys(grams: Columns) -> np.ndarray:
    return reduce(
        lambda acc, word_ids: mix64(acc * GOLDEN_GAMMA + word_ids),
        grams[1:],
        mix64(grams[0] + GOLDEN_GAMMA),
    )


class _DistinctNgrams:
    """Deduplicated n-grams, sorted by hash key. Each shard covers a contiguous key range."""

    def __init__(self, grams: Columns) -> None:
        keys = _keys(grams)
        self._given = grams
        self._by_key = np.argsort(keys)
        self._starts, self._repeats = runs(keys := keys[self._by_key])
        self._keys = keys[self._starts]

    def grams(self) -> Columns:
        distinct_indices = self._by_key[self._starts]
        return [word_ids[distinct_indices] for word_ids in self._given]

    def sums(self, values: Columns) -> Columns:
        return [
            np.add.reduceat(column[self._by_key], self._starts) for column in values
        ]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct n-gram to one per input n-gram, in input order."""
        result = np.empty(len(self._by_key), values.dtype)
        result[self._by_key] = np.repeat(values, self._repeats)
        return result

    def packets(self, values: Columns, shards: int) -> pa.RecordBatch:
        grams = self.grams()
        shard_ids = (self._keys >> 32) * shards >> 32
        # Sort by word id within each shard to improve compression.
        first, second = (
            np.minimum(word_ids, 2**19 - 1) for word_ids in (grams[0], grams[:2][-1])
        )
        sort_keys, (starts, counts), data = first << 19 | second, runs(shard_ids), []
        for start, count in zip(starts, counts):
            order = start + np.argsort(sort_keys[start : start + count])
            data.append(pack_columns([column[order] for column in (*grams, *values)]))
        return pa.record_batch(
            {
                "shard": shard_ids[starts].astype(np.int32),
                "data": pa.array(data, pa.binary()),
            }
        )


def partial_sums(grams: Columns, values: Columns, shards: int) -> pa.RecordBatch:
    """Sum values by n-gram and return them as packets for `merge_partial_sums`."""
    distinct = _DistinctNgrams(grams)
    return distinct.packets(distinct.sums(values), shards)


def merge_partial_sums(
    packets: DataFrame, length: int, finalize: Callable[[Columns], Columns] = list
) -> DataFrame:
    """Merge partial sums into one packet per shard. `finalize` maps the totals to the output values."""

    def merge_shard(group: pa.Table) -> pa.Table:
        columns = [
            np.concatenate(column)
            for column in zip(*(unpack_columns(data.as_py()) for data in group["data"]))
        ]
        distinct = _DistinctNgrams(columns[:length])
        values = finalize(distinct.sums(columns[length:]))
        return pa.table(
            {
                "shard": group["shard"][:1],
                "data": [pack_columns([*distinct.grams(), *values])],
            }
        )

    return packets.groupBy("shard").applyInArrow(merge_shard, PACKET_SCHEMA)


@dataclass(frozen=True)
class GramTable:
    """N-grams of a single length, stored as one packet per shard. `fields` maps value names to their types."""

    packets: DataFrame
    length: int
    shards: int
    fields: dict[str, type]

    def entries(self) -> DataFrame:
        """Return one row per n-gram, with its word ids in `words` followed by its value columns."""
        length = self.length
        field_names = list(self.fields)

        def unpack_packets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                columns = unpack_columns(row["data"])
                ids = np.column_stack(columns[:length]).view(np.int64)
                words = pa.ListArray.from_arrays(
                    np.arange(0, ids.size + 1, length, np.int32), ids.ravel()
                )
                yield pa.record_batch(
                    [words, *columns[length:]], ["words", *field_names]
                )

        value_schema = ", ".join(
            f"{name} {'long' if dtype is int else 'double'}"
            for name, dtype in self.fields.items()
        )
        return self.packets.mapInArrow(
            unpack_packets, f"words array<long>, {value_schema}"
        )


def look_up_ngrams(
    clients: DataFrame,
    lookups: Sequence[Sequence[GramTable]],
    extract_ngrams: Callable[[dict], Iterable[Columns]],
    process_results: Callable[[dict, list[LookupResult]], pa.RecordBatch],
    schema: str,
    path: str | None = None,
) -> DataFrame:
    """Run batched n-gram lookups for each row of `clients` and materialize the result.

    `clients` must be materialized and have a unique `client` id. Each lookup queries one or more tables of the
    same n-gram length, and `extract_ngrams` yields a row's n-grams for each lookup in order. Only distinct
    n-grams are shuffled to their shards, and only their values are shuffled back. `process_results` receives
    the row and, per lookup, the values of all n-grams in request order (0 if missing from a table). It returns
    rows matching `schema`.
    """
    layouts = [
        (tables[0].length, tables[0].shards, [table.fields for table in tables])
        for tables in lookups
    ]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            for lookup_id, grams in enumerate(extract_ngrams(row)):
                packets = _DistinctNgrams(grams).packets([], layouts[lookup_id][1])
                packets = packets.append_column(
                    "client", pa.array(np.full(len(packets), row["client"], np.int64))
                )
                yield packets.append_column(
                    "lookup", pa.array(np.full(len(packets), lookup_id, np.int32))
                )

    def query_shard(key: tuple, requests: pa.Table, shard: pa.Table) -> pa.Table:
        length, _, table_fields = layouts[key[0].as_py()]
        data_by_table = {
            row["table"]: row["data"] for row in shard.to_pylist() if len(requests)
        }
        indexes = [
            _build_shard_index(data_by_table.get(i), length, fields)
            for i, fields in enumerate(table_fields)
        ]
        request_keys = (
            np.sort(_keys(unpack_columns(request.as_py())))
            for request in requests["data"]
        )
        replies = [
            pack_columns([column for index in indexes for column in index(keys)])
            for keys in request_keys
        ]
        return requests.drop_columns("data").append_column(
            "data", pa.array(replies, pa.binary())
        )

    def merge_replies(client: pa.Table, replies: pa.Table) -> pa.Table:
        row = client.to_pylist()[0]
        replies = replies.sort_by("shard")
        results = []
        for lookup_id, grams in enumerate(extract_ngrams(row)):
            fields = {
                name: dtype
                for table_fields in layouts[lookup_id][2]
                for name, dtype in table_fields.items()
            }
            payloads = replies["data"].filter(replies["lookup"].to_numpy() == lookup_id)
            parts = [
                [np.empty(0, dtype) for dtype in fields.values()],
                *(unpack_columns(data.as_py()) for data in payloads),
            ]
            distinct = _DistinctNgrams(grams)
            results.append(
                {
                    name: distinct.spread(np.concatenate(column))
                    for name, *column in zip(fields, *parts)
                }
            )
        return pa.Table.from_batches([process_results(row, results)])

    tagged_packets = [
        table.packets.withColumns(
            {"lookup": F.lit(lookup_id), "table": F.lit(table_id)}
        )
        for lookup_id, tables in enumerate(lookups)
        for table_id, table in enumerate(tables)
    ]
    requests = clients.mapInArrow(build_requests, _REQUEST_SCHEMA).groupBy(
        "lookup", "shard"
    )
    shards = reduce(DataFrame.union, tagged_packets).groupBy("lookup", "shard")
    with passing_folder(clients.sparkSession, "replies") as temp_dir:
        replies = materialize(
            requests.cogroup(shards).applyInArrow(query_shard, _REQUEST_SCHEMA),
            f"{temp_dir}/rows",
        )
        return materialize(
            clients.groupBy("client")
            .cogroup(replies.groupBy("client"))
            .applyInArrow(merge_replies, schema),
            path,
        )


def _build_shard_index(
    shard: bytes | None, length: int, fields: dict[str, type]
) -> Callable[[np.ndarray], Columns]:
    """Return a function that looks up values by key in one shard of a table. Missing keys map to 0."""
    columns = (
        unpack_columns(shard)
        if shard
        else [np.empty(0, dtype) for dtype in (*[np.uint64] * length, *fields.values())]
    )
    keys = _keys(columns[:length])
    order = np.argsort(keys)
    keys, values = keys[order], [
        np.append(column[order], 0) for column in columns[length:]
    ]

    def get_values(request_keys: np.ndarray) -> Columns:
        found, positions = find_in_sorted(keys, request_keys)
        row_indices = np.full(len(request_keys), len(keys))
        row_indices[found] = positions
        return [column[row_indices] for column in values]

    return get_values
