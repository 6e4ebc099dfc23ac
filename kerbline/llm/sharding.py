"""Deterministic global shuffle into shards with balanced row counts.

Rows are numbered from 0 in id order. A keyed Feistel network permutes the row numbers, and the shuffled
position determines each row's shard (position mod shards) and slot (position div shards). The permutation
is never stored: both it and its inverse can be computed from the seed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import random_keys, mix64
from kerbline.llm.storage import materialize, unique_column_name
from kerbline.session import get_target_parallelism

_FEISTEL_ROUNDS = 8

# monotonically_increasing_id stores the row offset in this many low bits and the partition id above them.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of 0 to size - 1.

    The Feistel network's domain is rounded up to a power of four. Out-of-range values are permuted again
    until they are in range (cycle walking), which takes fewer than four steps on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, random_keys(self.seed, _FEISTEL_ROUNDS))

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Invert `positions` by running the same network with its round keys reversed."""
        return self._walk(positions, random_keys(self.seed, _FEISTEL_ROUNDS)[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(values, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only 0 to {self.size - 1} can be permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add or replace the `shard` and `slot` columns. Slots are consecutive from 0 within each shard.

    Shard sizes differ by at most one row. The result depends on the data and the seed, not on the physical
    layout. Every row gets a unique (shard, slot) pair, including duplicates and rows with a null id.
    """
    if shards < 1:
        raise ValueError(f"The number of shards must be positive, not {shards}")
    docs = docs.drop("shard", "slot")
    position_col = unique_column_name(docs, "position")
    numbered, row_count = _with_row_numbers(docs, position_col)
    permutation = Permutation(row_count, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    shard_columns = {
        "shard": F.expr(f"int({position_col} % {shards})"),
        "slot": F.expr(f"{position_col} div {shards}"),
    }
    return (
        numbered.withColumn(position_col, permute(position_col))
        .withColumns(shard_columns)
        .drop(position_col)
    )


def write_shards(
    docs: DataFrame, path: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Write and return a new table partitioned by shard. Within a shard, file name order follows slot order."""
    sharded = assign_shards(docs, shards, seed)
    partitioned = sharded.repartitionByRange(
        get_target_parallelism(docs.sparkSession), "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _with_row_numbers(docs: DataFrame, col_name: str) -> tuple[DataFrame, int]:
    """Number rows by id, then content, and return them with the total. The driver only collects partition counts."""
    # The partition id only breaks ties between identical rows, so many duplicates can be spread across tasks.
    sort_key = F.struct(
        "doc_id",
        F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"})),
        F.spark_partition_id(),
    )
    num_partitions = get_target_parallelism(docs.sparkSession)
    sorted_docs = (
        docs.withColumn(col_name, sort_key)
        .repartitionByRange(num_partitions, col_name)
        .sortWithinPartitions(col_name)
    )
    indexed = materialize(
        sorted_docs.withColumn(col_name, F.monotonically_increasing_id())
    )

    partition_id = F.shiftright(col_name, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(partition_sizes.get(index, 0) for index in range(num_partitions)),
    ]
    row_number = (
        F.lit(np.array(offsets, np.int64))[partition_id]
        + F.col(col_name) % 2**_ROW_OFFSET_BITS
    )
    return indexed.withColumn(col_name, row_number), offsets[-1]
