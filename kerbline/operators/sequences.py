"""Skew-tolerant window computations over ordered groups of any size.

A standard window sends a whole group to one task, and one test-rig session can be a third of a table.
`Sequences` detects skewed groups from a bounded sample and splits them into chunks of consecutive rows.
Windows then run per chunk. Little data crosses a chunk boundary: a few adjacent rows for `BoundedWindow`,
and one value per chunk for `RunningAggregates`. Results match a standard window for any choice of boundaries.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kerbline.functions.expressions import derive_without_pushdown
from kerbline.operators.reshape import union_all
from kerbline.session import get_target_parallelism
from kerbline.sources.folders import materialize

CHUNK_ROWS_SETTING = "spark.kerbline.pieceRows"

# With smaller or fewer chunks than this, splitting is not worth the extra passes.
MIN_CHUNK_ROWS = 32_768
MIN_CHUNKS = 4

# Above this many rows per shuffle partition, a window uses more partitions to keep each sort small.
TASK_ROWS = 250_000

# These limit the sample size, the collected boundaries, and the broadcast per-chunk aggregates.
MAX_CHUNKS = 20_000
SAMPLES_PER_CHUNK = 20

_CHUNK_COLUMN = "_piece"
_OVERLAP_COLUMN = "_borrowed"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class ChunkBoundaries:
    """Ascending chunk boundaries, as JSON objects matching `schema`, and a predicate for the groups they split."""

    positions: Sequence[str]
    schema: StructType
    in_cut_group: Column

    def number(self, df: DataFrame) -> DataFrame:
        """Add each row's chunk ID: the number of boundaries at or before it, or null if its group is not split.

        This is a binary search with one projection per step. Spark generates code for those, but not for lambdas.
        """
        df = df.withColumn("_found", F.when(self.in_cut_group, 0))
        for bit in self._bits():
            df = df.withColumn("_found", self._narrowed(F.col("_found"), bit))
        return derive_without_pushdown(df, _CHUNK_COLUMN, "_found").drop("_found")

    def piece(self) -> Column:
        """Return the chunk ID as one expression. Its size doubles per search step, so use it only for few boundaries."""
        return reduce(self._narrowed, self._bits(), F.when(self.in_cut_group, 0))

    def _bits(self) -> Iterable[int]:
        return reversed(range(len(self.positions).bit_length()))

    def _narrowed(self, lower_bound: Column, bit: int) -> Column:
        candidates_json = F.lit(
            f"[{','.join(self.positions[(1 << bit) - 1 :: 2 << bit])}]"
        )
        boundary = F.get(
            F.from_json(
                candidates_json, ArrayType(self.schema), _JSON_TIMESTAMP_OPTIONS
            ),
            F.shiftright(lower_bound, bit + 1),
        )
        return lower_bound + F.when(
            boundary <= F.struct(*self.schema.names), 1 << bit
        ).otherwise(0)


@dataclass(frozen=True)
class Sequences:
    """Window partitioning by `keys`, sorted by `order`, which must be unique within each group.

    If `cuts` is None, no group is split. Empty `keys` treat the whole table as one group.
    `total` is the approximate row count.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: ChunkBoundaries | None = None
    total: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Sequences:
        """Choose chunk boundaries by eagerly counting and sampling `df`.

        Boundaries only affect load balancing, so `df` can be any cheap proxy with a similar key distribution,
        such as the table before deduplication.
        """
        sort_keys_df = df.select(*keys, *order)
        row_count = sort_keys_df.count()
        chunk_rows = _target_chunk_rows(df, row_count)
        if row_count <= MIN_CHUNKS * chunk_rows:
            return cls(keys, order, total=row_count)

        stride = min(SAMPLES_PER_CHUNK, chunk_rows)
        group_hash = F.xxhash64(F.lit(0), *keys)
        sort_key = F.struct(*keys, *order)
        boundaries = (
            sort_keys_df.sample(stride / chunk_rows, seed=0)
            .withColumn(
                "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            )
            .filter(f"_place % {stride} = 0")
            .repartition(1)
            .sortWithinPartitions(*keys, *order)
            .select(
                group_hash.alias("group"),
                F.to_json(sort_key, _JSON_TIMESTAMP_OPTIONS).alias("position"),
            )
            .collect()
        )
        if not boundaries:
            return cls(keys, order, total=row_count)
        is_chunked = group_hash.isin(
            sorted({boundary.group for boundary in boundaries})
        )
        return cls(
            keys,
            order,
            ChunkBoundaries(
                [boundary.position for boundary in boundaries],
                sort_keys_df.schema,
                is_chunked,
            ),
            row_count,
        )

    def compute(
        self, df: DataFrame, *steps: BoundedWindow | RunningAggregates
    ) -> DataFrame:
        """Add each step's columns in order. If a `BoundedWindow` comes first, all steps share one shuffle."""
        if self.cuts is not None:
            df = self.cuts.number(df)
        for step in steps:
            df = step.apply(df, self)
        return df.drop(_CHUNK_COLUMN)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition for the window if the session's shuffle partition count would make tasks too large."""
        num_partitions = ceil(self.total / TASK_ROWS)
        has_enough_partitions = num_partitions <= int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            df
            if has_enough_partitions or not self.parts
            else df.repartition(num_partitions, *self.parts)
        )

    @property
    def parts(self) -> list[str]:
        """The window's partition columns."""
        return [*self.keys] if self.cuts is None else [*self.keys, _CHUNK_COLUMN]

    @property
    def piece(self) -> Column | None:
        """The chunk ID expression, which is null for groups that are not split."""
        return None if self.cuts is None else self.cuts.piece()

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.parts).orderBy(*self.order)


@dataclass(frozen=True)
class BoundedWindow:
    """Window columns that read at most `before` preceding rows and `after` following rows.

    If set, `reads` must list every column needed from those rows, other than the key and order columns.
    Other columns are then pruned before reading and sorting to find the rows next to a chunk boundary.
    """

    columns: Callable[[WindowSpec], dict[str, Column]]
    before: int = 0
    after: int = 0
    reads: Sequence[str] | None = None

    def apply(self, df: DataFrame, sequences: Sequences) -> DataFrame:
        columns = self.columns(sequences.window)
        if sequences.cuts is None:
            return sequences.spread(df).withColumns(columns)
        padded_df = df.withColumn(_OVERLAP_COLUMN, F.lit(False))
        overlap_source_df = (
            df
            if self.reads is None
            else df.select(*sequences.parts, *sequences.order, *self.reads)
        )
        for overlap_size, sort_fn in ((self.before, F.desc), (self.after, F.asc)):
            if overlap_size:
                padded_df = union_all(
                    [
                        padded_df,
                        _replicate_boundary_rows(
                            overlap_source_df, sequences, overlap_size, sort_fn
                        ),
                    ]
                )
        return (
            sequences.spread(padded_df)
            .withColumns(columns)
            .filter(~F.col(_OVERLAP_COLUMN))
            .drop(_OVERLAP_COLUMN)
        )


class _AggregateSpec(NamedTuple):
    """Functions that compute a running aggregate over an ordered frame, over an unordered chunk, and across chunks."""

    over_frame: Callable[[Column], Column]
    over_piece: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


_AGGREGATE_SPECS = {
    "sum": _AggregateSpec(
        F.sum,
        lambda value, _: F.sum(value),
        lambda acc, current: F.coalesce(acc + current, current, acc),
    ),
    "max": _AggregateSpec(F.max, lambda value, _: F.max(value), F.greatest),
    "first": _AggregateSpec(
        lambda value: F.first(value, ignorenulls=True),
        lambda value, sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        F.coalesce,
    ),
    "last": _AggregateSpec(
        lambda value: F.last(value, ignorenulls=True),
        lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda acc, current: F.coalesce(current, acc),
    ),
}


@dataclass(frozen=True)
class RunningAggregates:
    """Cumulative aggregates within each group, including the current row only if `inclusive`.

    `columns` maps each output column name to an aggregate (sum, max, first or last) and an expression.
    All four aggregates ignore nulls.
    """

    columns: Mapping[str, tuple[str, str]]
    inclusive: bool = True

    def apply(self, df: DataFrame, sequences: Sequences) -> DataFrame:
        aggregates = {
            name: (_AGGREGATE_SPECS[agg_type], F.expr(value))
            for name, (agg_type, value) in self.columns.items()
        }
        frame = sequences.window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        partial_df = df.withColumns(
            {
                name: spec.over_frame(value).over(frame)
                for name, (spec, value) in aggregates.items()
            }
        )
        if sequences.cuts is None:
            return partial_df

        sort_key = F.struct(*sequences.order)
        preceding_chunks = (
            Window.partitionBy(*sequences.keys)
            .orderBy(_CHUNK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = [
            spec.over_frame(F.col(name)).over(preceding_chunks).alias(name)
            for name, (spec, _) in aggregates.items()
        ]
        # Materialize so that a later step does not plan and compute this step's input twice.
        prefix_df = materialize(
            df.filter(sequences.cuts.in_cut_group)
            .groupBy(sequences.parts)
            .agg(
                *[
                    spec.over_piece(value, sort_key).alias(name)
                    for name, (spec, value) in aggregates.items()
                ]
            )
            .select(
                F.struct(*sequences.parts).alias("_part"),
                F.struct(*prefix_aggs).alias("_earlier"),
            )
        )
        # Safe to broadcast: one row per chunk of a split group, and MAX_CHUNKS limits the boundaries at any table size.
        joined_df = partial_df.join(
            F.broadcast(prefix_df), F.struct(*sequences.parts) == F.col("_part"), "left"
        )
        final_aggs = {
            name: spec.combine(F.col("_earlier")[name], F.col(name))
            for name, (spec, _) in aggregates.items()
        }
        return joined_df.withColumns(final_aggs).drop("_part", "_earlier")


def with_row_numbers(
    df: DataFrame, order: Sequence[str], output_column: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number in the given order."""
    return Sequences.of(df, [], order).compute(
        df, RunningAggregates({output_column: ("sum", "1")})
    )


def get_sort_keys_at(
    df: DataFrame, order: Sequence[str], row_numbers: Iterable[int]
) -> dict[int, Column]:
    """Return the `order` columns at each of a few row numbers, as constant structs for row comparisons.

    The sizes of the chunks (at most MAX_CHUNKS of them) determine which ones contain these rows.
    Only those chunks are sorted.
    """
    sort_keys_df = df.select(*order)
    boundaries = Sequences.of(sort_keys_df, [], order).cuts
    chunked_df = (
        sort_keys_df.withColumn(_CHUNK_COLUMN, F.lit(0))
        if boundaries is None
        else boundaries.number(sort_keys_df)
    )
    chunk_sizes = (
        [(0, None)]
        if boundaries is None
        else sorted(chunked_df.groupBy(_CHUNK_COLUMN).count().collect())
    )
    chunk_offsets = [0, *accumulate(size for _, size in chunk_sizes[:-1])]

    row_no_by_location = {}
    for row_no in row_numbers:
        index = bisect_left(chunk_offsets, row_no) - 1
        row_no_by_location[chunk_sizes[index][0], row_no - chunk_offsets[index]] = (
            row_no
        )
    candidates_df = (
        chunked_df.filter(
            F.col(_CHUNK_COLUMN).isin([chunk_id for chunk_id, _ in row_no_by_location])
        )
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(_CHUNK_COLUMN).orderBy(*order)),
        )
        .filter(
            F.col("_place").isin(
                [chunk_row_no for _, chunk_row_no in row_no_by_location]
            )
        )
        .select(
            F.struct(_CHUNK_COLUMN, "_place"),
            F.to_json(F.struct(*order), _JSON_TIMESTAMP_OPTIONS),
        )
    )
    json_by_location = {
        tuple(location): key_json for location, key_json in candidates_df.collect()
    }
    return {
        row_no: F.from_json(
            F.lit(json_by_location[location]),
            sort_keys_df.schema,
            _JSON_TIMESTAMP_OPTIONS,
        )
        for location, row_no in row_no_by_location.items()
    }


def _target_chunk_rows(df: DataFrame, row_count: int) -> int:
    """Return the target rows per chunk: a quarter of an average shuffle partition, unless set in the session config."""
    spark = df.sparkSession
    num_tasks = max(get_target_parallelism(spark), MIN_CHUNKS, row_count // TASK_ROWS)
    target_rows = spark.conf.get(CHUNK_ROWS_SETTING, None) or max(
        MIN_CHUNK_ROWS, row_count // (4 * num_tasks)
    )
    return max(int(target_rows), row_count // MAX_CHUNKS + 1)


def _replicate_boundary_rows(
    df: DataFrame,
    sequences: Sequences,
    overlap_size: int,
    sort_fn: Callable[[str], Column],
) -> DataFrame:
    """Replicate the rows at one end of each chunk to the chunks whose window frames include them.

    Rows go to the adjacent chunk, and to further chunks if it has fewer than `overlap_size` rows.
    """
    sort_order = [sort_fn(column) for column in sequences.order]
    boundary_df = (
        df.filter(sequences.cuts.in_cut_group)
        .withColumn(
            "_depth",
            F.row_number().over(
                Window.partitionBy(*sequences.parts).orderBy(*sort_order)
            ),
        )
        .filter(f"_depth <= {overlap_size}")
    )
    overlap_window = (
        Window.partitionBy(*sequences.keys)
        .orderBy(*sort_order)
        .rowsBetween(-overlap_size, -1)
    )
    return (
        boundary_df.withColumn(
            "_readers",
            F.array_remove(
                F.collect_set(_CHUNK_COLUMN).over(overlap_window), F.col(_CHUNK_COLUMN)
            ),
        )
        .withColumn(_CHUNK_COLUMN, F.explode("_readers"))
        .select(*df.columns, F.lit(True).alias(_OVERLAP_COLUMN))
    )
