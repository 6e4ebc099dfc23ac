"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each vector is encoded as a 64-bit code using a rotation learned by iterative quantisation (Gong and
Lazebnik, 2011). Codes are split into m substrings, each with its own hash table. Two codes within Hamming
radius r differ by at most r div m bits in some substring, so probing the tables to that distance retrieves
every code within the radius. Candidates are then reranked by exact Euclidean distance.

The index is split into shards and the queries into blocks. Both are bounded in size and hash-partitioned
by id, so many identical vectors do not cause skew. Results do not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import lengths_to_offsets, concat_ranges
from kerbline.llm.storage import bounded_sample, materialize
from kerbline.operators.ranking import top_n_per_group

CODE_BITS = 64

# Approximate maximum number of vector components in a shard, a query block or the training sample.
COMPONENTS_PER_TASK = 1 << 22

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, hamming int"

# Takes a shard's codes and returns a function that maps a query code to candidate row indices.
Retriever = Callable[[np.ndarray], Callable[[np.uint64], np.ndarray]]


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as binary codes, using the sign of each projection of the centred vector."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, seed: int = 0, iterations: int = 50
    ) -> BinaryEncoder:
        """Compute the principal components, then rotate them to minimise quantisation error on the sample."""
        centre = np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
        # Codes depend only on direction, so normalise to stop large vectors from dominating the fit.
        norms = np.hypot.reduce(sample - centre, axis=1, keepdims=True, initial=0)
        unit_vectors = (sample - centre) / np.where(norms > 0, norms, 1)
        components = np.linalg.eigh(unit_vectors.T @ unit_vectors)[1][:, -CODE_BITS:]
        projected = unit_vectors @ components
        target = np.random.default_rng(seed).normal(
            size=(components.shape[1], CODE_BITS)
        )
        for _ in range(iterations + 1):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vt
            target = projected.T @ np.sign(projected @ rotation)
        return cls(centre, components @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.projection > 0).view(
            np.uint64
        )


class SubstringTables:
    """Hash tables, one per code substring, for lookups within a fixed Hamming radius."""

    def __init__(self, codes: np.ndarray, radius: int, substring_bits: int = 8) -> None:
        if substring_bits not in (8, 16):
            raise ValueError(f"Substrings have 8 or 16 bits, not {substring_bits}")
        self._codes = codes
        self._radius = radius
        self._substring = np.dtype(f"u{substring_bits // 8}")
        num_tables = CODE_BITS // substring_bits
        table_size = 1 << substring_bits
        buckets = (
            codes.view(self._substring).reshape(-1, num_tables)
            + table_size * np.arange(num_tables)
        ).ravel()
        self._rows = np.argsort(buckets, kind="stable") // num_tables
        self._offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=num_tables * table_size)
        )
        # If substring j differed by more than (radius - j) div m bits for every j, the total would exceed the radius.
        bit_counts = np.bitwise_count(np.arange(table_size)).astype(int)
        self._tables, self._flips = np.nonzero(
            bit_counts * num_tables + np.arange(num_tables)[:, None] <= radius
        )
        self._first_buckets = table_size * self._tables

    def __call__(self, code: np.uint64) -> np.ndarray:
        """Return the indices of the rows within the Hamming radius of `code`."""
        buckets = self._first_buckets + (
            np.array([code]).view(self._substring)[self._tables] ^ self._flips
        )
        starts = self._offsets[buckets]
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._rows[concat_ranges(starts, self._offsets[buckets + 1] - starts)]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            np.bitwise_count(self._codes[candidates] ^ code) <= self._radius
        ]


@dataclass(frozen=True)
class HashIndex:
    """A materialized table of all valid vectors and their codes, with the Hamming radius to search."""

    rows: DataFrame
    coder: BinaryEncoder
    radius: int
    substring_bits: int = 8
    components_per_task: int = COMPONENTS_PER_TASK

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's approximate k nearest neighbours: `query_id`, `rank`, `vec_id` and `score` (distance).

        Queries have the same columns as the indexed table and never match their own id. Ties go to the smaller
        id. Queries with fewer than k results are retried with a larger radius, until it covers all codes.
        """
        pending = self._coded(queries)
        results = []
        radius = self.radius
        while True:
            retriever = partial(
                SubstringTables, radius=radius, substring_bits=self.substring_bits
            )
            neighbours = materialize(self._nearest(pending, k, retriever))
            completed_ids = neighbours.filter(F.col("rank") == k).select("query_id")
            pending = materialize(
                pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
            if radius >= CODE_BITS or pending.isEmpty():
                return reduce(DataFrame.unionByName, results, neighbours).select(
                    "query_id", "rank", "vec_id", "score"
                )
            results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
            radius += max(radius // 2, 8)

    def exact_search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Find the exact k nearest neighbours by brute force, including the Hamming distance between codes."""
        return self._nearest(
            self._coded(queries), k, lambda codes: lambda _: np.arange(len(codes))
        )

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return recall@k: the fraction of the exact k nearest neighbours that `search` finds."""
        ground_truth = materialize(self.exact_search(queries, k))
        missed = ground_truth.join(
            self.search(queries, k), ["query_id", "vec_id"], "left_anti"
        )
        return 1 - missed.count() / max(ground_truth.count(), 1)

    def _coded(self, vectors: DataFrame) -> DataFrame:
        return _with_codes(_filter_valid_vectors(vectors), self.coder)

    def _nearest(self, queries: DataFrame, k: int, retriever: Retriever) -> DataFrame:
        dimension = len(self.coder.centre)
        rows_per_task = max(self.components_per_task // max(dimension, CODE_BITS), 1)
        num_blocks = queries.count() * k // rows_per_task + 1
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            self.rows.count() // rows_per_task + 1, parallelism // num_blocks
        )

        def bucket_and_replicate(
            df: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ):
            bucket = (
                F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
                .cast("int")
                .alias(bucket_col)
            )
            return df.select(
                "*",
                bucket,
                F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
                    replica_col
                ),
            )

        def rank_candidates(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _top_k_in_shard(block, shard, dimension, k, retriever)

        query_groups = bucket_and_replicate(
            queries, "block", num_blocks, "shard", num_shards
        ).groupBy("block", "shard")
        index_groups = bucket_and_replicate(
            self.rows, "shard", num_shards, "block", num_blocks
        ).groupBy("block", "shard")
        candidates = query_groups.cogroup(index_groups).applyInArrow(
            rank_candidates, _NEIGHBOUR_SCHEMA
        )
        return top_n_per_group(
            candidates, ["query_id"], ["score", "vec_id"], keep=k, rank="rank"
        )


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    sample_rows: int = 10_000,
    calibration_rows: int = 200,
    seed: int = 0,
) -> HashIndex:
    """Build an index over the valid rows of a DataFrame with `vec_id` and `embedding` columns.

    The rotation is fitted on at most `sample_rows` rows. The radius is the smallest that reaches
    `target_recall` at k when at most `calibration_rows` rows are queried against the full index.

    Rows are dropped if the id or vector is null, or if the vector is all zeros, has a null or non-finite
    component, or differs from the most common dimension. Rows are deduplicated and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension = (
        valid_vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
        or 1
    )
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)
    sample = bounded_sample(
        valid_vectors,
        min(sample_rows, COMPONENTS_PER_TASK // dimension + 1),
        "vec_id",
        seed,
    )
    encoder = BinaryEncoder.fit(
        _to_matrix(sample.toArrow()["embedding"], dimension), seed
    )

    index = HashIndex(_with_codes(valid_vectors, encoder), encoder, CODE_BITS)
    ground_truth = index.exact_search(
        bounded_sample(index.rows, calibration_rows, "vec_id", seed + 1), k
    )
    radius = ground_truth.agg(F.ceil(F.percentile("hamming", target_recall))).first()[0]
    return index if radius is None else replace(index, radius=radius)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return df.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )


def _with_codes(df: DataFrame, encoder: BinaryEncoder) -> DataFrame:
    dimension = len(encoder.centre)

    @F.arrow_udf("long")
    def encode(vectors: pa.Array) -> pa.Array:
        return pa.array(encoder.codes(_to_matrix(vectors, dimension)).view(np.int64))

    return materialize(
        df.filter(F.size("embedding") == dimension)
        .distinct()
        .withColumn("code", encode("embedding"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimension)


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, dimension: int, k: int, retriever: Retriever
) -> pa.Table:
    """Return the k nearest candidates from one shard for each query in a block."""

    def to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = table.sort_by("vec_id")
        codes = table["code"].to_numpy().view(np.uint64)
        return (
            table["vec_id"].to_numpy(),
            codes,
            _to_matrix(table["embedding"], dimension),
        )

    ids, codes, vectors = to_sorted_arrays(shard)
    retrieve = retriever(codes)
    results = [(ids[:0], ids[:0], np.empty(0), np.empty(0, np.int32))]
    for query_id, query_code, query_vector in zip(*to_sorted_arrays(block)):
        candidates = retrieve(query_code)
        candidates = candidates[ids[candidates] != query_id]
        differences = vectors[candidates]
        differences -= query_vector
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        nearest = np.argsort(distances, kind="stable")[:k]
        hamming = np.bitwise_count(codes[candidates[nearest]] ^ query_code).astype(
            np.int32
        )
        results.append(
            (
                np.full(len(nearest), query_id),
                ids[candidates[nearest]],
                distances[nearest],
                hamming,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score", "hamming"],
    )
