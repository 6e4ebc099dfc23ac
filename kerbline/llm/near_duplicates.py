"""Cluster near-duplicate documents using LSH on BagMinHash signatures and exact multiset overlap.

Two documents are linked if they share a signature band and the weighted Jaccard similarity of
their shingles meets the threshold. A cluster is a connected component of the resulting graph. Clusters
are found without enumerating all pairs in a group of duplicates:

1. Exact duplicates are collapsed to one representative.
2. Each document is compared with the most central document in each of its buckets, which connects a group of
   near duplicates with about one comparison per member.
3. If a bucket still contains several clusters, documents from different clusters are compared in a tiled join.
   Bucket sizes are not capped; pairs within a cluster are skipped because they cannot change it.

A pair's texts are fetched only if it passes two prefilters in the join: a sketch of a few signature bits,
and parity bits that give a guaranteed upper bound on the overlap. The latter prevents documents just below
the threshold for a large cluster from being paired with all of its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import binomial_lower_bound, split_batches
from kerbline.llm.bag_minhash import ShingleBags
from kerbline.llm.components import connected_components
from kerbline.llm.storage import materialize, unique_column_name
from kerbline.operators.membership import build_bloom_filter

# Bands use 16 bits of each signature component. Another four bits form the sketch used to prefilter pairs.
_SKETCH_BITS = 4
_PARITY_BITS = 2048
_SUMMARY_COLUMNS = ("doc_id", "size", "sketch", "parity")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability (1 - threshold ** rows) ** bands,
    3 in a million by default, and fails the prefilter with probability at most `screen_risk`.
    More similar pairs have a lower false negative rate.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    screen_risk: float = 1e-6
    tile_texts: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows, self.tile_texts) < 1
        ):
            raise ValueError(
                f"The threshold must be in (0, 1] and all sizes positive: {self}"
            )

    @property
    def components(self) -> int:
        return self.bands * self.rows

    @property
    def sketch_words(self) -> int:
        return -(-self.components // 64)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id`, with the smallest id in its cluster as `class_id`.

    Text is split on whitespace and A-Z is lowercased. A text shorter than a shingle matches only texts with
    the same words, so null and blank texts form one cluster. Rows that share an id are treated as one document,
    and rows with a null id are excluded. Other columns are ignored.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).filter("doc_id IS NOT NULL")
    signatures = materialize(
        texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
            partial(_compute_signatures, similarity=similarity),
            "doc_id long, digest binary, size long, signature binary, sketch array<long>",
        )
    )
    representative = F.min_by(
        F.struct("doc_id", "size", "signature", "sketch"), "doc_id"
    ).alias("first")
    distinct = materialize(
        signatures.groupBy("digest").agg(representative).select("digest", "first.*")
    )
    exact_matches = signatures.select("digest", "doc_id").join(
        distinct.selectExpr("digest", "doc_id AS root"), "digest"
    )

    candidates = materialize(_find_bucket_collisions(distinct, similarity))
    candidates = candidates.join(
        texts.filter(build_bloom_filter(candidates.select("doc_id"))), "doc_id"
    )
    candidates = materialize(
        candidates.withColumn("parity", _parity("text", similarity))
    )
    members = candidates.select(
        *_SUMMARY_COLUMNS, "centrality", F.explode("buckets").alias("bucket")
    )
    initial_clusters = connected_components(
        _verify_pairs(_pairs_with_centres(members, similarity), candidates, similarity)
    )
    cross_edges = _verify_pairs(
        _pairs_across_clusters(members, initial_clusters, similarity),
        candidates,
        similarity,
    )
    roots = connected_components(
        exact_matches.select("doc_id", "root")
        .union(initial_clusters)
        .union(cross_edges)
    )
    return _with_class_ids(signatures.select("doc_id").distinct(), roots)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, with all its columns. Rows with a null id are kept."""
    ids_to_drop = materialize(
        cluster_near_duplicates(docs, similarity)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    # Most rows are in neither set and bypass the shuffle.
    maybe_duplicate = F.col("doc_id").isNotNull() & build_bloom_filter(
        ids_to_drop.union(duplicate_ids)
    )
    row_col = unique_column_name(docs, "row")
    record = F.struct("*")
    deduped = (
        docs.filter(maybe_duplicate)
        .groupBy("doc_id")
        .agg(F.min_by(record, F.xxhash64(F.to_json(record))).alias(row_col))
    )
    return (
        deduped.join(ids_to_drop, "doc_id", "left_anti")
        .select(f"{row_col}.*")
        .union(docs.filter(~maybe_duplicate))
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        bags = ShingleBags.of(batch["text"], similarity.shingle_words)
        signatures = bags.signatures(similarity.components, similarity.seed)
        bit_planes = np.zeros(
            (batch.num_rows, _SKETCH_BITS, 64 * similarity.sketch_words), bool
        )
        for bit in range(_SKETCH_BITS):
            bit_planes[:, bit, : similarity.components] = signatures >> (63 - bit) & 1
        sketches = np.packbits(bit_planes).view(np.int64).reshape(batch.num_rows, -1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "size": bags.sizes,
                "signature": [row.tobytes() for row in signatures.astype("<u2")],
                "sketch": list(sketches),
            }
        )


def _parity(text_col: str, similarity: SimilarityConfig) -> Column:
    @F.arrow_udf("array<long>")
    def compute_parity(texts: pa.Array) -> pa.Array:
        batch_bags = (
            ShingleBags.of(batch[0], similarity.shingle_words)
            for batch in split_batches([pa.record_batch({text_col: texts})], text_col)
        )
        packed = np.concatenate(
            [np.packbits(bags.parities(_PARITY_BITS), axis=1) for bags in batch_bags]
        ).view(np.int64)
        return pa.array(list(packed))

    return compute_parity(text_col)


def _find_bucket_collisions(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents that share an LSH bucket, with their shared `buckets` and total bucket size as `centrality`."""
    band_bytes = 2 * similarity.rows
    banded = signatures.selectExpr(
        "doc_id", "signature", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    )
    bucket_expr = (
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes}))"
    )
    entries = banded.selectExpr("doc_id", f"{bucket_expr} AS bucket")
    # Materialize aggregates before joining them back: Spark only splits a skewed key when both sides are plain shuffles.
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1")
    )
    return (
        entries.filter(build_bloom_filter(shared_buckets.select("bucket")))
        .join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("texts").alias("centrality"),
        )
        .join(signatures.select("doc_id", "size", "sketch"), "doc_id")
    )


def _may_be_similar(similarity: SimilarityConfig) -> Column:
    """Return a predicate for whether `one` and `other` could meet the threshold, based on size, sketch and parity."""
    num_words = similarity.sketch_words
    xor_exprs = [
        f"(one.sketch[{i}] ^ other.sketch[{i}])"
        for i in range(_SKETCH_BITS * num_words)
    ]
    mismatches = " + ".join(
        f"bit_count({' | '.join(xor_exprs[word::num_words])})"
        for word in range(num_words)
    )
    match_prob = similarity.threshold + (1 - similarity.threshold) / 2**_SKETCH_BITS
    max_mismatches = similarity.components - binomial_lower_bound(
        similarity.components, match_prob, similarity.screen_risk
    )
    sizes_compatible = (
        F.least("one.size", "other.size") / F.greatest("one.size", "other.size")
        >= similarity.threshold
    )
    hamming_distance = "aggregate(zip_with(one.parity, other.parity, (a, b) -> bit_count(a ^ b)), 0, (sum, bits) -> sum + bits)"
    upper_bound = F.expr(
        f"2D * (one.size + other.size) / (one.size + other.size + {hamming_distance}) - 1"
    )
    return (
        sizes_compatible
        & F.expr(f"{mismatches} <= {max_mismatches}")
        & (upper_bound >= similarity.threshold - 1e-12)
    )


def _filter_candidates(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    id_cols = F.greatest("one.doc_id", "other.doc_id").alias("one"), F.least(
        "one.doc_id", "other.doc_id"
    ).alias("other")
    return pairs.filter(_may_be_similar(similarity)).select(*id_cols).distinct()


def _pairs_with_centres(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    summary = F.struct(*_SUMMARY_COLUMNS)
    centres = members.groupBy("bucket").agg(
        F.max_by(summary, F.struct("centrality", "doc_id")).alias("other")
    )
    pairs = members.select("bucket", summary.alias("one")).join(
        materialize(centres), "bucket"
    )
    return _filter_candidates(pairs.filter("one.doc_id != other.doc_id"), similarity)


def _pairs_across_clusters(
    members: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Within each bucket, pair documents outside the largest cluster with documents from any other cluster."""
    members = _with_class_ids(members, roots)
    mixed_buckets = materialize(
        members.groupBy("bucket", "class_id")
        .agg(F.count("*").alias("texts"))
        .groupBy("bucket")
        .agg(
            F.max_by("class_id", F.struct("texts", "class_id")).alias("largest"),
            F.ceil(F.sum("texts") / similarity.tile_texts).alias("columns"),
            F.ceil((F.sum("texts") - F.max("texts")) / similarity.tile_texts).alias(
                "rows"
            ),
        )
        .filter("rows > 0")
    )
    summary = F.struct(
        *_SUMMARY_COLUMNS, "class_id", F.expr("class_id != largest AS outside")
    )
    candidates = materialize(
        members.join(mixed_buckets, "bucket").select(
            "bucket", "rows", "columns", summary.alias("text")
        )
    )
    left = candidates.filter("text.outside").selectExpr(
        "bucket",
        "pmod(xxhash64(text.doc_id), rows) AS y",
        "explode(sequence(0, columns - 1)) AS x",
        "text AS one",
    )
    right = candidates.selectExpr(
        "bucket",
        "explode(sequence(0, rows - 1)) AS y",
        "pmod(xxhash64(text.doc_id), columns) AS x",
        "text AS other",
    )
    pairs = left.join(right, ["bucket", "y", "x"]).filter(
        "one.class_id != other.class_id AND (NOT other.outside OR one.doc_id > other.doc_id)"
    )
    return _filter_candidates(pairs, similarity)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact weighted Jaccard similarity meets the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "one_text", "other_text"):
            left, right = (
                ShingleBags.of(batch[name], similarity.shingle_words)
                for name in ("one_text", "other_text")
            )
            yield batch.select(["one", "other"]).filter(
                left.similarities(right) >= similarity.threshold
            )

    for side in ("one", "other"):
        pairs = pairs.join(
            texts.selectExpr(f"doc_id AS {side}", f"text AS {side}_text"), side
        )
    return pairs.mapInArrow(verify, "one long, other long")


def _with_class_ids(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("root", "doc_id")).drop("root")
