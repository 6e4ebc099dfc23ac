"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is close to 0 even if the document contains
the whole item. As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by size, and the
containment threshold is converted to a MinHash threshold using each partition's upper bound.

Items are partitioned by shingle count, in powers of two. For a partition with upper bound u, a document
is split into segments of u shingles, each with its own MinHash signature. If the document contains a
fraction t of an item's q shingles, at any positions, each of the item's MinHash values matches that of some
segment with probability at least t * q / (q + u - 1), regardless of document length. Pairs that reach the
match count implied by this probability become candidates, and their containment is then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    binomial_lower_bound,
    find_in_sorted,
    lengths_to_offsets,
    owners,
    split_batches,
    random_keys,
    concat_ranges,
    runs,
)
from kerbline.llm.storage import materialize, unique_column_name
from kerbline.llm.words import Words, shingles
from kerbline.operators.membership import build_bloom_filter
from kerbline.operators.sequences import RunningAggregates, Sequences

_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, containment double"
_FILTER_BITS = 22


@dataclass(frozen=True)
class ContainmentConfig:
    """Containment threshold and MinHash search parameters.

    `risk` is the maximum false negative probability for an item exactly at the threshold. The benchmark is
    indexed in blocks of about `block_bytes` of text and signatures, each requiring one pass over the documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 64
    risk: float = 1e-6
    block_bytes: int = 8 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.block_bytes) < 1:
            raise ValueError(
                f"The threshold must be in (0, 1] and all sizes positive: {self}"
            )
        if not binomial_lower_bound(self.hashes, self.threshold / 3, self.risk):
            raise ValueError(
                f"{self.hashes} hashes are too few for this threshold and risk"
            )


def find_contamination(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return (`doc_id`, `item_id`, `containment`) for each document and item (`item_id`, `text`) it contains.

    Containment is the fraction of the item's distinct shingles found in the document, ignoring case and
    ASCII punctuation. An item shorter than a shingle matches only documents with exactly the same words,
    and an item without words never matches. Null ids are preserved, duplicate rows are reported once, and
    other columns are ignored. The documents are not shuffled.
    """
    matches = _find_matches(docs, items, config)
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop rows whose text contains an item, keeping all columns. A Bloom filter lets most rows skip the shuffle."""
    key_col = unique_column_name(docs, "leak")
    contaminated_keys = materialize(
        _find_matches(docs, items, config)
        .select(F.struct("doc_id", "text_hash").alias(key_col))
        .distinct()
    )
    maybe_contaminated = build_bloom_filter(
        contaminated_keys.select(f"{key_col}.doc_id")
    )
    false_positives = docs.filter(maybe_contaminated).join(
        contaminated_keys, F.struct(*_doc_key_columns()) == F.col(key_col), "left_anti"
    )
    return false_positives.union(docs.filter(~maybe_contaminated))


def _doc_key_columns() -> list:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _find_matches(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    spark = docs.sparkSession
    items = materialize(
        items.selectExpr(
            "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
        ).distinct()
    )
    item_bytes_expr = f"coalesce(octet_length(text), 0) + {8 * config.hashes}"
    hashed_items = items.withColumn("text_hash", F.xxhash64("text"))
    with_running_bytes = Sequences.of(
        hashed_items, [], ["item_id", "text_hash"]
    ).compute(hashed_items, RunningAggregates({"bytes": ("sum", item_bytes_expr)}))
    blocks = materialize(
        with_running_bytes.selectExpr(
            "item_id", "text", f"bytes div {config.block_bytes} AS block"
        )
    )

    texts = docs.select(*_doc_key_columns(), F.make_valid_utf8("text").alias("text"))
    block_matches = []
    for (block,) in blocks.select("block").distinct().collect():
        # The index is sent to every task. It is capped at block_bytes plus one item, regardless of benchmark size.
        index = _BenchmarkIndex.of(
            blocks.filter(F.col("block") == block).toArrow(), config
        )
        block_matches.append(
            materialize(
                texts.mapInArrow(partial(_search_batches, index=index), _MATCH_SCHEMA)
            )
        )
    return (
        reduce(DataFrame.union, block_matches)
        if block_matches
        else spark.createDataFrame([], _MATCH_SCHEMA)
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], index: _BenchmarkIndex
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        rows, items, scores = index.search(batch["text"])
        matches = batch.select(["doc_id", "text_hash"]).take(rows)
        yield matches.append_column("item_id", index.ids.take(items)).append_column(
            "containment", pa.array(scores)
        )


def _segment_signatures(
    hashes: np.ndarray, counts: np.ndarray, segment_size: int, config: ContainmentConfig
) -> np.ndarray:
    """Split each shingle list into segments and return their MinHash signatures, one row per hash function."""
    segment_counts = -(-counts // segment_size)
    offsets = lengths_to_offsets(counts)
    segment_starts = np.repeat(
        offsets[:-1], segment_counts
    ) + segment_size * concat_ranges(0, segment_counts)
    # Pad a short final segment by repeating its last shingle, which leaves its signature unchanged.
    last_indices = np.repeat(offsets[1:] - 1, segment_counts)
    segment_hashes = hashes.astype(np.uint32)[
        np.minimum(segment_starts + np.arange(segment_size)[:, None], last_indices)
    ]
    keys = random_keys(config.seed, config.hashes).view(np.uint32).reshape(-1, 2)
    return np.array(
        [
            ((segment_hashes ^ xor_mask) * (multiplier | 1)).min(axis=0)
            for xor_mask, multiplier in keys
        ]
    )


def _merge_adjacent_signatures(
    signatures: np.ndarray, segment_counts: np.ndarray
) -> np.ndarray:
    """Merge the signatures of adjacent segments pairwise, doubling the segment size."""
    merged_counts = -(-segment_counts // 2)
    offsets = lengths_to_offsets(segment_counts)
    left = np.repeat(offsets[:-1], merged_counts) + 2 * concat_ranges(0, merged_counts)
    right = np.minimum(left + 1, np.repeat(offsets[1:] - 1, merged_counts))
    return np.minimum(signatures.take(left, axis=1), signatures.take(right, axis=1))


@dataclass(frozen=True)
class _SizePartition:
    """Inverted index for one size partition, mapping sorted (hash function, MinHash value) keys to items."""

    keys: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, signatures: np.ndarray, items: np.ndarray) -> _SizePartition:
        keys = (np.arange(len(signatures))[:, None] << 32 | signatures).ravel()
        order = np.argsort(keys)
        return cls(keys[order], items[order % len(items)].astype(np.int32))

    def collisions(
        self, hash_indices: np.ndarray, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up MinHash values and return the input position and item index of each collision."""
        keys = hash_indices << 32 | minhashes
        starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - starts
        return owners(counts), self.items[concat_ranges(starts, counts)]


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Index for one block of items: distinct shingles, signatures by size, and minimum MinHash match counts."""

    settings: ContainmentConfig
    ids: pa.Array
    shingles: np.ndarray
    offsets: np.ndarray
    needed: np.ndarray
    partitions: dict[int, _SizePartition]
    known_endings: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, config: ContainmentConfig) -> _BenchmarkIndex:
        words = Words.bare(items["text"].combine_chunks())
        hashes, counts = shingles(words, config.shingle_words)
        shingle_sets = [
            np.unique(item_hashes)
            for item_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1])
        ]
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        flat_shingles = np.concatenate(shingle_sets)
        offsets = lengths_to_offsets(sizes)
        bounds = 1 << np.frexp(sizes - 1)[1]

        collision_probs = (config.threshold * sizes / (sizes + bounds - 1)).tolist()
        min_matches_by_prob = {
            prob: binomial_lower_bound(config.hashes, prob, config.risk)
            for prob in set(collision_probs)
        }
        partitions = {}
        low_bits_filter = np.zeros(2**_FILTER_BITS, bool)
        for bound in np.unique(bounds[words.counts > 0]).tolist():
            members = np.flatnonzero((bounds == bound) & (words.counts > 0))
            member_shingles = flat_shingles[
                concat_ranges(offsets[members], sizes[members])
            ]
            signatures = _segment_signatures(
                member_shingles, sizes[members], bound, config
            )
            partitions[bound] = _SizePartition.of(signatures, members)
            low_bits_filter[signatures % len(low_bits_filter)] = True
        ids = items["item_id"].combine_chunks()
        min_matches = np.array([min_matches_by_prob[prob] for prob in collision_probs])
        return cls(
            config,
            ids,
            flat_shingles,
            offsets,
            min_matches,
            partitions,
            low_bits_filter,
        )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, item index and exact containment of each pair that meets the threshold."""
        hashes, counts = shingles(Words.bare(texts), self.settings.shingle_words)
        rows, items = self._candidates(hashes, counts)
        doc_offsets = lengths_to_offsets(counts)
        scores = np.empty(len(rows))
        for start, length in zip(*runs(rows)):
            doc_shingles = np.sort(
                hashes[doc_offsets[rows[start]] : doc_offsets[rows[start] + 1]]
            )
            candidates = items[start : start + length]
            sizes = self.offsets[candidates + 1] - self.offsets[candidates]
            in_doc, _ = find_in_sorted(
                doc_shingles,
                self.shingles[concat_ranges(self.offsets[candidates], sizes)],
            )
            scores[start : start + length] = np.bincount(owners(sizes), in_doc) / sizes
        is_contained = scores >= self.settings.threshold
        return rows[is_contained], items[is_contained], scores[is_contained]

    def _candidates(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (text, item) pairs that collide on enough hash functions, sorted by text index."""
        collision_keys = [np.empty(0, np.int64)]
        segment_size = min(self.partitions, default=1)
        signatures = (
            _segment_signatures(hashes, counts, segment_size, self.settings)
            if self.partitions
            else None
        )
        for bound, partition in self.partitions.items():
            while segment_size < bound:
                signatures = _merge_adjacent_signatures(
                    signatures, -(-counts // segment_size)
                )
                segment_size = 2 * segment_size
            hash_indices, segments = np.nonzero(
                self.known_endings.take(signatures & (len(self.known_endings) - 1))
            )
            hits, items = partition.collisions(
                hash_indices, signatures[hash_indices, segments]
            )
            rows = owners(-(-counts // segment_size))[segments[hits]]
            collision_keys.append(
                (rows * len(self.ids) + items) * self.settings.hashes
                + hash_indices[hits]
            )
        pairs, match_counts = np.unique(
            np.unique(np.concatenate(collision_keys)) // self.settings.hashes,
            return_counts=True,
        )
        rows, items = np.divmod(pairs, len(self.ids))
        is_candidate = match_counts >= self.needed[items]
        return rows[is_candidate], items[is_candidate]
