"""Encode documents as blocks of token ids for n-gram models.

A document's tokens are its words, with A-Z lowercased, followed by an END token. END also precedes the
first word as its history. A word's id is its hash, except that the most frequent words get small integer
ids. This only reduces table size and does not affect results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import owners, split_batches, concat_ranges
from kerbline.llm.gram_tables import Columns, pack_columns, unpack_columns
from kerbline.llm.storage import materialize
from kerbline.llm.words import LOWERED, Words

END = 0
SHORT_IDS = 1 << 18
BLOCK_TOKENS = 1 << 20

_SLOTS = 1 << 22


@dataclass(frozen=True)
class TokenBlock:
    """Token ids of consecutive documents. `ids` has an extra leading END; `lengths` holds per-document token counts."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, row: dict) -> TokenBlock:
        (ids,) = unpack_columns(row["data"])
        return cls(ids, np.diff(np.flatnonzero(ids == END)))

    def ending(self, length: int) -> np.ndarray:
        """Return the indices of the tokens that end an n-gram of this length within their document."""
        return np.flatnonzero(concat_ranges(2, self.lengths) >= length)

    def histories(self, length: int) -> np.ndarray:
        """For each n-gram of this length, return the index of its history among the (n-1)-grams."""
        history_ends = self.ending(length - 1)
        history_idx = np.zeros(len(self.ids) - 1, np.int64)
        history_idx[history_ends] = np.arange(len(history_ends))
        # The first token's history is END, so index -1 correctly wraps around to the block's last token.
        return history_idx[self.ending(length) - 1]

    def grams(self, length: int) -> Columns:
        end_idx = self.ending(length) + 1
        return [self.ids[end_idx - offset] for offset in reversed(range(length))]


def frequent_words(docs: DataFrame) -> DataFrame:
    """Return up to SHORT_IDS of the most frequent word hashes (`word`) with their approximate counts (`uses`)."""

    def count_repeated_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, hashes, _ in _hashed_blocks(batches):
            words, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch(
                {"word": words[counts > 1], "uses": counts[counts > 1]}
            )

    word_counts = (
        _texts(docs)
        .mapInArrow(count_repeated_words, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    return word_counts.orderBy(F.desc("uses"), "word").limit(SHORT_IDS)


class WordEncoder:
    """Maps word hashes to token ids using the output of `frequent_words`."""

    def __init__(self, vocab: pa.Table) -> None:
        ranked = (
            vocab.sort_by([("uses", "descending"), ("word", "ascending")])["word"]
            .to_numpy()
            .view(np.uint64)
        )
        self._hashes = np.append(np.uint64(0), ranked)
        # On a slot collision, the more frequent word gets the short id and the other falls back to its hash.
        slots, first_idx = np.unique(ranked % _SLOTS, return_index=True)
        self._slots = np.zeros(_SLOTS, np.uint32)
        self._slots[slots] = first_idx + 1

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        short_ids = self._slots[(hashes & (_SLOTS - 1)).view(np.int64)]
        return np.where(
            (self._hashes[short_ids] == hashes) & (short_ids != END),
            short_ids,
            hashes | 2**63,
        )


def write_token_blocks(docs: DataFrame, vocab: DataFrame, output_dir: str) -> DataFrame:
    """Write token blocks of whole documents, with columns `client` (block id), `doc_ids`, `tokens` (count), `data`."""
    # Safe to broadcast: at most SHORT_IDS rows.
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocab.toArrow())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocab_broadcast.value)
        for doc_ids, hashes, counts in _hashed_blocks(batches):
            ids = np.full(1 + len(hashes) + len(counts), END, np.uint64)
            ids[1 + np.arange(len(hashes)) + owners(counts)] = encoder(hashes)
            doc_id_list = pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids)
            yield pa.record_batch(
                {
                    "doc_ids": doc_id_list,
                    "tokens": [len(ids) - 1],
                    "data": [pack_columns([ids])],
                }
            )

    blocks = _texts(docs).mapInArrow(
        encode, "doc_ids array<long>, tokens long, data binary"
    )
    return materialize(
        blocks.withColumn("client", F.monotonically_increasing_id()),
        f"{output_dir}/blocks",
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text")


def _hashed_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield blocks of document ids, word hashes and word counts. All but the last have at least BLOCK_TOKENS tokens."""

    def concat_chunks(chunks: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, hashes, counts = zip(*chunks)
        return pa.concat_arrays(doc_ids), np.concatenate(hashes), np.concatenate(counts)

    buffer, num_tokens = [], 0
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"], LOWERED)
        buffer.append((batch["doc_id"], words.hashes(), words.counts))
        num_tokens += len(words.starts) + len(batch)
        if num_tokens >= BLOCK_TOKENS:
            yield concat_chunks(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield concat_chunks(buffer)
