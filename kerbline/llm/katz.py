"""A Katz backoff language model (Katz, 1987), trained on the full corpus without pruning.

    P(w | h) = d(c) * c / total(h)          if the n-gram h w was seen c > 0 times
             = backoff(h) * P(w | h')       otherwise, where h' is h without its first word

The discounts d come from Good-Turing estimates. backoff(h) is the leftover probability mass for h, divided
by the mass that P(. | h') assigns to words not seen after h, so every distribution sums to exactly 1.
If discounting leaves no mass over, total(h) is incremented by one so that no text has zero probability.
The leftover unigram mass is distributed uniformly over unseen words.

A model is a directory with the tables `counts` and `histories`, partitioned by n-gram length and sharded by hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.arrays import lengths_to_offsets
from kerbline.llm.gram_tables import (
    PACKET_SCHEMA,
    LookupResult,
    Columns,
    GramTable,
    merge_partial_sums,
    iter_rows,
    look_up_ngrams,
    partial_sums,
    unpack_columns,
)
from kerbline.llm.storage import materialize
from kerbline.llm.tokens import TokenBlock, frequent_words, write_token_blocks
from kerbline.session import get_target_parallelism
from kerbline.sources.folders import passing_folder, read_settings, write_settings

SHARD_TOKENS = 1 << 21

_FIELDS = {"counts": {"count": int}, "histories": {"total": int, "log_backoff": float}}
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SmoothingParams:
    """A model's smoothing parameters. `discounts[n - 1][c - 1]` is the factor for an n-gram seen c times."""

    tokens: int
    vocabulary: int
    unseen_words: int
    freed_from_words: float
    discounts: list[list[float]]

    def kept(self, counts: np.ndarray, length: int) -> np.ndarray:
        """Return the discounted counts for n-grams of the given length."""
        factors = np.array([1.0, *self.discounts[length - 1], 1.0])
        return counts * factors[np.minimum(counts, len(factors) - 1)]

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        total = self.tokens + (self.freed_from_words == 0)
        return (
            np.where(
                counts > 0,
                self.kept(counts, 1),
                (self.freed_from_words or 1) / self.unseen_words,
            )
            / total
        )


@dataclass(frozen=True)
class KatzModel:
    spark: SparkSession
    folder: str
    shards: int
    smoothing: SmoothingParams

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> KatzModel:
        settings = read_settings(spark, model_dir, "settings")
        return cls(
            spark, model_dir, settings.pop("shards"), SmoothingParams(**settings)
        )

    @property
    def order(self) -> int:
        return len(self.smoothing.discounts)

    def table(self, name: str, length: int) -> GramTable:
        """Read `counts` (lengths up to the model order) or `histories` (totals and backoff weights, shorter lengths)."""
        packets = self.spark.read.schema(PACKET_SCHEMA).parquet(
            f"{self.folder}/{name}/length={length}"
        )
        return GramTable(packets, length, self.shards, _FIELDS[name])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and document-level log10 probabilities for each input row.

        `score` comes from this model and `base_score` from an add-one unigram baseline. Null text is treated as
        empty and has only the end token. Null and duplicate ids are passed through; other columns are ignored.
        """
        lookups = [
            [self.table("counts", length), self.table("histories", length)]
            for length in range(1, self.order)
        ]
        lookups.append([self.table("counts", self.order)])
        extract_fn = partial(_grams_to_score, order=self.order)
        score_fn = partial(_score_block, smoothing=self.smoothing)
        with passing_folder(self.spark, "tokens") as temp_dir:
            blocks = write_token_blocks(
                docs, self.spark.read.parquet(f"{self.folder}/frequent_words"), temp_dir
            )
            return look_up_ngrams(blocks, lookups, extract_fn, score_fn, _SCORE_SCHEMA)


def fit_katz(
    docs: DataFrame,
    model_dir: str,
    order: int = 2,
    max_discounted: int = 5,
    unseen_words: int | None = None,
) -> KatzModel:
    """Fit a model of n-grams up to `order` on all of `docs` and write it to a new directory.

    Counts above `max_discounted` are not discounted. `unseen_words` is the assumed number of out-of-vocabulary
    words. It defaults to the observed vocabulary size; use 1 for a single unknown-word token. Duplicate rows
    are counted each time. A model fitted on empty input assigns every token the unseen-word probability.
    """
    if order < 1:
        raise ValueError(f"The order must be positive, not {order}")
    spark = docs.sparkSession
    with passing_folder(spark, "tokens") as temp_dir:
        blocks = write_token_blocks(
            docs,
            materialize(frequent_words(docs), f"{model_dir}/frequent_words"),
            temp_dir,
        )
        num_tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
        shards = max(get_target_parallelism(spark), num_tokens // SHARD_TOKENS + 1)
        histograms = []
        for length in range(1, order + 1):
            packets = blocks.mapInArrow(
                partial(_count, length=length, shards=shards), PACKET_SCHEMA
            )
            counts = materialize(
                merge_partial_sums(packets, length),
                f"{model_dir}/counts/length={length}",
            )
            histograms.append(_count_of_counts(counts, max_discounted + 2))
    discounts = [good_turing_discounts(histogram[:-1]) for histogram in histograms]
    leftover_mass = sum(
        (1 - factor) * count * histograms[0][count - 1]
        for count, factor in enumerate(discounts[0], 1)
    )
    vocab_size = sum(histograms[0])
    smoothing = SmoothingParams(
        num_tokens,
        vocab_size,
        unseen_words or max(vocab_size, 1),
        leftover_mass,
        discounts,
    )

    model = KatzModel(spark, model_dir, shards, smoothing)
    for length in range(1, order):
        _write_histories(model, length)
    write_settings(
        spark, {"shards": shards, **asdict(smoothing)}, model_dir, "settings"
    )
    return model


def good_turing_discounts(histogram: Sequence[int]) -> list[float]:
    """Compute Katz discount factors for counts 1 to k from the number of n-grams seen 1 to k + 1 times.

    Sparse or highly repetitive text can give factors outside (0, 1], in which case k is reduced until all are in range.
    """
    for k in range(len(histogram) - 1, 1, -1):
        if (
            all(histogram[:k])
            and (correction := (k + 1) * histogram[k] / histogram[0]) < 1
        ):
            ratios = [
                (count + 1) * histogram[count] / (count * histogram[count - 1])
                for count in range(1, k + 1)
            ]
            factors = [(ratio - correction) / (1 - correction) for ratio in ratios]
            if all(0 < factor <= 1 for factor in factors):
                return factors
    # With k = 1, Katz's correction would discount singletons to zero, so use the uncorrected estimate.
    return (
        [2 * histogram[1] / histogram[0]]
        if len(histogram) > 1 and 0 < 2 * histogram[1] < histogram[0]
        else []
    )


def _count(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        grams = TokenBlock.of(row).grams(length)
        yield partial_sums(grams, [np.ones(len(grams[0]), np.int64)], shards)


def _count_of_counts(counts: DataFrame, max_count: int) -> list[int]:
    """Return a histogram of n-gram counts from 1 to `max_count`. The last bin includes all higher counts."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            bins = np.bincount(np.minimum(unpack_columns(row["data"])[-1], max_count))
            yield pa.record_batch({"count": np.arange(len(bins)), "grams": bins})

    histogram = dict(
        counts.mapInArrow(compute_histograms, "count long, grams long")
        .groupBy("count")
        .sum("grams")
        .collect()
    )
    return [histogram.get(count, 0) for count in range(1, max_count + 1)]


def _write_histories(model: KatzModel, length: int) -> None:
    """Write the total and backoff weight of each history of the given length, computed from its continuations."""
    smoothing, shards = model.smoothing, model.shards
    lookups = [
        [model.table("counts", length)],
        *([[model.table("histories", length - 1)]] if length > 1 else []),
    ]

    def get_suffixes(row: dict) -> list[Columns]:
        suffix = unpack_columns(row["data"])[1:-1]
        return [suffix, suffix[:-1]] if length > 1 else [suffix]

    def sum_masses(row: dict, answers: list[LookupResult]) -> pa.RecordBatch:
        *grams, counts = unpack_columns(row["data"])
        if length > 1:
            lower_order_probs = (
                smoothing.kept(answers[0]["count"], length) / answers[1]["total"]
            )
        else:
            lower_order_probs = smoothing.word_probabilities(answers[0]["count"])
        return partial_sums(
            grams[:-1],
            [counts, counts - smoothing.kept(counts, length + 1), lower_order_probs],
            shards,
        )

    def compute_backoff(sums: Columns) -> Columns:
        raw_total, leftover_mass, lower_order_mass = sums
        total = raw_total + (leftover_mass == 0)
        return [
            total,
            np.log10(
                np.where(leftover_mass == 0, 1, leftover_mass)
                / total
                / (1 - lower_order_mass)
            ),
        ]

    continuations = model.table("counts", length + 1).packets.selectExpr(
        "bigint(shard) AS client", "data"
    )
    with passing_folder(model.spark, "masses") as temp_dir:
        partial_masses = look_up_ngrams(
            continuations,
            lookups,
            get_suffixes,
            sum_masses,
            PACKET_SCHEMA,
            f"{temp_dir}/rows",
        )
        materialize(
            merge_partial_sums(partial_masses, length, compute_backoff),
            f"{model.folder}/histories/length={length}",
        )


def _grams_to_score(row: dict, order: int) -> Iterator[Columns]:
    return map(TokenBlock.of(row).grams, range(1, order + 1))


def _score_block(
    row: dict, answers: list[LookupResult], smoothing: SmoothingParams
) -> pa.RecordBatch:
    block = TokenBlock.of(row)
    word_counts = answers[0]["count"]

    def compute_log_probs(length: int) -> np.ndarray:
        """Return each token's log10 probability, conditioned on up to `length - 1` preceding tokens."""
        if length == 1:
            return np.log10(smoothing.word_probabilities(word_counts))
        log_probs = compute_log_probs(length - 1)
        positions = block.ending(length)
        counts = answers[length - 1]["count"]
        lower_order = answers[length - 2]
        histories = block.histories(length)
        seen = counts > 0
        log_probs[positions] += lower_order["log_backoff"][histories]
        log_probs[positions[seen]] = np.log10(
            smoothing.kept(counts[seen], length) / lower_order["total"][histories[seen]]
        )
        return log_probs

    per_token = {
        "n_known": (word_counts > 0).astype(np.int64),
        "base_score": np.log10(
            (word_counts + 1) / (smoothing.tokens + smoothing.vocabulary + 1)
        ),
        "score": compute_log_probs(len(smoothing.discounts)),
    }
    per_doc = {
        name: np.add.reduceat(values, lengths_to_offsets(block.lengths)[:-1])
        for name, values in per_token.items()
    }
    return pa.record_batch(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_tokens": block.lengths,
            **per_doc,
        }
    )
