"""A toxicity classifier trained with positive-unlabelled (PU) learning (Kiryo et al., 2017).

No text is assumed to be non-toxic. Given the toxic class prior p, the negative-class risk is estimated as
R_unlabelled(negative) - p * R_positive(negative). Overfitting drives this estimate below zero, which is
impossible for a true risk, so the non-negative estimator switches to gradient ascent when that happens.

Features are words and word prefixes that are significantly more frequent in the toxic examples than in the corpus.
They are normalised to occurrences per hundred words so that length alone cannot make a text toxic. Several linear
classifiers are trained in parallel, each on all sampled positives and one shard of the unlabelled sample, then averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    CHUNK_ROWS,
    find_in_sorted,
    lengths_to_offsets,
    owners,
    split_batches,
    runs,
)
from kerbline.llm.storage import bounded_sample, materialize
from kerbline.llm.words import Words
from kerbline.sources.folders import read_settings, write_settings

STEM_BYTES = (4, 6, 8)

# Smoothing term added to the word count so that a single word cannot dominate a very short text.
_PRIOR_WORDS = 50
_ROW_BITS = (CHUNK_ROWS - 1).bit_length()
_FILTER_SLOTS = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters.

    A feature must occur in at least `min_examples` toxic texts and have a G statistic of at least
    `min_evidence` (10.8 corresponds to p = 0.001).
    """

    max_examples: int = 20_000
    max_unlabelled: int = 40_000
    max_features: int = 8192
    min_examples: int = 3
    min_evidence: float = 10.8
    classifiers: int = 4
    steps: int = 300
    learning_rate: float = 0.2
    weight_decay: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: feature hashes in ascending order, their weights and a bias."""

    features: list[int]
    weights: list[float]
    bias: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        return cls(**read_settings(spark, folder, "toxicity_model"))

    def save(self, spark: SparkSession, folder: str) -> None:
        write_settings(spark, vars(self), folder, "toxicity_model")

    def score(self, text: Column | str) -> Column:
        """Score a whole text from 0 to 1. Null and empty texts score the same as a text with no features."""
        features = np.array(self.features, np.int64)
        weights = np.array(self.weights)
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = []
            for batch in split_batches([pa.record_batch({"text": texts})], "text"):
                rows, columns, values = _encode(batch["text"], features)
                margins.append(
                    np.bincount(rows, values * weights[columns], len(batch)) + bias
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return toxicity(F.make_valid_utf8(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` and `predicted` (1 if the score is at least 0.5), replacing any existing columns with those names."""
    return docs.withColumn("score", model.score("text")).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, with the schema unchanged."""
    return docs.filter(model.score("text") < 0.5)


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit with the documents labelled `toxic` = 1 as positives. Other labels are only used to estimate the class prior."""
    prior = labels.agg(F.avg(F.expr("int(toxic = 1)"))).first()[0]
    return fit_toxicity(docs, labels.filter("toxic = 1"), prior or 0.0, config)


def fit_toxicity(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit on the texts whose `doc_id` is in `positives` (confirmed toxic), with all of `docs` as the unlabelled set.

    `prior` is the fraction of toxic texts in `docs`. Features come from the text alone and ids are only used for
    sampling, so rows with a null id are skipped and duplicate ids count once. With no positive examples, the
    model classifies everything as non-toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The share of toxic texts must be from 0 to 1, not {prior}")
    sample = _sample_training_data(docs, positives, config)
    if prior == 0 or sample.filter("confirmed").isEmpty():
        return ToxicityModel([], [], -10.0)
    features = _select_features(sample, config)

    all_classifiers = F.sequence(F.lit(0), F.lit(config.classifiers - 1))
    shard = F.pmod(F.hash("doc_id"), F.lit(config.classifiers))
    encoded = sample.mapInArrow(
        partial(_encode_rows, features=features),
        "doc_id long, confirmed boolean, unlabelled boolean, columns array<long>, values array<double>",
    )
    assigned = encoded.withColumn(
        "classifier",
        F.explode(
            F.when(F.col("confirmed"), all_classifiers).otherwise(F.array(shard))
        ),
    )
    assigned = assigned.withColumn(
        "unlabelled", F.col("unlabelled") & (F.col("classifier") == shard)
    )

    def train(rows: pa.Table) -> pa.Table:
        return _train_classifier(rows, len(features), prior, config)

    by_classifier = assigned.repartitionById(config.classifiers, "classifier").groupBy(
        "classifier"
    )
    fitted = materialize(
        by_classifier.applyInArrow(train, "classifier int, parameters array<double>")
    )
    *weights, bias = np.mean(
        [row.parameters for row in sorted(fitted.collect())], axis=0
    ).tolist()
    return ToxicityModel(features.tolist(), weights, bias)


def risk_gradient(
    margins: np.ndarray,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the per-margin gradient used to minimise the non-negative PU risk with the sigmoid loss."""
    negative_loss = _sigmoid(margins)
    slope = negative_loss * (1 - negative_loss)
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    if negative_weights @ negative_loss < 0:
        return -negative_weights * slope
    return (negative_weights - positive_weights) * slope


def _sample_training_data(
    docs: DataFrame, positives: DataFrame, config: TrainingConfig
) -> DataFrame:
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    ).filter("doc_id IS NOT NULL")
    ids = materialize(texts.select("doc_id").distinct())
    positive_ids = materialize(
        ids.join(positives.select("doc_id"), "doc_id", "left_semi")
    )
    positive_ids = bounded_sample(
        positive_ids, config.max_examples, "doc_id", config.seed
    )
    unlabelled_ids = bounded_sample(
        ids, config.max_unlabelled, "doc_id", config.seed + 1
    )
    sampled_ids = materialize(
        positive_ids.withColumn("confirmed", F.lit(True))
        .join(unlabelled_ids.withColumn("unlabelled", F.lit(True)), "doc_id", "full")
        .fillna(False)
    )
    # Safe to broadcast: the size is bounded by the two sample limits.
    sample = texts.join(F.broadcast(sampled_ids), "doc_id")
    return materialize(
        sample.groupBy("doc_id", "confirmed", "unlabelled").agg(
            F.min("text").alias("text")
        )
    )


def _hash_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every occurrence of a word or word prefix."""
    rows, lengths = owners(words.counts), words.ends - words.starts
    stems = [
        (rows[lengths > size], ~words.hashes(size)[lengths > size])
        for size in STEM_BYTES
    ]
    rows, hashes = map(np.concatenate, zip((rows, words.hashes()), *stems))
    return rows, (hashes >> (_ROW_BITS + 1)).view(np.int64)


def _select_features(sample: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Select the top features by G statistic among those at least twice as frequent in toxic as in unlabelled text."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            rows, hashes = _hash_features(Words.bare(batch["text"]))
            packed_keys = np.sort(hashes << _ROW_BITS | rows)
            packed_keys = packed_keys[runs(packed_keys)[0]]
            starts, lengths = runs(packed_keys >> _ROW_BITS)
            doc_counts = {
                name: np.bincount(
                    owners(lengths), np.asarray(batch[name])[packed_keys % 2**_ROW_BITS]
                ).astype(float)
                for name in ("confirmed", "unlabelled")
            }
            yield pa.record_batch(
                {"feature": packed_keys[starts] >> _ROW_BITS, **doc_counts}
            )

    sums = [F.sum(name).alias(name) for name in ("confirmed", "unlabelled")]
    partial_counts = sample.mapInArrow(
        count_features, "feature long, confirmed double, unlabelled double"
    )
    counts = materialize(partial_counts.groupBy("feature").agg(*sums))
    toxic_total, unlabelled_total = counts.agg(*sums).first()
    if not toxic_total or not unlabelled_total:
        return np.empty(0, np.int64)

    toxic = F.col("confirmed")
    unlabelled = F.col("unlabelled")
    pooled_rate = (toxic + unlabelled) / (toxic_total + unlabelled_total)
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed / total / pooled_rate)
        ).otherwise(0.0)
        for observed, total in ((toxic, toxic_total), (unlabelled, unlabelled_total))
    )
    is_candidate = (toxic >= config.min_examples) & (
        toxic / toxic_total >= 2 * unlabelled / unlabelled_total
    )
    ranked = counts.filter(is_candidate & (g_statistic >= config.min_evidence)).orderBy(
        g_statistic.desc(), "feature"
    )
    return np.sort(ranked.limit(config.max_features).toArrow()["feature"].to_numpy())


def _encode(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as a sparse feature matrix in COO format (rows, columns, values), sorted by row."""
    words = Words.bare(texts)
    rows, hashes = _hash_features(words)
    bloom_filter = np.zeros(_FILTER_SLOTS, bool)
    bloom_filter[features % _FILTER_SLOTS] = True
    candidates = np.flatnonzero(bloom_filter[hashes & (_FILTER_SLOTS - 1)])
    found, columns = find_in_sorted(features, hashes[candidates])
    cells, term_counts = np.unique(
        rows[candidates[found]] << 32 | columns, return_counts=True
    )
    rows = cells >> 32
    return rows, cells % 2**32, 100 * term_counts / (words.counts[rows] + _PRIOR_WORDS)


def _encode_rows(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        rows, columns, values = _encode(batch["text"], features)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch))).astype(
            np.int32
        )
        encoded = batch.drop_columns("text").append_column(
            "columns", pa.ListArray.from_arrays(offsets, columns)
        )
        yield encoded.append_column("values", pa.ListArray.from_arrays(offsets, values))


def _train_classifier(
    examples: pa.Table, features: int, prior: float, config: TrainingConfig
) -> pa.Table:
    """Fit one classifier's weights and bias with Adam. Weights stay non-negative so no word can offset a toxic one."""
    examples = examples.sort_by("doc_id")
    is_positive = np.asarray(examples["confirmed"])
    is_unlabelled = np.asarray(examples["unlabelled"])
    rows = owners(pc.list_value_length(examples["columns"]).to_numpy())
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    parameters, first_moment, second_moment = np.zeros((3, features + 1))
    has_unlabelled = int(is_unlabelled.any())
    for step in range(1, has_unlabelled * config.steps + 1):
        margins = (
            np.bincount(rows, values * parameters[columns], len(examples))
            + parameters[-1]
        )
        margin_grad = risk_gradient(margins, is_positive, is_unlabelled, prior)
        weight_grad = (
            np.bincount(columns, values * margin_grad[rows], features)
            + config.weight_decay * parameters[:-1]
        )
        gradient = np.append(weight_grad, margin_grad.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        step_size = config.learning_rate * (1 - step / (config.steps + 1))
        parameters -= (
            step_size
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return pa.table(
        {"classifier": examples["classifier"][:1], "parameters": [parameters]}
    ).slice(0, has_unlabelled)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
