"""Pipeline that turns raw documents into shuffled training shards.

Every stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.mixing import expand_copies
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.queries import standard_mix
from kerbline.llm.sharding import assign_shards
from kerbline.llm.storage import read_corpus_table, materialize
from kerbline.llm.toxicity import drop_toxic, fit_from_labels


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. The classifier is trained on the labelled corpus, regardless of `docs`."""
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_from_labels(corpus, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mixture weights. Each appears zero to three times and keeps its id."""
    # Nest the input columns in a struct so they cannot collide with the columns that mixing adds.
    nested_df = docs.selectExpr("doc_id", "text", "source", "struct(*) AS document")
    return expand_copies(standard_mix(nested_df)).select("document.*")


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to one of 16 shards (`shard`) and a position within it (`slot`)."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
