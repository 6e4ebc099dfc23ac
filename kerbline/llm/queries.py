"""Jobs with the signature `job(spark, data_dir)` that run the corpus operators on full tables with default settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.decontamination import find_contamination
from kerbline.llm.extraction.articles import extract_articles
from kerbline.llm.katz import fit_katz
from kerbline.llm.mixing import assign_cyclic_weights, mix_sources
from kerbline.llm.near_duplicates import cluster_near_duplicates
from kerbline.llm.neighbours import build_index
from kerbline.llm.repeats import remove_repeats
from kerbline.llm.sharding import write_shards
from kerbline.llm.storage import read_corpus_table
from kerbline.llm.toxicity import fit_from_labels, score_toxicity
from kerbline.llm.warc.pages import archive_manifest, archive_pages
from kerbline.llm.words import WORD_PATTERN
from kerbline.sources.folders import create_temp_folder

SOURCE_WEIGHTS = (1, 2, 3)


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document hashes to the given fold. False if `doc_id` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3, slightly favouring longer documents over fragments."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), preference=F.log1p("size")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then read the archive back as a manifest."""
    archive_dir = create_temp_folder(spark, "archive")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return archive_manifest(spark, archive_dir)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(7, 2)
    model = fit_katz(
        docs.filter(~held_out), create_temp_folder(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and the fraction of it matched."""
    return find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four of five folds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(5, 0)
    model = fit_from_labels(docs.filter(~held_out), labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of those whose `vec_id` is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 100 = 0"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents; return word counts and a hash of the remaining words."""
    deduplicated = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    # Use the same expression as `n_words`, so Spark tokenises an unchanged text only once for both.
    remaining_text = F.concat_ws(
        " ", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    mixed = standard_mix(read_corpus_table(spark, data_dir, "documents"))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 16 shuffled shards with balanced row counts and return a manifest of the output."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = write_shards(docs, f"{create_temp_folder(spark, 'shards')}/documents")
    return sharded.withColumn(
        "bytes", F.coalesce("text", F.lit("")).cast("binary")
    ).selectExpr(
        "doc_id",
        "bigint(length(bytes)) + 1 AS size",
        "crc32(bytes) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
