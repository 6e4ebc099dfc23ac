"""Helpers for reading corpus tables and materializing intermediate results between operator steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.folders import create_temp_folder
from kerbline.sources.tables import table_path

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows contain full documents, so limit Arrow batches by bytes rather than row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages or embeddings."""
    return spark.read.parquet(table_path(data_dir, table_name))


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any step settings that are not already set on the session."""
    unset_keys = [key for key in _STEP_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STEP_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table and read it back. Without a path, it lasts until the application exits."""
    spark = df.sparkSession
    path = path or f"{create_temp_folder(spark, 'corpus')}/rows"
    with _step_settings(spark):
        df.write.options(
            **{"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(df: DataFrame, limit: int, key: str, seed: int) -> DataFrame:
    """Sample at most `limit` training rows by lowest key hash, independent of the physical layout."""
    key_hash = F.xxhash64(F.lit(seed), key)
    # Prefilter so the total number of rows that tasks send to the final merge stays close to the limit.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(limit)
    )
