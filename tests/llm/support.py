"""Test helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.definitions import build_query
from kerbline.llm.words import WORD_PATTERN
from kerbline.operators.reshape import create_small_table
from kerbline.sources.tables import table_path

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "anchor",
    "bucket",
    "class_id",
    "code",
    "copy",
    "cut",
    "digest",
    "draw",
    "first",
    "host",
    "leak",
    "node",
    "original",
    "payload",
    "position",
    "quota",
    "rank",
    "repeats",
    "root",
    "row",
    "sha1",
    "template",
    "text_hash",
    "weight",
)


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words. Texts with different seeds have no passages in common."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_table(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert set(map(tuple, df.select(*CONFLICTING_COLUMN_NAMES).collect())) == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
    }


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_reference_sql(
    query_name: str, data_dir: str, **extra_tables: pa.Table
) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return the result."""
    tables = {
        table_name: pq.read_table(table_path(data_dir, table_name))
        for table_name in ("documents", "benchmark")
    }
    with duckdb.connect() as conn:
        for table_name, table in (tables | extra_tables).items():
            conn.register(table_name, table)
        return conn.sql(build_query(query_name)).to_arrow_table()
