"""Filter a large table by a much smaller set of keys without shuffling the whole table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.sources.tables import is_scan_underparallelized

BITS_PER_KEY = 32

# The bitmap is sent to every task, so cap it at 16 MB. Beyond that, more keys only raise the false positive rate.
MAX_WORDS = 1 << 21


def build_bloom_filter(keys_df: DataFrame) -> Column:
    """Build a Bloom filter predicate on the columns of a materialized key table, with about 3% false positives.

    The predicate depends only on the key, so rows with the same key either all pass or all fail.
    """
    num_words = min(keys_df.count() * BITS_PER_KEY // 64 + 1, MAX_WORDS)
    key_columns = [F.col(field.name).cast(field.dataType) for field in keys_df.schema]
    bit_index = F.pmod(F.xxhash64(*key_columns), F.lit(64 * num_words)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    nonzero_words = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    # Use a scalar subquery rather than a literal to keep the bitmap out of query plan strings.
    return (
        keys_df.sparkSession.createDataFrame(pa.table({"bitmap": [bitmap]}))
        .scalar()[word_index]
        .bitwiseAND(mask)
        != 0
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join two materialized tables. A range filter on the first join key lets Parquet skip files and pages."""
    if not is_scan_underparallelized(df):
        first_key = keys_df.columns[0]
        min_value, max_value = keys_df.agg(F.min(first_key), F.max(first_key)).first()
        df = df.filter(
            F.col(first_key).between(min_value, max_value) & build_bloom_filter(keys_df)
        )
    return df.join(keys_df.distinct(), keys_df.columns, "left_semi")
