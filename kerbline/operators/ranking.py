"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Up to this N, the combined map-side output for a hot key still fits in one task.
SMALL_TOP_N_THRESHOLD = 100
FAN_IN = 256


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    keep: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `keep` rows of each group, with a 1-based row number in the `rank` column if given.

    Spark applies a filter on row_number in each map task before the shuffle, so each task emits at most
    `keep` rows for a hot key. For a large `keep`, a salted first pass reduces those rows further.
    """
    if keep < 1:
        raise ValueError(f"The number of rows to keep must be positive, not {keep}")
    rank_column = rank or "_place"

    def take_top_n(input_df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(*order)
        return input_df.withColumn(rank_column, F.row_number().over(window)).filter(
            F.col(rank_column) <= keep
        )

    if keep > SMALL_TOP_N_THRESHOLD:
        df = take_top_n(
            df.withColumn("_salt", F.spark_partition_id() % FAN_IN), [*keys, "_salt"]
        )
    return take_top_n(df, keys).drop("_salt", "_place")


def descending(columns: Sequence[str]) -> list[Column]:
    return [F.desc(column) for column in columns]
