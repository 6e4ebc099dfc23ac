"""Reshape DataFrames and create small tables from driver-side results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.functions.expressions import aliased_columns, record


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping None. Missing columns are filled with nulls."""
    input_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )


def concat_columns(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_all(single_row_dfs)
    return union_df.agg(
        *aliased_columns(
            {column: f"first(`{column}`, true)" for column in union_df.columns}
        )
    )


def explode_variants(
    df: DataFrame, common_exprs: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Return one row per input row and variant, with `common_exprs` followed by the variant's named expressions."""
    return df.selectExpr(
        *common_exprs, f"inline(array({', '.join(map(record, variants))}))"
    )


def unpivot_values(df: DataFrame, value_exprs: Iterable[str]) -> DataFrame:
    """Unpivot to one row per input row and expression, with the expression's index (`place`) and `value`.

    Grouping by index is faster than either one very wide aggregation or grouping by name.
    """
    return df.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (place, value)"
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report or fitted parameters. Uses Arrow, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def create_counts_row(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Create a single-row DataFrame with one column per named count."""
    return create_small_table(
        spark, [tuple(counts.values())], ", ".join(f"{name} bigint" for name in counts)
    )
