"""Upserts between tables with unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.expressions import first_match


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert source rows into the target, replacing matched rows entirely and inserting unmatched ones.

    `merge_action` indicates whether a row was kept, inserted or updated.
    """
    value_columns = [column for column in source_df.columns if column not in keys]
    old_df = target_df.select(*keys, F.struct(*value_columns).alias("old"))
    new_df = source_df.select(*keys, F.struct(*value_columns).alias("new"))
    action_expr = first_match(
        {"kept": "new IS NULL", "inserted": "old IS NULL"}, otherwise="updated"
    )
    merged_df = old_df.join(new_df, list(keys), "full").selectExpr(
        *keys, "coalesce(new, old) AS row", f"{action_expr} AS merge_action"
    )
    return merged_df.select(*keys, "row.*", "merge_action")
