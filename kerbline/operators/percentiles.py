"""Compute exact percentiles without collecting all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.expressions import literal, aliased_columns, is_in
from kerbline.operators.sequences import RunningAggregates, Sequences
from kerbline.sources.folders import materialize


def exact_percentiles(
    df: DataFrame, key: str, groups: Sequence, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles of `value` for each of the `groups` in the `key` column.

    `percentiles` maps each output column name to a fraction between 0 and 1.

    Spark's `percentile` holds all distinct values of a group in memory. This instead counts each distinct
    value, then uses the cumulative count to find the positions it occupies in sort order.
    """
    filtered_df = df.filter(f"value IS NOT NULL AND {is_in(key, groups)}")
    counts_df = materialize(
        filtered_df.groupBy(key, "value").agg(F.expr("count(*) AS copies"))
    )
    cumulative_df = Sequences.of(counts_df, [key], ["value"]).compute(
        counts_df, RunningAggregates({"through": ("sum", "copies")})
    )
    totals_df = counts_df.groupBy(key).agg(F.expr("sum(copies) AS total"))
    # Safe to broadcast: there is at most one row per requested group.
    cumulative_df = cumulative_df.join(F.broadcast(totals_df), key)

    def build_percentile_expr(fraction: float) -> str:
        position = f"{literal(float(fraction))} * (total - 1)"
        lower, upper = (
            f"min(if(through > {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return cumulative_df.groupBy(key).agg(
        *aliased_columns(
            {
                name: build_percentile_expr(fraction)
                for name, fraction in percentiles.items()
            }
        )
    )
