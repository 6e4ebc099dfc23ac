"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining
0.4 is sampled without replacement: each document has an inclusion probability p and a random number u,
documents are ranked by (u / (1 - u)) / (p / (1 - p)), and the lowest values are selected. The sample size is
fixed in words rather than documents, so a source misses its target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.storage import materialize, unique_column_name
from kerbline.llm.words import word_count
from kerbline.operators.sequences import with_row_numbers

MAX_COPIES = 3


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, ordered by code point with null last."""
    sources = materialize(
        docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    )
    weight_index = ((F.col("row_no") - 1) % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    return with_row_numbers(sources, ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def source_targets(
    sources: DataFrame, share: float = 1.0, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Add a `target` column that allocates `share` times the total `source_size` in proportion to `weight`.

    Targets are capped at `max_copies` times the source size, and the excess is redistributed by weight until
    none exceeds its cap. If all weighted sources are capped, the remainder is left unallocated.
    """
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (word count), `source_size`, `target` and `copies` (how often the row appears in the mix).

    `weights` has one row per `source` with its `weight`. Null is a valid source, and sources without
    a positive weight are not sampled. Within a source, inclusion probabilities are proportional to
    `preference`, a positive expression that may reference `size`. A probability of 1 or more guarantees inclusion.

    Rows with no words get no copies. Rows with the same id and text are sampled together, and null is a
    valid id. Existing columns with the four output names are overwritten; all others are preserved.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "The share cannot be negative, and at least one copy must be allowed"
        )
    sized_docs = docs.withColumn("size", word_count("text"))
    doc_weight = (
        F.lit(1.0)
        if preference is None
        else F.greatest(preference.cast("double"), F.lit(0.0))
    )
    draw = F.struct(
        "source",
        "size",
        doc_weight.alias("liking"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("luck"),
    )
    draws = materialize(sized_docs.select(draw.alias("draw")))

    totals = draws.groupBy("draw.source").agg(
        F.expr("sum(draw.size) AS source_size"),
        F.expr("sum(draw.size * draw.liking) AS liked_size"),
        F.expr("ceil(sqrt(count(*))) AS cells"),
    )
    source_weights = weights.selectExpr(
        "source AS weighted", "double(weight) AS weight"
    )
    sources = totals.join(source_weights, F.expr("source <=> weighted"), "left")
    sources = materialize(
        sources.withColumn("weight", F.expr("greatest(nanvl(weight, 0), 0)"))
    )
    quotas = (
        source_targets(sources, share, max_copies)
        .withColumn(
            "whole", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", F.expr("target - whole * source_size"))
    )
    quotas = materialize(
        quotas.join(
            _find_cutoff_ranks(draws, quotas), F.expr("source <=> sampled"), "left"
        )
    )

    draw_col = unique_column_name(sized_docs, "draw")
    quota_col = unique_column_name(sized_docs, "quota")
    joined = _with_quota(
        sized_docs.withColumn(draw_col, draw), quotas, draw_col, quota_col
    )
    is_sampled = F.coalesce(
        _sampling_rank(F.col(draw_col), F.col(quota_col)) <= F.col(quota_col)["last"],
        F.lit(False),
    )
    copies = (
        F.when(F.col("size") > 0, F.col(quota_col)["whole"] + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    new_columns = {
        "source_size": F.col(quota_col)["source_size"],
        "target": F.col(quota_col)["target"],
        "copies": copies,
    }
    return joined.withColumns(new_columns).drop(draw_col, quota_col)


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times to produce the mixed dataset."""
    copy_col = unique_column_name(df, "copy")
    return df.withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), "copies"))).drop(
        copy_col
    )


def _with_quota(
    df: DataFrame, quotas: DataFrame, draw_col: str = "draw", quota_col: str = "quota"
) -> DataFrame:
    return df.join(
        quotas.select(F.struct("*").alias(quota_col)),
        F.expr(f"{draw_col}.source <=> {quota_col}.source"),
    )


def _sampling_rank(draw: Column, quota: Column) -> Column:
    """Return a document's sort key within its source. `key` is the odds ratio q, mapped to q / (1 + q).

    To avoid ties, documents with probability >= 1 get random keys below 0, and those with probability 0 above 1.
    """
    uniform = (F.shiftrightunsigned(draw["luck"], 12) + 0.5) / 2.0**52
    prob = F.coalesce(
        F.try_divide(quota["rest"] * draw["liking"], quota["liked_size"]), F.lit(0.0)
    )
    q_numer = uniform * (1 - prob)
    q_denom = (1 - uniform) * prob
    key = (
        F.when(prob >= 1, -uniform)
        .when(prob <= 0, 1 + uniform)
        .otherwise(q_numer / (q_numer + q_denom))
    )
    return F.struct(key.alias("key"), draw["luck"].alias("luck"))


def _find_cutoff_ranks(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the rank at which each source's cumulative word count is closest to its remaining target.

    To avoid a full sort of a source's n documents, sizes are summed in about sqrt(n) buckets of consecutive ranks.
    Only the bucket where the running total crosses the remaining target, about sqrt(n) documents, is sorted.
    """
    ranked = (
        _with_quota(draws, quotas.filter("rest > 0"))
        .withColumn("rank", _sampling_rank(F.col("draw"), F.col("quota")))
        .select("rank", "draw.size", "quota.source", "quota.rest", "quota.cells")
        .withColumn(
            "cell",
            F.struct(
                "source", F.floor(F.col("rank.key") * F.col("cells")).alias("number")
            ),
        )
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("cell.source").orderBy("cell.number")
    )
    cutoff_buckets = materialize(
        ranked.groupBy("cell", "rest")
        .agg(F.sum("size").alias("size"), F.max("rank").alias("highest"))
        .withColumn("before", cumulative_size - F.col("size"))
        .withColumn(
            "below",
            F.lag("highest").over(
                Window.partitionBy("cell.source").orderBy("cell.number")
            ),
        )
        .filter("before < rest AND rest <= before + size")
        .select("cell", "before", "below")
    )
    midpoint = (
        F.col("before")
        + F.sum("size").over(Window.partitionBy("cell").orderBy("rank"))
        - F.col("size") / 2
    )
    return (
        ranked.join(cutoff_buckets, "cell")
        .groupBy("cell", "rest", "before", "below", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "last",
            F.when(midpoint <= F.col("rest"), F.col("rank")).otherwise(F.col("below")),
        )
        .groupBy(F.col("cell.source").alias("sampled"))
        .agg(F.max("last").alias("last"))
    )
