"""Per-race leaderboards and filtered leaderboard views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.expressions import (
    derive_columns,
    first_match,
    aliased_columns,
    record,
)
from kerbline.functions.numbers import mean_of
from kerbline.functions.wheels import per_wheel
from kerbline.operators.ranking import top_n_per_group
from kerbline.plans.stints import canonical_key
from kerbline.sources.folders import write_and_reload_tables

MAX_COMPARED_RUNS = 4
LEADERBOARD_COLUMNS = (
    "race_id",
    "plan_rank",
    "plan_id",
    "canonical_key",
    "total_race_time_sec",
    "delta_to_leader_sec",
    "pit_stop_count",
    "final_fuel_kg",
    "avg_final_tire_wear_pct",
    "warning_count",
)

# Sort keys for ranking runs within a race. Lower is better, and later keys break ties.
RANK_KEYS = {
    "race_time": "total_race_time_sec",
    "stops": "pit_stop_count",
    "fuel_left": "-final_fuel_kg",
    "tire_wear": "round(avg_final_tire_wear_pct, 6)",
    "canonical_key": "canonical_key",
    "plan_id": "plan_id",
}


def _with_rank_key(validated_runs: DataFrame) -> DataFrame:
    ranking_columns = {
        "canonical_key": canonical_key("stints"),
        "avg_final_tire_wear_pct": mean_of(per_wheel("final_wear")),
    }
    return derive_columns(
        validated_runs, ranking_columns, {"rank_key": record(RANK_KEYS)}
    )


def rank_runs(validated_runs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the best `top_n` valid runs per race, with `plan_rank` and `delta_to_leader_sec`."""
    ranked_runs = top_n_per_group(
        _with_rank_key(validated_runs.filter("valid")),
        ["race_id"],
        ["rank_key"],
        top_n,
        rank="plan_rank",
    )
    delta_to_leader_expr = (
        "total_race_time_sec - min(total_race_time_sec) OVER (PARTITION BY race_id)"
    )
    return derive_columns(
        ranked_runs, {"delta_to_leader_sec": delta_to_leader_expr}
    ).drop("rank_key")


def explain_ranks(ranked_runs: DataFrame) -> DataFrame:
    """Return the sort key that ranks each run below the previous one (`leader` for the first) and the time gap."""
    previous_key_expr = (
        f"lag({record(RANK_KEYS)}) OVER (PARTITION BY race_id ORDER BY plan_rank)"
    )
    decided_by_expr = first_match(
        {name: f"{key_expr} != ahead.{name}" for name, key_expr in RANK_KEYS.items()},
        otherwise="leader",
    )
    columns = {
        "decided_by": decided_by_expr,
        "interval_sec": "coalesce(total_race_time_sec - ahead.race_time, 0D)",
    }
    return derive_columns(ranked_runs, {"ahead": previous_key_expr}).select(
        "race_id", "plan_rank", "plan_id", *aliased_columns(columns)
    )


def ranking_summary(validated_runs: DataFrame) -> DataFrame:
    """Return the total, valid and excluded run counts for each race, and its leader if there is one."""
    agg_exprs = {
        "total_runs": "count(*)",
        "valid_runs": "count_if(valid)",
        "excluded_runs": "count_if(NOT valid)",
        "leader_plan_id": "min(if(valid, rank_key, NULL)).plan_id",
        "leader_time_sec": "min(if(valid, total_race_time_sec, NULL))",
    }
    return (
        _with_rank_key(validated_runs)
        .groupBy("race_id")
        .agg(*aliased_columns(agg_exprs))
    )


def run_leaderboards(
    validated_runs: DataFrame, output_dir: str, top_n: int = 10
) -> dict[str, DataFrame]:
    """Overwrite and return `leaderboard` and `ranking_summary`. Expects `validated_runs` to be materialized."""
    leaderboard = rank_runs(validated_runs, top_n).select(*LEADERBOARD_COLUMNS)
    return write_and_reload_tables(
        {
            "leaderboard": leaderboard,
            "ranking_summary": ranking_summary(validated_runs),
        },
        output_dir,
    )


@dataclass(frozen=True)
class LeaderboardFilter:
    """Optional filters for ranked runs. `search` matches a substring of the canonical key or plan ID, ignoring case."""

    max_rank: int | None = None
    search: str = ""
    stops: int | None = None
    warned_only: bool = False

    def condition(self) -> Column:
        conditions = [F.lit(True)]
        if self.max_rank is not None:
            conditions.append(F.col("plan_rank") <= self.max_rank)
        if search_term := self.search.strip().upper():
            conditions.append(
                F.col("canonical_key").contains(search_term)
                | F.col("plan_id").cast("string").contains(search_term)
            )
        if self.stops is not None:
            conditions.append(F.col("pit_stop_count") == self.stops)
        if self.warned_only:
            conditions.append(F.col("warning_count") > 0)
        return reduce(and_, conditions)


def build_leaderboard_views(
    ranked_runs: DataFrame, views: Mapping[str, LeaderboardFilter]
) -> DataFrame:
    """Return one row per view and run matching that view's filter, preserving the original ranks."""
    matching_views = F.array_compact(
        F.array(
            *[
                F.when(view_filter.condition(), name)
                for name, view_filter in views.items()
            ]
        )
    )
    delta_text_expr = "if(delta_to_leader_sec > 0, format_string('+%.3f', delta_to_leader_sec), '0.000') AS delta_text"
    return ranked_runs.select(
        F.explode(matching_views).alias("view_name"),
        "race_id",
        "plan_rank",
        "plan_id",
        "canonical_key",
        F.expr(delta_text_expr),
    )


def select_runs_to_compare(
    ranked_runs: DataFrame, plan_ids: Sequence[int] | None = None
) -> DataFrame:
    """Select the top four runs per race, or the first four distinct `plan_ids`, and add a `position` column."""
    if plan_ids is None:
        return ranked_runs.filter(f"plan_rank <= {MAX_COMPARED_RUNS}").withColumn(
            "position", F.col("plan_rank")
        )
    requested_ids = list(dict.fromkeys(plan_ids))[:MAX_COMPARED_RUNS]
    selected_runs = ranked_runs.filter(F.col("plan_id").isin(requested_ids))
    unranked_ids = set(requested_ids) - {
        row.plan_id for row in selected_runs.select("plan_id").collect()
    }
    if unranked_ids:
        raise ValueError(f"These plans are not ranked: {sorted(unranked_ids)}")
    return selected_runs.withColumn(
        "position",
        F.array_position(
            F.lit(requested_ids).cast("array<bigint>"), F.col("plan_id")
        ).cast("int"),
    )
