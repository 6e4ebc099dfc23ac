"""Project valid saved plans lap by lap with the pace model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.expressions import (
    derive_columns,
    derive_without_pushdown,
    aliased_columns,
    record,
)
from kerbline.functions.numbers import max_of, mean_of
from kerbline.functions.wheels import WHEELS, per_wheel
from kerbline.plans import pace
from kerbline.plans.stints import stint_id, stint_laps

LAP_COLUMNS = (
    "plan_id",
    "race_lap",
    "stint_number",
    "compound",
    "vehicle_status",
    "pit_stop_count",
    *per_wheel("tire_wear"),
    "avg_tire_wear_pct",
    "fuel_remaining_kg",
    "lap_time_sec",
    "pit_loss_sec",
    "race_time_sec",
)


def project_laps(valid_plans_df: DataFrame) -> DataFrame:
    """Return one projected row per plan and lap.

    The time lost in preceding stints is precomputed for each stint. Each lap's running totals can then be
    derived from its own row, so exploding to laps needs no window or shuffle.
    """
    stop_seconds = "try_element_at(filter(pit_stops, stop -> stop.pit_lap = stint.end_lap), -1).duration_sec"
    wear_seconds = pace.wear_seconds(
        stint_laps("stint"), pace.compound_factor("stint.compound")
    )
    costs_expr = f"transform(stints, stint -> {record({'stop': stop_seconds, 'wear': wear_seconds})})"
    stints_df = derive_columns(valid_plans_df, {"costs": costs_expr}).selectExpr(
        "*", "posexplode(stints) AS (place, stint)"
    )
    stint_start_state = {
        "factor": pace.compound_factor("stint.compound"),
        "stop_seconds": "costs[place].stop",
        "stops": "array_size(array_compact(slice(costs.stop, 1, place)))",
        "lost": "aggregate(slice(costs, 1, place), 0D, (lost, cost) -> lost + cost.wear + coalesce(cost.stop, 0D))",
    }
    laps_df = derive_without_pushdown(
        stints_df, "outset", record(stint_start_state)
    ).selectExpr(
        "plan_id",
        "race_id",
        "starting_fuel",
        "max_tire_wear",
        "outset",
        "stint.stint_number",
        "stint.compound",
        "stint.start_lap",
        "explode(sequence(stint.start_lap, stint.end_lap)) AS race_lap",
        "stint.end_lap",
    )
    return derive_columns(
        laps_df,
        {
            "tire_age_laps": "race_lap - start_lap + 1",
            "pits": "race_lap = end_lap AND outset.stop_seconds IS NOT NULL",
        },
        {
            **{
                f"tire_wear_{wheel}": pace.wheel_wear(
                    "tire_age_laps", "outset.factor", wheel
                )
                for wheel in WHEELS
            },
            "fuel_remaining_kg": pace.fuel_left("race_lap"),
            "vehicle_status": "if(pits, 'IN_PIT', 'ON_TRACK')",
            "pit_stop_count": "outset.stops + int(pits)",
            "pit_loss_sec": "if(pits, outset.stop_seconds, 0D)",
        },
        {"avg_tire_wear_pct": mean_of(per_wheel("tire_wear"))},
        {
            "lap_time_sec": pace.lap_seconds("fuel_remaining_kg", "avg_tire_wear_pct"),
            "race_time_sec": f"""{pace.fresh_tire_seconds("race_lap")} + outset.lost + pit_loss_sec
                + {pace.wear_seconds("tire_age_laps", "outset.factor")}""",
        },
    ).drop("outset", "pits")


def compute_projected_totals(laps_df: DataFrame) -> DataFrame:
    """Compute each plan's total race time, final fuel and tire wear, and first infeasible lap."""
    agg_exprs = {
        "total_race_time_sec": "max_by(race_time_sec, race_lap)",
        "final_fuel_kg": "min(fuel_remaining_kg)",
        "fuel_consumed_kg": "max(starting_fuel - fuel_remaining_kg)",
        "avg_final_tire_wear_pct": "max_by(avg_tire_wear_pct, race_lap)",
        "peak_wheel_wear": f"max({max_of(per_wheel('tire_wear'))})",
        "first_infeasible_lap": "min(if(fuel_remaining_kg < 0 OR avg_tire_wear_pct > max_tire_wear, race_lap, NULL))",
    }
    return derive_columns(
        laps_df.groupBy("plan_id", "race_id").agg(*aliased_columns(agg_exprs)),
        {"is_feasible": "first_infeasible_lap IS NULL"},
    )


def as_telemetry(laps_df: DataFrame) -> DataFrame:
    """Map projected laps to live telemetry column names so that a plan can be compared with an actual race."""
    return laps_df.selectExpr(
        "plan_id",
        "race_id",
        "race_lap",
        f"{stint_id('stint_number')} AS stint_id",
        "stint_number",
        "compound AS tire_compound",
        "tire_age_laps",
        "pit_stop_count",
        "vehicle_status",
        "avg_tire_wear_pct",
        "fuel_remaining_kg",
    )
