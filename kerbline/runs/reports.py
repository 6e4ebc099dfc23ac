"""Tables behind the strategy dashboard: lap traces, comparisons, and fuel and wear analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbline.functions.expressions import (
    derive_columns,
    first_match,
    literal,
    aliased_columns,
)
from kerbline.functions.numbers import finite_or, max_of, mean_of
from kerbline.functions.wheels import WHEELS, per_wheel
from kerbline.operators.reshape import explode_variants
from kerbline.plans.saved import STOP_FIELDS, WEAR_LIMIT
from kerbline.runs.inputs import deduplicate_records
from kerbline.runs.ranking import select_runs_to_compare

FUEL_RESERVE_KG = 1
WEAR_WARNING_PCT = 75
IMBALANCE_PCT = 5

# The two wheel groups compared by each wear balance metric.
BALANCE_WHEEL_GROUPS = {
    "front_rear": (("fl", "fr"), ("rl", "rr")),
    "left_right": (("fl", "rl"), ("fr", "rr")),
}

# The metric columns populated for each alert category.
ALERT_METRICS = {
    "FUEL": ("fuel_margin_kg",),
    "TIRE WEAR": ("most_worn_wheel", "max_wheel_wear"),
    "BALANCE": ("front_rear_delta", "left_right_delta"),
}


def build_lap_traces(ranked_runs: DataFrame, records: DataFrame) -> DataFrame:
    """Return every lap of the ranked runs with its stint, fuel, wear and cumulative time.

    Ranked runs are valid, so each has one record per race lap, with `record_no` equal to the lap number.
    This bounds the window size and keeps the join key unique regardless of how many records other runs have.
    """
    stints = ranked_runs.selectExpr(
        "race_id", "plan_rank", "plan_id", "starting_fuel", "explode(stints) AS stint"
    )
    laps = stints.selectExpr(
        "*", "explode(sequence(stint.start_lap, stint.end_lap)) AS record_no"
    )
    return laps.join(deduplicate_records(records), ["plan_id", "record_no"]).selectExpr(
        "race_id",
        "plan_rank",
        "race_lap",
        "plan_id",
        "stint.stint_number",
        "stint.compound",
        "race_lap - stint.start_lap + 1 AS tire_age_laps",
        "fuel_remaining_kg",
        "starting_fuel - fuel_remaining_kg AS fuel_consumed_kg",
        *per_wheel("tire_wear"),
        f"{mean_of(per_wheel('tire_wear'))} AS avg_tire_wear",
        "lap_time_sec",
        "pit_loss_sec",
        "sum(lap_time_sec + pit_loss_sec) OVER (PARTITION BY plan_id ORDER BY race_lap) AS cum_time_sec",
    )


def build_stint_table(traces: DataFrame) -> DataFrame:
    """Aggregate the output of `build_lap_traces` into lap count, pace, fuel and wear per stint.

    Starting fuel carries over from the previous stint. Starting wear is the stint's first recorded value.
    """
    aggregations = {
        "end_lap": "max(race_lap)",
        "laps": "int(count(*))",
        "full_tank": "max(fuel_remaining_kg + fuel_consumed_kg)",
        "avg_lap_sec": "avg(lap_time_sec)",
        "ending_fuel": "max_by(fuel_remaining_kg, race_lap)",
        "starting_wear": "min_by(avg_tire_wear, race_lap)",
        "ending_wear": "max_by(avg_tire_wear, race_lap)",
        "avg_wear": "avg(avg_tire_wear)",
    }
    laps = derive_columns(traces, {"start_lap": "race_lap - tire_age_laps + 1"})
    return derive_columns(
        laps.groupBy(
            "race_id", "plan_rank", "plan_id", "stint_number", "compound", "start_lap"
        ).agg(*aliased_columns(aggregations)),
        {
            "starting_fuel": "coalesce(lag(ending_fuel) OVER (PARTITION BY plan_id ORDER BY start_lap), full_tank)"
        },
        {"fuel_consumed": "starting_fuel - ending_fuel"},
    ).drop("full_tank")


def build_pit_stop_table(ranked_runs: DataFrame) -> DataFrame:
    """Return one row per pit stop of the ranked runs, numbered in array order."""
    stops = ranked_runs.selectExpr(
        "race_id", "plan_rank", "plan_id", "posexplode(pit_stops) AS (place, stop)"
    )
    return stops.selectExpr(
        "race_id",
        "plan_rank",
        "plan_id",
        "place + 1 AS stop_number",
        *(f"stop.{field}" for field in STOP_FIELDS),
    )


def compare_runs(
    ranked_runs: DataFrame, records: DataFrame, plan_ids: Sequence[int] | None = None
) -> DataFrame:
    """Compare up to four runs lap by lap, including the gap to their race leader. See `select_runs_to_compare`."""
    selected_runs = select_runs_to_compare(ranked_runs, plan_ids).select(
        "plan_id", "position"
    )
    runs_to_trace = ranked_runs.join(selected_runs, "plan_id", "left").filter(
        "position IS NOT NULL OR plan_rank = 1"
    )
    leader_time = "max(if(plan_rank = 1, cum_time_sec, NULL)) OVER (PARTITION BY race_id, race_lap)"
    gaps = derive_columns(
        build_lap_traces(runs_to_trace, records),
        {"gap_to_leader_sec": f"round(cum_time_sec - {leader_time}, 3)"},
    )
    return gaps.join(selected_runs, "plan_id").select(
        "position",
        "race_id",
        "plan_rank",
        "race_lap",
        "plan_id",
        "compound",
        "fuel_remaining_kg",
        "avg_tire_wear",
        "cum_time_sec",
        "gap_to_leader_sec",
    )


def get_records_in_range(
    runs: DataFrame, run_laps: DataFrame, first_lap: int, last_lap: int
) -> DataFrame:
    """Return the runs' deduplicated records for an inclusive lap range, with values as reported."""
    records_in_range = deduplicate_records(
        run_laps.filter(f"race_lap BETWEEN {first_lap} AND {last_lap}")
    )
    return records_in_range.join(runs.select("plan_id"), "plan_id", "left_semi")


def build_lap_details(
    runs: DataFrame, run_laps: DataFrame, first_lap: int, last_lap: int
) -> DataFrame:
    """Summarize each run's overall pace, pace within a lap range, pit laps and missing laps."""
    records = derive_columns(
        deduplicate_records(run_laps),
        {
            column: finite_or(column, None)
            for column in ("lap_time_sec", "pit_loss_sec")
        },
    )
    aggregations = {
        "record_count": "count(record_no)",
        "fastest_lap_sec": "min(lap_time_sec)",
        "avg_lap_sec": "avg(lap_time_sec)",
        "range_avg_lap_sec": f"avg(if(race_lap BETWEEN {first_lap} AND {last_lap}, lap_time_sec, NULL))",
        "total_pit_loss_sec": "coalesce(sum(pit_loss_sec), 0D)",
        "pit_laps": "sort_array(collect_list(if(pit_loss_sec > 0, struct(record_no, race_lap), NULL))).race_lap",
        "missing_laps": """array_except(sequence(1, total_laps),
            collect_set(if(race_lap BETWEEN 1 AND total_laps, race_lap, NULL)))""",
    }
    # Union a placeholder row per run to retain runs with no records. Unlike the nullable side of an outer
    # join, both sides of an inner join can be split to handle skew when one run has very many records.
    distances = runs.select("plan_id", "total_laps")
    padded_records = records.join(distances, "plan_id").unionByName(
        distances, allowMissingColumns=True
    )
    return (
        padded_records.groupBy("plan_id", "total_laps")
        .agg(*aliased_columns(aggregations))
        .drop("total_laps")
    )


def fuel_and_wear(valid_runs: DataFrame) -> DataFrame:
    """Compute the final fuel margin, most worn wheel and wear balance for each valid run from `validate_runs`."""
    wear_columns = {wheel: f"final.tire_wear_{wheel}" for wheel in WHEELS}
    balance_exprs = {}
    for name, wheel_groups in BALANCE_WHEEL_GROUPS.items():
        first_avg, second_avg = (
            mean_of([wear_columns[wheel] for wheel in group]) for group in wheel_groups
        )
        balance_exprs[f"{name}_delta"] = f"{first_avg} - {second_avg}"
        balance_exprs[f"{name}_ratio"] = (
            f"if({first_avg} = 0 AND {second_avg} = 0, 1D, try_divide({first_avg}, {second_avg}))"
        )
    run_metrics = derive_columns(
        valid_runs,
        {
            "fuel_margin_kg": f"final_fuel_kg - {FUEL_RESERVE_KG}",
            "max_wheel_wear": max_of(list(wear_columns.values())),
            **balance_exprs,
        },
    )
    wear_alerts = {
        "CRITICAL": f"max_wheel_wear >= {WEAR_LIMIT}",
        "WARNING": f"max_wheel_wear >= {WEAR_WARNING_PCT}",
    }
    columns = {
        "burn_kg_per_lap": "greatest(starting_fuel - final_fuel_kg, 0D) / total_laps",
        "fuel_margin_kg": "fuel_margin_kg",
        "fuel_status": first_match(
            {"SAFE": "fuel_margin_kg >= 1", "CAUTION": "fuel_margin_kg >= 0"},
            "CRITICAL",
        ),
        "most_worn_wheel": first_match(
            {
                wheel.upper(): f"{column} = max_wheel_wear"
                for wheel, column in wear_columns.items()
            }
        ),
        "max_wheel_wear": "max_wheel_wear",
        "wear_alert": first_match(wear_alerts, "NORMAL"),
        **{name: name for name in balance_exprs},
        "is_imbalanced": f"round({max_of([f'abs({name}_delta)' for name in BALANCE_WHEEL_GROUPS])}, 6) > {IMBALANCE_PCT}",
    }
    return run_metrics.select("plan_id", *aliased_columns(columns))


def alerts(analytics: DataFrame) -> DataFrame:
    """Build three alerts for each row from `fuel_and_wear`: fuel, tire wear and balance."""
    alert_exprs = {
        "FUEL": (
            f"{literal({'SAFE': 'NORMAL', 'CAUTION': 'WARNING', 'CRITICAL': 'CRITICAL'})}[fuel_status]",
            "format_string('%+.2f kg against the fuel reserve', fuel_margin_kg)",
        ),
        "TIRE WEAR": (
            "wear_alert",
            "format_string('%s wheel is %.1f%% worn', most_worn_wheel, max_wheel_wear)",
        ),
        "BALANCE": (
            "if(is_imbalanced, 'WARNING', 'NORMAL')",
            "format_string('Front minus rear %+.1f%%, left minus right %+.1f%%', front_rear_delta, left_right_delta)",
        ),
    }
    metrics = [
        metric
        for category_metrics in ALERT_METRICS.values()
        for metric in category_metrics
    ]
    rows = (
        {
            "category": literal(category),
            "severity": severity,
            **{
                metric: metric if metric in ALERT_METRICS[category] else "NULL"
                for metric in metrics
            },
            "message": message,
        }
        for category, (severity, message) in alert_exprs.items()
    )
    return explode_variants(analytics, ["plan_id"], rows)
