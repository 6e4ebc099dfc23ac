"""Input validation, race rule checks and strategy deduplication for saved plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.compounds import Compound, compound_property
from kerbline.functions.expressions import (
    all_matches,
    any_of,
    derive_columns,
    derive_without_pushdown,
    first_match,
    aliased_columns,
    is_in,
    record,
)
from kerbline.functions.numbers import is_finite
from kerbline.plans.races import COMPOUNDS
from kerbline.plans.stints import canonical_key, sort_stints, scenario_id, stint_laps

STINT_FIELDS = (
    "stint_id",
    "stint_number",
    "compound",
    "start_lap",
    "end_lap",
    "starting_fuel",
    "ending_fuel",
    "starting_tire_wear",
    "ending_tire_wear",
)
STOP_FIELDS = (
    "pit_lap",
    "duration_sec",
    "compound_before",
    "compound_after",
    "stint_before",
    "stint_after",
)

# Wear percentage at which a set of tires is considered worn out.
WEAR_LIMIT = 85


def _any_stint(condition: str) -> str:
    return f"exists(stints, stint -> {condition})"


def _any_stop(condition: str) -> str:
    return f"exists(pit_stops, stop -> {condition})"


# Conditions that mark a plan as malformed, in evaluation order.
MALFORMED_PLAN_CONDITIONS = {
    "race": "allowed_compounds IS NULL",
    "no_stints": "coalesce(array_size(stints), 0) = 0",
    "stint_null": _any_stint(
        any_of(f"stint.{field} IS NULL" for field in STINT_FIELDS)
    ),
    "stint_compound": _any_stint(f"NOT {is_in('upper(stint.compound)', COMPOUNDS)}"),
    "stint_laps": _any_stint(
        "stint.stint_number < 1 OR stint.start_lap < 1 OR stint.end_lap < stint.start_lap"
    ),
    "stint_fuel": _any_stint(
        f"stint.ending_fuel < 0 OR stint.ending_fuel > stint.starting_fuel OR NOT {is_finite('stint.starting_fuel')}"
    ),
    "stint_wear": _any_stint(
        """stint.starting_tire_wear < 0 OR stint.starting_tire_wear > stint.ending_tire_wear
           OR stint.ending_tire_wear > 100"""
    ),
    "pit_null": _any_stop(any_of(f"stop.{field} IS NULL" for field in STOP_FIELDS)),
    "pit_compound": _any_stop(
        any_of(
            f"NOT {is_in(f'upper(stop.compound_{side})', COMPOUNDS)}"
            for side in ("before", "after")
        )
    ),
    "pit_lap": _any_stop("stop.pit_lap < 1"),
    "pit_duration": _any_stop(
        f"stop.duration_sec < 1 OR NOT {is_finite('stop.duration_sec')}"
    ),
    "pit_order": _any_stop(
        "stop.stint_before < 1 OR stop.stint_after != stop.stint_before + 1L"
    ),
}

# Violation condition for each race rule, evaluated on well-formed plans.
RACE_RULES = {
    "too_many_stops": "array_size(pit_stops) > max_stops",
    "compound_not_allowed": _any_stint(
        "NOT array_contains(allowed_compounds, stint.compound)"
    ),
    "stint_too_short": _any_stint(f"{stint_laps('stint')} < min_stint_laps"),
    "stint_sequence": """try_element_at(stints, -1).end_lap != total_laps OR array_contains(transform(stints,
        (stint, place) -> stint.stint_number != place + 1
                          OR stint.start_lap != coalesce(get(stints, place - 1).end_lap, 0) + 1L), true)""",
    "pit_count": "array_size(pit_stops) != array_size(stints) - 1",
    "pit_stint_unknown": _any_stop("stop.stint_before > array_size(stints)"),
    "pit_lap_mismatch": _any_stop(
        "get(stints, stop.stint_before - 1).end_lap != stop.pit_lap"
    ),
    "single_dry_compound": """weather_mode = 'DRY' AND array_size(pit_stops) > 0
        AND array_size(array_distinct(stints.compound)) = 1""",
}


def check_inputs(plans: DataFrame, races: DataFrame) -> DataFrame:
    """Left join plans to usable race settings and add the `reason` and `well_formed` columns."""
    checked_plans = derive_without_pushdown(
        plans.join(races, "race_id", "left"),
        "reason",
        first_match(MALFORMED_PLAN_CONDITIONS),
    )
    return derive_columns(checked_plans, {"well_formed": "reason IS NULL"})


def get_well_formed_plans(plans: DataFrame, races: DataFrame) -> DataFrame:
    """Return well-formed plans with sorted stints, uppercase compounds and a non-null `pit_stops` array."""

    def uppercase_compounds(array_expr: str, fields: tuple[str, ...]) -> str:
        field_exprs = {
            field: (
                f"upper(item.{field})"
                if field.startswith("compound")
                else f"item.{field}"
            )
            for field in fields
        }
        return f"transform({array_expr}, item -> {record(field_exprs)})"

    normalized_columns = {
        "stints": sort_stints(uppercase_compounds("stints", STINT_FIELDS)),
        "pit_stops": uppercase_compounds("coalesce(pit_stops, array())", STOP_FIELDS),
    }
    return derive_columns(
        check_inputs(plans, races).filter("well_formed").drop("reason", "well_formed"),
        normalized_columns,
    )


def check_rules(well_formed_plans: DataFrame) -> DataFrame:
    """Add an `errors` array of the race rules each plan violates and a `valid` flag."""
    return derive_columns(
        derive_without_pushdown(well_formed_plans, "errors", all_matches(RACE_RULES)),
        {"valid": "array_size(errors) = 0"},
    )


def deduplicate_strategies(well_formed_plans: DataFrame) -> DataFrame:
    """Return one row per race and strategy, with the lowest plan ID and the number of duplicates removed."""
    grouped_plans = derive_columns(
        well_formed_plans, {"canonical_key": canonical_key("stints")}
    ).groupBy("race_id", "canonical_key")
    agg_exprs = {
        "scenario_id": scenario_id("race_id", "canonical_key"),
        "kept_plan_id": "min(plan_id)",
        "duplicates_removed": "count(*) - 1",
    }
    return grouped_plans.agg(*aliased_columns(agg_exprs))


def build_stint_timeline(well_formed_plans: DataFrame) -> DataFrame:
    """Return one row per stint with its planned fuel use, tire degradation and the pit stop that ends it."""
    stints = derive_columns(
        well_formed_plans.selectExpr(
            "plan_id", "pit_stops", "posexplode(stints) AS (place, stint)"
        ),
        {
            "stint_laps": f"int({stint_laps('stint')})",
            "wear_delta": "stint.ending_tire_wear - stint.starting_tire_wear",
            "stop": "try_element_at(filter(pit_stops, stop -> stop.stint_before = stint.stint_number), -1)",
        },
        {"degradation_pct_per_lap": "wear_delta / stint_laps"},
    )
    wear_margin_expr = f"greatest({WEAR_LIMIT} - stint.ending_tire_wear, 0D)"
    return stints.selectExpr(
        "plan_id",
        "place + 1 AS stint_position",
        "concat('Stint ', stint.stint_number, ': ', stint.compound) AS stint_label",
        "stint.start_lap",
        "stint.end_lap",
        "stint_laps",
        "stint.starting_fuel - stint.ending_fuel AS fuel_consumed",
        "wear_delta",
        "degradation_pct_per_lap",
        f"floor(try_divide({wear_margin_expr}, degradation_pct_per_lap)) AS estimated_remaining_laps",
        "stop.pit_lap",
        "stop.duration_sec AS pit_duration_sec",
    )


def get_stint_compounds(well_formed_plans: DataFrame) -> DataFrame:
    """Return one row per stint with compound properties and laps after warm-up (null for unknown compounds)."""
    return derive_columns(
        well_formed_plans.selectExpr("plan_id", "posexplode(stints) AS (place, stint)"),
        {
            "stint_position": "place + 1",
            "compound": "stint.compound",
            "stint_laps": f"int({stint_laps('stint')})",
        },
        {name: compound_property("compound", name) for name in Compound._fields},
        {"warm_laps": "greatest(stint_laps, warmup_laps) - warmup_laps"},
    ).drop("place", "stint")
