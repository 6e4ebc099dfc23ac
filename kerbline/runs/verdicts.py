"""Derive one validation verdict per run from its violations and warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.expressions import (
    any_of,
    derive_columns,
    derive_without_pushdown,
    first_match,
    literal,
    aliased_columns,
    record,
)
from kerbline.functions.wheels import per_wheel
from kerbline.operators.reshape import explode_variants, union_all
from kerbline.plans.stints import stint_laps
from kerbline.runs import violations
from kerbline.runs.inputs import get_run_records, deduplicate_records
from kerbline.runs.messages import with_messages
from kerbline.runs.violations import CATEGORIES, CRITICAL, Rule
from kerbline.sources.folders import materialize, publish, write_and_reload_tables

# Thresholds that trigger a warning without making a run invalid.
LOW_FUEL_KG = 5
HIGH_WEAR_PCT = 80
LONG_STINT_LAPS = 35

# An infeasible result from the pace model counts as a violation only if no other rule is violated.
INFEASIBLE_RULE = Rule(
    "CONSISTENCY",
    "SIMULATION_INFEASIBLE",
    CRITICAL,
    "(broken_rules = 0 AND NOT is_feasible)",
)

VERDICT_COLUMNS = (
    "plan_id",
    "race_id",
    "valid",
    "severity",
    "violation_count",
    "warning_count",
    "first_constraint_id",
)


def _warning_struct(kind: str, message: str, lap: str = "NULL") -> str:
    return record(
        {"kind": literal(kind), "lap_number": f"int({lap})", "message": message}
    )


_LOW_FUEL_WARNING = _warning_struct(
    "low_fuel", f"'Less than {LOW_FUEL_KG} kg of fuel at the flag'"
)
_LONG_STINT_WARNING = _warning_struct(
    "long_stint",
    f"concat('Stint of ', {stint_laps('stint')}, ' laps')",
    "stint.start_lap",
)
_HIGH_WEAR_WARNING = _warning_struct(
    "high_wear", f"'A wheel is worn beyond {HIGH_WEAR_PCT}%'", "race_lap"
)
_RUN_WARNINGS = f"""array_compact(concat(
    array(if(final_fuel_kg >= 0 AND final_fuel_kg < {LOW_FUEL_KG}, {_LOW_FUEL_WARNING}, NULL)),
    transform(stints, stint -> if({stint_laps("stint")} > {LONG_STINT_LAPS}, {_LONG_STINT_WARNING}, NULL)),
    transform(array_distinct(array_compact(warnings)), text -> {_warning_struct("reported", "text")})))"""
_HAS_HIGH_WEAR = any_of(
    f"{column} > {HIGH_WEAR_PCT} AND {column} <= max_tire_wear"
    for column in per_wheel("tire_wear")
)


def list_warnings(runs: DataFrame, run_records: DataFrame) -> DataFrame:
    """Return one row per warning (kind, optional lap, message) for runs and their records from `get_run_records`."""
    high_wear_laps = (
        run_records.filter(_HAS_HIGH_WEAR).select("plan_id", "race_lap").distinct()
    )
    lap_warnings = high_wear_laps.selectExpr(
        "plan_id", f"inline(array({_HIGH_WEAR_WARNING}))"
    )
    return runs.selectExpr("plan_id", f"inline({_RUN_WARNINGS})").unionByName(
        lap_warnings
    )


def _aggregate_record_findings(run_records: DataFrame) -> DataFrame:
    """Aggregate totals, violations and high-wear laps per run in a single pass over the records.

    Records are aggregated per lap first to detect duplicate lap records.
    """
    reading_columns = ("fuel_remaining_kg", *per_wheel("tire_wear"))
    lap_aggregations = {
        "claims": "count(*)",
        "seconds": "sum(lap_time_sec) + sum(pit_loss_sec)",
        "last_record": "max(record_no)",
        **{column: f"max_by({column}, record_no)" for column in reading_columns},
        "broken": "sum(coalesce(array_size(found), 0))",
        "first_broken": "min(array_min(found))",
        "worn": f"any({_HAS_HIGH_WEAR})",
    }
    run_aggregations = {
        "record_count": "sum(claims)",
        "recorded_seconds": "sum(seconds)",
        "final": record(
            {
                column: f"max_by({column}, last_record)"
                for column in ("race_lap", *reading_columns)
            }
        ),
        "broken_in_records": "sum(broken + claims - 1)",
        "first_in_records": f"min(least(first_broken, {violations.DUPLICATE_LAP_RULE.position()}))",
        "worn_laps": "count_if(worn)",
    }
    laps = (
        derive_columns(run_records, {"found": violations.RECORD_VIOLATION_POSITIONS})
        .groupBy("plan_id", "race_lap")
        .agg(*aliased_columns(lap_aggregations))
    )
    return laps.groupBy("plan_id").agg(*aliased_columns(run_aggregations))


def validate_runs(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Return every run with its record totals and the VERDICT_COLUMNS. The records are scanned once."""
    runs_with_totals = runs.join(
        _aggregate_record_findings(get_run_records(runs, records)), "plan_id", "left"
    )
    return derive_columns(
        derive_without_pushdown(
            runs_with_totals, "found", violations.RUN_VIOLATION_POSITIONS
        ),
        {"broken_rules": "array_size(found) + coalesce(broken_in_records, 0)"},
        {
            "violation_count": f"broken_rules + int({INFEASIBLE_RULE.broken})",
            "warning_count": f"array_size({_RUN_WARNINGS}) + coalesce(worn_laps, 0)",
            "first_constraint_id": f"least(array_min(found), first_in_records, {INFEASIBLE_RULE.position()}).constraint_id",
        },
        {
            "valid": "violation_count = 0",
            "severity": first_match(
                {
                    "CRITICAL_VIOLATION": "violation_count > 0",
                    "WARNING": "warning_count > 0",
                },
                "NONE",
            ),
        },
    ).drop("found", "first_in_records")


def get_records_with_findings(verdicts: DataFrame, records: DataFrame) -> DataFrame:
    """Materialize the deduplicated records of the few runs with record-level violations or warnings.

    `verdicts` should already be materialized. The result matches `get_run_records` for those runs.
    """
    flagged_runs = verdicts.filter("broken_in_records > 0 OR worn_laps > 0").select(
        "plan_id", "max_tire_wear"
    )
    return materialize(deduplicate_records(records.join(flagged_runs, "plan_id")))


def list_violations(verdicts: DataFrame, records_with_findings: DataFrame) -> DataFrame:
    """Return one row for each violation counted in the materialized verdicts."""
    violation_dfs = (
        violations.find_run_level_violations(
            verdicts.filter("broken_rules > coalesce(broken_in_records, 0)")
        ),
        violations.find_lap_violations(records_with_findings),
        violations.find_violations(verdicts, [INFEASIBLE_RULE]),
    )
    return union_all(violation_dfs)


def audit_runs(
    runs: DataFrame, records: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write and return `verdicts`, `warnings` and `violations`, with violations sorted by run, lap, category and rule.

    The verdicts include all columns from `validate_runs`, so rankings and reports can be built from that table.
    """
    verdicts = publish(validate_runs(runs, records), output_dir, "verdicts")
    records_with_findings = get_records_with_findings(verdicts, records)
    keyed_violations = materialize(
        derive_columns(
            list_violations(verdicts, records_with_findings),
            {"position": violations.position()},
        )
    )
    sorted_violations = with_messages(
        keyed_violations.orderBy("plan_id", "position", "record_no")
    ).drop("position")
    tables = {
        "violations": sorted_violations,
        "warnings": list_warnings(verdicts, records_with_findings),
    }
    return {"verdicts": verdicts, **write_and_reload_tables(tables, output_dir)}


def count_violations_by_category(
    verdicts: DataFrame, run_violations: DataFrame
) -> DataFrame:
    """Count each run's violations in each of the eight categories, including zero counts."""
    count_exprs = {
        category: f"count_if(category = {literal(category)})" for category in CATEGORIES
    }
    counts = verdicts.select("plan_id").join(
        run_violations.groupBy("plan_id").agg(*aliased_columns(count_exprs)),
        "plan_id",
        "left",
    )
    rows = (
        {"category": literal(category), "violation_count": f"coalesce(`{category}`, 0)"}
        for category in CATEGORIES
    )
    return explode_variants(counts, ["plan_id"], rows)
