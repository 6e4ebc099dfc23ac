"""Validation rules for reported runs. Each rule group produces one row per violation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.expressions import any_of, literal, is_in, record
from kerbline.functions.numbers import differs, is_finite
from kerbline.functions.wheels import WHEELS
from kerbline.plans.races import COMPOUNDS
from kerbline.plans.stints import stint_laps
from kerbline.runs.inputs import compute_record_totals
from kerbline.sources.folders import materialize

CATEGORIES = (
    "FUEL",
    "TIRE",
    "STINT",
    "PIT_STOP",
    "COMPOUND",
    "DISTANCE",
    "LAP",
    "CONSISTENCY",
)
CRITICAL, HIGH = "CRITICAL", "HIGH"

# Allowed difference between a reported total and the value computed from the records or the plan.
RACE_TIME_TOLERANCE_SEC = 0.05
PIT_TIME_TOLERANCE_SEC = 0.001
FUEL_TOLERANCE_KG = 0.001
WEAR_TOLERANCE_PCT = 0.01


@dataclass(frozen=True)
class Rule:
    """A constraint, with SQL expressions for its violation condition (`broken`) and the details to report.

    `actual` is the value being checked and `expected` is its limit or required value. `subject` identifies
    the affected wheel or compound.
    """

    category: str
    constraint_id: str
    severity: str
    broken: str
    actual: str = "NULL"
    expected: str = "NULL"
    lap: str = "NULL"
    subject: str = "NULL"
    stint: str | None = None

    def violation(self) -> str:
        """Build an expression for the violation struct, which is null if the rule passes."""
        fields = {
            "category": literal(self.category),
            "constraint_id": literal(self.constraint_id),
            "severity": literal(self.severity),
            "lap_number": f"int({self.lap})",
            "stint_id": f"{self.stint}.stored_id" if self.stint else "string(NULL)",
            "subject": f"string({self.subject})",
            "actual_value": f"double({self.actual})",
            "expected_value": f"double({self.expected})",
        }
        return f"if({self.broken}, {record(fields)}, NULL)"

    def position(self) -> str:
        """Build the violation's sort key expression, which is null if the rule passes. Verdicts need only this key."""
        return f"if({self.broken}, {position(self.lap, literal(self.category), literal(self.constraint_id))}, NULL)"


RuleRenderer = Callable[[Rule], str]


def position(
    lap: str = "lap_number",
    category: str = "category",
    constraint_id: str = "constraint_id",
) -> str:
    """Build the sort key that orders a run's violations by lap (nulls first), category and rule."""
    return record(
        {
            "lap": f"coalesce(int({lap}), -1)",
            "category": category,
            "constraint_id": constraint_id,
        }
    )


def _found(rules: Iterable[Rule], renderer: RuleRenderer = Rule.violation) -> str:
    return f"array({', '.join(map(renderer, rules))})"


def _apply_rules_to_array(
    array_expr: str,
    alias: str,
    rules: Iterable[Rule],
    renderer: RuleRenderer = Rule.violation,
) -> str:
    """Apply rules to each array element, binding the element to the given alias and its index to `place`."""
    return f"flatten(transform({array_expr}, ({alias}, place) -> {_found(rules, renderer)}))"


def _concat_violations(*array_exprs: str) -> str:
    return (
        f"filter(concat({', '.join(array_exprs)}), violation -> violation IS NOT NULL)"
    )


def _explode_violations(
    df: DataFrame, *array_exprs: str, record_no: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        "plan_id",
        f"int({record_no}) AS record_no",
        f"inline({_concat_violations(*array_exprs)})",
    )


def find_violations(
    df: DataFrame, rules: Sequence[Rule], record_no: str = "NULL"
) -> DataFrame:
    """Return one row per input row and violated rule. Most rows pass and are filtered out before arrays are built."""
    return _explode_violations(
        df.filter(any_of(rule.broken for rule in rules)),
        _found(rules),
        record_no=record_no,
    )


def _not_finite_rule(
    category: str, value: str, lap: str = "NULL", wheel: str = "NULL"
) -> Rule:
    return Rule(
        category,
        "NUMERICAL_ANOMALY_NAN",
        CRITICAL,
        f"NOT {is_finite(value)}",
        value,
        lap=lap,
        subject=wheel,
    )


def _negative_value_rule(
    category: str, constraint_id: str, severity: str, value: str, wheel: str = "NULL"
) -> Rule:
    return Rule(
        category,
        constraint_id,
        severity,
        f"{value} < 0 AND {is_finite(value)}",
        value,
        "0",
        "race_lap",
        wheel,
    )


def _wear_limit_rule(constraint_id: str, value: str, lap: str, wheel: str) -> Rule:
    exceeds_limit = f"{value} > max_tire_wear AND {is_finite(value)}"
    return Rule(
        "TIRE",
        constraint_id,
        CRITICAL,
        exceeds_limit,
        value,
        "max_tire_wear",
        lap,
        wheel,
    )


def _mismatch_rule(
    category: str, constraint_id: str, actual: str, expected: str, **where: str
) -> Rule:
    return Rule(
        category,
        constraint_id,
        CRITICAL,
        f"{actual} != {expected}",
        actual,
        expected,
        **where,
    )


def _consistency_rule(
    constraint_id: str, reported: str, recorded: str, tolerance: float, **where: str
) -> Rule:
    return Rule(
        "CONSISTENCY",
        constraint_id,
        HIGH,
        differs(reported, recorded, tolerance),
        reported,
        recorded,
        **where,
    )


_WHEEL_NAMES = {wheel: literal(wheel.upper()) for wheel in WHEELS}.items()
TOTAL_RULES = (
    Rule("FUEL", "FUEL_DEPLETED", CRITICAL, "final_fuel_kg < 0", "final_fuel_kg", "0"),
    *(
        _not_finite_rule("TIRE", f"final_wear_{wheel}", wheel=name)
        for wheel, name in _WHEEL_NAMES
    ),
    *(
        _wear_limit_rule("TIRE_WEAR_EXCEEDED", f"final_wear_{wheel}", "NULL", name)
        for wheel, name in _WHEEL_NAMES
    ),
    _mismatch_rule("DISTANCE", "RACE_DISTANCE_MISMATCH", "reported_laps", "total_laps"),
    _mismatch_rule(
        "DISTANCE",
        "LAP_RECORDS_COUNT_MISMATCH",
        "coalesce(record_count, 0)",
        "total_laps",
    ),
    _consistency_rule(
        "RACE_TIME_MISMATCH",
        "total_race_time_sec",
        "recorded_seconds",
        RACE_TIME_TOLERANCE_SEC,
    ),
    _consistency_rule(
        "FINAL_FUEL_MISMATCH",
        "final_fuel_kg",
        "final.fuel_remaining_kg",
        FUEL_TOLERANCE_KG,
        lap="final.race_lap",
    ),
    *(
        _consistency_rule(
            "FINAL_TIRE_WEAR_MISMATCH",
            f"final_wear_{wheel}",
            f"final.tire_wear_{wheel}",
            WEAR_TOLERANCE_PCT,
            lap="final.race_lap",
            subject=name,
        )
        for wheel, name in _WHEEL_NAMES
    ),
)

_LAP_TIME_WITH_PIT_LOSS = "(lap_time_sec + pit_loss_sec)"
RECORD_RULES = (
    _not_finite_rule("FUEL", "fuel_remaining_kg", "race_lap"),
    _negative_value_rule("FUEL", "FUEL_DEPLETED_ON_LAP", CRITICAL, "fuel_remaining_kg"),
    *(
        _not_finite_rule("TIRE", f"tire_wear_{wheel}", "race_lap", name)
        for wheel, name in _WHEEL_NAMES
    ),
    *(
        _negative_value_rule(
            "TIRE", "INVALID_TIRE_WEAR", CRITICAL, f"tire_wear_{wheel}", name
        )
        for wheel, name in _WHEEL_NAMES
    ),
    *(
        _wear_limit_rule(
            "TIRE_WEAR_EXCEEDED_ON_LAP", f"tire_wear_{wheel}", "race_lap", name
        )
        for wheel, name in _WHEEL_NAMES
    ),
    _not_finite_rule("LAP", "lap_time_sec", "race_lap"),
    _negative_value_rule("LAP", "NEGATIVE_LAP_TIME", CRITICAL, "lap_time_sec"),
    Rule(
        "LAP",
        "ZERO_LAP_TIME",
        CRITICAL,
        "lap_time_sec = 0",
        "lap_time_sec",
        "0",
        "race_lap",
    ),
    _mismatch_rule(
        "LAP", "MISSING_LAP_RECORD", "race_lap", "record_no", lap="record_no"
    ),
    Rule(
        "LAP",
        "NON_MONOTONIC_RACE_TIME",
        HIGH,
        broken=f"record_no > 1 AND {_LAP_TIME_WITH_PIT_LOSS} <= 0 AND {is_finite(_LAP_TIME_WITH_PIT_LOSS)}",
        actual=_LAP_TIME_WITH_PIT_LOSS,
        expected="0",
        lap="race_lap",
    ),
)
_RATE_WHEEL = f"upper(get({literal(WHEELS)}, place))"
DEGRADATION_RULES = (
    _not_finite_rule("TIRE", "rate", "race_lap", _RATE_WHEEL),
    _negative_value_rule("TIRE", "NEGATIVE_DEGRADATION", HIGH, "rate", _RATE_WHEEL),
)
DUPLICATE_LAP_RULE = Rule(
    "LAP", "DUPLICATE_LAP_RECORD", CRITICAL, "claims > 1", "race_lap", lap="race_lap"
)
_HAS_INVALID_RATE = (
    f"exists(degradation, rate -> {any_of(rule.broken for rule in DEGRADATION_RULES)})"
)
_IS_INVALID_RECORD = any_of(
    [*(rule.broken for rule in RECORD_RULES), _HAS_INVALID_RATE]
)

_FIRST = "get(stints, 0)"
_LAST = "try_element_at(stints, -1)"
_KNOWN_COMPOUND_COUNT = (
    f"array_size(array_intersect(stints.compound, {literal(COMPOUNDS)}))"
)
STINT_LIST_RULES = (
    Rule("STINT", "EMPTY_STINT_SUMMARY", CRITICAL, "array_size(stints) = 0", "0", "1"),
    _mismatch_rule(
        "STINT",
        "STINT_START_LAP_INVALID",
        f"{_FIRST}.start_lap",
        "1",
        lap=f"{_FIRST}.start_lap",
        stint=_FIRST,
    ),
    _mismatch_rule(
        "STINT",
        "STINT_END_LAP_INVALID",
        f"{_LAST}.end_lap",
        "total_laps",
        lap=f"{_LAST}.end_lap",
        stint=_LAST,
    ),
    Rule(
        "COMPOUND",
        "DRY_RACE_SINGLE_COMPOUND_POLICY",
        HIGH,
        broken=f"changes_compound AND array_size(stints) > 1 AND {_KNOWN_COMPOUND_COUNT} < 2",
        subject="array_join(array_distinct(stints.compound), ', ')",
    ),
)


def _stint_rule(
    constraint_id: str, severity: str, broken: str, actual: str, expected: str
) -> Rule:
    return Rule(
        "STINT",
        constraint_id,
        severity,
        broken,
        actual,
        expected,
        lap="stint.start_lap",
        stint="stint",
    )


def _compound_rule(constraint_id: str, broken: str) -> Rule:
    return Rule(
        "COMPOUND",
        constraint_id,
        CRITICAL,
        broken,
        subject="stint.compound",
        stint="stint",
    )


_STINT_LAPS = stint_laps("stint")
_LAPS_SKIPPED = "(stint.start_lap - 1L - get(stints, place - 1).end_lap)"
_IS_KNOWN = is_in("stint.compound", COMPOUNDS)
_IS_ALLOWED = "array_contains(allowed_compounds, stint.compound)"
_IS_DUPLICATE_STINT_ID = "array_position(stints.stint_id, stint.stint_id) <= place"
STINT_RULES = (
    Rule("STINT", "DUPLICATE_STINT_ID", HIGH, _IS_DUPLICATE_STINT_ID, stint="stint"),
    _stint_rule(
        "STINT_TOO_SHORT",
        HIGH,
        f"{_STINT_LAPS} < min_stint_laps",
        _STINT_LAPS,
        "min_stint_laps",
    ),
    _stint_rule("STINT_GAP", CRITICAL, f"{_LAPS_SKIPPED} > 0", _LAPS_SKIPPED, "0"),
    _stint_rule(
        "STINT_OVERLAP", CRITICAL, f"{_LAPS_SKIPPED} < 0", f"-{_LAPS_SKIPPED}", "0"
    ),
    _compound_rule("UNKNOWN_COMPOUND", f"NOT {_IS_KNOWN}"),
    _compound_rule("WEATHER_COMPOUND_ILLEGAL", f"{_IS_KNOWN} AND NOT {_IS_ALLOWED}"),
)

_TOTAL_PIT_SECONDS = (
    "aggregate(pit_stops, 0D, (seconds, stop) -> seconds + stop.duration_sec)"
)
STOP_LIST_RULES = (
    _mismatch_rule(
        "PIT_STOP",
        "PIT_COUNT_MISMATCH",
        "pit_stop_count",
        "greatest(array_size(stints) - 1, 0)",
    ),
    Rule(
        "PIT_STOP",
        "TOTAL_PIT_TIME_MISMATCH",
        HIGH,
        broken=differs(
            "total_pit_time_sec", _TOTAL_PIT_SECONDS, PIT_TIME_TOLERANCE_SEC
        ),
        actual="total_pit_time_sec",
        expected=_TOTAL_PIT_SECONDS,
    ),
)


def _pit_stop_rule(
    constraint_id: str, severity: str, broken: str, *values: str, subject: str = "NULL"
) -> Rule:
    return Rule(
        "PIT_STOP",
        constraint_id,
        severity,
        broken,
        *values,
        lap="stop.pit_lap",
        subject=subject,
    )


def _compound_mismatch_rule(side: str) -> Rule:
    """Build a rule that flags a pit stop whose reported compound differs from that of the stint before or after it."""
    both_stints_exist = """least(stop.stint_before, stop.stint_after) >= 1
        AND greatest(stop.stint_before, stop.stint_after) <= array_size(stints)"""
    stop_compound = f"stop.compound_{side}"
    stint_compound = f"get(stints, stop.stint_{side} - 1).compound"
    subject = f"concat({stop_compound}, ' {side} the stop, but ', {stint_compound}, ' in the stint')"
    return _pit_stop_rule(
        "COMPOUND_TRANSITION_MISMATCH",
        HIGH,
        f"{both_stints_exist} AND {stop_compound} != {stint_compound}",
        subject=subject,
    )


_NEXT_STINT = "stop.stint_before + 1L"
STOP_RULES = (
    _pit_stop_rule(
        "PIT_LAP_OUT_OF_BOUNDS",
        CRITICAL,
        "stop.pit_lap < 1 OR stop.pit_lap >= total_laps",
        "stop.pit_lap",
    ),
    _pit_stop_rule(
        "DUPLICATE_PIT_LAP",
        CRITICAL,
        "array_position(pit_stops.pit_lap, stop.pit_lap) <= place",
        "stop.pit_lap",
    ),
    _pit_stop_rule(
        "PIT_DURATION_TOO_SHORT",
        HIGH,
        "stop.duration_sec < 1",
        "stop.duration_sec",
        "1",
    ),
    _pit_stop_rule(
        "PIT_STINT_ORDER_INVALID",
        HIGH,
        f"stop.stint_after != {_NEXT_STINT}",
        "stop.stint_after",
        _NEXT_STINT,
    ),
    _compound_mismatch_rule("before"),
    _compound_mismatch_rule("after"),
)

_PREVIOUS_COMPOUND = "get(stints, place - 1).compound"
UNKNOWN_TRANSITION_RULE = Rule(
    "COMPOUND",
    "ILLEGAL_COMPOUND_TRANSITION",
    HIGH,
    broken=f"place > 0 AND NOT ({_IS_KNOWN} AND {is_in(_PREVIOUS_COMPOUND, COMPOUNDS)})",
    lap="stint.start_lap",
    subject=f"concat({_PREVIOUS_COMPOUND}, '->', stint.compound)",
)


def _record_violation_exprs(renderer: RuleRenderer) -> list[str]:
    rates = "coalesce(degradation, array())"
    return [
        _found(RECORD_RULES, renderer),
        _apply_rules_to_array(rates, "rate", DEGRADATION_RULES, renderer),
    ]


def _stint_violation_exprs(renderer: RuleRenderer) -> list[str]:
    return [
        _found(STINT_LIST_RULES, renderer),
        _apply_rules_to_array("stints", "stint", STINT_RULES, renderer),
    ]


def _stop_violation_exprs(renderer: RuleRenderer) -> list[str]:
    return [
        _found(STOP_LIST_RULES, renderer),
        _apply_rules_to_array("pit_stops", "stop", STOP_RULES, renderer),
    ]


def _run_violation_exprs(renderer: RuleRenderer) -> list[str]:
    return [
        _found(TOTAL_RULES, renderer),
        *_stint_violation_exprs(renderer),
        *_stop_violation_exprs(renderer),
    ]


# Sort keys for a single record's violations (null if it has none) and for run-level violations.
RECORD_VIOLATION_POSITIONS = f"if({_IS_INVALID_RECORD}, {_concat_violations(*_record_violation_exprs(Rule.position))}, NULL)"
RUN_VIOLATION_POSITIONS = _concat_violations(*_run_violation_exprs(Rule.position))


def find_total_violations(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Find reported totals that violate the race limits or do not match the lap records."""
    return find_violations(
        runs.join(compute_record_totals(records), "plan_id", "left"), TOTAL_RULES
    )


def find_lap_violations(run_records: DataFrame) -> DataFrame:
    """Find invalid fuel, wear, times and lap numbers per record in the materialized output of `get_run_records`."""
    lap_keys = ["plan_id", "race_lap"]
    counts_per_lap = run_records.groupBy(lap_keys).agg(
        F.count("*").alias("claims"), F.min("record_no").alias("first_claim")
    )
    duplicates = run_records.join(
        materialize(counts_per_lap.filter(DUPLICATE_LAP_RULE.broken)), lap_keys
    ).filter("record_no > first_claim")
    record_violations = _explode_violations(
        run_records.filter(_IS_INVALID_RECORD),
        *_record_violation_exprs(Rule.violation),
        record_no="record_no",
    )
    return record_violations.unionByName(
        find_violations(duplicates, [DUPLICATE_LAP_RULE], record_no="record_no")
    )


def find_stint_violations(runs: DataFrame) -> DataFrame:
    """Find gaps, overlaps, short stints and illegal compounds in each run's plan."""
    return _explode_violations(runs, *_stint_violation_exprs(Rule.violation))


def find_pit_violations(runs: DataFrame) -> DataFrame:
    """Find pit stops that are inconsistent with the stints, the race or the reported totals."""
    return _explode_violations(runs, *_stop_violation_exprs(Rule.violation))


def find_transition_violations(runs: DataFrame) -> DataFrame:
    """Find tire changes to or from an unknown compound. Verdicts count the unknown compound, not the transition."""
    return _explode_violations(
        runs, _apply_rules_to_array("stints", "stint", [UNKNOWN_TRANSITION_RULE])
    )


def find_run_level_violations(runs_with_totals: DataFrame) -> DataFrame:
    """Find violations of the total, stint and pit stop rules in runs already joined to their record totals."""
    return _explode_violations(runs_with_totals, *_run_violation_exprs(Rule.violation))
