"""Human-readable messages for constraint violations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.expressions import derive_columns, literal

VIOLATION_MESSAGES = {
    "NUMERICAL_ANOMALY_NAN": "A reading is not a finite number",
    "FUEL_DEPLETED": "The fuel does not last to the flag",
    "FUEL_DEPLETED_ON_LAP": "The tank is less than empty",
    "TIRE_WEAR_EXCEEDED": "A tire ends the race beyond the wear limit",
    "TIRE_WEAR_EXCEEDED_ON_LAP": "A tire is beyond the wear limit",
    "INVALID_TIRE_WEAR": "A tire has negative wear",
    "NEGATIVE_DEGRADATION": "A tire degrades at a negative rate",
    "RACE_DISTANCE_MISMATCH": "The run reports another number of laps than its race has",
    "LAP_RECORDS_COUNT_MISMATCH": "The run has another number of lap records than its race has laps",
    "NEGATIVE_LAP_TIME": "The lap time is negative",
    "ZERO_LAP_TIME": "The lap took no time",
    "MISSING_LAP_RECORD": "Another lap's record stands where this lap's should",
    "DUPLICATE_LAP_RECORD": "An earlier record claims the same lap",
    "NON_MONOTONIC_RACE_TIME": "The race clock does not advance",
    "EMPTY_STINT_SUMMARY": "The plan has no stints",
    "STINT_START_LAP_INVALID": "The first stint does not start on the first lap",
    "STINT_END_LAP_INVALID": "The last stint does not end on the last lap",
    "DUPLICATE_STINT_ID": "An earlier stint has the same id",
    "STINT_TOO_SHORT": "The stint has too few laps",
    "STINT_GAP": "Laps before this stint belong to none",
    "STINT_OVERLAP": "The stint shares laps with the one before",
    "UNKNOWN_COMPOUND": "The compound is unknown",
    "WEATHER_COMPOUND_ILLEGAL": "The compound is not allowed in this weather",
    "DRY_RACE_SINGLE_COMPOUND_POLICY": "A dry race with a stop needs two different compounds",
    "PIT_COUNT_MISMATCH": "The number of stops does not fit the number of stints",
    "TOTAL_PIT_TIME_MISMATCH": "The reported pit time is not that of the stops together",
    "PIT_LAP_OUT_OF_BOUNDS": "The stop is not between two laps of the race",
    "DUPLICATE_PIT_LAP": "An earlier stop ends the same lap",
    "PIT_DURATION_TOO_SHORT": "The stop is too short",
    "PIT_STINT_ORDER_INVALID": "The stop does not lead to the next stint",
    "COMPOUND_TRANSITION_MISMATCH": "The stop and its stint name different compounds",
    "RACE_TIME_MISMATCH": "The reported race time is not that of the laps together",
    "FINAL_FUEL_MISMATCH": "The reported final fuel is not that of the last record",
    "FINAL_TIRE_WEAR_MISMATCH": "The reported final wear is not that of the last record",
    "SIMULATION_INFEASIBLE": "The pace model reports that the plan cannot be driven",
}


def with_messages(violations: DataFrame) -> DataFrame:
    """Add a `message` column, e.g. "A tire is beyond the wear limit (FL): 86.5 against 85.0"."""
    message_parts = (
        f"{literal(VIOLATION_MESSAGES)}[constraint_id]",
        "' (' || subject || ')'",
        "': ' || round(actual_value, 4)",
        "' against ' || round(expected_value, 4)",
    )
    return derive_columns(
        violations, {"message": f"concat_ws('', {', '.join(message_parts)})"}
    )
