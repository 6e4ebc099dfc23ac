"""Build the wear table: targets at the forecast horizon and features from current and preceding events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions.expressions import (
    derive_columns,
    aliased_columns,
    with_defaults,
)
from kerbline.functions.numbers import max_of, mean_of
from kerbline.functions.wheels import WHEELS, per_wheel, wheel_values
from kerbline.lake.layout import CAR_KEY, TIME_ORDER
from kerbline.ml.defaults import DEFAULT_MEASURES
from kerbline.operators.sequences import BoundedWindow, Sequences

HORIZON_EVENTS = 10
ROLLING_WINDOW_EVENTS = 5

# Default readings for events with a missing per-wheel array.
DEFAULT_WHEEL_READINGS = {"tire_wear": 0.0, "tire_temp": 100.0}

SILVER_MEASURES = (
    "speed_kmh",
    "speed_ms",
    "acceleration_estimate",
    "g_force",
    "tire_stress_index",
    "downforce",
    "drag_coefficient",
    "wind_speed",
    "aero_efficiency",
    "rpm",
    "torque",
    "fuel_remaining_pct",
)
WHEEL_READINGS = {
    column: expr
    for reading, default in DEFAULT_WHEEL_READINGS.items()
    for column, expr in zip(
        per_wheel(reading), wheel_values(f"tires.{reading}", default), strict=True
    )
}
WHEEL_SUMMARIES = {
    f"{reading}_{suffix}": agg_func(per_wheel(reading))
    for reading in DEFAULT_WHEEL_READINGS
    for suffix, agg_func in (("avg", mean_of), ("max", max_of))
}
FEATURES = (
    *per_wheel("tire_wear"),
    *per_wheel("tire_temp"),
    *per_wheel("previous_wear_delta"),
    *WHEEL_SUMMARIES,
    *SILVER_MEASURES,
    "tire_wear_rate",
    "estimated_power_kw",
    "elapsed_time_sec",
)
TARGETS = per_wheel("future_wear_delta")
_ID_COLUMNS = ("event_id", *CAR_KEY, "event_ts")


def build_horizon_pairs(silver: DataFrame, horizon: int = HORIZON_EVENTS) -> DataFrame:
    """Pair each event in a materialized Silver table with the same car's tire wear `horizon` events later.

    Events with fewer than `horizon` subsequent events are dropped.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be positive, not {horizon}")

    def build_lead_columns(car_window: WindowSpec) -> dict[str, Column]:
        source_columns = {
            "future_ts": "event_ts",
            **{f"future_wear_{wheel}": f"tire_wear_{wheel}" for wheel in WHEELS},
        }
        return {
            name: F.lead(source, horizon).over(car_window)
            for name, source in source_columns.items()
        }

    paired_df = Sequences.of(silver, CAR_KEY, TIME_ORDER).compute(
        derive_columns(silver, WHEEL_READINGS),
        BoundedWindow(build_lead_columns, after=horizon),
    )
    delta_exprs = {
        f"future_wear_delta_{wheel}": f"round(future_wear_{wheel} - tire_wear_{wheel}, 4)"
        for wheel in WHEELS
    }
    return derive_columns(paired_df.filter("future_ts IS NOT NULL"), delta_exprs)


def build_pairing_report(silver: DataFrame, horizon: int = HORIZON_EVENTS) -> DataFrame:
    """Return a single row with the counts of input events, horizon pairs and excluded trailing events."""
    agg_exprs = {
        "input_rows": "coalesce(sum(count), 0)",
        "pairs": f"coalesce(sum(greatest(count - {horizon}, 0)), 0)",
        "excluded_tail_rows": f"coalesce(sum(least(count, {horizon})), 0)",
    }
    return silver.groupBy(*CAR_KEY).count().agg(*aliased_columns(agg_exprs))


def build_wear_table(silver: DataFrame, horizon: int = HORIZON_EVENTS) -> DataFrame:
    """Return the ID, feature and target columns of each horizon pair."""
    return _with_features(build_horizon_pairs(silver, horizon), silver).select(
        *_ID_COLUMNS, *FEATURES, *TARGETS
    )


def build_wear_features(silver: DataFrame) -> DataFrame:
    """Return the ID and feature columns of all events, including each car's unlabeled trailing events."""
    return _with_features(derive_columns(silver, WHEEL_READINGS), silver).select(
        *_ID_COLUMNS, "lap_number", *FEATURES
    )


def _with_features(events: DataFrame, silver: DataFrame) -> DataFrame:
    def build_wear_delta_columns(session_window: WindowSpec) -> dict[str, Column]:
        return {
            delta_column: F.greatest(
                F.col(wear_column)
                - F.lag(wear_column, ROLLING_WINDOW_EVENTS).over(session_window),
                F.lit(0.0),
            )
            for delta_column, wear_column in zip(
                per_wheel("previous_wear_delta"), per_wheel("tire_wear"), strict=True
            )
        }

    sessions = Sequences.of(silver, ["session_id"], TIME_ORDER)
    windowed_df = sessions.compute(
        events, BoundedWindow(build_wear_delta_columns, before=ROLLING_WINDOW_EVENTS)
    )
    return derive_columns(with_defaults(windowed_df, DEFAULT_MEASURES), WHEEL_SUMMARIES)
