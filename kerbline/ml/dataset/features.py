"""The 26 event-level features. None uses later events, which prevents look-ahead leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions.expressions import derive_columns
from kerbline.functions.numbers import safe_divide
from kerbline.functions.texts import seconds_between
from kerbline.lake.layout import TIME_ORDER
from kerbline.lake.silver import MEASURES, acceleration
from kerbline.operators.sequences import BoundedWindow, RunningAggregates, Sequences

ID_COLUMNS = ("event_id", "session_id", "car_id", "driver_id", "lap_number", "event_ts")
FEATURES = (
    *MEASURES,
    "tire_wear_rate",
    "downforce_per_speed",
    "torque_per_rpm",
    "estimated_power_kw",
    "elapsed_time_sec",
    "rolling_speed_mean_5",
    "rolling_speed_std_5",
    "rolling_tire_temp_5",
    "rolling_tire_wear_5",
)

# Rolling windows cover the current event plus this many preceding events.
LOOKBACK_EVENTS = 5

# Power (kW) = torque (Nm) * RPM / NM_RPM_PER_KW.
NM_RPM_PER_KW = 9548.8


def with_features(
    events: DataFrame, sessions: Sequences, session_start: str = "event_ts"
) -> DataFrame:
    """Add feature columns to enriched events, using the per-session ordering defined by `sessions`.

    Acceleration is also added if the column is missing. Elapsed time is measured from the value of the
    `session_start` expression on the session's first row.
    """

    def build_window_columns(session_window: WindowSpec) -> dict[str, Column]:
        rolling_window = session_window.rowsBetween(-LOOKBACK_EVENTS, 0)
        return {
            **(
                {}
                if "acceleration_estimate" in events.columns
                else acceleration(session_window)
            ),
            "tire_wear_rate": F.greatest(
                F.col("tire_wear_avg") - F.lag("tire_wear_avg").over(session_window),
                F.lit(0.0),
            ),
            "rolling_speed_mean_5": F.avg("speed_kmh").over(rolling_window),
            "rolling_speed_std_5": F.stddev_pop("speed_kmh").over(rolling_window),
            "rolling_tire_temp_5": F.avg("tire_temp_avg").over(rolling_window),
            "rolling_tire_wear_5": F.avg("tire_wear_avg").over(rolling_window),
        }

    windowed_df = sessions.compute(
        events,
        BoundedWindow(build_window_columns, before=LOOKBACK_EVENTS),
        RunningAggregates({"session_start": ("first", session_start)}),
    )
    derived_exprs = {
        "downforce_per_speed": safe_divide("downforce", "speed_ms + 1e-5"),
        "torque_per_rpm": safe_divide("torque", "rpm + 1"),
        "estimated_power_kw": f"torque * rpm / {NM_RPM_PER_KW}D",
        "elapsed_time_sec": seconds_between("session_start", "event_ts"),
    }
    return derive_columns(windowed_df, derived_exprs)


def build_feature_table(
    silver: DataFrame, sessions: Sequences | None = None
) -> DataFrame:
    """Return the ID and feature columns of each Silver event. Pass `sessions` if Silver is not materialized."""
    sessions = sessions or Sequences.of(silver, ["session_id"], TIME_ORDER)
    return with_features(silver, sessions).select(*ID_COLUMNS, *FEATURES)
