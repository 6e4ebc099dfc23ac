"""Build the lap table: the lap-time target and features derived from preceding laps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions.expressions import (
    derive_columns,
    literal,
    aliased_columns,
    record,
    with_defaults,
)
from kerbline.functions.texts import seconds_between
from kerbline.lake.layout import CAR_KEY, LAP_KEY
from kerbline.ml.defaults import DEFAULT_MEASURES
from kerbline.operators.sequences import BoundedWindow, RunningAggregates, Sequences

TARGET = "lap_time_sec"
TARGET_COLUMNS = (*LAP_KEY, "lap_id", "driver_id", "lap_start_ts", "lap_end_ts", TARGET)

# Feature name -> (aggregate function, source measure), computed over the previous lap's events.
PRE_LAP_SUMMARIES = {
    "average_speed_before_lap": ("avg", "speed_kmh"),
    "max_speed_before_lap": ("max", "speed_kmh"),
    "average_acceleration_before_lap": ("avg", "acceleration_estimate"),
    "average_g_force_before_lap": ("avg", "g_force"),
    "tire_temp_avg_before_lap": ("avg", "tire_temp_avg"),
    "tire_temp_max_before_lap": ("max", "tire_temp_max"),
    "tire_wear_avg_before_lap": ("avg", "tire_wear_avg"),
    "tire_wear_max_before_lap": ("max", "tire_wear_max"),
    "tire_stress_index_before_lap": ("avg", "tire_stress_index"),
    "tire_wear_rate_before_lap": ("avg", "tire_wear_rate"),
    "average_downforce_before_lap": ("avg", "downforce"),
    "average_drag_coefficient_before_lap": ("avg", "drag_coefficient"),
    "average_wind_speed_before_lap": ("avg", "wind_speed"),
    "average_aero_efficiency_before_lap": ("avg", "aero_efficiency"),
    "average_rpm_before_lap": ("avg", "rpm"),
    "average_torque_before_lap": ("avg", "torque"),
    "estimated_power_kw_before_lap": ("avg", "estimated_power_kw"),
    "fuel_remaining_pct_before_lap": ("last", "fuel_remaining_pct"),
}

HISTORY_LAPS = 3
HISTORY_FEATURES = (
    "previous_lap_time_sec",
    "rolling_lap_time_mean",
    "rolling_lap_time_std",
    "elapsed_session_time_sec",
)
FEATURES = (*PRE_LAP_SUMMARIES, *HISTORY_FEATURES, "lap_number")


def summarize_laps(silver: DataFrame) -> DataFrame:
    """Return one row per lap: target columns, aggregated measures (`summary`) and first-event measures (`opening`).

    If all events in a lap share a timestamp, the lap time falls back to one second per event. A lap time
    that is still not positive fails the job, because it would corrupt every model.
    """
    sort_key = "struct(event_ts, event_id)"
    summary_exprs, first_event_exprs = {}, {}
    for feature, (agg_func, measure) in PRE_LAP_SUMMARIES.items():
        if measure not in silver.columns:
            summary_exprs[feature] = first_event_exprs[feature] = literal(
                DEFAULT_MEASURES[measure]
            )
        else:
            summary_exprs[feature] = (
                f"max_by({measure}, {sort_key})"
                if agg_func == "last"
                else f"{agg_func}({measure})"
            )
            first_event_exprs[feature] = measure
    agg_exprs = {
        "driver_id": f"min_by(driver_id, {sort_key})",
        "lap_start_ts": "min(event_ts)",
        "lap_end_ts": "max(event_ts)",
        "events": "count(*)",
        "summary": record(summary_exprs),
        "opening": f"min_by({record(first_event_exprs)}, {sort_key})",
    }
    return derive_columns(
        with_defaults(silver, DEFAULT_MEASURES)
        .groupBy(*LAP_KEY)
        .agg(*aliased_columns(agg_exprs)),
        {
            "lap_id": "format_string('%s_%s_L%02d', session_id, car_id, lap_number)",
            TARGET: f"if(lap_start_ts = lap_end_ts, events, {seconds_between('lap_start_ts', 'lap_end_ts')})",
        },
        {
            TARGET: f"if({TARGET} > 0, {TARGET}, raise_error(concat('Lap ', lap_id, ' has no positive lap time')))"
        },
    )


def _lap_time_window_columns(car: WindowSpec) -> dict[str, Column]:
    rolling_window = car.rowsBetween(-HISTORY_LAPS, -1)
    return {
        "previous_lap_time_sec": F.lag(TARGET).over(car),
        "rolling_lap_time_mean": F.avg(TARGET).over(rolling_window),
        "rolling_lap_time_std": F.coalesce(
            F.stddev_samp(TARGET).over(rolling_window), F.lit(0.0)
        ),
    }


def _lap_time_and_telemetry_window_columns(car: WindowSpec) -> dict[str, Column]:
    """Return the lap-time window columns plus the previous lap's telemetry summary.

    If the preceding lap number is missing, use the current lap's first event instead of the summary.
    """
    is_consecutive = F.lag("lap_number").over(car) + 1 == F.col("lap_number")
    return {
        **_lap_time_window_columns(car),
        "before": F.when(is_consecutive, F.lag("summary").over(car)).otherwise(
            F.col("opening")
        ),
    }


def _with_history_features(
    laps: DataFrame,
    build_window_columns: Callable[[WindowSpec], dict[str, Column]],
    causal: bool,
) -> DataFrame:
    windowed_df = Sequences.of(laps, CAR_KEY, ["lap_number"]).compute(
        laps,
        BoundedWindow(build_window_columns, before=HISTORY_LAPS),
        RunningAggregates({"driven": ("sum", TARGET)}, inclusive=False),
    )
    fallback_exprs = {
        name: f"coalesce({name}, {TARGET})"
        for name in ("previous_lap_time_sec", "rolling_lap_time_mean")
    }
    return derive_columns(
        windowed_df,
        {
            "elapsed_session_time_sec": "coalesce(driven, 0D)",
            **({} if causal else fallback_exprs),
        },
    )


def build_lap_history(lap_times: DataFrame, causal: bool = False) -> DataFrame:
    """Compute history features from materialized lap times.

    A car's first lap has no history, so its previous and mean lap times default to its own time. This leaks
    the target and overstates model accuracy on first laps. With `causal`, they stay null and the models
    impute them from the training laps.
    """
    return _with_history_features(lap_times, _lap_time_window_columns, causal).select(
        *LAP_KEY, *HISTORY_FEATURES
    )


def build_lap_table(lap_summaries: DataFrame, causal: bool = False) -> DataFrame:
    """Build target and feature columns from materialized lap summaries. See `build_lap_history` for `causal`."""
    return _with_history_features(
        lap_summaries, _lap_time_and_telemetry_window_columns, causal
    ).select(*TARGET_COLUMNS, "before.*", *HISTORY_FEATURES)
