"""Data quality checks on the tire telemetry used for wear forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.expressions import derive_columns, literal, aliased_columns
from kerbline.functions.wheels import WHEELS
from kerbline.lake.layout import TIME_ORDER
from kerbline.operators.sequences import BoundedWindow, Sequences
from kerbline.sources.folders import publish

# Wear decreases within this tolerance are treated as rounding noise.
WEAR_TOLERANCE = 1e-6


def inspect_sessions(silver: DataFrame, horizon: int) -> DataFrame:
    """Count events and front-left tire wear decreases per session of a materialized Silver table."""
    wear_df = silver.selectExpr(
        "session_id", *TIME_ORDER, "coalesce(get(tires.tire_wear, 0), 0D) AS wear"
    )
    lag_window = BoundedWindow(
        lambda session_window: {"previous_wear": F.lag("wear").over(session_window)},
        before=1,
    )
    lagged_df = Sequences.of(wear_df, ["session_id"], TIME_ORDER).compute(
        wear_df, lag_window
    )
    agg_exprs = {
        "record_count": "count(*)",
        "negative_wear_steps": f"count_if(previous_wear - wear > {literal(WEAR_TOLERANCE)})",
    }
    check_exprs = {
        "is_monotonic": "negative_wear_steps = 0",
        "horizon_achievable": f"record_count > {horizon}",
    }
    return derive_columns(
        lagged_df.groupBy("session_id").agg(*aliased_columns(agg_exprs)), check_exprs
    )


def run_inspection(
    silver: DataFrame, output_dir: str, horizon: int
) -> dict[str, DataFrame]:
    """Overwrite and return the `inspected_sessions` table and the single-row `inspection` summary."""
    sessions = publish(
        inspect_sessions(silver, horizon), output_dir, "inspected_sessions"
    )
    agg_exprs = {
        "total_records": "coalesce(sum(record_count), 0)",
        "total_sessions": "count(*)",
        "negative_wear_steps": "coalesce(sum(negative_wear_steps), 0)",
        "min_session_length": "min(record_count)",
        "horizon_achievable": "coalesce(every(horizon_achievable), false)",
        "wheel_order": literal(wheel.upper() for wheel in WHEELS),
        "wear_format": literal(silver.select("tires.tire_wear").dtypes[0][1]),
    }
    return {
        "inspected_sessions": sessions,
        "inspection": publish(
            sessions.agg(*aliased_columns(agg_exprs)), output_dir, "inspection"
        ),
    }
