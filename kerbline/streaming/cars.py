"""Track the lap, stint and recent readings of each car in a session from the live feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions import json_values as json
from kerbline.functions.expressions import derive_columns, aliased_columns
from kerbline.functions.wheels import wheel_mean
from kerbline.lake.layout import CAR_KEY
from kerbline.operators.reshape import union_all
from kerbline.operators.sequences import BoundedWindow, RunningAggregates, Sequences
from kerbline.schema.events import decode_field, get_raw_field
from kerbline.sources.feed import ARRIVAL_ORDER, MESSAGE_KEY
from kerbline.streaming.batches import FEED_ORDER, MicroBatch, StateTable
from kerbline.streaming.gate import with_validation_outcome

INITIAL_COMPOUND = "MEDIUM"
ROLLING_WINDOW_SIZE = 5
MAX_LAP_NUMBER = 2**31 - 1

STINT_STATE = StateTable("stint_state", CAR_KEY)
OPEN_LAP_STATE = StateTable("open_lap_state", CAR_KEY, order=("lap",))
RECENT_STATE = StateTable("recent_state", CAR_KEY, depth=ROLLING_WINDOW_SIZE - 1)

# Lap summary metrics, aggregated over a lap's messages by mean and by maximum respectively.
LAP_MEANS = {
    "average_speed": "speed",
    "average_g_force": "g_force",
    "average_downforce": "downforce",
    "tire_temp_avg": wheel_mean("tire_temp"),
    "tire_wear_avg": wheel_mean("tire_wear"),
}
LAP_PEAKS = {
    "max_speed": "speed",
    "tire_temp_max": "array_max(tire_temp)",
    "tire_wear_max": "array_max(tire_wear)",
}


def ticks(feed: DataFrame) -> DataFrame:
    """Return the messages that pass validation, projected to the columns needed for live scoring."""
    in_pit_sql = f"coalesce({decode_field('is_in_pit', 'boolean')}, false)"
    compound_sql = json.as_string(get_raw_field("tire_compound"))
    columns = {
        **{name: decode_field(name, "string") for name in (*CAR_KEY, "event_id")},
        "lap_number": f"int(least(coalesce({decode_field('lap_number', 'double')}, 1), {MAX_LAP_NUMBER}))",
        "in_pit": in_pit_sql,
        "fitted": f"if({in_pit_sql} AND {compound_sql} != '', {compound_sql}, NULL)",
        "speed": decode_field("telemetry.speed", "double"),
        "g_force": decode_field("telemetry.g_force", "double"),
        "downforce": decode_field("aerodynamics.downforce", "double"),
        "tire_temp": decode_field("tires.tire_temp", "array<double>"),
        "tire_wear": decode_field("tires.tire_wear", "array<double>"),
        "fuel_remaining_pct": f"coalesce({decode_field('powertrain.fuel_remaining_pct', 'double')}, 100D)",
    }
    return (
        with_validation_outcome(feed)
        .filter("outcome = 'accepted'")
        .select(*ARRIVAL_ORDER, *aliased_columns(columns))
    )


def track_stints(batch: MicroBatch) -> DataFrame:
    """Add the car's state after each tick: current_lap, lap_transition, stint_lap and compound.

    The stint lap is the running count of lap transitions, offset so that it resets to 0 at each pit
    message. Saved state is included as an extra row that initializes the lap, compound and offset.
    """
    state_df = batch.recall(STINT_STATE)
    if state_df is not None:
        state_df = state_df.withColumnsRenamed(
            {"current_lap": "lap_number", "stint_lap": "reset", "compound": "fitted"}
        )
    cumulative_df = Sequences.of(batch.rows, CAR_KEY, FEED_ORDER).compute(
        union_all(
            [derive_columns(batch.rows, {"reset": "if(in_pit, 0, NULL)"}), state_df]
        ),
        RunningAggregates({"previous_lap": ("max", "lap_number")}, inclusive=False),
        RunningAggregates(
            {
                "transitions": ("sum", "if(lap_number > previous_lap, 1, 0)"),
                "compound": ("last", "fitted"),
            }
        ),
        RunningAggregates({"shift": ("last", "reset - transitions")}),
    )
    state_exprs = {
        "current_lap": "greatest(lap_number, previous_lap)",
        "lap_transition": "coalesce(lap_number > previous_lap, false)",
        "stint_lap": "int(transitions + coalesce(shift, 1))",
        "compound": f"coalesce(compound, '{INITIAL_COMPOUND}')",
    }
    tracked_df = batch.cache(
        derive_columns(batch.only_new(cumulative_df), state_exprs).drop(
            "reset", "transitions", "shift"
        )
    )
    batch.remember(
        STINT_STATE,
        tracked_df.select(
            *CAR_KEY, *ARRIVAL_ORDER, "settled", "current_lap", "stint_lap", "compound"
        ),
    )
    return tracked_df


def summarize_finished_laps(batch: MicroBatch, tracked_df: DataFrame) -> DataFrame:
    """Return one row per lap transition, summarizing the completed lap.

    A transition message counts toward both laps. Unfinished laps are saved to state as partial aggregates.
    """
    laps_sql = (
        "if(lap_transition, array(previous_lap, current_lap), array(current_lap))"
    )
    closing_message_sql = f"struct({', '.join(MESSAGE_KEY)}, event_id, fuel_remaining_pct, current_lap AS target_lap_number)"
    metric_exprs = {
        **LAP_MEANS,
        **LAP_PEAKS,
        "messages": "1L",
        "closing": f"if(lap < current_lap, {closing_message_sql}, NULL)",
    }
    exploded_df = tracked_df.selectExpr("*", f"explode({laps_sql}) AS lap")
    metrics_df = exploded_df.select(
        *CAR_KEY, "lap", "settled", *aliased_columns(metric_exprs)
    )

    aggregations = {name: f"sum({name})" for name in (*LAP_MEANS, "messages")}
    aggregations |= {name: f"max({name})" for name in (*LAP_PEAKS, "closing")}
    aggregations["settled"] = "every(settled)"
    metrics_df = union_all([metrics_df, batch.recall(OPEN_LAP_STATE)])
    batch.remember(
        OPEN_LAP_STATE,
        metrics_df.filter("settled")
        .groupBy(*CAR_KEY, "lap")
        .agg(*aliased_columns(aggregations)),
    )
    lap_totals_df = metrics_df.groupBy(*CAR_KEY, "lap").agg(
        *aliased_columns(aggregations)
    )
    return lap_totals_df.filter("closing IS NOT NULL").selectExpr(
        *CAR_KEY,
        "settled",
        "lap AS completed_lap",
        "closing.*",
        "messages",
        *LAP_PEAKS,
        *(f"{name} / messages AS {name}" for name in LAP_MEANS),
    )


def rolling_features(batch: MicroBatch) -> DataFrame:
    """Compute the rolling mean and delta of speed and tire temperature over each car's last five ticks."""

    def build_rolling_columns(car_window: WindowSpec) -> dict[str, Column]:
        rolling_window = car_window.rowsBetween(1 - ROLLING_WINDOW_SIZE, 0)
        return {
            "rolling_count": F.count("speed").over(rolling_window).cast("int"),
            "rolling_speed_avg": F.avg("speed").over(rolling_window),
            "rolling_speed_delta": F.col("speed")
            - F.first("speed").over(rolling_window),
            "rolling_temp_avg": F.avg("temp").over(rolling_window),
            "rolling_temp_rate": F.col("temp") - F.first("temp").over(rolling_window),
        }

    readings_df = batch.rows.selectExpr(
        *CAR_KEY, *FEED_ORDER, "settled", "speed", f"{wheel_mean('tire_temp')} AS temp"
    )
    batch.remember(RECENT_STATE, readings_df)
    features_df = Sequences.of(batch.rows, CAR_KEY, FEED_ORDER).compute(
        union_all([readings_df, batch.recall(RECENT_STATE)]),
        BoundedWindow(build_rolling_columns, before=RECENT_STATE.depth),
    )
    return batch.only_new(features_df)
