"""Rule-based scoring of live telemetry and publishing of the resulting signals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.expressions import (
    all_matches,
    derive_columns,
    first_match,
    literal,
    record,
)
from kerbline.functions.numbers import clamp, max_of
from kerbline.functions.wheels import WHEELS, per_wheel, wheel_values
from kerbline.operators.reshape import explode_variants
from kerbline.sources.feed import MESSAGE_KEY
from kerbline.streaming.batches import MicroBatch, read_results, run_batches
from kerbline.streaming.cars import summarize_finished_laps, ticks, track_stints

MODEL_VERSION = "1.0.0"
ENVELOPE_VERSION = "1.0"

# Each term is scaled so that 0 marks the edge of the normal range and 1 a definite anomaly.
ANOMALY_TERMS = {
    "tire_temp_peak": "(array_max(tire_temp) - 110) / 30",
    "tire_wear_limit": "(array_max(tire_wear) - 60) / 40",
    "speed_out_of_range": "if(speed > 360, 0.5D, 0D)",
}
ANOMALY_THRESHOLD = 0.5
SEVERITY_THRESHOLDS = {"CRITICAL": 0.85, "WARNING": 0.6, "MEDIUM": 0.35}

CRITICAL_WEAR_PCT = 70.0
MIN_WEAR_RATE = 0.5
HORIZON_LAPS = 10

BASELINE_LAP_SEC = 88.5
SECONDS_PER_MESSAGE = 0.2

ENVELOPE_SCHEMA = """schema_version string, signal_type string, session_id string, event_id string, car_id string,
    timestamp timestamp, model_version string, target_lap_number int,
    anomaly struct<anomaly_score: double, is_anomaly: boolean, anomaly_label: int, severity: string,
        contributing_signals: array<string>>,
    tire_degradation struct<current_wear_4corner: map<string, double>, projected_wear_10_laps: map<string, double>,
        wear_rate_per_lap: double, remaining_life_laps: int, critical_threshold_pct: double>,
    lap_time_prediction struct<predicted_lap_time_sec: double, baseline_lap_time_sec: double>"""


def with_anomaly_score(ticks_df: DataFrame) -> DataFrame:
    """Score each tick for high tire temperature, high tire wear and implausible speed."""
    severity_conditions = {
        severity: f"anomaly_score >= {threshold}D"
        for severity, threshold in SEVERITY_THRESHOLDS.items()
    }
    return derive_columns(
        ticks_df,
        {"anomaly_score": clamp(max_of(list(ANOMALY_TERMS.values())), 0, 1)},
        {
            "is_anomaly": f"anomaly_score >= {ANOMALY_THRESHOLD}D",
            "severity": first_match(severity_conditions, otherwise="LOW"),
            "contributing_signals": all_matches(
                {
                    **{name: f"{term} > 0" for name, term in ANOMALY_TERMS.items()},
                    "nominal_telemetry": "anomaly_score = 0",
                }
            ),
        },
    )


def with_wear_horizon(stints_df: DataFrame) -> DataFrame:
    """Extrapolate the current stint's tire wear ten laps ahead and estimate the laps until critical wear."""
    stint_laps = "greatest(stint_lap, 1)"
    max_wear = "array_max(tire_wear)"
    projected_wear_exprs = {
        column: f"least({wear} + {HORIZON_LAPS} * ({wear} / {stint_laps}), 100D)"
        for column, wear in zip(
            per_wheel("projected_wear"), wheel_values("tire_wear"), strict=True
        )
    }
    return derive_columns(
        stints_df,
        {
            "wear_rate_per_lap": f"greatest({max_wear} / {stint_laps}, {MIN_WEAR_RATE}D)",
            **projected_wear_exprs,
        },
        {
            "remaining_life_laps": f"int(floor(greatest({CRITICAL_WEAR_PCT}D - {max_wear}, 0D) / wear_rate_per_lap))"
        },
    )


def with_lap_prediction(laps_df: DataFrame) -> DataFrame:
    """Predict the next lap time from a completed lap's average speed, tire wear and remaining fuel."""
    prediction_expr = f"""{BASELINE_LAP_SEC}D - 0.15D * (average_speed - 250) + 0.08D * tire_wear_avg
        - 0.03D * (100 - fuel_remaining_pct)"""
    lap_time_exprs = {
        "previous_lap_time_sec": clamp(f"{SECONDS_PER_MESSAGE}D * messages", 75, 120),
        "predicted_lap_time_sec": clamp(prediction_expr, 70, 140),
    }
    return derive_columns(laps_df, lap_time_exprs)


def _build_signal_exprs(signal_type: str, payload: dict[str, str]) -> dict[str, str]:
    envelope = {
        "schema_version": literal(ENVELOPE_VERSION),
        "signal_type": literal(signal_type),
        **{name: name for name in ("session_id", "event_id", "car_id")},
        "timestamp": "current_timestamp()",
        **payload,
        "model_version": literal(MODEL_VERSION),
    }
    return {
        "signal_type": literal(signal_type),
        "envelope": f"to_json({record(envelope)})",
    }


def _wheel_struct(values: list[str]) -> str:
    return record(dict(zip(WHEELS, values, strict=True)))


ANOMALY_SIGNAL = _build_signal_exprs(
    "ANOMALY",
    {
        "anomaly": "struct(anomaly_score, is_anomaly, int(is_anomaly) AS anomaly_label, severity, contributing_signals)"
    },
)
TIRE_SIGNAL = _build_signal_exprs(
    "TIRE_DEGRADATION",
    {
        "tire_degradation": f"""struct({_wheel_struct(wheel_values("tire_wear"))} AS current_wear_4corner,
            {_wheel_struct(per_wheel("projected_wear"))} AS projected_wear_10_laps,
            wear_rate_per_lap, remaining_life_laps, {CRITICAL_WEAR_PCT}D AS critical_threshold_pct)"""
    },
)
LAP_SIGNAL = _build_signal_exprs(
    "LAP_TIME_PREDICTION",
    {
        "target_lap_number": "target_lap_number",
        "lap_time_prediction": f"struct(predicted_lap_time_sec, {BASELINE_LAP_SEC}D AS baseline_lap_time_sec)",
    },
)
SIGNAL_POSITION = (*MESSAGE_KEY, "session_id", "settled")
SIGNAL_COLUMNS = "msg_partition int, msg_offset bigint, session_id string, signal_type string, envelope string"


def batch_signals(batch: MicroBatch) -> DataFrame:
    """Build two signals per tick and one more per lap transition, each with a JSON `envelope` column."""
    stints_df = track_stints(batch)
    tick_signals_df = explode_variants(
        with_wear_horizon(with_anomaly_score(stints_df)),
        SIGNAL_POSITION,
        [ANOMALY_SIGNAL, TIRE_SIGNAL],
    )
    lap_signals_df = explode_variants(
        with_lap_prediction(summarize_finished_laps(batch, stints_df)),
        SIGNAL_POSITION,
        [LAP_SIGNAL],
    )
    return tick_signals_df.unionByName(lap_signals_df)


def publish_signals(feed: DataFrame, folder: str, live: bool = False) -> StreamingQuery:
    """Append signals for new feed messages to the `signals` table."""
    return run_batches(ticks(feed), batch_signals, folder, "signals", live)


def read_signals(spark: SparkSession, folder: str) -> DataFrame:
    return read_results(spark, folder, "signals", f"{SIGNAL_COLUMNS}, settled boolean")


def send_signals(
    feed: DataFrame, folder: str, send: Callable[[DataFrame], None], live: bool = False
) -> StreamingQuery:
    """Append to the `signals` table and pass each batch's envelopes to `send` as topic records keyed by session.

    Sent records cannot be retracted, so no provisional results are emitted. Use a feed without a batch size limit.
    """

    def process_batch(batch: MicroBatch) -> DataFrame:
        signals_df = batch.cache(batch_signals(batch))
        send(
            signals_df.selectExpr(
                "binary(session_id) AS key", "binary(envelope) AS value"
            )
        )
        return signals_df

    return run_batches(ticks(feed), process_batch, folder, "signals", live, patience=0)


def flatten_envelopes(signals_df: DataFrame) -> DataFrame:
    """Parse signal envelopes into a flat table. Columns that do not apply to a row's signal type are null."""
    parsed_df = signals_df.selectExpr(
        *MESSAGE_KEY, f"inline(array(from_json(envelope, {literal(ENVELOPE_SCHEMA)})))"
    )
    return parsed_df.select(
        *MESSAGE_KEY,
        "signal_type",
        "session_id",
        "car_id",
        "event_id",
        "anomaly.anomaly_score",
        "anomaly.severity",
        "tire_degradation.wear_rate_per_lap",
        "tire_degradation.remaining_life_laps",
        "target_lap_number",
        "lap_time_prediction.predicted_lap_time_sec",
        "model_version",
    )
