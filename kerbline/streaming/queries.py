"""Streaming jobs over a directory of input tables. Each job processes the archived feed to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.wheels import per_wheel
from kerbline.lake.layout import CAR_KEY
from kerbline.sources.feed import MESSAGE_KEY, append_to_table, archived_feed
from kerbline.sources.folders import create_temp_folder
from kerbline.sources.tables import table_path
from kerbline.streaming import cars, gate, signals
from kerbline.streaming.batches import MicroBatch, read_results, run_batches

_TICK_COLUMNS = (*MESSAGE_KEY, *CAR_KEY)
_STEP_COLUMNS = (*_TICK_COLUMNS, "settled")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived_feed(spark, table_path(data_dir, "topic_messages"))


def _run_car_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    process_batch: Callable[[MicroBatch], DataFrame],
) -> DataFrame:
    output_dir = create_temp_folder(spark, name)
    run_batches(
        cars.ticks(_read_feed(spark, data_dir)), process_batch, output_dir, name
    )
    return read_results(spark, output_dir, name)


def ingest_gate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed and return the validation outcome of each message."""
    output_dir = create_temp_folder(spark, "gate")
    gate.run_gate(_read_feed(spark, data_dir), output_dir)
    return gate.read_validation_results(spark, output_dir).selectExpr(
        *MESSAGE_KEY, "outcome", "array_size(errors) AS error_count", "event_id"
    )


def stream_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every JSON object in the feed to a document table without validation."""
    output_dir = create_temp_folder(spark, "documents")
    gate.append_documents(_read_feed(spark, data_dir), output_dir)
    return gate.read_documents(spark, output_dir)


def live_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every accepted message for high tire temperature, high tire wear and implausible speed."""
    output_dir = create_temp_folder(spark, "scores")
    scores_df = signals.with_anomaly_score(
        cars.ticks(_read_feed(spark, data_dir))
    ).select(
        *_TICK_COLUMNS,
        "event_id",
        "anomaly_score",
        "is_anomaly",
        "severity",
        "contributing_signals",
    )
    append_to_table(scores_df, output_dir, "scores")
    return spark.read.schema(scores_df.schema).parquet(f"{output_dir}/scores")


def live_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's lap, stint length and tire compound after every accepted message."""
    columns = (
        *_STEP_COLUMNS,
        "event_id",
        "current_lap",
        "lap_transition",
        "stint_lap",
        "compound",
    )
    return _run_car_stream(
        spark,
        data_dir,
        "car_states",
        lambda batch: cars.track_stints(batch).select(*columns),
    )


def live_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling speed and tire temperature features over each car's last five accepted messages."""

    def compute_features(batch: MicroBatch) -> DataFrame:
        return cars.rolling_features(batch).select(
            *_STEP_COLUMNS,
            "rolling_count",
            "rolling_speed_avg",
            "rolling_speed_delta",
            "rolling_temp_avg",
            "rolling_temp_rate",
        )

    return _run_car_stream(spark, data_dir, "rolling_features", compute_features)


def live_wear_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project tire wear ten laps ahead and the laps remaining until the wear limit for every accepted message."""

    def project_wear(batch: MicroBatch) -> DataFrame:
        projected_df = signals.with_wear_horizon(cars.track_stints(batch))
        return projected_df.select(
            *_STEP_COLUMNS,
            "stint_lap",
            "wear_rate_per_lap",
            "remaining_life_laps",
            *per_wheel("projected_wear"),
        )

    return _run_car_stream(spark, data_dir, "wear_horizons", project_wear)


def live_lap_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the completed lap and predict the next lap time at each lap transition."""

    def predict_lap_times(batch: MicroBatch) -> DataFrame:
        return signals.with_lap_prediction(
            cars.summarize_finished_laps(batch, cars.track_stints(batch))
        ).select(
            *_STEP_COLUMNS,
            "completed_lap",
            "target_lap_number",
            "average_speed",
            "max_speed",
            "average_g_force",
            "average_downforce",
            "tire_temp_avg",
            "tire_temp_max",
            "tire_wear_avg",
            "tire_wear_max",
            "fuel_remaining_pct",
            "previous_lap_time_sec",
            "predicted_lap_time_sec",
        )

    return _run_car_stream(spark, data_dir, "lap_predictions", predict_lap_times)


def live_signal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish anomaly, tire and lap-time signals as JSON envelopes and return them as a flat table."""
    output_dir = create_temp_folder(spark, "signals")
    signals.publish_signals(_read_feed(spark, data_dir), output_dir)
    return signals.flatten_envelopes(signals.read_signals(spark, output_dir))
