"""Score the live feed with a saved detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbline.lake import silver
from kerbline.lake.bronze import events_from_messages
from kerbline.ml.anomaly.detector import Detector
from kerbline.ml.dataset.features import LOOKBACK_EVENTS, with_features
from kerbline.operators.reshape import union_all
from kerbline.operators.sequences import Sequences
from kerbline.sources.feed import ARRIVAL_ORDER
from kerbline.streaming.batches import (
    FEED_ORDER,
    MicroBatch,
    StateTable,
    read_results,
    run_batches,
)

SCORES_TABLE = "live_anomalies"
SCORE_COLUMNS = (
    "event_id",
    "session_id",
    "baseline_z_score",
    "baseline_label",
    "anomaly_score",
    "anomaly_label",
    "anomaly_severity",
)

RECENT_EVENTS_STATE = StateTable("feature_state", ["session_id"], depth=LOOKBACK_EVENTS)
_STATE_COLUMNS = (
    "session_id",
    *ARRIVAL_ORDER,
    "settled",
    "speed_kmh",
    "speed_ms",
    "tire_temp_avg",
    "tire_wear_avg",
)


def compute_live_features(batch: MicroBatch) -> DataFrame:
    """Compute features in arrival order for the micro-batch's valid events, skipping those already scored."""
    deduplicated_df = batch.first_seen(silver.accepted_events(batch.rows), "event_id")
    events_df = deduplicated_df.selectExpr("*", "event_ts AS known_start")
    sessions = Sequences.of(batch.rows, ["session_id"], FEED_ORDER)
    features_df = with_features(
        union_all([events_df, batch.recall(RECENT_EVENTS_STATE)]),
        sessions,
        session_start="known_start",
    )
    features_df = batch.cache(batch.only_new(features_df))
    batch.remember(
        RECENT_EVENTS_STATE,
        features_df.selectExpr(*_STATE_COLUMNS, "session_start AS known_start"),
    )
    return features_df


def score_feed(feed: DataFrame, folder: str, live: bool = False) -> StreamingQuery:
    """Append the scores of new events to `live_anomalies`, using the detector saved in the same folder."""
    detector = Detector.load(feed.sparkSession, folder)

    def score_batch(batch: MicroBatch) -> DataFrame:
        return detector.score(compute_live_features(batch)).select(
            *SCORE_COLUMNS, "settled"
        )

    return run_batches(
        events_from_messages(feed), score_batch, folder, SCORES_TABLE, live
    )


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_results(spark, folder, SCORES_TABLE)
