"""Anomaly detection queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.ml.anomaly import deviations, live
from kerbline.ml.anomaly.calibration import Calibration
from kerbline.ml.anomaly.detector import fit_detector, run_detection
from kerbline.ml.dataset.build import ensure_split
from kerbline.ml.dataset.queries import event_features
from kerbline.operators.reshape import create_small_table
from kerbline.sources.folders import materialize, create_temp_folder
from kerbline.sources.tables import table_path


def _build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_split(materialize(event_features(spark, data_dir)))


def _compute_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = _build_dataset(spark, data_dir)
    return deviations.with_z_scores(
        dataset, deviations.fit_nonconstant_scalers(dataset)
    )


def anomaly_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate feature's training mean and standard deviation, and whether the detector uses it."""
    scalers = deviations.fit_candidate_scalers(_build_dataset(spark, data_dir))
    rows = [
        (scaler.feature, scaler.std != 0, scaler.mean, scaler.std) for scaler in scalers
    ]
    return create_small_table(
        spark, rows, "feature string, kept boolean, train_mean double, train_std double"
    )


def zscore_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's maximum absolute z-score and baseline label."""
    return _compute_deviations(spark, data_dir).select(
        "event_id", "session_id", "split", "baseline_z_score", "baseline_label"
    )


def anomaly_top_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features with the largest absolute z-scores for each event."""
    signals_df = _compute_deviations(spark, data_dir).selectExpr(
        "event_id", "posexplode_outer(top_signals) AS (place, signal)"
    )
    return signals_df.filter("place >= 0").selectExpr(
        "event_id", "place + 1 AS signal_rank", "signal.feature", "signal.abs_z"
    )


def anomaly_severity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize baseline z-scores to [0, 1] and assign severity levels, calibrated on the validation split."""
    scores_df = materialize(zscore_anomaly_scores(spark, data_dir))
    calibrated_df = Calibration.fit(scores_df, "baseline_z_score").grade(
        scores_df, "baseline_z_score"
    )
    return calibrated_df.select(
        "event_id", "split", "anomaly_score", "anomaly_severity"
    )


def anomaly_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and calibrate the isolation forest, then return each event's scores and contributing signals."""
    return run_detection(
        _build_dataset(spark, data_dir), create_temp_folder(spark, "detection")
    )["anomalies"].select(
        "event_id",
        "split",
        "anomaly_score",
        "anomaly_label",
        "anomaly_severity",
        "contributing_signals",
        "baseline_z_score",
        "baseline_label",
    )


def anomaly_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection and return the forest and baseline anomaly metrics per split."""
    return run_detection(
        _build_dataset(spark, data_dir), create_temp_folder(spark, "detection")
    )["anomaly_summary"]
