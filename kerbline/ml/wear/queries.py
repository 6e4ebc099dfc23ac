"""Tire wear jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.wheels import per_wheel
from kerbline.lake.layout import CAR_KEY, TIME_ORDER
from kerbline.lake.queries import clean_events
from kerbline.lake.silver import bronze_to_silver
from kerbline.ml.evaluation import measure
from kerbline.ml.regression import build_importance_table
from kerbline.ml.scaling import fit_median_scalers
from kerbline.ml.split import filter_train_rows
from kerbline.ml.wear import features, models
from kerbline.ml.wear.features import HORIZON_EVENTS, TARGETS
from kerbline.ml.wear.inspection import run_inspection
from kerbline.operators.reshape import create_small_table
from kerbline.session import tuned
from kerbline.sources.folders import materialize, create_temp_folder, write_table
from kerbline.sources.tables import read_table

_TIRE_EVENT_COLUMNS = (
    *CAR_KEY,
    *TIME_ORDER,
    "struct(tires.tire_wear, tires.tire_temp) AS tires",
)


def _load_tire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(clean_events(spark, data_dir).selectExpr(*_TIRE_EVENT_COLUMNS))


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    silver_df = bronze_to_silver(read_table(spark, data_dir, "bronze_events"))
    return materialize(
        silver_df.selectExpr(*_TIRE_EVENT_COLUMNS, *features.SILVER_MEASURES)
    )


def _load_prepared_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.prepare_wear(_load_silver(spark, data_dir))


def tire_telemetry_inspection(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_EVENTS
) -> DataFrame:
    """Report whether each session has non-decreasing wear and enough events for the horizon."""
    tables = run_inspection(
        _load_tire_events(spark, data_dir),
        create_temp_folder(spark, "inspection"),
        horizon,
    )
    min_session_length = tables["inspection"].select("min_session_length").scalar()
    return tables["inspected_sessions"].withColumn(
        "min_session_length", min_session_length
    )


def wear_horizon_pairs(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_EVENTS
) -> DataFrame:
    """Pair each event with its car's wear `horizon` events later, and write a report of unpaired trailing events."""
    events_df = _load_tire_events(spark, data_dir)
    write_table(
        features.build_pairing_report(events_df, horizon),
        create_temp_folder(spark, "pairs"),
        "pairing",
    )
    return features.build_horizon_pairs(events_df, horizon).select(
        "event_id",
        *CAR_KEY,
        "event_ts",
        "future_ts",
        *per_wheel("tire_wear"),
        *per_wheel("tire_temp"),
        *per_wheel("future_wear"),
        *TARGETS,
    )


def wear_dataset_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the horizon pairs with their backward-looking wear features and split assignment."""
    return models.prepare_wear(_load_tire_events(spark, data_dir)).select(
        "event_id",
        *CAR_KEY,
        "split",
        *per_wheel("tire_wear"),
        *features.WHEEL_SUMMARIES,
        *per_wheel("previous_wear_delta"),
        *TARGETS,
    )


@tuned
def wear_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, mean and scale of each wear feature in the training set."""
    scalers = fit_median_scalers(
        filter_train_rows(_load_prepared_wear(spark, data_dir)), features.FEATURES
    )
    rows = [
        (scaler.feature, scaler.fill, scaler.mean, scaler.scale) for scaler in scalers
    ]
    return create_small_table(
        spark,
        rows,
        "feature string, train_median double, train_mean double, train_scale double",
    )


def wear_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the zero and previous-delta baselines per wheel and split."""
    wear_df = models.prepare_wear(_load_tire_events(spark, data_dir))
    return models.summarize_metrics_by_wheel(
        measure(wear_df, models.BASELINES, TARGETS)
    )


@tuned
def wear_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both baselines and both tree models per wheel and split, and flag the best model."""
    return models.summarize_metrics_by_wheel(
        models.compare_models(_load_prepared_wear(spark, data_dir)).metrics
    )


@tuned
def wear_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the wear features by importance for each tree model."""
    return build_importance_table(
        spark, models.fit_trees(_load_prepared_wear(spark, data_dir))
    )


@tuned
def tire_wear_model_run(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_EVENTS
) -> DataFrame:
    """Train the wear models, save the best one, and return its prediction for every event."""
    tables = models.run_wear_models(
        _load_silver(spark, data_dir), create_temp_folder(spark, "wear-model"), horizon
    )
    return tables["predictions"].drop("model_version", "predicted_at")
