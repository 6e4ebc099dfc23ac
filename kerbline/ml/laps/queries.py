"""Lap-time jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.lake.layout import LAP_KEY
from kerbline.lake.silver import bronze_to_silver
from kerbline.ml.evaluation import measure
from kerbline.ml.laps import features, models
from kerbline.ml.laps.features import TARGET
from kerbline.ml.regression import (
    TREE_SETTINGS,
    build_importance_table,
    load_model,
    predicted,
)
from kerbline.sources.folders import materialize, create_temp_folder
from kerbline.sources.tables import read_table


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_to_silver(read_table(spark, data_dir, "bronze_events"))


def _load_prepared_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.prepare_laps(_load_silver(spark, data_dir))


def lap_time_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each lap."""
    return features.summarize_laps(_load_silver(spark, data_dir)).select(
        *features.TARGET_COLUMNS
    )


def pre_lap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's features aggregated from the previous lap's telemetry."""
    lap_summaries = materialize(features.summarize_laps(_load_silver(spark, data_dir)))
    return features.build_lap_table(lap_summaries).select(
        *LAP_KEY, *features.PRE_LAP_SUMMARIES
    )


def lap_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous lap time, rolling mean and standard deviation, and elapsed time before each lap."""
    return features.build_lap_history(
        materialize(lap_time_targets(spark, data_dir).select(*LAP_KEY, TARGET))
    )


def lap_dataset_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's split and features, standardized with training set statistics."""
    return models.scale_features(_load_prepared_laps(spark, data_dir))


def lap_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the mean and previous-lap baselines on each split."""
    laps = _load_prepared_laps(spark, data_dir)
    return measure(laps, models.fit_baselines(laps), [TARGET]).drop("target")


def lap_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-split metrics for both baselines and both tree models, with the best model flagged."""
    return models.compare_models(_load_prepared_laps(spark, data_dir)).metrics.drop(
        "target"
    )


def lap_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lap features by importance for each tree model."""
    return build_importance_table(
        spark, models.fit_trees(_load_prepared_laps(spark, data_dir))
    )


def lap_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test laps with a random forest before and after a save/load round trip."""
    laps = _load_prepared_laps(spark, data_dir)
    model_dir = create_temp_folder(spark, "model")
    (forest,) = models.fit_trees(
        laps, {"random_forest": TREE_SETTINGS["random_forest"]}
    )
    forest.save(spark, model_dir)
    scored_df = forest.predict(laps.filter("split = 'test'")).withColumnRenamed(
        predicted(TARGET), "predicted_before_save"
    )
    rescored_df = (
        load_model(spark, model_dir)
        .predict(scored_df)
        .withColumnRenamed(predicted(TARGET), "predicted_after_load")
    )
    return rescored_df.selectExpr(
        *LAP_KEY,
        f"{TARGET} AS actual_lap_time_sec",
        "predicted_before_save",
        "predicted_after_load",
    )


def lap_time_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the lap-time models, save the best one, and return its prediction for each lap."""
    tables = models.run_lap_models(
        _load_silver(spark, data_dir), create_temp_folder(spark, "lap-model")
    )
    return tables["predictions"].drop("model_version", "predicted_at")
