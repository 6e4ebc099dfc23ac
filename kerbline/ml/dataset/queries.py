"""Feature table jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.lake import silver
from kerbline.lake.layout import TIME_ORDER
from kerbline.lake.queries import clean_events
from kerbline.ml.dataset.build import build_dataset
from kerbline.ml.dataset.checks import check_dataset
from kerbline.ml.dataset.features import build_feature_table
from kerbline.ml.split import (
    DEFAULT_SHARES,
    Shares,
    with_numbered_split,
    summarize_splits,
)
from kerbline.session import tuned
from kerbline.sources.folders import (
    materialize,
    publish,
    write_and_reload_tables,
    create_temp_folder,
    write_table,
)
from kerbline.sources.tables import read_table


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from Bronze, computing Silver and feature columns in one pass over the sessions."""
    sessions = silver.session_timelines(read_table(spark, data_dir, "bronze_events"))
    return build_feature_table(clean_events(spark, data_dir), sessions)


def temporal_split(
    spark: SparkSession, data_dir: str, shares: Shares = DEFAULT_SHARES
) -> DataFrame:
    """Number and split Silver events chronologically, and write each split's row count and time range."""
    output_dir = create_temp_folder(spark, "split")
    events = materialize(clean_events(spark, data_dir).select("event_id", "event_ts"))
    split_df = publish(
        with_numbered_split(events, TIME_ORDER, shares), output_dir, "events"
    )
    write_table(summarize_splits(split_df), output_dir, "splits")
    return split_df


@tuned
def ml_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate, split, write and return the feature table."""
    return build_dataset(
        event_features(spark, data_dir), create_temp_folder(spark, "dataset")
    )["features"]


@tuned
def ml_dataset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feature table, write the validation report, and return the per-feature results."""
    check_result = check_dataset(materialize(event_features(spark, data_dir)))
    return write_and_reload_tables(
        check_result.tables(), create_temp_folder(spark, "check")
    )["feature_checks"]
