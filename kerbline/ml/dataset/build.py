"""Build, validate, split and write the event feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.lake.layout import TIME_ORDER
from kerbline.ml.dataset.checks import check_dataset
from kerbline.ml.dataset.features import FEATURES, ID_COLUMNS
from kerbline.ml.split import DEFAULT_SHARES, Shares, summarize_splits, with_split
from kerbline.session import concurrently
from kerbline.sources.folders import materialize, publish, write_and_reload_tables


def build_dataset(
    features: DataFrame, folder: str, split_ratios: Shares = DEFAULT_SHARES
) -> dict[str, DataFrame]:
    """Overwrite `features` (partitioned by split) and the `splits`, `feature_checks` and `verdict` reports.

    Failed checks are reported without dropping rows, because the detector needs to see implausible readings.
    """
    features_df = materialize(features)

    def write_features() -> dict[str, DataFrame]:
        split_df = with_split(features_df, TIME_ORDER, split_ratios).select(
            *ID_COLUMNS, "split", *FEATURES
        )
        published_df = publish(
            split_df, folder, "features", partition_by=["split"], plain=True
        )
        return {
            "features": published_df,
            "splits": publish(summarize_splits(published_df), folder, "splits"),
        }

    steps = {
        "store": write_features,
        "check": lambda: write_and_reload_tables(
            check_dataset(features_df).tables(), folder
        ),
    }
    results = concurrently(features_df.sparkSession, steps)
    return results["store"] | results["check"]


def ensure_split(df: DataFrame) -> DataFrame:
    """Add a chronological `split` column to a materialized feature table unless it already has one."""
    return df if "split" in df.columns else with_split(df, TIME_ORDER)


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_split(spark.read.parquet(f"{folder}/features"))
