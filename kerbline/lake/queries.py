"""Lake jobs that run on a directory of input tables. Each builds its lake in a temporary directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.texts import utc_date
from kerbline.lake import silver
from kerbline.lake.layout import CAR_KEY, LAP_KEY
from kerbline.operators.reshape import create_small_table, union_all
from kerbline.session import tuned
from kerbline.sources.folders import materialize, create_temp_folder, write_table
from kerbline.sources.tables import read_table, table_path

SILVER_IDENTIFIERS = (
    "event_id",
    "arrival_seq",
    "session_id",
    "car_id",
    "driver_id",
    "lap_number",
    "event_ts",
)

# The values of arrival_seq at which a backfill of the archive starts a new load.
LOAD_BOUNDARIES = (1_000_000_000_000, 1_561_000_000_000, 2_100_000_000_000)


@tuned
def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and quarantine, and return the measures of every accepted event."""
    lake_dir = create_temp_folder(spark, "lake")
    silver.build_silver(read_table(spark, data_dir, "bronze_events"), lake_dir)
    return silver.read_silver(spark, lake_dir).select(
        *SILVER_IDENTIFIERS, *silver.MEASURES
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the events that Silver rejects, and return each with its rejection reason."""
    lake_dir = create_temp_folder(spark, "lake")
    bronze_df = read_table(spark, data_dir, "bronze_events")
    rejected_df = silver.to_quarantine_rows(
        silver.split_accepted_rejected(bronze_df)[1]
    )
    write_table(rejected_df, lake_dir, "quarantine", mode="append")
    quarantine_df = spark.read.schema(rejected_df.schema).parquet(
        f"{lake_dir}/quarantine"
    )
    return quarantine_df.selectExpr(
        "bigint(arrival_seq) AS arrival_seq", "event_id", "reason"
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver rows without acceleration, for jobs that do not need per-session ordering."""
    return silver.accepted_events(read_table(spark, data_dir, "bronze_events"))
