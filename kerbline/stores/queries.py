"""Store loads and views over a folder of input tables. Loads work on copies of the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.session import concurrently
from kerbline.sources.folders import materialize, create_temp_folder
from kerbline.sources.tables import read_table, table_path
from kerbline.stores import documents, views
from kerbline.stores.ingest import Stores


def store_latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most recently stored events, numbered in event-time order."""
    return views.latest_documents(read_table(spark, data_dir, "store_events"))


def store_vehicle_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings, peak values, performance indices and tire status for each car."""
    return views.vehicle_kpis(read_table(spark, data_dir, "store_events"))
