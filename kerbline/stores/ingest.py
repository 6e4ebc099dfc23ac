"""Load uploaded lines idempotently into the event, session and anomaly stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.operators.history import PART_ROWS, PartedTable
from kerbline.operators.membership import semi_join
from kerbline.operators.merge import upsert
from kerbline.operators.reshape import create_counts_row, concat_columns
from kerbline.session import concurrently
from kerbline.sources.folders import exists, materialize, write_table
from kerbline.sources.tables import SCHEMAS
from kerbline.stores import documents

REPORT_COLUMNS = (
    "bad_line_count",
    "total_processed",
    "valid_count",
    "rejected_count",
    "inserted_count",
    "duplicate_skipped_count",
    "sessions_upserted",
    "anomalies_upserted",
)


class EventStore:
    """An append-only store of event documents.

    `origin` is `stored` for seed documents, whose source_id is their doc_id, and `inserted` for
    ingested documents, whose source_id is their line_id.
    """

    SCHEMA = (
        f"origin string, source_id bigint, {SCHEMAS['store_events']}, document string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self) -> DataFrame:
        if not exists(self.spark, f"{self.folder}/events"):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/events")

    def adopt(self, existing_df: DataFrame) -> None:
        """Seed a new store with existing documents, without validating them."""
        seed_df = existing_df.selectExpr(
            "'stored' AS origin", "doc_id AS source_id", "*"
        )
        write_table(seed_df, self.folder, "events", mode="errorifexists")

    def insert_missing(self, validated_df: DataFrame) -> dict[str, int]:
        """Insert valid events whose ID is not yet stored, assigning increasing doc_ids in line order."""
        existing_df = self.read()
        stats = concat_columns(
            validated_df.filter("is_valid").selectExpr(
                "count(*) AS valid", "coalesce(min(line_id), 0) AS first_line"
            ),
            existing_df.selectExpr("coalesce(max(doc_id), 0) AS last_doc"),
        ).first()
        matched_ids_df = semi_join(
            existing_df.select("event_id"), validated_df.select("event_id")
        )
        new_events_df = documents.build_event_documents(validated_df).join(
            matched_ids_df.distinct(), "event_id", "left_anti"
        )
        doc_id = F.col("source_id") - stats.first_line + stats.last_doc + 1
        inserts_df = new_events_df.withColumns(
            {"origin": F.lit("inserted"), "doc_id": doc_id}
        )
        inserted_count = write_table(inserts_df, self.folder, "events", mode="append")
        return {
            "inserted_count": inserted_count,
            "duplicate_skipped_count": stats.valid - inserted_count,
        }


class KeyedStore:
    """A store of documents that are upserted by key.

    Merges are copy-on-write and rewrite only the partitions that hold the incoming keys. Readers use
    the latest complete version, so an interrupted merge leaves the store unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part_rows: int = PART_ROWS,
    ):
        table_schema = StructType.fromDDL(f"{schema}, merge_action string, version int")
        self.table = PartedTable(spark, path, table_schema, keys, part_rows)

    def read(self) -> DataFrame:
        """Read the current documents, with `merge_action` showing how the latest merge affected each one."""
        latest_version = self.table.latest()
        merge_action = F.when(
            F.col("version") == latest_version, F.col("merge_action")
        ).otherwise("kept")
        return (
            self.table.read(latest_version)
            .withColumn("merge_action", merge_action)
            .drop("version", "part")
        )

    def adopt(self, existing_df: DataFrame) -> None:
        """Seed a new store with existing documents."""
        self.table.start(existing_df)

    def merge(self, incoming_df: DataFrame) -> None:
        version = self.table.latest() + 1

        def upsert_with_version(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            return upsert(existing_df, updates_df, self.table.keys).withColumn(
                "version", F.lit(version)
            )

        self.table.merge(incoming_df, upsert_with_version, version)


class Stores:
    """The event, session and anomaly stores in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.events = EventStore(spark, folder)
        self.sessions = KeyedStore(
            spark, f"{folder}/sessions", SCHEMAS["store_sessions"], ["session_id"]
        )
        self.anomalies = KeyedStore(
            spark,
            f"{folder}/anomalies",
            SCHEMAS["store_anomalies"],
            documents.ANOMALY_KEY,
        )

    def ingest(self, lines_df: DataFrame) -> DataFrame:
        """Validate lines once, update all three stores, and return the load's counts as one row.

        The first rejected events are written with their errors to the table `first_rejected`.
        """
        validated_df = materialize(documents.validate_lines(lines_df))
        actions = {
            "events": lambda: self.events.insert_missing(validated_df),
            "sessions": lambda: self.sessions.merge(
                documents.build_session_documents(validated_df)
            ),
            "anomalies": lambda: self.anomalies.merge(
                documents.build_anomaly_documents(validated_df)
            ),
            "rejected": lambda: write_table(
                documents.first_rejected(validated_df), self.folder, "first_rejected"
            ),
            "lines": lambda: documents.line_counts(validated_df).first().asDict(),
        }
        results = concurrently(self.spark, actions)
        return create_counts_row(
            self.spark, results["lines"] | results["events"]
        ).select(*REPORT_COLUMNS)
