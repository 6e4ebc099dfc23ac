"""Stateless streaming jobs: the ingest validation gate and the unvalidated document log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions import json_values as json
from kerbline.functions.expressions import derive_columns, first_match
from kerbline.schema.events import parse_messages, get_raw_field
from kerbline.schema.validation import with_schema_errors
from kerbline.sources.feed import MESSAGE_COLUMNS, MESSAGE_KEY, append_to_table
from kerbline.sources.tables import SCHEMAS

IS_PING = f"({get_raw_field('ping')} IS NOT NULL)"
EVENT_ID = json.as_string(get_raw_field("event_id"))

# Rejection reasons and their conditions, in evaluation order.
REJECTION_RULES = {
    "malformed": "document IS NULL",
    "ping": IS_PING,
    "invalid": "array_size(errors) > 0",
}

GATE_COLUMNS = f"""{SCHEMAS["topic_messages"]}, event_id string,
    errors array<struct<field_path: string, rule: string>>, outcome string"""
DOCUMENT_COLUMNS = "msg_partition int, msg_offset bigint, event_id string, is_ping boolean, document string"


def with_validation_outcome(messages_df: DataFrame) -> DataFrame:
    """Add `document`, `errors` and `outcome`: malformed, ping, invalid or accepted."""
    return derive_columns(
        with_schema_errors(parse_messages(messages_df)),
        {"outcome": first_match(REJECTION_RULES, otherwise="accepted")},
    )


def run_gate(feed: DataFrame, folder: str, live: bool = False) -> StreamingQuery:
    """Validate messages and append them to the table `gate`, partitioned by outcome.

    Accepted payloads are stored unchanged, rejected ones with their errors, and pings as message metadata
    only. All outcomes share one sink, so they commit atomically.
    """
    routed_df = with_validation_outcome(feed).selectExpr(
        *MESSAGE_COLUMNS,
        "if(outcome = 'ping', NULL, payload) AS payload",
        f"if(outcome = 'accepted', {EVENT_ID}, NULL) AS event_id",
        "if(outcome = 'invalid', errors, array()) AS errors",
        "outcome",
    )
    return append_to_table(routed_df, folder, "gate", ("outcome",), live)


def read_validation_results(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(GATE_COLUMNS).parquet(f"{folder}/gate")


def read_accepted_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages that passed validation as a stream for downstream jobs."""
    routed_df = spark.readStream.schema(GATE_COLUMNS).parquet(f"{folder}/gate")
    return routed_df.filter("outcome = 'accepted'").select(*MESSAGE_COLUMNS, "payload")


def append_documents(
    feed: DataFrame, folder: str, live: bool = False
) -> StreamingQuery:
    """Append every message that is a JSON object to the table `documents`, preserving its raw text."""
    parsed_df = parse_messages(feed).filter("document IS NOT NULL")
    documents_df = parsed_df.selectExpr(
        *MESSAGE_KEY,
        f"{EVENT_ID} AS event_id",
        f"{IS_PING} AS is_ping",
        "payload_text AS document",
    )
    return append_to_table(documents_df, folder, "documents", live=live)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_COLUMNS).parquet(f"{folder}/documents")
