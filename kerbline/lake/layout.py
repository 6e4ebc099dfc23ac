"""Keys, sort orders and partition layout of the lake's event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.expressions import derive_columns
from kerbline.functions.texts import sanitize_partition_value

CAR_KEY = ("session_id", "car_id")
LAP_KEY = (*CAR_KEY, "lap_number")
TIME_ORDER = ("event_ts", "event_id")

# Together these uniquely identify a Bronze row. Uploaded rows have no broker time, partition or offset, so
# they sort first, in read order; rows from the feed follow in message order.
_ARRIVAL_COLUMNS = (
    "broker_time",
    "source",
    "msg_partition",
    "msg_offset",
    "arrival_seq",
)

SESSION_PARTITION_COLUMNS = ("session", "date")
SESSION_PARTITION_SCHEMA = "session string, date string"


def arrival_order(bronze_df: DataFrame) -> list[str]:
    """Return the columns that sort Bronze rows from any source by arrival. See also `with_global_arrival_order`."""
    return [
        column
        for column in ("arrived_at", *_ARRIVAL_COLUMNS)
        if column in bronze_df.columns
    ]


def with_global_arrival_order(bronze_df: DataFrame) -> DataFrame:
    """Add `arrived_at` as the leading arrival sort key, which interleaves rows from different sources by time."""
    return derive_columns(
        bronze_df, {"arrived_at": "coalesce(broker_time, landed_at, ingested_at)"}
    )


def with_session_partitions(events_df: DataFrame) -> DataFrame:
    """Add the partition columns `session` and `date`.

    Producers can send arbitrary session ids and timestamp strings, which may not be valid directory names.
    The original session_id and event_date stay in the data files, and partitions use sanitized values.
    """
    return derive_columns(
        events_df,
        {
            "session": sanitize_partition_value("session_id"),
            "date": sanitize_partition_value("event_date"),
        },
    )
