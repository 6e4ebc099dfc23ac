"""Helpers for blank strings, ISO 8601 timestamps and partition values. None depend on the session time zone."""

from __future__ import annotations

from kerbline.functions.expressions import literal

LOCAL_TIME = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
TIME_WITH_ZONE = LOCAL_TIME + r"(Z|[+-]\d{2}:\d{2})\z"
TIME_WITHOUT_ZONE = LOCAL_TIME + r"\z"


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or only ASCII whitespace."""
    return rf"({text} IS NULL OR NOT {text} RLIKE r'\S')"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, returning null if it is invalid. The time zone defaults to UTC."""
    return f"""try_cast(CASE WHEN {text} RLIKE {literal(TIME_WITH_ZONE)} THEN {text}
                             WHEN {text} RLIKE {literal(TIME_WITHOUT_ZONE)} THEN concat({text}, 'Z')
                        END AS timestamp_ltz)"""


def utc_date(timestamp: str) -> str:
    """Format the UTC date of a timestamp as YYYY-MM-DD."""
    return f"string(date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400))))"


def seconds_between(start: str, end: str) -> str:
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def sanitize_partition_value(text: str) -> str:
    """Convert a string or null to a partition value that is safe on any file system. Distinct inputs may collide."""
    return (
        f"left(regexp_replace(coalesce({text}, 'none'), '[^A-Za-z0-9._-]', '_'), 120)"
    )
