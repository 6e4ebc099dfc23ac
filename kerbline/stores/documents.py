"""Transform uploaded lines into event, session and anomaly documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions import json_values as json
from kerbline.functions.expressions import literal, aliased_columns
from kerbline.operators.ranking import descending, top_n_per_group
from kerbline.schema.events import decode_field, parse_lines, get_raw_field
from kerbline.schema.validation import with_schema_errors

ANOMALY_KEY = ("session_id", "event_id", "anomaly_type")
MAX_REJECTED_EXAMPLES = 5

# Maps each anomaly document column to its source JSON field and default value.
ANOMALY_FIELDS = {
    "anomaly_type": ("type", "UNKNOWN_ANOMALY"),
    "severity": ("severity", "HIGH"),
    "description": ("description", "Telemetry anomaly detected"),
}


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its schema errors and the fields needed by the stores."""
    anomaly_fields_sql = ", ".join(
        f"coalesce({json.as_string(json.get_json_field('reported', name))}, {literal(default)}) AS {column}"
        for column, (name, default) in ANOMALY_FIELDS.items()
    )
    raw_anomalies_sql = json.as_array(get_raw_field("active_anomalies"))
    anomalies_sql = f"transform(filter({raw_anomalies_sql}, reported -> {json.is_object('reported')}), reported -> struct({anomaly_fields_sql}))"
    string_fields = (
        "event_id",
        "session_id",
        "car_id",
        "team",
        "driver_id",
        "event_time",
        "session_type",
        "scenario",
    )
    columns = {
        "is_event": "document IS NOT NULL",
        "is_valid": "array_size(errors) = 0",
        **{name: decode_field(name, "string") for name in string_fields},
        **{
            name: f"string({decode_field(f'telemetry.{name}', 'double')})"
            for name in ("speed", "g_force", "torque")
        },
        "lap_number": decode_field("lap_number", "int"),
        "tire_wear": decode_field("tires.tire_wear", "array<double>"),
        "anomalies": f"if({decode_field('anomaly_flag', 'boolean')}, {anomalies_sql}, NULL)",
    }
    return with_schema_errors(parse_lines(lines_df)).select(
        "line_id", "line_text", "errors", *aliased_columns(columns)
    )


def build_event_documents(validated_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines by event_id, keeping the first. `document` holds the raw line."""
    valid_df = validated_df.filter("is_valid").selectExpr(
        "line_id AS source_id",
        "event_id",
        "session_id",
        "car_id",
        "event_time",
        "speed",
        "g_force",
        "torque",
        "tire_wear",
        "line_text AS document",
    )
    return top_n_per_group(valid_df, ["event_id"], ["source_id"])


def build_session_documents(validated_df: DataFrame) -> DataFrame:
    """Aggregate valid lines by session: car and driver details from the first line, time range and lap count."""
    aggregations = {
        "opening": "min_by(struct(car_id, team, driver_id, session_type, scenario), line_id)",
        "started_at": "min(if(event_time != '', event_time, NULL))",
        "ended_at": "max(if(event_time != '', event_time, NULL))",
        "laps_completed": "max(coalesce(lap_number, 1))",
    }
    sessions_df = (
        validated_df.filter("is_valid")
        .groupBy("session_id")
        .agg(*aliased_columns(aggregations))
    )
    return sessions_df.selectExpr(
        "session_id",
        "opening.car_id",
        "opening.team",
        "opening.driver_id",
        "coalesce(opening.session_type, 'RACE') AS session_type",
        "coalesce(opening.scenario, 'RACE_DRY') AS scenario",
        "started_at",
        "ended_at",
        "laps_completed",
    )


def build_anomaly_documents(validated_df: DataFrame) -> DataFrame:
    """Return the last reported anomaly for each event and anomaly type, from valid, flagged lines."""
    anomalies_df = validated_df.filter("is_valid").selectExpr(
        "*", "posexplode(anomalies) AS (place, anomaly)"
    )
    anomalies_df = anomalies_df.select(
        "session_id",
        "event_id",
        "car_id",
        "event_time",
        "anomaly.*",
        "line_id",
        "place",
    )
    latest_df = top_n_per_group(
        anomalies_df, ANOMALY_KEY, descending(["line_id", "place"])
    )
    return latest_df.selectExpr(
        *ANOMALY_KEY,
        "car_id",
        "event_time",
        "severity",
        "description",
        "true AS active",
    )


def line_counts(validated_df: DataFrame) -> DataFrame:
    """Return a single row of line, session and anomaly counts for a load."""
    counts = {
        "bad_line_count": "count_if(NOT is_event)",
        "total_processed": "count_if(is_event)",
        "valid_count": "count_if(is_valid)",
        "rejected_count": "count_if(is_event AND NOT is_valid)",
        "sessions_upserted": "count(DISTINCT if(is_valid, session_id, NULL))",
        "anomalies_upserted": "coalesce(sum(if(is_valid, array_size(anomalies), 0)), 0)",
    }
    return validated_df.agg(*aliased_columns(counts))


def first_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the first `MAX_REJECTED_EXAMPLES` events that fail schema validation, with their errors."""
    rejected_df = validated_df.filter("is_event AND NOT is_valid").select(
        "line_id", "event_id", "errors"
    )
    return rejected_df.orderBy("line_id").limit(MAX_REJECTED_EXAMPLES)
