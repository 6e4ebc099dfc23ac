"""The typed event schema and functions for decoding JSON into it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbline.functions import json_values as json
from kerbline.functions.expressions import (
    derive_columns,
    derive_without_pushdown,
    record,
)
from kerbline.functions.texts import is_blank
from kerbline.schema.v1 import FIELDS

NESTED_OBJECTS = ("telemetry", "aerodynamics", "tires")

# Legacy loggers send these readings at the top level instead of inside the nested objects.
LEGACY_READINGS = (
    "speed",
    "rpm",
    "torque",
    "g_force",
    "downforce",
    "drag_coefficient",
    "wind_speed",
)

EVENT_SCHEMA = {
    **dict.fromkeys(
        ("schema_version", "event_id", "session_id", "car_id", "team", "driver_id"),
        "string",
    ),
    **dict.fromkeys(
        ("event_time", "session_type", "vehicle_status", "track_condition"), "string"
    ),
    **dict.fromkeys(("lap_number", "sector_number"), "int"),
    **dict.fromkeys(
        ("throttle", "brake", "fuel_level", "fuel_used", "fuel_consumption_rate"),
        "double",
    ),
    **dict.fromkeys(("rain_intensity", "lap_progress_pct"), "double"),
    "telemetry": {
        "speed": "double",
        "rpm": "double",
        "gear": "int",
        **dict.fromkeys(
            (
                "torque",
                "g_force",
                "pos_x",
                "pos_z",
                "engine_temperature",
                "engine_load",
            ),
            "double",
        ),
    },
    "aerodynamics": {
        **dict.fromkeys(("wind_speed", "drag_coefficient", "downforce"), "double"),
        "drs_active": "boolean",
    },
    "tires": {
        **dict.fromkeys(("tire_temp", "tire_wear", "tire_pressure"), "array<double>"),
        "compound": "string",
        "tire_age_laps": "int",
    },
    "anomaly_flag": "boolean",
    "active_anomalies": "string",
    **dict.fromkeys(LEGACY_READINGS, "double"),
}

# Maps column names to JSON field names where they differ.
JSON_NAMES = {"event_time": "timestamp"}

# Fields outside schema V1 that producers send and jobs read.
EXTRA_FIELDS = (
    "scenario",
    "ping",
    "is_in_pit",
    "tire_compound",
    "powertrain",
    "powertrain.fuel_remaining_pct",
)
_KNOWN_PATHS = (*(field.path for field in FIELDS), *LEGACY_READINGS, *EXTRA_FIELDS)

_DECODERS = {
    "string": json.as_text,
    "int": json.as_integer,
    "double": json.as_number,
    "boolean": json.as_boolean,
    "array<double>": json.as_numbers,
}


def sql_type(data_type: str | Mapping[str, str]) -> str:
    """Convert an `EVENT_SCHEMA` entry to a Spark SQL type string."""
    return (
        data_type
        if isinstance(data_type, str)
        else f"struct<{', '.join(f'{name}: {field_type}' for name, field_type in data_type.items())}>"
    )


EVENT_SCHEMA_DDL = ", ".join(
    f"{name} {sql_type(data_type)}" for name, data_type in EVENT_SCHEMA.items()
)


def get_raw_field(path: str) -> str:
    """Build an expression for a known field's raw JSON value in a parsed line or message. It is null only if absent."""
    return f"nested.{path}" if "." in path else f"document.`{path}`"


def decode_field(path: str, data_type: str | Mapping[str, str]) -> str:
    """Build an expression that decodes a field of a parsed line or message to the given type.

    A value of the wrong JSON type is kept as text for string fields and becomes null otherwise.
    """
    raw_value = get_raw_field(JSON_NAMES.get(path, path))
    if isinstance(data_type, str):
        return _DECODERS[data_type](raw_value)
    fields = {
        name: decode_field(f"{path}.{name}", field_type)
        for name, field_type in data_type.items()
    }
    return f"if(nested.{path} IS NULL, NULL, {record(fields)})"


DECODED_EVENT = {
    name: decode_field(name, data_type) for name, data_type in EVENT_SCHEMA.items()
}


def _child_field_names(parent: str) -> list[str]:
    return [
        name
        for prefix, _, name in (path.rpartition(".") for path in _KNOWN_PATHS)
        if prefix == parent
    ]


def _parse_json(df: DataFrame, json_column: str) -> DataFrame:
    """Parse a JSON object's known top-level fields into `document` and its known nested fields into `nested`."""
    nested_exprs = {
        name: f"try_cast({get_raw_field(name)} AS {json.fields_struct_type(_child_field_names(name))})"
        for name in _child_field_names("")
        if _child_field_names(name)
    }
    documents = derive_without_pushdown(
        df, "document", json.parse_json_fields(json_column, _child_field_names(""))
    )
    return derive_without_pushdown(documents, "nested", record(nested_exprs))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines as JSON. `document` is null for malformed lines."""
    return _parse_json(lines.filter(f"NOT {is_blank('line_text')}"), "line_text")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode payloads to `payload_text` and parse them. `document` is null unless the payload is one UTF-8 JSON object."""
    return _parse_json(
        derive_columns(
            messages, {"payload_text": "try_validate_utf8(string(payload))"}
        ),
        "payload_text",
    )


def explode_reported_anomalies(events: DataFrame) -> DataFrame:
    """Explode the `active_anomalies` JSON string into one row per anomaly, with its anomaly_type and severity.

    Some loggers double-encode each object in the array as a JSON string, so both forms are accepted.
    Other elements are skipped.
    """
    elements = json.as_array(json.parse_json("active_anomalies"))
    decoded_element = f"if({json.is_object('element')}, element, {json.parse_json_object(json.as_string('element'))})"
    objects = f"array_compact(transform({elements}, element -> {decoded_element}))"
    anomalies = events.filter("active_anomalies != '[]'").selectExpr(
        "*", f"explode({objects}) AS anomaly"
    )
    labels = {
        "anomaly_type": f"coalesce({json.as_string(json.get_json_field('anomaly', 'type'))}, 'UNKNOWN')",
        "severity": f"coalesce({json.as_string(json.get_json_field('anomaly', 'severity'))}, 'HIGH')",
    }
    return derive_columns(anomalies, labels).drop("anomaly")
