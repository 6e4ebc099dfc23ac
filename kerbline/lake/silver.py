"""Silver layer: validated, deduplicated events with flattened readings and derived measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kerbline.functions.expressions import derive_columns, first_match, aliased_columns
from kerbline.functions.numbers import finite_or, outside, safe_divide
from kerbline.functions.texts import parse_timestamp, is_blank
from kerbline.functions.wheels import violates_wheel_range, wheel_mean
from kerbline.lake.bronze import BRONZE_COLUMNS
from kerbline.lake.layout import (
    SESSION_PARTITION_SCHEMA,
    SESSION_PARTITION_COLUMNS,
    TIME_ORDER,
    arrival_order,
    with_session_partitions,
)
from kerbline.operators.membership import build_bloom_filter
from kerbline.operators.ranking import top_n_per_group
from kerbline.operators.reshape import union_all
from kerbline.operators.sequences import BoundedWindow, Sequences
from kerbline.session import concurrently
from kerbline.sources.folders import exists, materialize, write_table

# Rejection reasons and their conditions, in evaluation order. Missing readings pass validation.
REJECTION_RULES = {
    "missing_event_id": is_blank("event_id"),
    "missing_session_id": is_blank("session_id"),
    "missing_car_id": is_blank("car_id"),
    "missing_event_time": is_blank("event_time"),
    "bad_event_time": f"{parse_timestamp('event_time')} IS NULL",
    "throttle": outside("throttle", 0, 100),
    "brake": outside("brake", 0, 100),
    "fuel_level": outside("fuel_level", 0, 150),
    "speed": outside("telemetry.speed", 0, 450),
    "rpm": outside("telemetry.rpm", 0, 22000),
    "tire_temp": violates_wheel_range("tires.tire_temp", -20, 250),
    "tire_wear": violates_wheel_range("tires.tire_wear", 0, 100),
}
_VALID = f"{first_match(REJECTION_RULES)} IS NULL"

# The table that stores per-load row counts for an incrementally built lake.
LOAD_REPORTS = "silver_loads"

# Maps each Silver column to its (source struct, field name, default value).
READINGS = {
    "speed_kmh": ("telemetry", "speed", 0.0),
    "rpm": ("telemetry", "rpm", 0.0),
    "torque": ("telemetry", "torque", 0.0),
    "g_force": ("telemetry", "g_force", 1.0),
    "downforce": ("aerodynamics", "downforce", 0.0),
    "drag_coefficient": ("aerodynamics", "drag_coefficient", 0.35),
    "wind_speed": ("aerodynamics", "wind_speed", 0.0),
}
DEFAULT_TIRE_TEMP = 95.0
TANK_KG = 110

MEASURES = (
    "speed_kmh",
    "speed_ms",
    "acceleration_estimate",
    "g_force",
    "rpm",
    "torque",
    "downforce",
    "drag_coefficient",
    "wind_speed",
    "aero_efficiency",
    "tire_temp_avg",
    "tire_temp_max",
    "tire_wear_avg",
    "tire_wear_max",
    "tire_stress_index",
    "fuel_level",
    "fuel_remaining_pct",
)

SILVER_COLUMNS = f"""{BRONZE_COLUMNS}, event_ts timestamp, speed_kmh double, speed_ms double,
    acceleration_estimate double, aero_efficiency double, tire_temp_avg double, tire_temp_max double,
    tire_wear_avg double, tire_wear_max double, tire_stress_index double, fuel_remaining_pct double,
    {SESSION_PARTITION_SCHEMA}"""


def accepted_events(bronze_df: DataFrame) -> DataFrame:
    """Return the first valid row to arrive for each event_id, enriched. Invalid rows do not affect deduplication.

    Enrichment runs first, so that a job reads and shuffles only the fields it uses instead of entire structs.
    """
    return top_n_per_group(
        enrich(bronze_df.filter(_VALID)), ["event_id"], arrival_order(bronze_df)
    )


def split_accepted_rejected(
    bronze_df: DataFrame,
    existing_ids_df: DataFrame | None = None,
    bronze_ids_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split full Bronze rows into accepted events and rejected rows with a `reason` column.

    `existing_ids_df` holds previously accepted event_ids, and `bronze_ids_df` is a cheaper source for those
    of `bronze_df`. Duplicates are detected from that column alone. Only the few invalid or possibly duplicate
    rows are materialized and compared; all others are accepted straight from the scan, without a shuffle.
    """
    ids_df = union_all(
        [
            (bronze_df if bronze_ids_df is None else bronze_ids_df).select("event_id"),
            existing_ids_df,
        ]
    )
    duplicate_ids_df = materialize(
        ids_df.groupBy("event_id").count().filter("count > 1").select("event_id")
    )
    is_suspect = ~F.expr(_VALID) | build_bloom_filter(duplicate_ids_df)
    suspect_df = materialize(bronze_df.filter(is_suspect))
    arrival_cols = arrival_order(bronze_df)

    deduped_df = top_n_per_group(suspect_df.filter(_VALID), ["event_id"], arrival_cols)
    if existing_ids_df is not None:
        deduped_df = deduped_df.join(existing_ids_df, "event_id", "left_anti")
    # Join on the unique arrival key to avoid skew from heavily duplicated events. The struct makes it null-safe.
    arrival_key = F.struct(*arrival_cols)
    unmatched_df = suspect_df.join(
        deduped_df.select(arrival_key.alias("kept")),
        arrival_key == F.col("kept"),
        "left_anti",
    )
    rejected_df = derive_columns(
        unmatched_df, {"reason": first_match(REJECTION_RULES, otherwise="duplicate")}
    )
    return enrich(bronze_df.filter(~is_suspect).unionByName(deduped_df)), rejected_df


def to_quarantine_rows(rejected_df: DataFrame) -> DataFrame:
    """Convert every column to a string, so that one quarantine table accepts any schema, and add `rejected_at`."""
    string_exprs = {
        field.name: f"{'to_json' if isinstance(field.dataType, (StructType, ArrayType)) else 'string'}(`{field.name}`)"
        for field in rejected_df.schema
    }
    return rejected_df.select(
        *aliased_columns({**string_exprs, "rejected_at": "current_timestamp()"})
    )


def observe_duplicates(rejected_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the rejected rows and an observation that counts `duplicates` during the write."""
    observation = Observation()
    return (
        rejected_df.observe(
            observation, F.expr("count_if(reason = 'duplicate') AS duplicates")
        ),
        observation,
    )


def enrich(valid_df: DataFrame) -> DataFrame:
    """Add row-level measures, falling back to the legacy flat columns when a struct is null."""
    readings = {
        column: finite_or(
            f"if({struct_col} IS NULL, {field_name}, {struct_col}.{field_name})",
            default,
        )
        for column, (struct_col, field_name, default) in READINGS.items()
    }
    return derive_columns(
        valid_df,
        {
            **readings,
            "event_ts": parse_timestamp("event_time"),
            "event_date": "left(event_time, 10)",
            "lap_number": "coalesce(lap_number, 1)",
            "fuel_level": finite_or("fuel_level", 0.0),
            "tire_temp_avg": wheel_mean("tires.tire_temp", DEFAULT_TIRE_TEMP),
            "tire_temp_max": f"coalesce(array_max(tires.tire_temp), {DEFAULT_TIRE_TEMP}D)",
            "tire_wear_avg": wheel_mean("tires.tire_wear", 0.0),
            "tire_wear_max": "coalesce(array_max(tires.tire_wear), 0D)",
        },
        {
            "speed_ms": "speed_kmh / 3.6D",
            "fuel_remaining_pct": f"fuel_level / {TANK_KG} * 100",
        },
        {
            "aero_efficiency": safe_divide(
                "downforce", "speed_ms * speed_ms * drag_coefficient + 1e-5"
            ),
            "tire_stress_index": "tire_temp_avg / 100 * (1 + tire_wear_avg / 100) * speed_ms",
        },
    )


def acceleration(session: WindowSpec) -> dict[str, Column]:
    """Compute the change in speed since the session's previous event, or 0 for its first event."""
    return {
        "acceleration_estimate": F.coalesce(
            F.col("speed_ms") - F.lag("speed_ms").over(session), F.lit(0.0)
        )
    }


def with_acceleration(accepted_df: DataFrame, sessions: Sequences) -> DataFrame:
    """Add acceleration to events that come directly from a scan. The input is rescanned for speed only."""
    return sessions.compute(
        accepted_df, BoundedWindow(acceleration, before=1, reads=["speed_ms"])
    )


def session_timelines(bronze_df: DataFrame) -> Sequences:
    """Build time-ordered session sequences. Range boundaries come from Bronze, which needs only a three-column scan."""
    return Sequences.of(
        derive_columns(bronze_df, {"event_ts": parse_timestamp("event_time")}),
        ["session_id"],
        TIME_ORDER,
    )


def bronze_to_silver(bronze_df: DataFrame, whole: bool = False) -> DataFrame:
    """Validate, deduplicate and enrich Bronze events.

    Set `whole` for jobs that keep every column. The result is the same, but no task has to sort its entire input.
    """
    if whole:
        return with_acceleration(
            split_accepted_rejected(bronze_df)[0], session_timelines(bronze_df)
        )
    return session_timelines(bronze_df).compute(
        accepted_events(bronze_df), BoundedWindow(acceleration, before=1)
    )


def build_silver(bronze_df: DataFrame, lake_dir: str) -> dict[str, int]:
    """Overwrite the `silver` table, append rejected rows to `quarantine`, and return the row counts."""
    if exists(bronze_df.sparkSession, f"{lake_dir}/{LOAD_REPORTS}"):
        raise ValueError(
            f"The Silver table of {lake_dir} is kept load by load; rebuild it into another folder"
        )
    steps = {
        "screened": lambda: split_accepted_rejected(bronze_df),
        "sessions": lambda: session_timelines(bronze_df),
    }
    (accepted_df, rejected_df), sessions = concurrently(
        bronze_df.sparkSession, steps
    ).values()
    # The window already colocates each session's rows, so the write needs no extra shuffle.
    silver_df = with_session_partitions(with_acceleration(accepted_df, sessions))
    rejected_df, observation = observe_duplicates(rejected_df)
    write_options = {
        "partition_by": SESSION_PARTITION_COLUMNS,
        "sort_by": TIME_ORDER,
        "plain": True,
    }
    writes = {
        "written": lambda: write_table(silver_df, lake_dir, "silver", **write_options),
        "quarantined": lambda: write_table(
            to_quarantine_rows(rejected_df), lake_dir, "quarantine", mode="append"
        ),
    }
    counts = concurrently(bronze_df.sparkSession, writes)
    return {
        "processed": sum(counts.values()),
        "valid": counts["written"],
        **counts,
        **observation.get,
    }


def read_silver(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the `silver` table, whether it was built by a full load or incrementally."""
    return (
        spark.read.schema(SILVER_COLUMNS).parquet(f"{lake_dir}/silver").drop("batch_id")
    )
