"""The input tables: one Parquet file or folder per table, named `<table>.parquet`, in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.schema.events import EVENT_SCHEMA_DDL
from kerbline.session import configure

STINTS_TYPE = """array<struct<stint_id: string, stint_number: int, compound: string, start_lap: int, end_lap: int,
    starting_fuel: double, ending_fuel: double, starting_tire_wear: double, ending_tire_wear: double>>"""
PIT_STOPS_TYPE = """array<struct<pit_lap: int, duration_sec: double, compound_before: string, compound_after: string,
    stint_before: int, stint_after: int>>"""

SCHEMAS = {
    "bronze_events": f"arrival_seq bigint, ingested_at timestamp, {EVENT_SCHEMA_DDL}",
    "landing_lines": "line_id bigint, file_name string, landed_at timestamp, line_text string",
    "topic_messages": "msg_offset bigint, msg_partition int, topic string, broker_time timestamp, payload binary",
    "seen_events": "event_id string",
    "store_events": """doc_id bigint, event_id string, session_id string, car_id string, event_time string,
        ping boolean, speed string, g_force string, torque string, tire_wear array<double>""",
    "store_sessions": """session_id string, car_id string, team string, driver_id string, session_type string,
        scenario string, started_at string, ended_at string, laps_completed int""",
    "store_anomalies": """session_id string, event_id string, anomaly_type string, car_id string, event_time string,
        severity string, description string, active boolean""",
    "race_configs": """race_id string, total_laps int, starting_fuel double, pit_stop_loss_sec double,
        max_tire_wear double, min_stint_laps int, max_stops int, pit_step_laps int, weather_mode string""",
    "race_plans": f"plan_id bigint, race_id string, stints {STINTS_TYPE}, pit_stops {PIT_STOPS_TYPE}",
    "plan_runs": """plan_id bigint, total_laps int, total_race_time_sec double, pit_stop_count int,
        total_pit_time_sec double, final_fuel_kg double, final_wear_fl double, final_wear_fr double,
        final_wear_rl double, final_wear_rr double, is_feasible boolean, warnings array<string>""",
    "run_laps": """plan_id bigint, record_no int, race_lap int, fuel_remaining_kg double, tire_wear_fl double,
        tire_wear_fr double, tire_wear_rl double, tire_wear_rr double, lap_time_sec double, pit_loss_sec double,
        degradation array<double>""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, after applying the required session settings."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def is_scan_underparallelized(scan_df: DataFrame) -> bool:
    """Return whether a scan has fewer files than the cluster has cores, and no more partitions than cores.

    Such input is worth repartitioning before work that costs far more than the read, such as JSON parsing.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        len(scan_df.inputFiles()) < num_cores
        and scan_df.rdd.getNumPartitions() <= num_cores
    )
