"""Builders for small synthetic test inputs."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, 12, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")
ABSENT = object()


def event(number: int, **overrides: object) -> dict:
    """Build a valid event. Override nested fields with keys like telemetry__speed; pass ABSENT to remove a field."""
    record = {
        "schema_version": "1.0",
        "event_id": f"e{number:04d}",
        "session_id": "S1",
        "car_id": "K1",
        "timestamp": (START_TIME + timedelta(seconds=number)).strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        ),
        "lap_number": 1 + number // 10,
        "throttle": 50.0,
        "fuel_level": 100 - number % 900 / 10,
        "telemetry": {
            "speed": 180.0 + number * 7 % 90,
            "g_force": 2.0,
            "torque": 500.0,
            "pos_x": 0.0,
            "pos_z": 0.0,
        },
        "aerodynamics": {
            "wind_speed": 5.0,
            "drag_coefficient": 0.3,
            "downforce": 8000.0 + number % 11,
        },
        "tires": {
            "tire_temp": [100.0 + number % 30, 101.0, 99.0, 98.0],
            "tire_wear": [number % 900 / 10] * 4,
        },
    }
    for field_path, value in overrides.items():
        *parents, field_name = field_path.split("__")
        target = record[parents[0]] if parents else record
        if value is ABSENT:
            del target[field_name]
        else:
            target[field_name] = value
    return record


def bronze_rows(events: list[dict], first_seq: int = 1) -> list[dict]:
    return [
        {
            **record,
            "arrival_seq": seq,
            "ingested_at": START_TIME,
            "event_time": record.get("timestamp"),
        }
        for seq, record in enumerate(events, first_seq)
    ]


def line_rows(
    lines: list[dict | str], file_name: str = "upload.jsonl", first_id: int = 1
) -> list[dict]:
    serialized_lines = [
        line if isinstance(line, str) else json.dumps(line) for line in lines
    ]
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "landed_at": START_TIME,
            "line_text": text,
        }
        for line_id, text in enumerate(serialized_lines, first_id)
    ]


def message_rows(payloads: list[dict | bytes | None]) -> list[dict]:
    """Build messages that alternate between two partitions, with two messages per broker timestamp."""
    return [
        {
            "msg_offset": offset,
            "msg_partition": offset % 2,
            "topic": "ticks",
            "broker_time": START_TIME + timedelta(seconds=offset // 2),
            "payload": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
        }
        for offset, payload in enumerate(payloads)
    ]


def race(race_id: str = "R", **overrides: object) -> dict:
    defaults = {
        "total_laps": 50,
        "starting_fuel": 110.0,
        "pit_stop_loss_sec": 22.5,
        "max_tire_wear": 85.0,
    }
    return {
        "race_id": race_id,
        **defaults,
        "min_stint_laps": 3,
        "max_stops": 3,
        "weather_mode": "DRY",
        **overrides,
    }


def plan(plan_id: int, *stint_specs: tuple[str, int, int], race_id: str = "R") -> dict:
    """Build a plan from (compound, start_lap, end_lap) tuples, with a matching 20-second pit stop between stints."""
    defaults = {
        "starting_fuel": 60.0,
        "ending_fuel": 30.0,
        "starting_tire_wear": 0.0,
        "ending_tire_wear": 20.0,
    }
    stints = [
        {
            "stint_id": f"s{number}",
            "stint_number": number,
            "compound": compound,
            "start_lap": start,
            "end_lap": end,
        }
        for number, (compound, start, end) in enumerate(stint_specs, 1)
    ]
    stops = [
        {"pit_lap": prev_stint["end_lap"], "duration_sec": 20.0}
        | {
            "compound_before": prev_stint["compound"],
            "stint_before": prev_stint["stint_number"],
        }
        | {
            "compound_after": next_stint["compound"],
            "stint_after": next_stint["stint_number"],
        }
        for prev_stint, next_stint in zip(stints, stints[1:], strict=False)
    ]
    return {
        "plan_id": plan_id,
        "race_id": race_id,
        "stints": [stint | defaults for stint in stints],
        "pit_stops": stops,
    }


def make_consistent_run(
    saved_plan: dict, total_laps: int, lap_seconds: float = 90.0
) -> tuple[dict, list[dict]]:
    """Build run totals and lap records that are consistent with each other and with the given plan."""
    pit_losses = {
        stop["pit_lap"]: stop["duration_sec"] for stop in saved_plan["pit_stops"]
    }
    wheels = ("fl", "fr", "rl", "rr")
    lap_records = [
        {
            "plan_id": saved_plan["plan_id"],
            "record_no": lap,
            "race_lap": lap,
            "fuel_remaining_kg": 110.0 - 2 * lap,
        }
        | {f"tire_wear_{wheel}": float(lap) for wheel in wheels}
        | {"lap_time_sec": lap_seconds, "pit_loss_sec": pit_losses.get(lap)}
        for lap in range(1, total_laps + 1)
    ]
    totals = {
        "plan_id": saved_plan["plan_id"],
        "total_laps": total_laps,
        "total_race_time_sec": total_laps * lap_seconds + sum(pit_losses.values()),
        "pit_stop_count": len(pit_losses),
        "total_pit_time_sec": float(sum(pit_losses.values())),
        "final_fuel_kg": 110.0 - 2 * total_laps,
        **{f"final_wear_{wheel}": float(total_laps) for wheel in wheels},
        "is_feasible": True,
        "warnings": [],
    }
    return totals, lap_records


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_input_file(source_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Add a Parquet part file for an input table to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        source_dir / f"part-{len(list(source_dir.iterdir())):03d}.parquet",
    )
