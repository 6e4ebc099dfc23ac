"""Load and normalize reported runs and their lap records for validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.expressions import derive_columns, aliased_columns, record
from kerbline.functions.wheels import per_wheel
from kerbline.plans.races import get_usable_races
from kerbline.plans.saved import STINT_FIELDS, STOP_FIELDS
from kerbline.plans.stints import sort_stints
from kerbline.sources.tables import read_table

LAP_READINGS = (
    "fuel_remaining_kg",
    *per_wheel("tire_wear"),
    "lap_time_sec",
    "pit_loss_sec",
)


def _normalize_struct_array(
    array_expr: str, fields: tuple[str, ...], **extra_fields: str
) -> str:
    """Build an array expression that fills null numbers with 0 and null strings with '', and uppercases compounds."""

    def normalize_field(field: str) -> str:
        if field.startswith("compound"):
            return f"upper(coalesce(item.{field}, ''))"
        return (
            "coalesce(item.stint_id, '')"
            if field == "stint_id"
            else f"coalesce(item.{field}, 0)"
        )

    struct_expr = record(
        {field: normalize_field(field) for field in fields} | extra_fields
    )
    return f"transform(coalesce({array_expr}, array()), item -> {struct_expr})"


def enrich_runs(
    reported_runs: DataFrame, plans: DataFrame, races: DataFrame
) -> DataFrame:
    """Join runs to their plans and usable race settings, dropping unmatched runs.

    `total_laps` comes from the race; the run's own lap count becomes `reported_laps`. Stints are sorted by number.
    """
    runs = (
        reported_runs.withColumnRenamed("total_laps", "reported_laps")
        .join(plans, "plan_id")
        .join(races, "race_id")
    )
    normalized_columns = {
        "stints": sort_stints(
            _normalize_struct_array("stints", STINT_FIELDS, stored_id="item.stint_id")
        ),
        "pit_stops": _normalize_struct_array("pit_stops", STOP_FIELDS),
    }
    return derive_columns(runs, normalized_columns)


def normalize_lap_records(run_laps: DataFrame) -> DataFrame:
    """Fill null readings with 0. Duplicate records from the export are not removed."""
    return derive_columns(
        run_laps, {reading: f"coalesce({reading}, 0D)" for reading in LAP_READINGS}
    )


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read runs from `data_dir` and enrich them with their plans and usable race settings."""
    races = get_usable_races(read_table(spark, data_dir, "race_configs"))
    return enrich_runs(
        read_table(spark, data_dir, "plan_runs"),
        read_table(spark, data_dir, "race_plans"),
        races,
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_lap_records(read_table(spark, data_dir, "run_laps"))


def deduplicate_records(lap_records: DataFrame) -> DataFrame:
    """Drop duplicate lap records. This requires a shuffle, so filter first where possible."""
    return lap_records.dropDuplicates(["plan_id", "record_no"])


def get_run_records(runs: DataFrame, lap_records: DataFrame) -> DataFrame:
    """Return deduplicated lap records for the given runs, with each race's tire wear limit."""
    return deduplicate_records(lap_records).join(
        runs.select("plan_id", "max_tire_wear"), "plan_id"
    )


def compute_record_totals(lap_records: DataFrame) -> DataFrame:
    """Compute the record count, total time and `final` record for each run that has lap records."""
    agg_exprs = {
        "record_count": "count(*)",
        "recorded_seconds": "sum(lap_time_sec) + sum(pit_loss_sec)",
        "final": record(
            {
                column: f"max_by({column}, record_no)"
                for column in ("race_lap", *LAP_READINGS)
            }
        ),
    }
    return (
        deduplicate_records(lap_records)
        .groupBy("plan_id")
        .agg(*aliased_columns(agg_exprs))
    )
