"""Tire plan jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import export, projection, saved
from kerbline.plans.races import check_races, get_usable_races
from kerbline.sources.folders import write_and_reload_tables, create_temp_folder
from kerbline.sources.tables import read_table


def _load_usable_races(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_usable_races(read_table(spark, data_dir, "race_configs"))


def _load_well_formed_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved.get_well_formed_plans(
        read_table(spark, data_dir, "race_plans"), _load_usable_races(spark, data_dir)
    )


def _load_projected_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return projection.project_laps(
        saved.check_rules(_load_well_formed_plans(spark, data_dir)).filter("valid")
    )


def race_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each race's configuration and list the compounds allowed for its weather mode."""
    races_df = check_races(read_table(spark, data_dir, "race_configs"))
    return races_df.select("race_id", "usable", "reason", "allowed_compounds")


def plan_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each saved plan is well-formed."""
    plans_df = saved.check_inputs(
        read_table(spark, data_dir, "race_plans"), _load_usable_races(spark, data_dir)
    )
    return plans_df.select("plan_id", "race_id", "well_formed", "reason")


def plan_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the race rule violations of each well-formed plan."""
    return saved.check_rules(_load_well_formed_plans(spark, data_dir)).select(
        "plan_id", "race_id", "valid", "errors"
    )


def plan_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate saved plans by race and strategy."""
    return saved.deduplicate_strategies(_load_well_formed_plans(spark, data_dir))


def stint_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stint timeline of every well-formed plan."""
    return saved.build_stint_timeline(_load_well_formed_plans(spark, data_dir))


def stint_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound's wear, grip, warm-up and optimal temperature for each stint of every well-formed plan."""
    return saved.get_stint_compounds(_load_well_formed_plans(spark, data_dir))


def plan_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the well-formed plans as Parquet and JSON, reload both, and return the flat table."""
    export_dir = create_temp_folder(spark, "export")
    export.export_plans(_load_well_formed_plans(spark, data_dir), export_dir)
    return export.load_verified(spark, export_dir).select(
        *export.HEADER_COLUMNS, *export.JSON_SUMMARY_COLUMNS
    )


def plan_lap_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projected wear, fuel and time for each lap of every valid saved plan."""
    return _load_projected_laps(spark, data_dir).select(*projection.LAP_COLUMNS)


def plan_projection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected race time, fuel, wear and feasibility of every valid saved plan."""
    return projection.compute_projected_totals(_load_projected_laps(spark, data_dir))


def plan_telemetry_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected laps of every valid saved plan, using live telemetry column names."""
    return projection.as_telemetry(_load_projected_laps(spark, data_dir))
