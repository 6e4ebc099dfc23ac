"""Export well-formed plans as a flat Parquet table and as JSON documents, and load them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.expressions import derive_columns, literal
from kerbline.plans.stints import canonical_key, scenario_id
from kerbline.session import concurrently
from kerbline.sources.folders import write_table
from kerbline.sources.tables import PIT_STOPS_TYPE, STINTS_TYPE

HEADER_COLUMNS = {
    "plan_id": "bigint",
    "scenario_id": "string",
    "race_id": "string",
    "canonical_key": "string",
    "total_laps": "int",
    "number_of_stints": "int",
    "number_of_stops": "int",
    "starting_compound": "string",
}
ARRAY_COLUMNS = {"stints": STINTS_TYPE, "pit_stops": PIT_STOPS_TYPE}

# Compact JSON arrays that give a human-readable summary of each plan in the flat table.
JSON_SUMMARY_COLUMNS = {
    "compound_sequence_json": "to_json(stints.compound)",
    "stint_boundaries_json": "to_json(transform(stints, stint -> concat(stint.start_lap, '-', stint.end_lap)))",
    "pit_laps_json": "to_json(pit_stops.pit_lap)",
}


def plan_documents(well_formed_df: DataFrame) -> DataFrame:
    """Build one document per plan with its header columns, stints and pit stops."""
    header_exprs = {
        "canonical_key": canonical_key("stints"),
        "number_of_stints": "array_size(stints)",
        "number_of_stops": "array_size(pit_stops)",
        "starting_compound": "get(stints, 0).compound",
    }
    return derive_columns(
        well_formed_df,
        header_exprs,
        {"scenario_id": scenario_id("race_id", "canonical_key")},
    ).select(*HEADER_COLUMNS, *ARRAY_COLUMNS)


def export_plans(well_formed_df: DataFrame, folder: str) -> None:
    """Overwrite `plan_table` and `plan_documents` in `folder`."""
    documents_df = plan_documents(well_formed_df)
    flat_df = derive_columns(
        documents_df,
        {
            **JSON_SUMMARY_COLUMNS,
            **{f"{name}_json": f"to_json({name})" for name in ARRAY_COLUMNS},
        },
    ).drop(*ARRAY_COLUMNS)
    write_jobs = {
        "table": lambda: write_table(flat_df, folder, "plan_table"),
        "documents": lambda: documents_df.write.json(
            f"{folder}/plan_documents", mode="overwrite"
        ),
    }
    concurrently(documents_df.sparkSession, write_jobs)


def load_plan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the flat table and parse its stints and pit stops from JSON."""
    json_columns = [f"{name}_json" for name in ARRAY_COLUMNS]
    flat_df = spark.read.schema(
        _to_ddl_schema(
            HEADER_COLUMNS
            | dict.fromkeys([*JSON_SUMMARY_COLUMNS, *json_columns], "string")
        )
    ).parquet(f"{folder}/plan_table")
    return derive_columns(
        flat_df,
        {
            name: f"from_json({name}_json, {literal(data_type)})"
            for name, data_type in ARRAY_COLUMNS.items()
        },
    ).drop(*json_columns)


def load_plan_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_to_ddl_schema(HEADER_COLUMNS | ARRAY_COLUMNS)).json(
        f"{folder}/plan_documents", mode="FAILFAST"
    )


def load_verified(spark: SparkSession, folder: str) -> DataFrame:
    """Load the flat table. Evaluating it fails if any plan is missing, extra or different in the JSON documents."""
    plan_struct = f"struct({', '.join([*HEADER_COLUMNS, *ARRAY_COLUMNS])})"
    documents_df = load_plan_documents(spark, folder).selectExpr(
        "plan_id", f"{plan_struct} AS document"
    )
    joined_df = load_plan_table(spark, folder).join(documents_df, "plan_id", "full")
    error_message = "concat('The exports of plan ', plan_id, ' differ')"
    exports_match = f"scenario_id IS NOT NULL AND {plan_struct} <=> document"
    return joined_df.filter(
        f"if({exports_match}, true, raise_error({error_message}))"
    ).drop("document")


def _to_ddl_schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
