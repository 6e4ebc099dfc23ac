"""Six data quality audits for Bronze events and a summary scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.expressions import derive_columns, literal, aliased_columns
from kerbline.functions.numbers import percent
from kerbline.lake.layout import arrival_order
from kerbline.operators.reshape import explode_variants, concat_columns
from kerbline.operators.sequences import BoundedWindow, Sequences
from kerbline.schema.events import explode_reported_anomalies
from kerbline.schema.validation import typed_schema_violation_expr
from kerbline.session import concurrently
from kerbline.sources.folders import materialize, publish, write_and_reload_tables

MAX_EXAMPLES = 5

# Fields checked for missing values by the completeness audit.
KEY_SCALAR_FIELDS = (
    "session_id",
    "event_id",
    "car_id",
    "event_time",
    "lap_number",
    "sector_number",
    "throttle",
    "brake",
    "fuel_level",
    "fuel_used",
    "fuel_consumption_rate",
    "rain_intensity",
    "track_condition",
    "lap_progress_pct",
    "telemetry.speed",
    "telemetry.rpm",
    "telemetry.gear",
    "telemetry.torque",
    "telemetry.engine_temperature",
    "telemetry.engine_load",
)
KEY_ARRAY_FIELDS = ("tires.tire_temp", "tires.tire_wear", "tires.tire_pressure")

# Aggregations that count physically impossible readings. NaN falls outside every closed range.
BOUNDARY_CHECKS = {
    "speed": "count_if(telemetry.speed NOT BETWEEN 0 AND 400)",
    "rpm": "count_if(telemetry.rpm NOT BETWEEN 0 AND 20000)",
    "gear": "count_if(telemetry.gear NOT BETWEEN -1 AND 8)",
    "throttle": "count_if(throttle NOT BETWEEN 0 AND 100)",
    "brake": "count_if(brake NOT BETWEEN 0 AND 100)",
    "fuel_level": "count_if(fuel_level < 0)",
    "tire_wear_length": "count_if(array_size(tires.tire_wear) IS DISTINCT FROM 4)",
    "tire_wear_bounds": """coalesce(sum(array_size(
        filter(tires.tire_wear, wear -> wear IS NULL OR wear < 0 OR wear > 100))), 0)""",
}

# Expressions that compute the counts for four audits in a single pass over the events.
_MISSING_CONDITIONS = {
    **{path.rpartition(".")[2]: f"{path} IS NULL" for path in KEY_SCALAR_FIELDS},
    **{
        path.rpartition(".")[2]: f"coalesce(array_size({path}), 0) = 0"
        for path in KEY_ARRAY_FIELDS
    },
}
_COUNT_EXPRS = {
    "total_events": "count(*)",
    "invalid_count": f"count_if({typed_schema_violation_expr()})",
    "anomalous_events": "count_if(anomaly_flag)",
    **{
        f"missing_{name}": f"count_if({condition})"
        for name, condition in _MISSING_CONDITIONS.items()
    },
    **{f"beyond_{name}": count_expr for name, count_expr in BOUNDARY_CHECKS.items()},
}


def count_events(events: DataFrame) -> DataFrame:
    """Aggregate the counts shared by several audits into one row. Spark prunes unused aggregates."""
    return events.agg(*aliased_columns(_COUNT_EXPRS))


def schema_compliance(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Report schema V1 compliance and the `arrival_seq` or message offset of the first few invalid events."""
    position = F.coalesce(
        *(name for name in ("arrival_seq", "msg_offset") if name in events.columns)
    )
    example_struct = F.struct(*arrival_order(events), position.alias("position")).alias(
        "example"
    )
    invalid_examples = (
        events.filter(typed_schema_violation_expr())
        .select(example_struct)
        .orderBy("example")
        .limit(MAX_EXAMPLES)
    )
    invalid_positions = invalid_examples.agg(
        F.expr("sort_array(collect_list(example)).position AS first_invalid")
    )
    return concat_columns(
        counts.select("total_events", "invalid_count"), invalid_positions
    ).selectExpr(
        "total_events",
        "total_events - invalid_count AS valid_count",
        "invalid_count",
        f"{percent('total_events - invalid_count', 'total_events')} AS compliance_rate_pct",
        "first_invalid",
    )


def completeness(counts: DataFrame) -> DataFrame:
    """Report the count and percentage of events where each key field is null or an empty array."""
    field_variants = (
        {"field_name": literal(name), "missing_count": f"missing_{name}"}
        for name in _MISSING_CONDITIONS
    )
    return explode_variants(counts, ["total_events"], field_variants).selectExpr(
        "field_name",
        "missing_count",
        "total_events",
        f"{percent('missing_count', 'total_events')} AS missing_pct",
    )


def uniqueness(events: DataFrame) -> DataFrame:
    """Count duplicate event IDs overall and duplicate timestamp strings within sessions."""
    count_exprs = {
        "total_events": "count(*)",
        "identified": "count_if(event_id != '')",
        "unique_event_ids": "count(DISTINCT if(event_id != '', event_id, NULL))",
        "unique_times": "count(DISTINCT struct(session_id, event_time))",
    }
    return events.agg(*aliased_columns(count_exprs)).selectExpr(
        "total_events",
        "unique_event_ids",
        "identified - unique_event_ids AS duplicate_event_count",
        "total_events - unique_times AS duplicate_timestamp_count",
        f"{percent('unique_event_ids', 'total_events')} AS uniqueness_rate_pct",
    )


def boundaries(counts: DataFrame) -> DataFrame:
    """Report violations per boundary check. Each one lowers compliance, so an event may count more than once."""
    total_violations_expr = " + ".join(f"beyond_{name}" for name in BOUNDARY_CHECKS)
    compliance_expr = percent(
        f"greatest(total_events - ({total_violations_expr}), 0)", "total_events"
    )
    check_variants = (
        {"check_name": literal(name), "violation_count": f"beyond_{name}"}
        for name in BOUNDARY_CHECKS
    )
    check_results = explode_variants(
        counts, [f"{compliance_expr} AS boundary_compliance_pct"], check_variants
    )
    return check_results.select(
        "check_name", "violation_count", "boundary_compliance_pct"
    )


def monotonicity(events: DataFrame) -> DataFrame:
    """Count non-increasing timestamps, fuel increases and wear decreases within sessions, in arrival order."""
    reading_exprs = {
        "clock": "event_time",
        "fuel": "coalesce(fuel_level, 0D)",
        "wear": "coalesce(get(tires.tire_wear, 0), 0D)",
    }
    readings = events.select(
        "session_id", *arrival_order(events), *aliased_columns(reading_exprs)
    )
    lag_window = BoundedWindow(
        lambda window: {"previous": F.lag(F.struct(*reading_exprs)).over(window)},
        before=1,
    )
    lagged_readings = Sequences.of(
        readings, ["session_id"], arrival_order(events)
    ).compute(readings, lag_window)
    count_exprs = {
        "total_checks": "count(previous)",
        "timestamp_violations": "count_if(clock <= previous.clock)",
        "fuel_violations": "count_if(fuel > previous.fuel AND NOT isnan(fuel))",
        "wear_violations": "count_if(wear < previous.wear AND NOT isnan(previous.wear))",
    }
    passed_checks_expr = (
        "3 * total_checks - timestamp_violations - fuel_violations - wear_violations"
    )
    return derive_columns(
        lagged_readings.agg(*aliased_columns(count_exprs)),
        {
            "monotonicity_compliance_pct": percent(
                passed_checks_expr, "3 * total_checks", 100.0
            )
        },
    )


def anomaly_rate(counts: DataFrame) -> DataFrame:
    """Report the count and percentage of events flagged as anomalous by the cars."""
    rate_expr = percent("anomalous_events", "total_events")
    return counts.selectExpr(
        "anomalous_events", "total_events", f"{rate_expr} AS anomaly_rate_pct"
    )


def anomaly_types(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Count anomalies in flagged events by type and add the overall anomaly rate to each row."""
    type_counts = (
        explode_reported_anomalies(events.filter("anomaly_flag"))
        .groupBy("anomaly_type")
        .agg(F.expr("count(*) AS anomaly_count"))
    )
    overall_rate = anomaly_rate(counts).select(F.struct("*")).scalar()
    return type_counts.withColumn("rate", overall_rate).select(
        "anomaly_type", "anomaly_count", "rate.*"
    )


def run_audits(events: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write each audit's results and the single-row `scorecard`, and return the tables by name."""

    def run_count_audits() -> dict[str, DataFrame]:
        counts = materialize(count_events(events))
        tables = {
            "schema_compliance": schema_compliance(events, counts),
            "completeness": completeness(counts),
            "boundaries": boundaries(counts),
            "anomaly_rate": anomaly_rate(counts),
            "anomaly_types": anomaly_types(events, counts),
        }
        return write_and_reload_tables(tables, output_dir)

    def run_shuffle_audits() -> dict[str, DataFrame]:
        return write_and_reload_tables(
            {"uniqueness": uniqueness(events), "monotonicity": monotonicity(events)},
            output_dir,
        )

    results = concurrently(
        events.sparkSession,
        {"counted": run_count_audits, "shuffled": run_shuffle_audits},
    )
    audit_tables = results["counted"] | results["shuffled"]
    scorecard = concat_columns(
        audit_tables["schema_compliance"].selectExpr(
            "total_events", "compliance_rate_pct AS schema_compliance_pct"
        ),
        audit_tables["completeness"].selectExpr(
            "100 - max(missing_pct) AS completeness_pct"
        ),
        audit_tables["uniqueness"].selectExpr("uniqueness_rate_pct AS uniqueness_pct"),
        audit_tables["boundaries"].selectExpr(
            "max(boundary_compliance_pct) AS boundary_compliance_pct"
        ),
        audit_tables["monotonicity"].select("monotonicity_compliance_pct"),
        audit_tables["anomaly_rate"].selectExpr(
            "anomalous_events AS anomaly_events_count"
        ),
    )
    return {**audit_tables, "scorecard": publish(scorecard, output_dir, "scorecard")}
