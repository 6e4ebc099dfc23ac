"""Entry points for running audits and statistics on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.quality import audits, compliance, statistics
from kerbline.sources.folders import create_temp_folder
from kerbline.sources.tables import read_table, table_path


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_events")


def _compute_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.count_events(_load_events(spark, data_dir))


def quality_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all audits, write their results, and return the scorecard."""
    return audits.run_audits(
        _load_events(spark, data_dir), create_temp_folder(spark, "audits")
    )["scorecard"]


def audit_schema_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact number of Bronze events that conform to the schema."""
    return audits.schema_compliance(
        _load_events(spark, data_dir), _compute_audit_counts(spark, data_dir)
    )


def audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per key field."""
    return audits.completeness(_compute_audit_counts(spark, data_dir))


def audit_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate event IDs overall and duplicate timestamps within sessions."""
    return audits.uniqueness(_load_events(spark, data_dir))


def audit_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physically impossible readings per boundary check."""
    return audits.boundaries(_compute_audit_counts(spark, data_dir))


def audit_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monotonicity violations in event time, fuel level and tire wear."""
    return audits.monotonicity(_load_events(spark, data_dir))


def audit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count car-reported anomalies by type and include the overall anomaly rate."""
    return audits.anomaly_types(
        _load_events(spark, data_dir), _compute_audit_counts(spark, data_dir)
    )


def stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and percentiles per measure."""
    return statistics.summary(_load_events(spark, data_dir))


def stats_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per measure in a single pass."""
    return statistics.approximate_percentiles(_load_events(spark, data_dir))


def stats_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between physically related measures."""
    return statistics.compute_correlations(_load_events(spark, data_dir))


def stats_by_session_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed, tire and rain metrics by session type."""
    return statistics.summarize_by_session_type(_load_events(spark, data_dir))
