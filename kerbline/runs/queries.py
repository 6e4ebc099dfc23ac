"""Entry points for auditing, ranking and reporting on runs from a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.runs import ranking, reports, verdicts, violations
from kerbline.runs.inputs import get_run_records, read_records, read_runs
from kerbline.runs.ranking import LeaderboardFilter
from kerbline.sources.folders import (
    materialize,
    publish,
    create_temp_folder,
    write_table,
)
from kerbline.sources.tables import read_table

_VIOLATION_COLUMNS = ("category", "constraint_id", "severity", "lap_number")

STANDARD_VIEWS = {
    "top": LeaderboardFilter(max_rank=5),
    "search": LeaderboardFilter(search=" hard: "),
    "one_stop": LeaderboardFilter(stops=1),
    "warned": LeaderboardFilter(warned_only=True),
    "combined": LeaderboardFilter(
        max_rank=5, search=" hard: ", stops=1, warned_only=True
    ),
}


def _load_validated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.validate_runs(
        read_runs(spark, data_dir), read_records(spark, data_dir)
    )


def _load_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_run_records(read_runs(spark, data_dir), read_records(spark, data_dir))


def _run_audit(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    runs = read_runs(spark, data_dir)
    lap_records = read_records(spark, data_dir)
    return verdicts.audit_runs(runs, lap_records, create_temp_folder(spark, "audit"))


def run_total_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported totals that violate race limits or do not reconcile with the lap records."""
    total_violations = violations.find_total_violations(
        read_runs(spark, data_dir), read_records(spark, data_dir)
    )
    return total_violations.selectExpr(
        "plan_id", *_VIOLATION_COLUMNS, "subject AS wheel"
    )


def run_lap_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lap records with invalid fuel, wear, times or lap numbers."""
    lap_violations = violations.find_lap_violations(
        materialize(_load_run_records(spark, data_dir))
    )
    return lap_violations.select("plan_id", "record_no", *_VIOLATION_COLUMNS)


def run_stint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps, short stints and illegal compounds in each run's plan."""
    return violations.find_stint_violations(read_runs(spark, data_dir)).select(
        "plan_id", *_VIOLATION_COLUMNS
    )


def run_pit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pit stops that are inconsistent with the stints, race settings or reported totals."""
    return violations.find_pit_violations(read_runs(spark, data_dir)).select(
        "plan_id", *_VIOLATION_COLUMNS
    )


def run_transition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tire changes to or from an unknown compound."""
    transition_violations = violations.find_transition_violations(
        read_runs(spark, data_dir)
    )
    return transition_violations.selectExpr(
        "plan_id", *_VIOLATION_COLUMNS, "subject AS actual"
    )


def run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every run, write its violations and warnings, and return the verdicts."""
    return _run_audit(spark, data_dir)["verdicts"].select(*verdicts.VERDICT_COLUMNS)


def run_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's violations in order, with the stint ID, actual and expected values, and message."""
    sorted_violations = _run_audit(spark, data_dir)["violations"].orderBy(
        "plan_id", F.expr(violations.position()), "record_no"
    )
    return sorted_violations.select(
        "plan_id",
        *_VIOLATION_COLUMNS,
        "stint_id",
        "actual_value",
        "expected_value",
        "message",
    )


def run_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's low fuel, high wear and long stint warnings, plus those reported by the pace model."""
    return verdicts.list_warnings(
        read_runs(spark, data_dir), _load_run_records(spark, data_dir)
    )


def run_violation_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's violations in each of the eight rule categories."""
    validated_runs = materialize(_load_validated_runs(spark, data_dir))
    records_with_findings = verdicts.get_records_with_findings(
        validated_runs, read_records(spark, data_dir)
    )
    return verdicts.count_violations_by_category(
        validated_runs, verdicts.list_violations(validated_runs, records_with_findings)
    )


def run_ranking(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Write the leaderboards and per-race summary, and return the leaderboards."""
    validated_runs = materialize(_load_validated_runs(spark, data_dir))
    return ranking.run_leaderboards(
        validated_runs, create_temp_folder(spark, "ranking"), top_n
    )["leaderboard"]


def run_ranking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid and excluded run counts and the leader for each race."""
    return ranking.ranking_summary(_load_validated_runs(spark, data_dir))


def leaderboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leaderboard views filtered by rank, search text, pit stop count and warnings."""
    return ranking.build_leaderboard_views(
        ranking.rank_runs(_load_validated_runs(spark, data_dir)), STANDARD_VIEWS
    )


def leaderboard_lap_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stint, fuel, wear and cumulative time for each lap of every ranked run."""
    return reports.build_lap_traces(
        ranking.rank_runs(_load_validated_runs(spark, data_dir)),
        read_records(spark, data_dir),
    )


def leaderboard_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sort key that ranks each run below the previous one."""
    return ranking.explain_ranks(
        ranking.rank_runs(_load_validated_runs(spark, data_dir))
    )


def leaderboard_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize laps, pace, fuel and wear for each stint of every ranked run."""
    return reports.build_stint_table(leaderboard_lap_traces(spark, data_dir))


def leaderboard_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pit stops of every ranked run."""
    return reports.build_pit_stop_table(
        ranking.rank_runs(_load_validated_runs(spark, data_dir))
    )


def strategy_comparison(
    spark: SparkSession, data_dir: str, plan_ids: Sequence[int] | None = None
) -> DataFrame:
    """Compare runs lap by lap: the top four per race, or the given ranked plans with a `position` column."""
    ranked_runs = materialize(ranking.rank_runs(_load_validated_runs(spark, data_dir)))
    comparison = reports.compare_runs(
        ranked_runs, read_records(spark, data_dir), plan_ids
    )
    return (
        comparison.drop("position")
        if plan_ids is None
        else comparison.orderBy("position", "race_lap")
    )


def run_lap_details(
    spark: SparkSession, data_dir: str, first_lap: int = 10, last_lap: int = 20
) -> DataFrame:
    """Write the records in the given lap range, and return each run's pace, pit laps and missing laps."""
    runs = read_runs(spark, data_dir)
    laps = read_table(spark, data_dir, "run_laps")
    write_table(
        reports.get_records_in_range(runs, laps, first_lap, last_lap),
        create_temp_folder(spark, "laps"),
        "lap_range",
    )
    return reports.build_lap_details(runs, laps, first_lap, last_lap)


def run_fuel_wear_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write alerts for every valid run, and return its fuel margin, most worn tire and wear balance."""
    output_dir = create_temp_folder(spark, "analytics")
    analytics = publish(
        reports.fuel_and_wear(_load_validated_runs(spark, data_dir).filter("valid")),
        output_dir,
        "fuel_and_wear",
    )
    write_table(reports.alerts(analytics), output_dir, "alerts")
    return analytics


def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel, tire wear and balance alerts for valid runs, each with its severity, metrics and message."""
    return reports.alerts(
        reports.fuel_and_wear(_load_validated_runs(spark, data_dir).filter("valid"))
    )
