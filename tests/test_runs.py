from collections import Counter

import pyarrow.parquet as pq
import pytest

from kerbline.runs import ranking, reports, verdicts, violations
from kerbline.runs.inputs import read_records, read_runs
from kerbline.runs.messages import VIOLATION_MESSAGES
from kerbline.runs.ranking import LeaderboardFilter
from kerbline.sources.folders import materialize
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def records(spark, awkward_data):
    return read_records(spark, awkward_data)


@pytest.fixture(scope="module")
def ranked(spark, awkward_data, records):
    runs_df = materialize(read_runs(spark, awkward_data).filter("race_id = 'R'"))
    return materialize(ranking.rank_runs(verdicts.validate_runs(runs_df, records)))


def test_every_rule_fires_and_violations_are_written_in_order(
    spark, awkward_data, records, tmp_path
):
    verdicts.audit_runs(read_runs(spark, awkward_data), records, str(tmp_path))
    violation_rows = pq.read_table(tmp_path / "violations").to_pylist()

    rules = [
        rule
        for name, group in vars(violations).items()
        if name.endswith("_RULES")
        for rule in group
    ]
    expected_ids = {
        rule.constraint_id
        for rule in (*rules, violations.DUPLICATE_LAP_RULE, verdicts.INFEASIBLE_RULE)
    }
    assert {row["constraint_id"] for row in violation_rows} == expected_ids
    assert all(
        row["message"].startswith(VIOLATION_MESSAGES[row["constraint_id"]])
        for row in violation_rows
    )
    assert all((row["subject"] or "") in row["message"] for row in violation_rows)
    non_numeric_ids = {
        "COMPOUND_TRANSITION_MISMATCH",
        "DUPLICATE_STINT_ID",
        "SIMULATION_INFEASIBLE",
    }
    no_threshold_ids = {
        "NUMERICAL_ANOMALY_NAN",
        "PIT_LAP_OUT_OF_BOUNDS",
        "DUPLICATE_PIT_LAP",
        "DUPLICATE_LAP_RECORD",
    }
    for row in violation_rows:
        is_non_numeric = (
            row["category"] == "COMPOUND" or row["constraint_id"] in non_numeric_ids
        )
        assert (row["actual_value"] is None) == is_non_numeric
        assert (row["expected_value"] is None) == (
            is_non_numeric or row["constraint_id"] in no_threshold_ids
        )
    violation_counts = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "verdicts")).filter("NOT valid"),
        "plan_id",
        "violation_count",
    )
    assert Counter(row["plan_id"] for row in violation_rows) == dict(violation_counts)
    sort_keys = [
        (
            row["plan_id"],
            -1 if row["lap_number"] is None else row["lap_number"],
            row["category"],
            row["constraint_id"],
        )
        for row in violation_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_compare_runs_preserves_request_order_and_computes_gap_to_leader(
    ranked, records
):
    plan_id_by_rank = dict(collect_sorted_rows(ranked, "plan_rank", "plan_id"))
    requested_ids = [plan_id_by_rank[rank] for rank in (10, 2, 10, 7, 3, 4)]
    final_lap_df = reports.compare_runs(ranked, records, requested_ids).filter(
        "race_lap = 12"
    )
    assert collect_sorted_rows(final_lap_df, "position", "plan_rank") == [
        (1, 10),
        (2, 2),
        (3, 7),
        (4, 3),
    ]
    expected_gaps = dict(collect_sorted_rows(ranked, "plan_id", "delta_to_leader_sec"))
    assert all(
        gap == expected_gaps[plan_id]
        for plan_id, gap in collect_sorted_rows(
            final_lap_df, "plan_id", "gap_to_leader_sec"
        )
    )


def test_compare_runs_rejects_unranked_run(ranked, records):
    with pytest.raises(ValueError, match=r"not ranked: \[0\]"):
        reports.compare_runs(ranked, records, [0])


def test_search_is_literal_and_finds_ids(ranked):
    max_plan_id = max(row.plan_id for row in ranked.collect())
    views = {
        "all": LeaderboardFilter(),
        "pattern": LeaderboardFilter(search=".*"),
        "id": LeaderboardFilter(search=f" {max_plan_id}"),
    }
    assert collect_sorted_rows(
        ranking.build_leaderboard_views(ranked, views).groupBy("view_name").count()
    ) == [("all", 10), ("id", 1)]


def test_every_run_gets_three_alerts(ranked):
    analytics_df = reports.fuel_and_wear(ranked.filter("plan_rank = 1")).replace(
        "SAFE", "CAUTION"
    )
    expected = [("BALANCE", "NORMAL"), ("FUEL", "WARNING"), ("TIRE WEAR", "NORMAL")]
    assert (
        collect_sorted_rows(reports.alerts(analytics_df), "category", "severity")
        == expected
    )
