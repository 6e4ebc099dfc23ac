"""Test physical plan properties that matter at scale but are not visible in job output."""

import re

import pytest

from kerbline.lake import silver
from kerbline.ml.evaluation import measure
from kerbline.ml.regression import Baseline
from kerbline.operators.membership import build_bloom_filter, semi_join
from kerbline.operators.sequences import RunningAggregates, Sequences, with_row_numbers
from kerbline.runs.inputs import read_records, read_runs
from kerbline.runs.verdicts import validate_runs
from kerbline.session import JOB_SETTINGS, tuned
from kerbline.sources.folders import materialize
from kerbline.sources.tables import read_table
from kerbline.streaming.cars import ticks
from tests.support.compare import assert_same_rows
from tests.support.jobs import JOBS


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_events_are_partially_deduplicated_before_shuffle(spark, small_data, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(silver.accepted_events(read_table(spark, small_data, "bronze_events"))),
    )


def test_silver_is_split_from_quarantine_without_shuffling_bronze(
    spark, medium_data, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    bronze_df = read_table(session, medium_data, "bronze_events")
    accepted_df, rejected_df = silver.split_accepted_rejected(bronze_df)
    assert accepted_df.count() + rejected_df.count() == bronze_df.count()
    assert "bronze_events" not in plan_of(rejected_df)
    assert (
        session.read.parquet(*rejected_df.inputFiles()).count() < bronze_df.count() / 5
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(accepted_df))) == 1


def test_chunk_boundary_scan_prunes_columns(spark, small_data, tiny_pieces, plan_of):
    bronze_df = read_table(spark, small_data, "bronze_events")
    plan = plan_of(
        silver.with_acceleration(
            silver.enrich(bronze_df), silver.session_timelines(bronze_df)
        )
    )
    assert sorted(
        "aerodynamics" in schema for schema in re.findall(r"ReadSchema: (.*)", plan)
    ) == [False, True]


def test_full_row_silver_matches_default_and_scales_partitions_with_row_count(
    spark, medium_data, monkeypatch
):
    bronze_df = read_table(spark, medium_data, "bronze_events")
    columns = ("event_id", "arrival_seq", *silver.MEASURES)
    expected = silver.bronze_to_silver(bronze_df).select(*columns).toArrow()
    monkeypatch.setattr("kerbline.operators.sequences.TASK_ROWS", 500)
    actual_df = silver.bronze_to_silver(bronze_df, whole=True).select(*columns)
    assert actual_df.rdd.getNumPartitions() >= bronze_df.count() / 500
    assert_same_rows(actual_df.toArrow(), expected)


def test_validate_runs_scans_lap_records_once(spark, small_data, plan_of):
    plan = plan_of(
        validate_runs(read_runs(spark, small_data), read_records(spark, small_data))
    )
    assert len(re.findall(r"Location: .*run_laps", plan)) == 1 and "Window" not in plan


def test_chained_running_aggregates_over_chunked_groups_scan_and_shuffle_once(
    spark, small_data, tiny_pieces, plan_of
):
    events_df = read_table(spark, small_data, "bronze_events")
    steps = [
        RunningAggregates(
            {f"total_{step}": ("max", f"total_{step - 1}" if step else "lap_number")}
        )
        for step in range(3)
    ]
    plan = plan_of(
        Sequences.of(events_df, ["session_id"], ["arrival_seq"]).compute(
            events_df, *steps
        )
    )
    assert (
        len(re.findall(r"Location: .*bronze_events", plan))
        == len(re.findall(r"\(\d+\) Exchange", plan))
        == 1
    )
    assert len(re.findall(r"\(\d+\) BroadcastExchange", plan)) == 3


def test_chunk_assignment_uses_codegen_compatible_expressions(
    spark, tiny_pieces, plan_of
):
    numbered_df = with_row_numbers(spark.range(500), ["id"])
    assert "_piece" in (plan := plan_of(numbered_df)) and "lambdafunction" not in plan
    assert sorted(numbered_df.collect()) == [(i, i + 1) for i in range(500)]


def test_error_metrics_are_not_grouped_by_model_name(spark, plan_of):
    models = [
        Baseline(name, {"y": constant, "z": constant}, {})
        for name, constant in (("low", 0.0), ("high", 9.0))
    ]
    metrics_df = measure(
        spark.range(3).selectExpr("'test' AS split", "1D AS y", "2D AS z"),
        models,
        ["y", "z"],
    )
    assert not re.search(r"Keys .*model_name", plan_of(metrics_df))
    mae = {(row.model_name, row.target): row.mae for row in metrics_df.collect()}
    assert mae == {("low", "y"): 1, ("low", "z"): 2, ("high", "y"): 8, ("high", "z"): 7}


def test_semi_join_prefilters_most_rows(spark, plan_of):
    df = materialize(spark.range(100_000, numPartitions=64))
    keys_df = materialize(spark.range(500, 90_000, 100))
    assert (
        keys_df.filter(build_bloom_filter(keys_df)).count()
        == semi_join(df, keys_df).count()
        == 895
    )
    assert df.filter(build_bloom_filter(keys_df)).count() < 5000
    assert "GreaterThanOrEqual(id,500)" in plan_of(semi_join(df, keys_df))


def test_read_table_preserves_session_tuning_config(spark, small_data):
    session = spark.newSession()
    session.conf.set("spark.sql.constraintPropagation.enabled", "true")
    original_conf = session.conf.getAll
    read_table(session, small_data, "bronze_events")
    assert session.conf.getAll == original_conf | {
        "spark.sql.variant.allowDuplicateKeys": "true"
    }


def test_tuned_job_temporarily_sets_only_unset_configs(spark):
    session, unset_key, preset_key = spark.newSession(), *JOB_SETTINGS
    session.conf.unset(unset_key)
    session.conf.set(preset_key, "true")
    original_conf = session.conf.getAll
    job_conf = tuned(lambda job_session: job_session.conf.getAll)(session)
    assert (job_conf[unset_key], job_conf[preset_key]) == (
        "8000",
        "true",
    ) and session.conf.getAll == original_conf


@pytest.mark.parametrize("decode", [ticks])
def test_payload_is_parsed_once(spark, small_data, plan_of, decode):
    assert (
        plan_of(decode(read_table(spark, small_data, "topic_messages"))).count(
            "parseJson"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["audit_monotonicity", "audit_anomalies", "stats_summary", "run_lap_violations"],
)
def test_plan_has_no_nested_loop_joins_or_row_wise_python_udfs(
    spark, small_data, tiny_pieces, plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython",
        plan_of(JOBS[name](spark, small_data)),
    )
