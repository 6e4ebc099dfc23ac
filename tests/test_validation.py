import json

import numpy as np
import pytest

from kerbline.definitions import build_query
from kerbline.quality.compliance import estimate_compliance, find_schema_errors
from kerbline.quality.queries import stats_percentiles_approx
from kerbline.quality.statistics import PERCENTILES
from tests.support.compare import expected_table
from tests.support.samples import ABSENT, event, make_dataframe, line_rows

# Synthetic input lines paired with their expected (field_path, rule) errors.
CASES = [
    (event(1), set()),
    (event(1, lap_number=3.0, unknown={"anything": None}, telemetry__speed=400), set()),
    (event(1, session_id=ABSENT), {("session_id", "required")}),
    (event(1, event_id=""), {("event_id", "min_length")}),
    (event(1, car_id=None), {("car_id", "type")}),
    (
        event(1, schema_version=1.0),
        {("schema_version", "type"), ("schema_version", "enum")},
    ),
    (event(1, session_type="race"), {("session_type", "enum")}),
    (event(1, throttle="50", brake=True), {("throttle", "type"), ("brake", "type")}),
    (
        event(1, sector_number=3.5),
        {("sector_number", "type"), ("sector_number", "maximum")},
    ),
    (event(1, telemetry="offline"), {("telemetry", "type")}),
    (event(1, telemetry__speed=ABSENT), {("telemetry.speed", "required")}),
    (
        event(1, anomaly_flag=0, active_anomalies={}),
        {("anomaly_flag", "type"), ("active_anomalies", "type")},
    ),
    (
        event(1, tires__tire_wear=[-1, None, 3]),
        {
            ("tires.tire_wear", "length"),
            ("tires.tire_wear.0", "minimum"),
            ("tires.tire_wear.1", "type"),
        },
    ),
    (json.dumps(event(1))[:-1] + ', "throttle": 200}', {("throttle", "maximum")}),
    (json.dumps(event(1))[:-1] + ', "brake": 1e999}', {("brake", "maximum")}),
    (json.dumps(event(1))[:-1] + r', "t\u0065am" : 7}', {("team", "type")}),
    (event(1, team=[], brake="NaN"), {("team", "type"), ("brake", "type")}),
    (event(1, brake=""), {("brake", "type")}),
    (event(1, tires=[]), {("tires", "type")}),
    (event(1, brake=float("nan")), {("root", "type")}),
    (json.dumps(event(1))[:-1] + ', "unknown": [1 2]}', {("root", "type")}),
    (json.dumps(event(1)) + ",{}", {("root", "type")}),
    (json.dumps(event(1)) + '], "pair": [{}', {("root", "type")}),
    (json.dumps(event(1)) * 2, {("root", "type")}),
    (json.dumps([event(1)]), {("root", "type")}),
    (" \r", set()),
]


def test_find_schema_errors_reports_expected_errors_per_line(spark):
    errors = find_schema_errors(
        make_dataframe(spark, "landing_lines", line_rows([line for line, _ in CASES]))
    ).collect()
    for line_id, (line, expected) in enumerate(CASES, 1):
        assert {
            (row.field_path, row.rule) for row in errors if row.line_id == line_id
        } == expected, line


def test_compliance_estimate_accounts_for_invalid_events_clustered_at_end(spark):
    lines_df = spark.range(120_000).selectExpr(
        "id AS line_id",
        f"if(id < 24000, '{json.dumps(event(1))}', '{{}}') AS line_text",
    )
    estimate = estimate_compliance(lines_df).first()
    assert 5000 <= estimate.checked_events < 60_000
    assert estimate.compliance_rate_pct == pytest.approx(20, abs=1.5)
    assert (
        estimate.estimated_valid + estimate.estimated_invalid
        == estimate.total_events
        == 120_000
    )


def test_approximate_percentiles_are_within_rank_error_tolerance(spark, medium_data):
    amounts_by_measure = (
        expected_table(build_query("raw_measures"), medium_data)
        .to_pandas()
        .groupby("measure")["amount"]
    )
    rows = stats_percentiles_approx(spark, medium_data).collect()
    assert len(rows) == amounts_by_measure.ngroups
    for row in rows:
        values = amounts_by_measure.get_group(row.measure).to_numpy()
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in PERCENTILES.items():
            assert (
                np.mean(values < row[name]) - 0.002
                <= quantile
                <= np.mean(values <= row[name]) + 0.002
            )
