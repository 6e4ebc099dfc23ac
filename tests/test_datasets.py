from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbline.lake.silver import bronze_to_silver
from kerbline.ml.dataset.build import build_dataset, load_dataset
from kerbline.ml.dataset.checks import check_dataset
from kerbline.ml.dataset.features import build_feature_table
from kerbline.ml.laps.features import build_lap_history
from kerbline.ml.scaling import fit_median_scalers
from kerbline.ml.split import Shares, with_split
from kerbline.ml.wear.features import build_horizon_pairs, build_pairing_report
from kerbline.operators.reshape import create_small_table
from kerbline.session import concurrently
from kerbline.sources.folders import materialize
from tests.support.compare import collect_sorted_rows
from tests.support.samples import INF, NAN, bronze_rows, event, make_dataframe


@pytest.fixture(scope="module")
def silver(spark):
    events = [
        event(i, car_id="K2" if i in (7, 8) else "K1", telemetry__rpm=9000.0)
        for i in range(20)
    ]
    return materialize(
        bronze_to_silver(make_dataframe(spark, "bronze_events", bronze_rows(events)))
    )


@pytest.mark.parametrize(
    ("rows", "keep_test", "ends"),
    [
        (100, False, (70, 85)),
        (15, False, (10, 12)),
        (45, False, (32, 39)),
        (4, False, (3, 4)),
        (4, True, (2, 3)),
        (1, True, (1, 1)),
    ],
)
def test_split_sizes_round_half_to_even(rows, keep_test, ends):
    assert tuple(Shares().ends(rows, keep_test).values()) == ends


def test_split_ratios_must_sum_to_one():
    with pytest.raises(ValueError, match="add up"):
        Shares(0.8, 0.15, 0.15)


def test_custom_ratios_split_rows_in_order(spark, tiny_pieces):
    split_df = with_split(spark.range(40), ["id"], Shares(0.5, 0.0, 0.5))
    assert dict(collect_sorted_rows(split_df)) == {
        row_id: "train" if row_id < 20 else "test" for row_id in range(40)
    }


def test_imputes_missing_values_with_median_and_infinities_with_zero(spark):
    train_df = create_small_table(
        spark,
        [(value, 5.0) for value in (2.0, 4.0, None, NAN, INF)],
        "reading double, constant double",
    )
    reading_scaler, constant_scaler = fit_median_scalers(
        train_df, ["reading", "constant"]
    )
    assert (reading_scaler.fill, reading_scaler.mean) == (3.0, pytest.approx(2.4))
    assert (constant_scaler.mean, constant_scaler.std, constant_scaler.scale) == (
        5.0,
        0.0,
        1.0,
    )


def test_rebuild_overwrites_existing_splits(spark, silver, tmp_path):
    build_dataset(build_feature_table(silver), str(tmp_path))
    tables = build_dataset(
        build_feature_table(silver), str(tmp_path), Shares(0.5, 0.5, 0.0)
    )
    assert collect_sorted_rows(tables["verdict"]) == [(True, [])]
    assert collect_sorted_rows(
        load_dataset(spark, str(tmp_path)).groupBy("split").count()
    ) == [("train", 10), ("validation", 10)]


def test_check_dataset_reports_all_errors(silver):
    features_df = materialize(build_feature_table(silver))
    duplicate_df = features_df.filter("event_id = 'e0002'").withColumns(
        {"rpm": F.lit(NAN), "elapsed_time_sec": F.lit(1e6)}
    )
    invalid_df = materialize(features_df.unionByName(duplicate_df).coalesce(1))
    assert check_dataset(invalid_df.drop("torque")).errors == [
        "Column torque is missing",
        "1 event ids occur more than once",
        "Time runs backwards in 1 sessions",
        "elapsed_time_sec spans 0.0..1000000.0, beyond 0..86400",
        "rpm is null in 1 rows",
    ]
    unordered_df = materialize(
        features_df.coalesce(1)
        .sortWithinPartitions(F.hash("event_id"))
        .filter("session_id = 'S1'")
    )
    assert check_dataset(unordered_df).errors == ["Time runs backwards in 1 sessions"]
    empty_result = check_dataset(features_df.limit(0))
    assert (
        empty_result.errors == ["The table is empty"]
        and empty_result.features.isEmpty()
    )


def test_pairs_respect_horizon_and_do_not_cross_cars(silver):
    wear_deltas = dict(
        collect_sorted_rows(
            build_horizon_pairs(silver, horizon=3), "event_id", "future_wear_delta_fl"
        )
    )
    assert collect_sorted_rows(build_pairing_report(silver, horizon=3)) == [
        (20, len(wear_deltas), 5)
    ]
    assert (wear_deltas["e0000"], wear_deltas["e0006"]) == (
        0.3,
        0.5,
    ) and "e0007" not in wear_deltas


def test_causal_history_does_not_leak_current_lap_time(spark):
    schema = "session_id string, car_id string, lap_number int, lap_time_sec double"
    laps_df = create_small_table(
        spark, [("S", "K", 1, 60.0), ("S", "K", 5, 70.0)], schema
    )
    assert collect_sorted_rows(
        build_lap_history(laps_df, causal=True), "lap_number", "previous_lap_time_sec"
    ) == [(1, None), (5, 60.0)]


def test_computed_features_are_written_without_dictionary_encoding(
    silver, tmp_path, monkeypatch
):
    # Parquet writers share encoding settings within a JVM, so the reports must not be written concurrently.
    monkeypatch.setattr(
        "kerbline.ml.dataset.build.concurrently", partial(concurrently, at_once=1)
    )
    build_dataset(build_feature_table(silver), str(tmp_path))
    row_groups = [
        pq.read_metadata(file).row_group(0).to_dict()
        for file in tmp_path.glob("features/*/*.parquet")
    ]
    assert sum(group["num_rows"] for group in row_groups) == 20
    assert not any(
        column["has_dictionary_page"]
        for group in row_groups
        for column in group["columns"]
    )
