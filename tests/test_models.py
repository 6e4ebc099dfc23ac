"""Test the model jobs on synthetic sessions with a known pattern that a few trees can learn."""

from datetime import timedelta

import pytest

from kerbline.lake.silver import bronze_to_silver
from kerbline.ml import queries
from kerbline.ml.evaluation import evaluate_models
from kerbline.ml.laps import models as lap_models
from kerbline.ml.laps.queries import lap_saved_model_scoring
from kerbline.ml.regression import Baseline, load_model
from kerbline.ml.wear import models as wear_models
from kerbline.operators.reshape import create_small_table
from kerbline.sources.folders import materialize
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.samples import START_TIME, bronze_rows, event, make_dataframe

SMALL_ENSEMBLE_PARAMS = {
    "random_forest": {"numTrees": 10, "maxDepth": 4, "seed": 42},
    "gradient_boosting": {"maxIter": 3, "maxDepth": 3, "seed": 42},
}


@pytest.fixture(scope="module")
def silver(spark):
    """Build silver events with alternating short and long laps, and tire wear proportional to session speed."""
    events = []
    for session in range(20):
        elapsed_sec, speed = 0, 150.0 + 50 * (session % 3)
        for step in range(40):
            elapsed_sec += 20 + 10 * (step // 4 % 2)
            readings = {
                "telemetry__speed": speed,
                "tires__tire_wear": [
                    step * speed / divisor for divisor in (200, 300, 400, 500)
                ],
            }
            event_ts = (START_TIME + timedelta(seconds=elapsed_sec)).isoformat()
            events.append(
                event(
                    len(events),
                    session_id=f"S{session:02d}",
                    lap_number=1 + step // 4,
                    timestamp=event_ts,
                    **readings,
                )
            )
    return materialize(
        bronze_to_silver(make_dataframe(spark, "bronze_events", bronze_rows(events)))
    )


def assert_importances_add_up(importances_df, features):
    totals_df = importances_df.groupBy("model_name").agg(
        {"importance": "sum", "importance_rank": "max"}
    )
    assert (
        collect_sorted_rows(totals_df, "`sum(importance)`", "`max(importance_rank)`")
        == [(pytest.approx(1), features)] * 2
    )
    for name in SMALL_ENSEMBLE_PARAMS:
        importances = [
            row.importance
            for row in importances_df.orderBy("importance_rank").collect()
            if row.model_name == name
        ]
        assert (
            importances == sorted(importances, reverse=True)
            and importances[0] > importances[-1]
        )


def test_lap_models_beat_baseline_and_are_reproducible_after_refit_and_reload(
    spark, silver, tmp_path
):
    tables = lap_models.run_lap_models(
        silver, str(tmp_path), settings=SMALL_ENSEMBLE_PARAMS
    )
    mae = dict(
        collect_sorted_rows(
            tables["metrics"].filter("split = 'test'"), "model_name", "mae"
        )
    )
    assert (
        max(mae["random_forest"], mae["gradient_boosting"]) < mae["mean_baseline"] / 2
    )
    assert_importances_add_up(tables["importances"], 23)

    laps_df = lap_models.prepare_laps(silver.repartition(3))
    loaded_model = load_model(spark, str(tmp_path))
    (refitted_model,) = lap_models.fit_trees(
        laps_df, {loaded_model.name: SMALL_ENSEMBLE_PARAMS[loaded_model.name]}
    )
    expected = tables["predictions"].drop("model_version", "predicted_at").toArrow()
    for model in (loaded_model, refitted_model):
        assert_same_rows(lap_models.predict_laps(laps_df, model).toArrow(), expected)


def test_wear_models_beat_baseline_for_every_wheel_and_are_reproducible_after_reload(
    spark, silver, tmp_path
):
    tables = wear_models.run_wear_models(
        silver, str(tmp_path), horizon=8, settings=SMALL_ENSEMBLE_PARAMS
    )
    mae = {
        (row.model_name, row.wheel): row.mae
        for row in tables["metrics"].filter("split = 'test'").collect()
    }
    for name in SMALL_ENSEMBLE_PARAMS:
        assert all(
            mae[name, wheel] < mae["zero_baseline", wheel] / 10
            for wheel in ("FL", "FR", "RL", "RR")
        )
        assert mae[name, "GLOBAL"] == pytest.approx(
            sum(mae[name, wheel] for wheel in ("FL", "FR", "RL", "RR")) / 4
        )
    assert_importances_add_up(tables["importances"], 31)
    assert collect_sorted_rows(tables["pairing"]) == [(800, 640, 160)]

    rescored_df = wear_models.predict_wear(
        wear_models.prepare_wear(silver, horizon=8), load_model(spark, str(tmp_path))
    )
    assert_same_rows(
        rescored_df.toArrow(),
        tables["predictions"].drop("model_version", "predicted_at").toArrow(),
    )


def test_implausible_wear_is_counted_and_not_clipped(spark):
    wear_exprs = (
        "99.5D AS tire_wear_fl",
        "0.5D AS tire_wear_fr",
        "50D AS tire_wear_rl",
        "50D AS tire_wear_rr",
    )
    df = spark.range(1).selectExpr(
        "'e' AS event_id",
        "'S' AS session_id",
        "'K' AS car_id",
        "'test' AS split",
        *wear_exprs,
    )
    df = df.selectExpr("*", *(f"0D AS {target}" for target in wear_models.TARGETS))
    model = Baseline(
        "fixed", dict(zip(wear_models.TARGETS, (1.0, -1.0, -1.0, 1.0), strict=True)), {}
    )
    predictions_df = wear_models.predict_wear(df, model)
    assert collect_sorted_rows(
        predictions_df, "predicted_wear_fl", "predicted_wear_fr", "out_of_bounds_count"
    ) == [(100.5, -0.5, 4)]
    assert collect_sorted_rows(wear_models.implausible_predictions(predictions_df)) == [
        ("test", 2, 1, 1)
    ]


def test_metrics_and_model_selection_without_validation_split(spark, tmp_path):
    pairs = zip(
        (60.0, 62.0, 58.0, 64.0, 0.0), (60.0, 61.0, 59.0, 63.0, None), strict=True
    )
    df = create_small_table(
        spark,
        [("train", *pair) for pair in pairs],
        "split string, y double, guess double",
    )
    poor_model = Baseline("poor", {"y": 0.0}, {})
    good_model = Baseline("good", {"y": 1.0}, {"y": "guess"})
    comparison = evaluate_models(df, [poor_model, good_model], ["y"])
    assert comparison.best is poor_model
    (metrics,) = collect_sorted_rows(
        comparison.metrics.filter("NOT is_best"), "mae", "rmse", "r2", "mape"
    )
    assert metrics == pytest.approx(
        (0.8, 0.8**0.5, 1 - 4 / 2996.8, 25 * (1 / 62 + 1 / 58 + 1 / 64))
    )
    good_model.save(spark, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == good_model


def test_loading_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No saved model"):
        load_model(spark, str(tmp_path))


def test_full_size_forest_predictions_are_unchanged_after_reload(spark, small_data):
    rows = lap_saved_model_scoring(spark, small_data).collect()
    assert rows and all(
        row.predicted_before_save == pytest.approx(row.predicted_after_load)
        for row in rows
    )
