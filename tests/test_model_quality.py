"""Test the model jobs with default settings on datasets large enough to measure model quality."""

import pytest

from kerbline.functions.wheels import WHEELS, per_wheel

TREE_MODELS = ["random_forest", "gradient_boosting"]


@pytest.fixture(scope="module")
def results(model_jobs):
    return model_jobs.result()


@pytest.mark.parametrize("name", ["lap_model_comparison", "wear_model_comparison"])
def test_metrics_are_consistent_and_best_model_has_lowest_validation_mae(results, name):
    metrics = results[name]
    assert (metrics.mae <= metrics.rmse + 1e-12).all() and (metrics.r2 <= 1).all()
    validation_mae = (
        metrics[metrics["split"] == "validation"].groupby("model_name").mae.mean()
    )
    assert len(validation_mae) == 4 and set(metrics[metrics.is_best].model_name) == {
        validation_mae.idxmin()
    }


@pytest.mark.parametrize("model", TREE_MODELS)
def test_lap_trees_halve_mean_baseline_mae_and_rely_on_recent_laps(results, model):
    mae = results["lap_model_comparison"].pivot(
        index="split", columns="model_name", values="mae"
    )
    assert len(mae) == 3 and (mae[model] <= mae.mean_baseline / 2).all()
    top_features = results["lap_feature_importance"].query(
        "model_name == @model and importance_rank <= 3"
    )
    assert {"previous_lap_time_sec", "rolling_lap_time_mean"} & set(
        top_features.feature
    )


@pytest.mark.parametrize("model", TREE_MODELS)
def test_wear_trees_beat_zero_baseline_and_rely_on_wear_and_load_features(
    results, model
):
    metrics = (
        results["wear_model_comparison"]
        .query("wheel == 'GLOBAL'")
        .set_index(["split", "model_name"])
    )
    assert metrics.rmse["train", model] <= 0.9 * metrics.rmse["train", "zero_baseline"]
    assert metrics.mae["test", model] <= 0.9 * metrics.mae["test", "zero_baseline"]
    importances = (
        results["wear_feature_importance"]
        .query("model_name == @model")
        .set_index("feature")
        .importance
    )
    wear_features = [*per_wheel("tire_wear"), "tire_wear_avg", "tire_wear_max"]
    assert (
        importances[
            [*wear_features, "tire_stress_index", "speed_kmh", "speed_ms", "downforce"]
        ].sum()
        >= 0.45
    )


def test_published_lap_predictions_come_from_best_model(results):
    laps = results["lap_time_model_run"]
    best_metrics = results["lap_model_comparison"].query("is_best")
    mae = (
        (laps.predicted_lap_time_sec - laps.actual_lap_time_sec)
        .abs()
        .groupby(laps["split"])
        .mean()
    )
    assert set(laps.model_name) == set(best_metrics.model_name) <= set(TREE_MODELS)
    assert mae.to_dict() == pytest.approx(best_metrics.set_index("split").mae.to_dict())


def test_published_wear_predictions_come_from_best_model(results):
    events = results["tire_wear_model_run"]
    best_metrics = results["wear_model_comparison"].query(
        "is_best and wheel == 'GLOBAL'"
    )
    errors = (
        sum(
            (events[f"predicted_delta_{wheel}"] - events[f"actual_delta_{wheel}"]).abs()
            for wheel in WHEELS
        )
        / 4
    )
    assert set(events.model_name) == set(best_metrics.model_name) <= set(TREE_MODELS)
    assert errors.groupby(events["split"]).mean().to_dict() == pytest.approx(
        best_metrics.set_index("split").mae.to_dict()
    )
