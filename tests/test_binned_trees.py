"""Test the binned trees used for large tables on a synthetic dataset small enough to compare against Spark ML."""

import numpy as np
import pytest

from kerbline.ml.regression import fit_ensembles, load_model, predicted
from kerbline.ml.scaling import Scaler
from kerbline.sources.folders import materialize

SCALERS = [
    Scaler(feature, 0.0, 0.0, 1.0)
    for feature in ("load", "heat", "gear", "noise", "fixed")
]
TARGETS = ["front", "rear"]
FOREST = {"random_forest": {"numTrees": 40, "maxDepth": 5, "seed": 42}}
BOOSTING = {
    "gradient_boosting": {"maxIter": 22, "maxDepth": 3, "stepSize": 0.1, "seed": 42}
}


def training_df(spark):
    feature_exprs = (
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}"
        for name in ("load", "heat", "noise")
    )
    df = spark.range(3000, numPartitions=2).selectExpr(
        "id", *feature_exprs, "double(id % 7) AS gear", "1D AS fixed"
    )
    return materialize(
        df.selectExpr(
            "*", "5 * load * load + heat AS front", "4 * load * heat - gear / 5 AS rear"
        )
    )


def fit(rows, params, targets=TARGETS):
    (model,) = fit_ensembles(rows, ["id"], SCALERS, targets, params)
    return model


def predictions(model, rows):
    return np.array(
        sorted(
            model.predict(rows).select("id", *map(predicted, model.targets)).collect()
        )
    )[:, 1:]


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data in a session that uses binned trees regardless of table size."""
    session = spark.newSession()
    session.conf.set("spark.kerbline.binnedTreeRows", "0")
    return training_df(session)


@pytest.fixture(scope="module")
def boosted(spark, rows):
    return fit(rows, BOOSTING), fit(training_df(spark), BOOSTING)


@pytest.fixture(scope="module")
def forest(rows):
    return fit(rows, FOREST)


def test_additional_targets_do_not_add_spark_jobs(spark, rows):
    sc, job_counts = spark.sparkContext, []
    for targets in (TARGETS[:1], TARGETS):
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"fit of {len(targets)}")
        fit(
            rows,
            {"gradient_boosting": {"maxIter": 2, "maxDepth": 2, "seed": 42}},
            targets,
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert job_counts[0] == job_counts[1] > 0


def test_boosting_predictions_match_spark_ml(rows, boosted):
    binned_model, spark_ml_model = boosted
    assert type(binned_model) is not type(spark_ml_model)
    assert predictions(binned_model, rows) == pytest.approx(
        predictions(spark_ml_model, rows), abs=1e-7
    )


def test_null_target_raises_value_error(rows):
    with pytest.raises(ValueError, match="finite targets"):
        fit(rows.selectExpr("*", "if(id = 5, NULL, front) AS gappy"), FOREST, ["gappy"])


def test_feature_importances_are_normalized_error_reductions(boosted, forest):
    binned_model, spark_ml_model = boosted
    assert type(binned_model) is not type(spark_ml_model)
    assert binned_model.importances() == pytest.approx(
        spark_ml_model.importances(), abs=1e-7
    )
    importances = forest.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        importances["load"]
        > importances["heat"]
        > importances["noise"]
        > importances["fixed"]
        == 0
    )


def test_multi_output_forest_is_comparable_to_per_target_forests_and_partition_invariant(
    spark, rows, forest
):
    spark_ml_model = fit(training_df(spark), FOREST)
    y_true = np.array(rows.orderBy("id").select(*TARGETS).collect())
    assert type(forest) is not type(spark_ml_model)
    maes = [
        np.abs(predictions(model, rows) - y_true).mean()
        for model in (forest, spark_ml_model)
    ]
    assert maes[0] < 1.15 * maes[1]
    assert fit(rows.repartition(5), FOREST) == forest


def test_reloaded_forest_predictions_are_unchanged_and_within_target_range(
    spark, rows, forest, tmp_path
):
    forest.save(spark, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    y_true = np.array(rows.select(*TARGETS).collect())
    y_pred = predictions(loaded_model, rows)
    assert loaded_model == forest and (y_pred == predictions(forest, rows)).all()
    assert (y_true.min(axis=0) <= y_pred).all() and (y_pred <= y_true.max(axis=0)).all()
