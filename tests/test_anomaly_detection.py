import numpy as np
import pytest

from kerbline.lake.silver import bronze_to_silver
from kerbline.ml.anomaly.calibration import Calibration
from kerbline.ml.anomaly.detector import run_detection
from kerbline.ml.anomaly.forest import IsolationForest
from kerbline.ml.dataset.queries import ml_dataset_build
from kerbline.operators.reshape import create_small_table
from tests.support.compare import assert_matches_reference_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def detection(spark, medium_data, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("detection"))
    return output_dir, run_detection(ml_dataset_build(spark, medium_data), output_dir)


def make_points_df(spark, matrix):
    return create_small_table(
        spark, list(enumerate(matrix.tolist())), "id int, point array<double>"
    )


def test_isolation_forest_detects_held_out_outliers_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    train_df = make_points_df(spark, rng.normal(size=(1000, 4)))
    forest = IsolationForest.fit(train_df, "id", "point", trees=40)
    assert forest.trees.num_rows == 40
    assert forest.trees.equals(
        IsolationForest.fit(train_df.repartition(5), "id", "point", trees=40).trees
    )

    test_df = make_points_df(
        spark,
        np.vstack([rng.normal(size=(200, 4)), rng.choice([-5.0, 5.0], size=(10, 4))]),
    )
    scores = np.array(
        [
            row[0]
            for row in test_df.orderBy("id").select(forest.score("point")).collect()
        ]
    )
    assert np.median(scores[:200]) < 0.5 < 0.6 < scores[200:].min()
    assert scores[:200].max() < scores[200:].min()


@pytest.mark.parametrize("shape", [(1, 2), (30, 2), (30, 0)])
def test_identical_points_get_equal_scores(spark, shape):
    df = make_points_df(spark, np.ones(shape))
    ((score,),) = set(
        df.select(
            IsolationForest.fit(df, "id", "point", trees=3).score("point")
        ).collect()
    )
    assert 0 < score <= 1


def test_calibration_falls_back_to_train_split(spark):
    scored_df = create_small_table(
        spark,
        [("train", float(raw)) for raw in range(101)] + [("test", 500.0)],
        "split string, raw double",
    )
    graded_df = Calibration.fit(scored_df, "raw").grade(
        scored_df.where("raw IN (89, 90, 95, 99, 500)"), "raw"
    )
    assert collect_sorted_rows(
        graded_df, "anomaly_score", "anomaly_label", "anomaly_severity"
    ) == [
        (0.89, 0, "NORMAL"),
        (0.9, 0, "LOW"),
        (0.95, 0, "MEDIUM"),
        (0.99, 1, "HIGH"),
        (1.0, 1, "HIGH"),
    ]


def test_labels_and_severities_match_expected_proportions(detection):
    summary = {row["split"]: row for row in detection[1]["anomaly_summary"].collect()}
    assert summary["train"].anomaly_rate == pytest.approx(0.05, abs=0.01)
    validation = summary["validation"]
    rates = [
        validation[f"{level}_count"] / validation.total_records
        for level in ("normal", "low", "medium", "high")
    ]
    assert rates == pytest.approx([0.90, 0.05, 0.04, 0.01], abs=0.01)


def test_scores_are_consistent_with_labels_severities_and_baseline(
    detection, medium_data
):
    anomalies_df = detection[1]["anomalies"]
    scores = anomalies_df.toPandas().sort_values("isolation_score")
    severity = scores.anomaly_severity.map(
        {"NORMAL": 0, "LOW": 1, "MEDIUM": 2, "HIGH": 3}
    )
    assert all(
        column.is_monotonic_increasing
        for column in (scores.anomaly_score, scores.anomaly_label, severity)
    )
    medians = (
        scores[scores["split"] == "train"]
        .groupby("anomaly_label")
        .baseline_z_score.median()
    )
    assert medians[1] > medians[0]
    baseline_df = anomalies_df.select(
        "event_id", "session_id", "split", "baseline_z_score", "baseline_label"
    )
    assert_matches_reference_sql(baseline_df, "zscore_anomaly_scores", medium_data)
