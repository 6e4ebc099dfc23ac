"""Fit, apply, save and load the anomaly detector."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.expressions import derive_columns, literal, aliased_columns
from kerbline.ml.anomaly.calibration import Calibration
from kerbline.ml.anomaly.deviations import fit_nonconstant_scalers, with_z_scores
from kerbline.ml.anomaly.forest import IsolationForest
from kerbline.ml.dataset.features import ID_COLUMNS
from kerbline.ml.scaling import Scaler
from kerbline.sources.folders import materialize, publish, read_settings, write_settings

MODEL_VERSION = "1.0.0"
_RAW_SCORE_COLUMNS = (
    "isolation_score",
    "contributing_signals",
    "baseline_z_score",
    "baseline_label",
)


@dataclass(frozen=True)
class Detector:
    scalers: Sequence[Scaler]
    forest: IsolationForest
    calibration: Calibration

    def score(self, features: DataFrame) -> DataFrame:
        """Add the forest's score, label and severity, the contributing signals and the z-score baseline."""
        return self.calibration.grade(
            _with_raw_scores(features, self.scalers, self.forest), "isolation_score"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        components = {
            "scalers": self.scalers,
            "trees": self.forest.trees.to_pylist(),
            "calibration": asdict(self.calibration),
        }
        write_settings(
            spark, {"version": MODEL_VERSION, **components}, folder, "detector"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Detector:
        saved = read_settings(spark, folder, "detector")
        forest = IsolationForest(pa.Table.from_pylist(saved["trees"]))
        return cls(
            [Scaler(*scaler) for scaler in saved["scalers"]],
            forest,
            Calibration(**saved["calibration"]),
        )


def _with_raw_scores(
    features: DataFrame, scalers: Sequence[Scaler], forest: IsolationForest
) -> DataFrame:
    z_scores_df = derive_columns(
        with_z_scores(features, scalers),
        {"contributing_signals": "top_signals.feature"},
    )
    return z_scores_df.withColumn("isolation_score", forest.score("z")).drop(
        "z", "top_signals"
    )


def _fit_forest(dataset: DataFrame) -> tuple[list[Scaler], IsolationForest]:
    scalers = fit_nonconstant_scalers(dataset)
    return scalers, IsolationForest.fit(
        with_z_scores(dataset.filter("split = 'train'"), scalers), "event_id", "z"
    )


def fit_detector(dataset: DataFrame) -> Detector:
    """Fit on a materialized dataset's training split and calibrate on its validation split. Test rows are not read."""
    scalers, forest = _fit_forest(dataset)
    scores_df = _with_raw_scores(
        dataset.filter("split != 'test'"), scalers, forest
    ).select("split", "isolation_score")
    return Detector(
        scalers, forest, Calibration.fit(materialize(scores_df), "isolation_score")
    )


def fit_and_score(dataset: DataFrame) -> tuple[Detector, DataFrame]:
    """Fit a detector as in `fit_detector` and score every row.

    Calibration already needs the forest's scores, so scoring all rows in the same pass adds little cost.
    """
    scalers, forest = _fit_forest(dataset)
    scores_df = materialize(
        _with_raw_scores(dataset, scalers, forest).select(
            *ID_COLUMNS, "split", *_RAW_SCORE_COLUMNS
        )
    )
    calibration = Calibration.fit(scores_df, "isolation_score")
    return Detector(scalers, forest, calibration), calibration.grade(
        scores_df, "isolation_score"
    )


def summarize(scored_df: DataFrame) -> DataFrame:
    """Aggregate the forest and baseline anomaly metrics per split."""
    aggregations = {
        "total_records": "count(*)",
        "baseline_anomalies": "sum(baseline_label)",
        "anomaly_count": "sum(anomaly_label)",
        "anomaly_rate": "avg(anomaly_label)",
        **{
            f"{severity.lower()}_count": f"count_if(anomaly_severity = '{severity}')"
            for severity in ("NORMAL", "LOW", "MEDIUM", "HIGH")
        },
    }
    return scored_df.groupBy("split").agg(*aliased_columns(aggregations))


def run_detection(dataset: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Fit and save a detector, then overwrite and return `anomalies` (partitioned by split) and `anomaly_summary`."""
    detector, scored_df = fit_and_score(dataset)
    detector.save(dataset.sparkSession, folder)
    anomalies_df = publish(
        derive_columns(scored_df, {"model_version": literal(MODEL_VERSION)}),
        folder,
        "anomalies",
        ["split"],
    )
    return {
        "anomalies": anomalies_df,
        "anomaly_summary": publish(summarize(anomalies_df), folder, "anomaly_summary"),
    }
