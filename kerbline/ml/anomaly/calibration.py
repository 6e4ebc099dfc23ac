"""Convert raw anomaly scores to labels, normalized scores in [0, 1] and severity levels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbline.functions.expressions import derive_columns, first_match, literal
from kerbline.functions.numbers import clamp, safe_divide
from kerbline.operators.percentiles import exact_percentiles

# Fraction of training rows labelled anomalous.
CONTAMINATION = 0.05

# Lower threshold of each severity level, as a percentile of the calibration scores.
SEVERITY_PERCENTILES = {"HIGH": 0.99, "MEDIUM": 0.95, "LOW": 0.90}

# Relative tolerance, so a score just below a threshold due to rounding error still meets it.
THRESHOLD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Calibration:
    """Label threshold, min-max normalization bounds and severity thresholds, all in raw score units."""

    label_above: float
    lowest: float
    highest: float
    severity_from: Mapping[str, float]

    @classmethod
    def fit(cls, scored_df: DataFrame, score_col: str) -> Calibration:
        """Fit the label threshold on training rows, and the bounds and severity thresholds on validation rows.

        Falls back to the training rows if the validation split is empty.
        """
        fractions = {
            "label_above": 1 - CONTAMINATION,
            "lowest": 0,
            "highest": 1,
            **SEVERITY_PERCENTILES,
        }
        values_df = scored_df.selectExpr("split", f"{score_col} AS value")
        percentiles_df = exact_percentiles(
            values_df, "split", ["train", "validation"], fractions
        )
        by_split = {row["split"]: row for row in percentiles_df.collect()}
        train_stats = by_split.get("train", dict.fromkeys(fractions, 0.0))
        stats = by_split.get("validation", train_stats)
        return cls(
            train_stats["label_above"],
            stats["lowest"],
            stats["highest"],
            {name: stats[name] for name in SEVERITY_PERCENTILES},
        )

    def grade(self, scored_df: DataFrame, score_col: str) -> DataFrame:
        """Add anomaly_score, anomaly_label and anomaly_severity."""

        def normalize(value: str) -> str:
            return clamp(
                safe_divide(
                    f"{value} - {literal(self.lowest)}",
                    literal(self.highest - self.lowest),
                ),
                0,
                1,
            )

        severity_conditions = {
            name: f"anomaly_score >= {normalize(literal(threshold))} * {literal(1 - THRESHOLD_TOLERANCE)}"
            for name, threshold in self.severity_from.items()
        }
        return derive_columns(
            scored_df,
            {
                "anomaly_score": normalize(score_col),
                "anomaly_label": f"int({score_col} > {literal(self.label_above)})",
            },
            {"anomaly_severity": first_match(severity_conditions, otherwise="NORMAL")},
        )
