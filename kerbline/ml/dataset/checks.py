"""Data quality checks to run on a feature table before training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.expressions import derive_columns, literal, aliased_columns
from kerbline.ml.dataset.features import FEATURES, ID_COLUMNS
from kerbline.operators.reshape import unpivot_values, create_small_table
from kerbline.session import concurrently

# Physically plausible (min, max) range for each feature.
BOUNDS = {
    **dict.fromkeys(FEATURES, (0, 100)),
    **dict.fromkeys(("speed_kmh", "rolling_speed_mean_5"), (0, 420)),
    **dict.fromkeys(
        ("tire_temp_avg", "tire_temp_max", "rolling_tire_temp_5"), (-20, 250)
    ),
    "speed_ms": (0, 116.7),
    "acceleration_estimate": (-50, 50),
    "g_force": (0, 10),
    "tire_stress_index": (0, 1000),
    "downforce": (0, 30000),
    "drag_coefficient": (0, 2.5),
    "wind_speed": (0, 200),
    "aero_efficiency": (0, 50),
    "downforce_per_speed": (0, 500),
    "rpm": (0, 22000),
    "torque": (0, 2000),
    "torque_per_rpm": (0, 10),
    "estimated_power_kw": (0, 1500),
    "fuel_level": (0, 150),
    "elapsed_time_sec": (0, 86400),
}
BOUND_TOLERANCE = 0.001

_FEATURE_CHECKS_SCHEMA = """feature string, null_count bigint, min_value double, max_value double,
    below_bound boolean, above_bound boolean, passed boolean"""


@dataclass(frozen=True)
class DatasetCheckResult:
    """Per-feature check results and an error message for every failed check."""

    features: DataFrame
    errors: list[str]

    @property
    def passed(self) -> bool:
        return not self.errors

    def tables(self) -> dict[str, DataFrame]:
        verdict_df = create_small_table(
            self.features.sparkSession,
            [(self.passed, self.errors)],
            "passed boolean, errors array<string>",
        )
        return {"feature_checks": self.features, "verdict": verdict_df}


def check_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's null count, minimum and maximum, and flag bounds violations."""
    unpivoted_df = unpivot_values(
        df, (f"nanvl(double({feature}), NULL)" for feature in features)
    )
    aggregations = {
        "feature": f"{literal(features)}[place]",
        "null_count": "count_if(value IS NULL)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    bounds = f"{literal({feature: tuple(map(float, BOUNDS[feature])) for feature in features})}[feature]"
    return derive_columns(
        unpivoted_df.groupBy("place").agg(*aliased_columns(aggregations)).drop("place"),
        {
            "below_bound": f"coalesce(min_value < {bounds}[0] - {BOUND_TOLERANCE}D, false)",
            "above_bound": f"coalesce(max_value > {bounds}[1] + {BOUND_TOLERANCE}D, false)",
        },
        {"passed": "null_count = 0 AND NOT below_bound AND NOT above_bound"},
    )


def find_out_of_order_sessions(df: DataFrame) -> DataFrame:
    """Return the sessions where event_ts decreases between consecutive rows in file order.

    Rows are compared only within the same input file and partition, which bounds the window size for any session.
    """
    file_split_id = F.xxhash64(F.spark_partition_id(), F.input_file_name()).alias(
        "stretch"
    )
    indexed_df = df.select(
        "session_id",
        "event_ts",
        file_split_id,
        F.monotonically_increasing_id().alias("row"),
    )
    lagged_df = derive_columns(
        indexed_df,
        {
            "previous_ts": "lag(event_ts) OVER (PARTITION BY session_id, stretch ORDER BY row)"
        },
    )
    return lagged_df.filter("event_ts < previous_ts").select("session_id").distinct()


def check_dataset(df: DataFrame) -> DatasetCheckResult:
    """Validate a materialized feature table. Within each file, a session's rows should be in time order."""
    spark = df.sparkSession
    errors = [
        f"Column {name} is missing"
        for name in (*ID_COLUMNS, *FEATURES)
        if name not in df.columns
    ]
    present_features = [feature for feature in FEATURES if feature in df.columns]

    checks = {"empty": df.isEmpty}
    if present_features:
        checks["features"] = check_features(df, present_features).collect
    if "event_id" in df.columns:
        checks["repeated"] = df.groupBy("event_id").count().filter("count > 1").count
    if {"session_id", "event_ts"} <= set(df.columns):
        checks["backward"] = find_out_of_order_sessions(df).count
    results = concurrently(spark, checks)

    if results["empty"]:
        errors.append("The table is empty")
    if results.get("repeated"):
        errors.append(f"{results['repeated']} event ids occur more than once")
    if results.get("backward"):
        errors.append(f"Time runs backwards in {results['backward']} sessions")
    feature_stats = sorted(results.get("features", []))
    for stats in feature_stats:
        if stats.null_count:
            errors.append(f"{stats.feature} is null in {stats.null_count} rows")
        if stats.below_bound or stats.above_bound:
            low, high = BOUNDS[stats.feature]
            errors.append(
                f"{stats.feature} spans {stats.min_value}..{stats.max_value}, beyond {low}..{high}"
            )
    return DatasetCheckResult(
        create_small_table(spark, feature_stats, _FEATURE_CHECKS_SCHEMA), errors
    )
