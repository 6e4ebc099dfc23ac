"""Train, compare and apply lap-time models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbline.functions.expressions import derive_columns, literal
from kerbline.lake.layout import LAP_KEY
from kerbline.ml.evaluation import ModelComparison, evaluate_models
from kerbline.ml.laps.features import FEATURES, TARGET, build_lap_table, summarize_laps
from kerbline.ml.regression import (
    MODEL_VERSION,
    TREE_SETTINGS,
    Baseline,
    Ensemble,
    fit_ensembles,
    build_importance_table,
    predicted,
)
from kerbline.ml.scaling import Scaler, fit_median_scalers
from kerbline.ml.split import (
    DEFAULT_SHARES,
    Shares,
    summarize_splits,
    filter_train_rows,
    with_split,
)
from kerbline.operators.reshape import explode_variants
from kerbline.sources.folders import materialize, write_and_reload_tables

ROUNDING_TOLERANCE = 1e-11


def prepare_laps(
    silver: DataFrame, shares: Shares = DEFAULT_SHARES, causal: bool = False
) -> DataFrame:
    """Build the lap table and assign splits in session, car and lap order."""
    laps = materialize(build_lap_table(materialize(summarize_laps(silver)), causal))
    return with_split(laps, LAP_KEY, shares, keep_test=True)


def fit_lap_scalers(laps: DataFrame) -> list[Scaler]:
    """Fit scalers on the training laps.

    Most features are averages, so any that vary only by floating-point error are treated as constant.
    """
    scalers = fit_median_scalers(filter_train_rows(laps), FEATURES)
    return [
        (
            scaler
            if scaler.std > ROUNDING_TOLERANCE * abs(scaler.mean)
            else scaler._replace(std=0.0)
        )
        for scaler in scalers
    ]


def scale_features(laps: DataFrame) -> DataFrame:
    """Return one row per lap and feature, imputed and standardized with training set statistics."""
    scalers = fit_lap_scalers(laps)
    feature_variants = [
        {
            "feature": literal(scaler.feature),
            "split": "split",
            "train_median": literal(scaler.fill),
            "scaled_value": scaler.scaled(),
        }
        for scaler in scalers
    ]
    schema_placeholder = {
        "feature": "''",
        "split": "split",
        "train_median": "0D",
        "scaled_value": "0D",
    }
    return (
        explode_variants(laps, LAP_KEY, feature_variants)
        if feature_variants
        else explode_variants(laps.limit(0), LAP_KEY, [schema_placeholder])
    )


def fit_baselines(laps: DataFrame) -> list[Baseline]:
    """Fit two baselines: the mean training lap time and the car's previous lap time."""
    target_means = {
        TARGET: filter_train_rows(laps)
        .selectExpr(f"coalesce(avg({TARGET}), 0D)")
        .first()[0]
    }
    return [
        Baseline("mean_baseline", target_means, {}),
        Baseline(
            "previous_lap_baseline", target_means, {TARGET: "previous_lap_time_sec"}
        ),
    ]


def fit_trees(
    laps: DataFrame, settings: Mapping[str, Mapping] = TREE_SETTINGS
) -> list[Ensemble]:
    return fit_ensembles(
        filter_train_rows(laps), LAP_KEY, fit_lap_scalers(laps), [TARGET], settings
    )


def compare_models(
    laps: DataFrame, settings: Mapping[str, Mapping] = TREE_SETTINGS
) -> ModelComparison:
    return evaluate_models(
        laps, [*fit_baselines(laps), *fit_trees(laps, settings)], [TARGET]
    )


def predict_laps(laps: DataFrame, model: Baseline | Ensemble) -> DataFrame:
    """Return the actual time, predicted time and prediction error for each lap."""
    error_expr = f"{predicted(TARGET)} - {TARGET}"
    return model.predict(laps).selectExpr(
        *LAP_KEY,
        "lap_id",
        "split",
        f"{TARGET} AS actual_lap_time_sec",
        predicted(TARGET),
        f"{error_expr} AS prediction_error_sec",
        f"abs({error_expr}) AS absolute_error_sec",
        f"{literal(model.name)} AS model_name",
    )


def run_lap_models(
    silver: DataFrame,
    output_dir: str,
    shares: Shares = DEFAULT_SHARES,
    settings: Mapping[str, Mapping] = TREE_SETTINGS,
) -> dict[str, DataFrame]:
    """Train the lap-time models and save the best one.

    Overwrite and return the `predictions`, `metrics`, `importances` and `splits` tables.
    """
    laps = prepare_laps(silver, shares)
    comparison = compare_models(laps, settings)
    audit_columns = {
        "model_version": literal(MODEL_VERSION),
        "predicted_at": "current_timestamp()",
    }
    tables = {
        "predictions": derive_columns(
            predict_laps(laps, comparison.best), audit_columns
        ),
        "metrics": comparison.metrics.drop("target"),
        "importances": build_importance_table(laps.sparkSession, comparison.ensembles),
        "splits": summarize_splits(laps, "lap_start_ts"),
    }
    tables = write_and_reload_tables(tables, output_dir)
    comparison.best.save(
        laps.sparkSession,
        output_dir,
        {"splits": tables["splits"].toArrow().to_pylist()},
    )
    return tables
