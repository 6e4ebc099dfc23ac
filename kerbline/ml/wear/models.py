"""Train, compare and apply per-wheel tire wear models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from kerbline.functions.expressions import derive_columns, literal, aliased_columns
from kerbline.functions.wheels import WHEELS, per_wheel
from kerbline.lake.layout import CAR_KEY, TIME_ORDER
from kerbline.ml.evaluation import ModelComparison, evaluate_models
from kerbline.ml.regression import (
    MODEL_VERSION,
    TREE_SETTINGS,
    Baseline,
    Ensemble,
    fit_ensembles,
    build_importance_table,
    predicted,
)
from kerbline.ml.scaling import fit_median_scalers
from kerbline.ml.split import (
    DEFAULT_SHARES,
    Shares,
    summarize_splits,
    filter_train_rows,
    with_split,
)
from kerbline.ml.wear.features import (
    FEATURES,
    HORIZON_EVENTS,
    TARGETS,
    build_pairing_report,
    build_wear_table,
)
from kerbline.ml.wear.inspection import run_inspection
from kerbline.sources.folders import materialize, publish, write_and_reload_tables

_ZERO_WEAR_DELTAS = dict.fromkeys(TARGETS, 0.0)
BASELINES = (
    Baseline("zero_baseline", _ZERO_WEAR_DELTAS, {}),
    Baseline(
        "previous_delta_baseline",
        _ZERO_WEAR_DELTAS,
        dict(zip(TARGETS, per_wheel("previous_wear_delta"), strict=True)),
    ),
)

# Per-wheel conditions that flag predictions that are physically impossible between tire changes.
PLAUSIBILITY_CHECKS = {
    "negative_deltas": "predicted_delta_{wheel} < 0",
    "wear_below_zero": "predicted_wear_{wheel} < 0",
    "wear_above_full": "predicted_wear_{wheel} > 100",
}


def prepare_wear(
    silver: DataFrame,
    horizon: int = HORIZON_EVENTS,
    split_ratios: Shares = DEFAULT_SHARES,
) -> DataFrame:
    """Build the wear dataset from a materialized Silver table and assign splits in session and time order."""
    return with_split(
        materialize(build_wear_table(silver, horizon)),
        ("session_id", *TIME_ORDER),
        split_ratios,
        keep_test=True,
    )


def fit_trees(
    df: DataFrame, settings: Mapping[str, Mapping] = TREE_SETTINGS
) -> list[Ensemble]:
    train_df = filter_train_rows(df)
    return fit_ensembles(
        train_df,
        ["event_id"],
        fit_median_scalers(train_df, FEATURES),
        TARGETS,
        settings,
    )


def compare_models(
    df: DataFrame, settings: Mapping[str, Mapping] = TREE_SETTINGS
) -> ModelComparison:
    return evaluate_models(df, [*BASELINES, *fit_trees(df, settings)], TARGETS)


def summarize_metrics_by_wheel(metrics: DataFrame) -> DataFrame:
    """Convert per-target metrics to per-wheel metrics, adding the unweighted mean of all four as wheel GLOBAL."""
    target_to_wheel = literal(
        {target: wheel.upper() for target, wheel in zip(TARGETS, WHEELS, strict=True)}
    )
    agg_exprs = {
        "row_count": "max(row_count)",
        **{metric: f"avg({metric})" for metric in ("mae", "rmse", "r2")},
    }
    if "is_best" in metrics.columns:
        agg_exprs["is_best"] = "every(is_best)"
    exploded_df = metrics.selectExpr(
        "*", f"explode(array({target_to_wheel}[target], 'GLOBAL')) AS wheel"
    )
    return exploded_df.groupBy("model_name", "split", "wheel").agg(
        *aliased_columns(agg_exprs)
    )


def _count_wheels(conditions: list[str]) -> str:
    return " + ".join(
        f"int({condition.format(wheel=wheel)})"
        for condition in conditions
        for wheel in WHEELS
    )


def wheel_columns(*prefixes: str) -> list[Column]:
    """Return the requested prediction output columns for each of the four wheels."""
    expr_templates = {
        "current_wear": "tire_wear_{wheel}",
        "actual_delta": "future_wear_delta_{wheel}",
        "predicted_delta": predicted("future_wear_delta_{wheel}"),
        "predicted_wear": "tire_wear_{wheel} + "
        + predicted("future_wear_delta_{wheel}"),
    }
    return aliased_columns(
        {
            f"{prefix}_{wheel}": expr_templates[prefix].format(wheel=wheel)
            for prefix in prefixes
            for wheel in WHEELS
        }
    )


def predict_wear(df: DataFrame, model: Baseline | Ensemble) -> DataFrame:
    """Return predicted and actual wear for each wheel. Implausible predictions are counted, not clipped."""
    columns = wheel_columns(
        "current_wear", "actual_delta", "predicted_delta", "predicted_wear"
    )
    predictions_df = model.predict(df).select("event_id", *CAR_KEY, "split", *columns)
    return derive_columns(
        predictions_df,
        {
            "out_of_bounds_count": _count_wheels(list(PLAUSIBILITY_CHECKS.values())),
            "model_name": literal(model.name),
        },
    )


def implausible_predictions(predictions: DataFrame) -> DataFrame:
    """Count the wheel predictions that fail each plausibility check, per split."""
    count_exprs = {
        name: f"sum({_count_wheels([condition])})"
        for name, condition in PLAUSIBILITY_CHECKS.items()
    }
    return predictions.groupBy("split").agg(*aliased_columns(count_exprs))


def run_wear_models(
    silver: DataFrame,
    output_dir: str,
    horizon: int = HORIZON_EVENTS,
    split_ratios: Shares = DEFAULT_SHARES,
    settings: Mapping[str, Mapping] = TREE_SETTINGS,
) -> dict[str, DataFrame]:
    """Inspect a materialized Silver table, save the best model, and overwrite and return predictions and reports."""
    tables = run_inspection(silver, output_dir, horizon)
    wear_df = prepare_wear(silver, horizon, split_ratios)
    comparison = compare_models(wear_df, settings)
    audit_columns = {
        "model_version": literal(MODEL_VERSION),
        "predicted_at": "current_timestamp()",
    }
    tables["predictions"] = publish(
        derive_columns(predict_wear(wear_df, comparison.best), audit_columns),
        output_dir,
        "predictions",
    )
    reports = {
        "metrics": summarize_metrics_by_wheel(comparison.metrics),
        "importances": build_importance_table(
            wear_df.sparkSession, comparison.ensembles
        ),
        "implausible_predictions": implausible_predictions(tables["predictions"]),
        "pairing": build_pairing_report(silver, horizon),
        "splits": summarize_splits(wear_df),
    }
    tables |= write_and_reload_tables(reports, output_dir)
    comparison.best.save(
        wear_df.sparkSession,
        output_dir,
        {"horizon": horizon, "splits": tables["splits"].toArrow().to_pylist()},
    )
    return tables
