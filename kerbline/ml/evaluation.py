"""Evaluate models on each split and select the best by validation error."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.expressions import literal, aliased_columns
from kerbline.ml.regression import Baseline, Ensemble, predicted
from kerbline.operators.reshape import explode_variants, create_small_table

METRICS = {
    "row_count": "count(*)",
    "mae": "avg(abs(error))",
    "rmse": "sqrt(avg(error * error))",
    "r2": "if(var_pop(actual) <= 1e-9, 1D, 1 - avg(error * error) / var_pop(actual))",
    "mape": "100 * avg(abs(try_divide(error, actual)))",
}


def measure(
    df: DataFrame, models: Sequence[Baseline | Ensemble], targets: Sequence[str]
) -> DataFrame:
    """Compute regression metrics per model_name, split and target in a single pass."""
    model_target_pairs, error_variants = [], []
    for model in models:
        column_renames = {
            predicted(target): f"{model.name}_{target}" for target in targets
        }
        df = model.predict(df).withColumnsRenamed(column_renames)
        for target, prediction_column in zip(
            targets, column_renames.values(), strict=True
        ):
            error_variants.append(
                {
                    "place": literal(len(model_target_pairs)),
                    "actual": target,
                    "error": f"{prediction_column} - {target}",
                }
            )
            model_target_pairs.append((model.name, target))
    # Each row is exploded once per model and target, so attach their names only after aggregating.
    metrics_df = (
        explode_variants(df, ["split"], error_variants)
        .groupBy("place", "split")
        .agg(*aliased_columns(METRICS))
    )
    pair_expr = f"{literal(model_target_pairs)}[place]"
    return metrics_df.selectExpr(
        f"{pair_expr}[0] AS model_name", "split", f"{pair_expr}[1] AS target", *METRICS
    )


@dataclass(frozen=True)
class ModelComparison:
    """The fitted models, the best model, and a metrics table with an `is_best` flag."""

    models: Sequence[Baseline | Ensemble]
    best: Baseline | Ensemble
    metrics: DataFrame

    @property
    def ensembles(self) -> list[Ensemble]:
        return [model for model in self.models if isinstance(model, Ensemble)]


def evaluate_models(
    df: DataFrame, models: Sequence[Baseline | Ensemble], targets: Sequence[str]
) -> ModelComparison:
    """Evaluate the models and select the one with the lowest validation MAE summed over all targets.

    Ties, including when the validation split is empty, go to the model listed first.
    """
    metrics_df = measure(df, models, targets)
    metric_rows = metrics_df.orderBy("model_name", "split", "target").collect()

    def sum_validation_mae(model: Baseline | Ensemble) -> float:
        return sum(
            row.mae
            for row in metric_rows
            if row.model_name == model.name and row.split == "validation"
        )

    best_model = min(models, key=sum_validation_mae)
    local_metrics_df = create_small_table(
        df.sparkSession, metric_rows, metrics_df.schema.toDDL()
    )
    return ModelComparison(
        models,
        best_model,
        local_metrics_df.withColumn("is_best", F.col("model_name") == best_model.name),
    )
