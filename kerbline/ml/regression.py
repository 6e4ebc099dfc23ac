"""Baseline and tree ensemble regressors for one or more targets, with a common predict/save/load interface."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.expressions import derive_columns, literal
from kerbline.ml.binned_trees import (
    Tree,
    AdditiveTreeModel,
    supports_settings,
    fit_tree_models,
)
from kerbline.ml.scaling import Scaler
from kerbline.operators.reshape import create_small_table
from kerbline.session import concurrently
from kerbline.sources.folders import read_settings, create_temp_folder, write_settings

MODEL_VERSION = "1.0.0"

ESTIMATORS = {"random_forest": RandomForestRegressor, "gradient_boosting": GBTRegressor}
MODELS = {
    "random_forest": RandomForestRegressionModel,
    "gradient_boosting": GBTRegressionModel,
}

FOREST_DEPTH = 6

# Hyperparameters for each estimator. Both minimize squared error.
TREE_SETTINGS = {
    "random_forest": {"numTrees": 100, "maxDepth": FOREST_DEPTH, "seed": 42},
    "gradient_boosting": {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "seed": 42},
}

# Tree training makes hundreds of passes, so use few partitions for small tables to limit task overhead.
SMALL_TASK_ROWS = 40_000
SMALL_TASKS = 8
LARGE_TASK_ROWS = 1_000_000

# Config key for the training row count above which `binned_trees` is used (default: SMALL_TASKS * SMALL_TASK_ROWS).
BINNED_ROWS_SETTING = "spark.kerbline.binnedTreeRows"


def with_forest_depth(max_depth: int) -> dict[str, dict[str, object]]:
    """Return the default settings with the random forest's maximum depth overridden.

    Spark supports depths up to 30; training time and model size double with each level.
    """
    return TREE_SETTINGS | {
        "random_forest": TREE_SETTINGS["random_forest"] | {"maxDepth": max_depth}
    }


def predicted(target: str) -> str:
    """Return the prediction column name that all models use for `target`."""
    return f"predicted_{target}"


@dataclass(frozen=True)
class Baseline:
    """Predicts each target from a column, falling back to a constant if the column is null or not configured."""

    name: str
    constants: Mapping[str, float]
    columns: Mapping[str, str]

    @property
    def targets(self) -> list[str]:
        return list(self.constants)

    def predict(self, df: DataFrame) -> DataFrame:
        prediction_exprs = {
            predicted(
                target
            ): f"coalesce({self.columns.get(target, 'NULL')}, {literal(constant)})"
            for target, constant in self.constants.items()
        }
        return derive_columns(df, prediction_exprs)

    def save(
        self, spark: SparkSession, model_dir: str, notes: Mapping | None = None
    ) -> None:
        model_state = {"constants": self.constants, "columns": self.columns}
        write_settings(
            spark,
            {
                "name": self.name,
                "version": MODEL_VERSION,
                **model_state,
                "notes": notes,
            },
            model_dir,
            "model",
        )


@dataclass(frozen=True)
class Ensemble:
    """One fitted tree ensemble per target, with shared feature scalers."""

    name: str
    settings: Mapping[str, object]
    scalers: Sequence[Scaler]
    models: Mapping[str, Model]

    @property
    def targets(self) -> list[str]:
        return list(self.models)

    def predict(self, df: DataFrame) -> DataFrame:
        df = _with_feature_vector(df, self.scalers)
        for model in self.models.values():
            df = model.transform(df)
        return df.drop("features")

    def importances(self) -> dict[str, float]:
        """Return each feature's importance (share of squared error reduction), averaged over the targets."""
        mean_importances = sum(
            model.featureImportances.toArray() for model in self.models.values()
        ) / len(self.models)
        return {
            scaler.feature: float(importance)
            for scaler, importance in zip(self.scalers, mean_importances, strict=True)
        }

    def save(
        self, spark: SparkSession, model_dir: str, notes: Mapping | None = None
    ) -> None:
        """Save the ensemble. Metadata is written last so an interrupted save is not mistaken for a complete model."""
        save_tasks = {
            target: partial(
                model.write().overwrite().save, f"{model_dir}/model_trees/{target}"
            )
            for target, model in self.models.items()
        }
        concurrently(spark, save_tasks)
        model_state = {
            "settings": self.settings,
            "scalers": self.scalers,
            "targets": self.targets,
        }
        write_settings(
            spark,
            {
                "name": self.name,
                "version": MODEL_VERSION,
                **model_state,
                "notes": notes,
            },
            model_dir,
            "model",
        )


@dataclass(frozen=True)
class BinnedEnsemble(Ensemble):
    """A multi-output ensemble of binned trees, fitted on all targets at once."""

    models: AdditiveTreeModel

    @property
    def targets(self) -> list[str]:
        return self.models.targets

    def predict(self, df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "_sums", self.models.predict(_scaled_feature_exprs(self.scalers))
        )
        prediction_exprs = {
            predicted(target): f"_sums[{index}]"
            for index, target in enumerate(self.targets)
        }
        return derive_columns(df, prediction_exprs).drop("_sums")

    def importances(self) -> dict[str, float]:
        return dict(
            zip(
                (scaler.feature for scaler in self.scalers),
                self.models.importances().tolist(),
                strict=True,
            )
        )

    def save(
        self, spark: SparkSession, model_dir: str, notes: Mapping | None = None
    ) -> None:
        model_state = {
            "settings": self.settings,
            "scalers": self.scalers,
            **vars(self.models),
        }
        write_settings(
            spark,
            {
                "name": self.name,
                "version": MODEL_VERSION,
                **model_state,
                "notes": notes,
            },
            model_dir,
            "model",
        )


def load_model(spark: SparkSession, model_dir: str) -> Baseline | Ensemble:
    """Load a saved model from `model_dir`. Raises FileNotFoundError if none exists."""
    model_state = read_settings(spark, model_dir, "model")
    if model_state["name"] not in MODELS:
        return Baseline(
            model_state["name"], model_state["constants"], model_state["columns"]
        )
    scalers = [Scaler(*scaler) for scaler in model_state["scalers"]]
    if "trees" in model_state:
        tree_model = AdditiveTreeModel(
            model_state["targets"],
            model_state["edges"],
            [Tree(*tree) for tree in model_state["trees"]],
        )
        return BinnedEnsemble(
            model_state["name"], model_state["settings"], scalers, tree_model
        )
    load = MODELS[model_state["name"]].load
    models = concurrently(
        spark,
        {
            target: partial(load, f"{model_dir}/model_trees/{target}")
            for target in model_state["targets"]
        },
    )
    return Ensemble(model_state["name"], model_state["settings"], scalers, models)


def _scaled_feature_exprs(scalers: Sequence[Scaler]) -> list[str]:
    """Return SQL expressions for the scaled features, cast to single precision.

    The cast masks floating-point summation error, which varies with partitioning and could change a tree split.
    """
    return [f"float({scaler.scaled()})" for scaler in scalers]


def _with_feature_vector(df: DataFrame, scalers: Sequence[Scaler]) -> DataFrame:
    features_sql = ", ".join(
        f"double({feature_expr})" for feature_expr in _scaled_feature_exprs(scalers)
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))


def fit_ensembles(
    train_df: DataFrame,
    key_columns: Sequence[str],
    scalers: Sequence[Scaler],
    targets: Sequence[str],
    settings: Mapping[str, Mapping[str, object]],
) -> list[Ensemble]:
    """Fit each ensemble type in `settings` for each target concurrently.

    Large tables use `binned_trees` unless the settings require Spark ML, whose bootstrap sampling depends on
    partitioning and row order. To make its fit reproducible, rows are repartitioned and sorted by
    `key_columns`, which must form a unique key, and the partition count depends only on the row count.
    """
    row_count = train_df.count()
    if row_count == 0:
        raise ValueError("There are no train rows to fit on.")
    is_large = row_count > int(
        train_df.sparkSession.conf.get(
            BINNED_ROWS_SETTING, str(SMALL_TASKS * SMALL_TASK_ROWS)
        )
    )
    if is_large and all(
        supports_settings(name, params) for name, params in settings.items()
    ):
        tree_models = fit_tree_models(
            train_df, key_columns, _scaled_feature_exprs(scalers), targets, settings
        )
        return [
            BinnedEnsemble(name, params, scalers, tree_models[name])
            for name, params in settings.items()
        ]

    sc = train_df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        # Gradient boosting needs a checkpoint directory to truncate its growing lineage.
        sc.setCheckpointDir(create_temp_folder(train_df.sparkSession, "boosting"))
    num_partitions = max(
        min(ceil(row_count / SMALL_TASK_ROWS), SMALL_TASKS),
        ceil(row_count / LARGE_TASK_ROWS),
    )
    partitioned_df = train_df.repartition(
        num_partitions, *key_columns
    ).sortWithinPartitions(*key_columns)
    assembled_df = (
        _with_feature_vector(partitioned_df, scalers)
        .select("features", *targets)
        .persist()
    )

    def fit_model(name: str, target: str) -> Model:
        return ESTIMATORS[name](
            labelCol=target, predictionCol=predicted(target), **settings[name]
        ).fit(assembled_df)

    # Gradient boosting runs many short sequential jobs, so start it first; the forests share the remaining worker.
    model_names = sorted(settings, key=lambda name: name != "gradient_boosting")
    fit_tasks = {
        (name, target): partial(fit_model, name, target)
        for name in model_names
        for target in targets
    }
    try:
        models = concurrently(
            train_df.sparkSession, fit_tasks, at_once=len(targets) + 1
        )
    finally:
        assembled_df.unpersist()
    return [
        Ensemble(
            name, params, scalers, {target: models[name, target] for target in targets}
        )
        for name, params in settings.items()
    ]


def build_importance_table(
    spark: SparkSession, ensembles: Sequence[Ensemble]
) -> DataFrame:
    """Rank each model's features by descending importance, breaking ties by feature name."""
    rows = []
    for ensemble in ensembles:
        ranked_features = sorted(
            ensemble.importances().items(), key=lambda item: (-item[1], item[0])
        )
        rows += [
            (ensemble.name, feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked_features, 1)
        ]
    return create_small_table(
        spark,
        rows,
        "model_name string, feature string, importance double, importance_rank int",
    )
