"""Run the six jobs that fit full-size models in a dedicated Spark session."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from types import ModuleType

import pandas as pd

from kerbline.ml.laps import models as lap_models
from kerbline.ml.wear import models as wear_models
from kerbline.session import build_session
from tests.support.jobs import JOBS

JOBS_BY_MODEL_FAMILY = {
    lap_models: (
        "lap_model_comparison",
        "lap_feature_importance",
        "lap_time_model_run",
    ),
    wear_models: (
        "wear_model_comparison",
        "wear_feature_importance",
        "tire_wear_model_run",
    ),
}


def run_model_jobs(data_dir: str) -> dict[str, pd.DataFrame]:
    """Run the model jobs and return their results by job name. Must be called in a new process.

    Jobs in a model family fit the same trees, so the first fit is cached and reused by the other two.
    """
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "5g"}
    spark = build_session(
        "local[*]", spark_conf | {"spark.ui.showConsoleProgress": "false"}
    )
    spark.sparkContext.setLogLevel("ERROR")

    def run_family(model_module: ModuleType) -> dict[str, pd.DataFrame]:
        original_fit = model_module.fit_trees
        cached_models = []

        def fit_once(*args: object) -> list:
            cached_models[:] = cached_models or original_fit(*args)
            return cached_models

        model_module.fit_trees = fit_once
        return {
            name: JOBS[name](spark, data_dir).toArrow().to_pandas()
            for name in JOBS_BY_MODEL_FAMILY[model_module]
        }

    with ThreadPoolExecutor() as pool:
        lap_results, wear_results = pool.map(run_family, JOBS_BY_MODEL_FAMILY)
    spark.stop()
    return lap_results | wear_results
