"""Registry of the jobs that take a SparkSession and a data directory, keyed by name."""

from __future__ import annotations

import importlib
import inspect

PACKAGES = (
    "lake",
    "quality",
    "stores",
    "streaming",
    "ml",
    "ml.dataset",
    "ml.anomaly",
    "ml.laps",
    "ml.wear",
    "plans",
    "runs",
)

JOBS = {
    name: job
    for module in (
        importlib.import_module(f"kerbline.{package}.queries") for package in PACKAGES
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
