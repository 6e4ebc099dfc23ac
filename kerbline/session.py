"""Spark session setup and the configuration that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

# Required for correctness: a JSON object may contain duplicate keys, in which case the last value is used.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Performance tuning only. Externally created sessions may benefit from these too.
PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single race or run can dominate a table, so joins on those keys must split skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size. Wide rule tables run several times faster in smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Constraint propagation over those rule tables often takes longer than a micro-batch and prunes nothing.
    "spark.sql.constraintPropagation.enabled": "false",
}

# The subset of PREFERRED_SETTINGS that every job over wide rows should use.
JOB_SETTINGS = (
    "spark.sql.codegen.hugeMethodLimit",
    "spark.sql.constraintPropagation.enabled",
)

# Event tables are partitioned by session, and by default Spark lists each partition in a separate task.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session configured for these jobs. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("kerbline").config(
        map={**PREFERRED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = configure(builder.getOrCreate())
    spark.conf.set(LISTING_PARALLELISM_KEY, get_target_parallelism(spark))
    return spark


def tuned(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to apply `JOB_SETTINGS` and listing parallelism while it runs, unless they are already set."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> Result:
        defaults = {key: PREFERRED_SETTINGS[key] for key in JOB_SETTINGS} | {
            LISTING_PARALLELISM_KEY: get_target_parallelism(spark)
        }
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in missing_keys:
                spark.conf.set(key, defaults[key])
            return job(spark, *args, **kwargs)
        finally:
            for key in missing_keys:
                spark.conf.unset(key)

    return wrapper


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide transformation."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]], at_once: int = 8
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
