from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ProcessPoolExecutor
from multiprocessing import get_context

import pytest
from pyspark.sql import SparkSession

from kerbline.operators.sequences import CHUNK_ROWS_SETTING
from kerbline.session import build_session
from tests.support.awkward import edge_case_tables
from tests.support.model_jobs import run_model_jobs
from tests.support.samples import write_inputs


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session tuned for many small jobs, with a large UTC offset to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", autouse=True)
def model_jobs(request: pytest.FixtureRequest) -> Iterator[Future | None]:
    """Start fitting the full-size models in the background if their tests are selected, since it takes minutes."""
    has_model_tests = any(
        item.path.name == "test_model_quality.py" for item in request.session.items
    )
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield (
            pool.submit(
                run_model_jobs, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
            )
            if has_model_tests
            else None
        )


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture
def tiny_pieces(spark: SparkSession) -> Iterator[None]:
    """Lower the chunk size so that small groups are split the way skewed groups are at scale."""
    spark.conf.set(CHUNK_ROWS_SETTING, "3")
    yield
    spark.conf.unset(CHUNK_ROWS_SETTING)
