"""Compare every job that can be expressed in SQL against its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbline.definitions import statements
from kerbline.operators.sequences import CHUNK_ROWS_SETTING
from tests.support.compare import assert_matches_reference_sql
from tests.support.jobs import JOBS

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in statements()]


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_data, awkward_data):
    """Yield futures for the selected comparisons, run concurrently because jobs on small tables are mostly idle."""
    chunked_session = spark.newSession()
    chunked_session.conf.set(CHUNK_ROWS_SETTING, "3")
    inputs = {
        "tables": (spark, medium_data),
        "awkward rows in cut groups": (chunked_session, awkward_data),
    }

    def run_comparison(name, on):
        session, data_dir = inputs[on]
        assert_matches_reference_sql(JOBS[name](session, data_dir), name, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["on"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "on"),
    [*((name, "tables") for name in JOBS_WITH_REFERENCE_SQL)],
)
def test_job_matches_reference_sql(comparisons, name, on):
    comparisons[name, on].result()
