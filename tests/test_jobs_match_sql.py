"""Compare jobs with their equivalent DuckDB SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, settings
from tillstar.catalog import all_jobs, get_equivalent_sql

JOBS = {name: job for name, job in all_jobs().items() if get_equivalent_sql(job)}

SESSION_CONFS = {
    "shop_dir": {},
    # A time zone with daylight saving and a half-hour offset exposes any use of local time.
    "odd_dir": {**CLUSTER_LIKE_CONF, "spark.sql.session.timeZone": "America/St_Johns"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SESSION_CONFS)
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, as each leaves cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_matches_its_sql
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare_with_sql(job):
        assert_matches_sql(job(spark, data_dir), get_equivalent_sql(job), data_dir)

    with settings(spark, SESSION_CONFS[request.param]), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare_with_sql, JOBS[name]) for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_sql(comparisons, name):
    comparisons[name].result()
