"""Check that every job with a reference SQL query matches DuckDB's result for that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from navledger.cli import find_jobs
from tests.sql_comparison import assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module")
def runs(spark, request):
    """Submit each selected test's job and yield the futures, keyed by test name.

    Jobs run concurrently because a single job on small tables leaves most cores idle.
    """

    def run_job(job, data_dir):
        result_df = job(spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            job, fixture_name = (
                test.callspec.params["job"],
                test.callspec.params["data"],
            )
            futures[test.name] = pool.submit(
                run_job, job, request.getfixturevalue(fixture_name)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [job for job in find_jobs().values() if get_reference_sql(job)]
)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(runs, request, data, job):
    rows, plan = runs[request.node.name].result()
    assert_matches_sql(rows, get_reference_sql(job), request.getfixturevalue(data))
    assert (
        len(rows) > 0 or data == "empty_dir"
    ), "the comparison should not be an empty one"
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
