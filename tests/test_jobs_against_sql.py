"""Compare each job with its reference SQL, if any, on sample, edge-case and empty data."""

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from partwise.jobs import all_jobs
from partwise.plans.explain import plan_text
from tests.helpers import assert_matches_sql

JOBS = all_jobs()


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Yield futures for the selected jobs, run concurrently to save time and verify isolation."""
    tests = (test for test in request.session.items if test.module is request.module)
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(3) as pool:
        yield {name: pool.submit(JOBS[name], spark, data_dir) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(started, data_dir, name):
    result_df = started[name].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_text(result_df, "simple")
    )
    assert_matches_sql(result_df, data_dir, get_reference_sql(name))
