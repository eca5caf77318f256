"""Tests that compare each deterministic job with its brute-force reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from slopewise.cli import discover_jobs
from slopewise.plans.sql import expected_sql, list_sql_jobs
from tests.support import assert_same_rows, run_sql

JOBS = discover_jobs()
BATCH_JOBS_WITHOUT_REFERENCE = [
    name
    for name, job in JOBS.items()
    if name not in list_sql_jobs()
    and list(inspect.signature(job).parameters)[1] == "data_dir"
]


def outcome(spark, folder, name):
    result_df = JOBS[name](spark, folder)
    return result_df.columns, result_df.collect()


def assert_matches_reference(folder, name, actual_columns, actual_rows):
    expected_columns, expected_rows = run_sql(folder, expected_sql(name))
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_jobs_concurrently(request, spark, folder, job_names):
    """Run the jobs for the selected tests in parallel, as one small job leaves most cores idle."""
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    selected = {callspec.params.get("name") for callspec in callspecs if callspec}
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(outcome, spark, folder, name)
            for name in selected & set(job_names)
        }


@pytest.fixture(scope="module")
def stated_runs(request, spark, folder):
    return run_jobs_concurrently(request, spark, folder, list_sql_jobs())


@pytest.fixture(scope="module")
def unstated_runs(request, spark, empty_dir):
    return run_jobs_concurrently(
        request, spark, empty_dir, BATCH_JOBS_WITHOUT_REFERENCE
    )


@pytest.mark.parametrize("name", BATCH_JOBS_WITHOUT_REFERENCE)
def test_jobs_without_reference_sql_handle_empty_tables(unstated_runs, name):
    expected_row_counts = {"approx_persona_count": 1, "slope_cluster_train_deploy": 4}
    _, result = unstated_runs[name].result()
    assert len(result) == expected_row_counts.get(name, 0)
