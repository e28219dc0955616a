"""Compare each job's output with its reference SQL query, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from monthwise.catalog import JOBS
from monthwise.errors import MissingDataError
from tests.builders import sorted_tuples
from tests.compare import assert_same_rows, assert_scalable, run_sql

# The watchlist always includes the unemployment rate and the benchmark, even for empty tables.
ALWAYS_LISTED = {
    "refresh_watchlist": [
        ("equities_monthly", "^GSPC", "missing", 0, 0, None, None),
        ("unemployment_headline", "LNS14000000", "missing", 0, 0, None, None),
    ]
}


def get_reference_sql(name: str) -> str | None:
    package = JOBS[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), name.upper(), None)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, folder, request, checked_writes):
    """Run the selected jobs concurrently on one folder, since query planning dominates runtime."""

    def run_job(name):
        result = JOBS[name](spark, folder)
        return result, result.toArrow()

    selected_tests = [
        item for item in request.session.items if "runs" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(runs, folder, empty_dir, name):
    if (name, folder) == ("dashboard_controls", empty_dir):
        assert isinstance(runs[name].exception(), MissingDataError)
        return
    result, arrow_result = runs[name].result()
    assert_scalable(result)
    assert_same_rows(arrow_result, run_sql(folder, get_reference_sql(name)))


@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
def test_jobs_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    assert sorted_tuples(JOBS[name](spark, empty_dir)) == ALWAYS_LISTED.get(name, [])
