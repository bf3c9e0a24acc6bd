"""Test every job that reads a data directory on edge-case tables and against its DuckDB reference query, if any."""

import inspect

import pytest

from loomstat.catalog import discover_jobs
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    run_jobs_concurrently,
    run_sql,
    session_settings,
    get_sql_path,
)


def get_required_arguments(job):
    return [
        name
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is parameter.empty
    ]


JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if get_required_arguments(job) == ["spark", "data_dir"]
}
JOBS_WITH_SQL = {name: job for name, job in JOBS.items() if get_sql_path(job).exists()}


@pytest.fixture(scope="module")
def on_samples(spark, medium_dir):
    return run_jobs_concurrently(spark, JOBS_WITH_SQL, medium_dir)


@pytest.fixture(scope="module")
def on_odd_tables(spark, odd_dir):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return run_jobs_concurrently(spark, JOBS, odd_dir)


@pytest.fixture(scope="module", params=["empty_dir", "single_row_dir"])
def on_few_rows(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_jobs_concurrently(spark, JOBS, data_dir)


def check_job_result(job_name, future, data_dir):
    rows, _ = future.result()
    if job_name in JOBS_WITH_SQL:
        assert_same_rows(
            rows, run_sql(get_sql_path(JOBS_WITH_SQL[job_name]).read_text(), data_dir)
        )
    return rows


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_tables(name, on_samples, medium_dir):
    assert check_job_result(name, on_samples[name], medium_dir).num_rows > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_edge_case_tables_without_broadcasts(name, on_odd_tables, odd_dir):
    check_job_result(name, on_odd_tables[name], odd_dir)
