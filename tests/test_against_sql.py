"""Test that each exact (non-approximate) job matches its reference SQL query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.jobs import JOBS, STATEMENTS, JOBS_WITHOUT_SQL
from tests.settings import large_data_paths


def run_jobs(spark, data_dir: str, job_names) -> dict[str, Future]:
    """Run the jobs and return a future holding each job's result or exception.

    Jobs run concurrently because each uses only one core on tiny tables.
    """

    def run_job(name: str):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_messy_tables(spark, messy_dir) -> dict[str, Future]:
    with large_data_paths(spark):
        return run_jobs(spark, messy_dir, STATEMENTS)


@pytest.fixture(scope="module")
def on_sample_tables(spark, sample_dir) -> dict[str, Future]:
    return run_jobs(spark, sample_dir("sf0.001"), STATEMENTS)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir) -> dict[str, Future]:
    return run_jobs(spark, empty_dir, JOBS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_dirty_rows_with_hot_keys(on_messy_tables, messy_dir, name):
    expected = run_sql(STATEMENTS[name], messy_dir)
    assert expected.num_rows > 0
    assert_same_rows(on_messy_tables[name].result(), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(on_sample_tables, sample_dir, name):
    expected = run_sql(STATEMENTS[name], sample_dir("sf0.001"))
    assert_same_rows(on_sample_tables[name].result(), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_empty_tables(on_empty_tables, empty_dir, name):
    assert_same_rows(
        on_empty_tables[name].result(), run_sql(STATEMENTS[name], empty_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_approximate_jobs_return_no_rows_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().num_rows == 0
