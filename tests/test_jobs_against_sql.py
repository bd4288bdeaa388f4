"""Check that each job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from courtside.plans import sql, streams
from courtside.plans.catalog import JOBS
from tests.comparing import assert_same_rows, collect_rows, sql_rows

JOBS_WITH_SQL = [
    name for name in JOBS if resources.files(sql).joinpath(f"{name}.sql").is_file()
]


def run(spark, name: str, folder: str) -> list[dict]:
    return collect_rows(JOBS[name](spark, folder))


def assert_matches_sql(actual: list[dict], name: str, folder: str) -> None:
    expected = sql_rows(folder, sql.load_statement(name))
    assert expected, "the input does not exercise this job"
    assert_same_rows(actual, expected)


@pytest.fixture(scope="class")
def result_of(request, spark):
    """Yield a function that returns a job's rows for the test class's ``tables`` fixture.

    Query planning dominates run time on tiny tables, so the selected batch jobs are submitted
    up front and run concurrently.
    """
    folder = request.getfixturevalue(request.cls.tables)
    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        batch_jobs = (
            name for name in job_names if JOBS[name].__module__ != streams.__name__
        )
        futures = {name: pool.submit(run, spark, name, folder) for name in batch_jobs}
        yield lambda name: (
            futures[name].result() if name in futures else run(spark, name, folder)
        )
        pool.shutdown(cancel_futures=True)


class TestOnOddRows:
    tables = "odd_tables"

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job(self, result_of, odd_tables, name):
        assert_matches_sql(result_of(name), name, odd_tables)


class TestOnSampleTables:
    tables = "sample_tables"

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job(self, result_of, sample_tables, name):
        assert_matches_sql(result_of(name), name, sample_tables)


class TestOnEmptyTables:
    tables = "empty_tables"

    @pytest.mark.parametrize("name", JOBS)
    def test_job(self, result_of, empty_tables, name):
        expected = (
            sql_rows(empty_tables, sql.load_statement(name))
            if name in JOBS_WITH_SQL
            else []
        )
        assert_same_rows(result_of(name), expected)


@pytest.mark.parametrize(
    "name",
    ["biggest_upsets", "pregame_records", "schedule_conflicts", "standings_cleaned"],
)
def test_job_matches_sql_with_hot_keys_across_many_tasks(
    spark, odd_tables, as_if_huge, small_tasks, name
):
    assert_matches_sql(run(spark, name, odd_tables), name, odd_tables)
