"""Every job against its SQL statement in DuckDB, on an empty archive, and run twice into one folder.

On small data a job mostly waits for its plans, so the jobs of a package run side by side.
"""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from skytally.sql_definitions import has_sql
from tests.support import (
    LARGE_SCALE_CONF,
    SESSION_TIMEZONE_CONF,
    discover_jobs,
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    settings,
)


def package_of(job):
    return job.__module__.split(".")[-2]


@pytest.fixture(params=sorted(set(map(package_of, discover_jobs()))))
def jobs(request):
    return [job for job in discover_jobs() if package_of(job) == request.param]


@pytest.fixture
def check_each(spark, subtests):
    """Runs a check on every job, each in a session of its own, and reports each outcome under the job's name."""

    def run(check, jobs, **values):
        def in_own_session(job):
            session = spark.newSession()
            with settings(session, {**SESSION_TIMEZONE_CONF, **values}):
                check(session, job)

        with ThreadPoolExecutor(6) as pool:
            outcomes = {job.__name__: pool.submit(in_own_session, job) for job in jobs}
        for name, outcome in outcomes.items():
            with subtests.test(name):
                outcome.result()

    return run


def make_nonempty_sql_check(data_dir):
    def check(session, job):
        assert assert_matches_sql(session, job, data_dir) > 0

    return check


def test_on_ordinary_data(check_each, jobs, small_archive):
    check_each(make_nonempty_sql_check(small_archive), filter(has_sql, jobs))


def test_on_odd_rows_without_broadcasts_and_with_split_groups(
    check_each, jobs, odd_archive
):
    check_each(
        make_nonempty_sql_check(odd_archive), filter(has_sql, jobs), **LARGE_SCALE_CONF
    )


def test_an_empty_archive_gives_an_empty_result(check_each, jobs, empty_archive):
    def check(session, job):
        assert job(session, empty_archive).collect() == []

    check_each(check, jobs)


def test_a_second_run_into_the_same_folder_gives_the_same_rows(
    check_each, jobs, small_archive, tmp_path
):
    def check(session, job):
        output_dir = str(tmp_path / job.__name__)
        first = collect_sorted_rows(job(session, small_archive, output_dir=output_dir))
        assert_rows_equal(
            job(session, small_archive, output_dir=output_dir), first, tolerance=1e-6
        )

    check_each(
        check, [job for job in jobs if "output_dir" in signature(job).parameters]
    )
