"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

from pathlib import Path

import pytest

import bestiary
from bestiary.concurrency import map_concurrently
from bestiary.jobs import JOB_MODULES, JOBS
from bestiary.twins import get_reference_sql
from tests.support.compare import assert_matches_reference_sql, run_sql

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(name, spark, crowded_spark, samples, dirty, empty):
    job = JOBS[name]
    assert run_sql(
        dirty, get_reference_sql(job)
    ).num_rows, "the dirty sources should exercise every job"

    def check_case(case):
        session, source_dir = case
        assert_matches_reference_sql(job(session, str(source_dir)), job, source_dir)

    cases = [
        (spark, samples / "sf0.001"),
        (spark, dirty),
        (crowded_spark, dirty),
        (spark, empty),
    ]
    map_concurrently(spark, check_case, cases)


def test_every_reference_sql_file_belongs_to_a_job():
    package_dirs = (Path(bestiary.__file__).parent / package for package in JOB_MODULES)
    sql_names = {
        path.stem for package_dir in package_dirs for path in package_dir.rglob("*.sql")
    }
    assert sql_names == {*JOBS_WITH_REFERENCE_SQL, "terms"}
