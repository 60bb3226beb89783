"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

from pathlib import Path

import pytest

import tillhouse
from tests.support import LARGE_DATA_CONF, assert_matches_sql
from tillhouse.jobs import discover_jobs, read_reference_sql
from tillhouse.session import settings

SQL_JOBS = {
    name: job for name, job in discover_jobs().items() if read_reference_sql(job)
}
parametrize_sql_jobs = pytest.mark.parametrize("job", SQL_JOBS.values(), ids=SQL_JOBS)


@parametrize_sql_jobs
def test_job_matches_sql_on_sample_tables(spark, sample, job):
    assert_matches_sql(job(spark, sample), sample, read_reference_sql(job))


@parametrize_sql_jobs
def test_job_matches_sql_on_edge_cases_across_partitions(spark, odd, job):
    with settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(job(spark, odd), odd, read_reference_sql(job))


@parametrize_sql_jobs
def test_job_matches_sql_on_empty_tables(spark, empty, job):
    assert_matches_sql(job(spark, empty), empty, read_reference_sql(job))


def test_every_sql_file_has_matching_job():
    sql_dirs = (
        Path(tillhouse.__file__).parent / name for name in ("plans", "streaming")
    )
    assert {
        path.stem for sql_dir in sql_dirs for path in sql_dir.rglob("*.sql")
    } == set(SQL_JOBS)
