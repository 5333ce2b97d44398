"""Test each job that has an exact, deterministic result against its DuckDB reference query."""

import importlib

import pytest

from shelfcast.cli import get_available_jobs
from tests.support import assert_same_table, run_sql


def _get_jobs_with_sql() -> list:
    cases = []
    for name, job in get_available_jobs().items():
        sql = getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
        if sql:
            cases.append(pytest.param(job, sql, id=name))
    return cases


@pytest.mark.parametrize(("job", "sql"), _get_jobs_with_sql())
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, job, sql):
    assert_same_table(job(spark, awkward_dir), run_sql(awkward_dir, sql))


@pytest.mark.slow
@pytest.mark.parametrize(("job", "sql"), _get_jobs_with_sql())
def test_job_matches_sql_on_sample_tables(spark, sample_dir, job, sql):
    assert_same_table(job(spark, sample_dir), run_sql(sample_dir, sql))


@pytest.mark.slow
@pytest.mark.parametrize(("job", "sql"), _get_jobs_with_sql())
def test_job_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_same_table(job(spark, empty_dir), run_sql(empty_dir, sql))
