"""Tests that every job with a reference SQL query matches DuckDB's result for that query."""

import pytest

import wishlake
from tests.support import assert_job_matches_sql, discover_jobs_with_sql


@pytest.mark.parametrize(("job", "sql"), discover_jobs_with_sql(wishlake))
def test_job_matches_reference_sql(spark, data_dirs, job, sql):
    assert_job_matches_sql(spark, job, sql, data_dirs)
