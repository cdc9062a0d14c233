"""Test that every job with a reference SQL query returns the same rows as that query run in DuckDB."""

import pytest

from matchlake.catalog import discover_jobs, get_reference_sql
from tests.support.datasets import assert_same_rows

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(data, name):
    job = JOBS_WITH_SQL[name]
    assert_same_rows(data.run(job), data.sql(get_reference_sql(job)))
