"""Check that each job with a reference SQL query returns the same rows as that query."""

import pytest

from draftlake.cli import all_jobs
from tests.support import assert_same_rows, run_sql, get_reference_sql

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    job = JOBS_WITH_SQL[name]
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, data_dir), run_sql(get_reference_sql(job), data_dir))
