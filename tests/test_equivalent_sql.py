"""Check that every job with a reference SQL query returns the same rows as that query."""

import pytest

from auditcast.catalog import read_reference_sql, jobs
from tests.support import assert_same_rows, run_cases_concurrently, run_sql

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if read_reference_sql(job)}


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_cases_concurrently(
        lambda name: JOBS_WITH_SQL[name](spark, folder).toArrow(), JOBS_WITH_SQL
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(folder, results, name):
    assert_same_rows(
        results[name].result().to_pylist(),
        run_sql(folder, read_reference_sql(JOBS_WITH_SQL[name])),
    )
