"""Check every job that has an exact result against its DuckDB reference SQL."""

import importlib
import importlib.util

import pytest

from roadtoll.catalog import Job, discover_jobs
from tests.support import assert_matches_sql


def get_reference_sql(job: Job) -> str | None:
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


JOBS_WITH_REFERENCE_SQL = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if get_reference_sql(job)
]


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)
