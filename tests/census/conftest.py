from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from starmart.census import catalog
from tests.support import get_physical_plan


class Outcome(NamedTuple):
    data_dir: str
    plan: str
    rows: pa.Table


@pytest.fixture(scope="module")
def finished_jobs(request, spark):
    """Run the jobs for a module's selected tests four at a time, as one job leaves cores idle."""
    jobs = catalog.jobs()

    def run_job(name, data_dir):
        result_df = jobs[name](spark, data_dir)
        return Outcome(data_dir, get_physical_plan(result_df), result_df.toArrow())

    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in request.session.items
        if test.module is request.module and "outcome" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, folder): pool.submit(run_job, name, request.getfixturevalue(folder))
            for name, folder in cases
        }


@pytest.fixture
def outcome(finished_jobs, name, folder) -> Outcome:
    """Return the result of job ``name`` on the data directory fixture named by ``folder``."""
    return finished_jobs[name, folder].result()
