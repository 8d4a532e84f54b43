"""Check every job with an exact result against its reference SQL on sample, edge-case and empty data."""

from functools import partial

import pytest

from offerrank.jobs import BATCH_JOBS
from offerrank.plain_sql import PACKAGE_DIR
from tests.support import (
    AT_SCALE_SETTINGS,
    assert_same_rows,
    run_reference_query,
    run_concurrently,
    settings,
)

EXACT_JOBS = sorted(
    BATCH_JOBS.keys() & {path.stem for path in PACKAGE_DIR.glob("*/sql/*.sql")}
)
CASES = {
    "sample": ("sample_dir", {}),
    "awkward at scale": ("awkward_dir", AT_SCALE_SETTINGS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=CASES)
def case(request, spark):
    """Run the jobs on one dataset and return its directory and a future for each job."""
    fixture_name, overrides = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)

    def run_job(name):
        return BATCH_JOBS[name](spark, data_dir).toArrow()

    with settings(spark, overrides):
        return data_dir, run_concurrently(
            {name: partial(run_job, name) for name in EXACT_JOBS}
        )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(case, name):
    data_dir, futures = case
    assert_same_rows(futures[name].result(), run_reference_query(data_dir, name))
