"""Compare each job against its reference SQL on the sample, edge-case and empty shop datasets."""

import pytest

from rowtide.plans.index import get_all_jobs
from rowtide.plans.sql import load_statements
from tests.support.background import run_checks_concurrently, get_selected_names
from tests.support.duck import assert_matches_sql
from tests.support.spark import LARGE_DATA_SETTINGS, NON_UTC_SETTINGS, configured

JOBS = get_all_jobs()
STATEMENTS = load_statements()
SETTINGS_BY_DATASET = {
    "sample_shop": {},
    "awkward_shop": LARGE_DATA_SETTINGS | NON_UTC_SETTINGS,
    "empty_shop": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.caseSensitive": "true",
    },
}

# Run separately because it reads a catalog name that other jobs also register.
SERIAL_JOBS = {"register_and_query_state"}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def job_outcomes(request, spark):
    data_dir = request.getfixturevalue(request.param)
    job_names = get_selected_names(request)

    def check_job(name):
        assert_matches_sql(JOBS[name](spark, str(data_dir)), STATEMENTS[name], data_dir)

    with configured(spark, SETTINGS_BY_DATASET[request.param]):
        concurrent_outcomes = run_checks_concurrently(
            check_job, (name for name in job_names if name not in SERIAL_JOBS)
        )
        return concurrent_outcomes | run_checks_concurrently(
            check_job, SERIAL_JOBS.intersection(job_names)
        )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(job_outcomes, name):
    job_outcomes[name].result()
