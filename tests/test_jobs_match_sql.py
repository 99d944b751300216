"""Tests that every exact-result job matches its reference SQL on typical and edge-case data."""

import pytest

from tests.support import assert_matches_sql
from txnlab.cli import discover_jobs
from txnlab.plans.sql import load_all_expected_sql

EXPECTED_SQL = load_all_expected_sql()


@pytest.fixture(scope="module")
def comparisons(spark, background, request):
    """Start the comparisons for all selected tests in the background and return their futures."""

    def compare(job, data_dir):
        assert_matches_sql(
            discover_jobs()[job](spark, data_dir), EXPECTED_SQL[job], data_dir
        )

    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        (job, tables): background.submit(compare, job, request.getfixturevalue(tables))
        for job, tables in selected_cases
    }


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_sql(comparisons, job, tables):
    comparisons[job, tables].result()
