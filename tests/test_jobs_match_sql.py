"""Tests that every job with a reference SQL query returns exactly that query's result."""

import pytest

from recordflow.plans.index import all_jobs, load_reference_sql
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_tables_equal,
    run_sql,
    session_with,
    side_by_side,
)

JOBS = {name: job for name, job in all_jobs().items() if load_reference_sql(job)}

# Session config for each dataset. The edge-case data also exercises the large-table code paths,
# in a time zone with a half-hour UTC offset and daylight saving time.
SETTINGS = {
    "sample_data": {},
    "odd_data": {
        **LARGE_SCALE_CONFIG,
        "spark.sql.session.timeZone": "America/St_Johns",
    },
}


@pytest.fixture(scope="module")
def results(spark, request, sample_data, odd_data):
    data_dirs = {"sample_data": sample_data, "odd_data": odd_data}

    def run_job(name, data):
        return JOBS[name](
            session_with(spark, SETTINGS[data]), data_dirs[data]
        ).toArrow()

    with side_by_side(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", SETTINGS)
def test_job_matches_reference_sql(request, results, name, data):
    expected = run_sql(load_reference_sql(JOBS[name]), request.getfixturevalue(data))
    assert expected.num_rows > 0 or data == "sample_data"
    assert_tables_equal(results[request.node.name].result(), expected)
