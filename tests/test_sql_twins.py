"""Tests that each job with a reference SQL query matches it and uses a scalable physical plan."""

import pytest

from tests.comparison import (
    REFERENCE_QUERIES,
    assert_same_rows,
    physical_plan,
    run_reference_query,
)
from tillcast.jobs import JOBS

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in REFERENCE_QUERIES]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_edge_cases(spark, awkward_shop, name):
    result_df = JOBS[name](spark, awkward_shop)
    expected = run_reference_query(awkward_shop, name)
    assert expected.num_rows > 0
    plan = physical_plan(result_df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert_same_rows(result_df, expected)
