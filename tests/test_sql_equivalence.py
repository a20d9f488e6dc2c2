"""Check that each job with an equivalent SQL query returns the same result as that query."""

import re

import pyarrow.parquet as pq
import pytest

from fundtally.jobs import JOBS, load_equivalent_sql
from fundtally.schemas import TABLES
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)

parametrize_sql_jobs = pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if load_equivalent_sql(job)]
)


@pytest.fixture(scope="module")
def empty(tmp_path_factory, small):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(small / f"{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return data_dir


@parametrize_sql_jobs
def test_matches_sql_on_dirty_tables_with_shuffle_joins(
    spark, dirty, written_plans, name
):
    with settings(spark, LARGE_TABLE_CONF):
        result = JOBS[name](spark, dirty)
        assert_matches_sql(result, JOBS[name], dirty)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(
        "".join([*written_plans, get_physical_plan(result)])
    )


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(JOBS[name](spark, empty), JOBS[name], empty)
