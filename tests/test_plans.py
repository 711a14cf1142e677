"""Test each query in the plan catalog against its reference SQL."""

import inspect
import re

import pytest

from adtally.plans.catalog import get_plans
from tests.support import assert_matches_sql, physical_plan

NON_SCALABLE_OPERATORS = (
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|Arguments: SinglePartition"
)
PLANS = get_plans()
REFERENCE_SQL = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_data_with_scalable_plan(
    spark, sample_dir, stored_plans, name
):
    result_df = PLANS[name](spark, sample_dir)
    for plan in [*stored_plans, physical_plan(result_df)]:
        assert not re.findall(NON_SCALABLE_OPERATORS, plan)
    assert_matches_sql(result_df, sample_dir, REFERENCE_SQL[name])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_case_data_across_partitions(spark, awkward_dir, name):
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), awkward_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", PLANS)
def test_runs_on_empty_tables(spark, empty_dir, name):
    result_df = PLANS[name](spark, empty_dir)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, empty_dir, REFERENCE_SQL[name])
    else:
        assert result_df.collect() == []
