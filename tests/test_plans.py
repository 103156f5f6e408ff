"""Plan checks: native execution for relational jobs, pruned scans and pushed filters."""

import pytest

from ledgerlens.plans import evaluation, movements, reporting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    evaluation.lift_table, evaluation.percentile_bucket, movements.running_balance, movements.cumulative_share,
    reporting.hierarchy_breakdown, reporting.surrogate_key, movements.filter_population,
])
def test_relational_jobs_run_without_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(evaluation.lift_table(spark, sf001))
    assert "ReadSchema: struct<reference_date:date,target:int,ext_score:double>" in plan
    assert "IsNotNull(ext_score)" in plan
    pop = _plan(movements.filter_population(spark, sf001))
    assert "PushedFilters: [Or(" in pop
