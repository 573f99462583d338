"""Physical plans: no Python in the row path, filters and column pruning at the scan."""

import os

import pytest

from arenalytics.plans import checks, daily, profiling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    daily.daily_kpis_by_day,
    profiling.raw_quality_report, profiling.duplicate_key_groups, checks.constraint_check_report,
])
def test_no_python_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in plan


def test_staging_pre_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(daily.stage_player_days(spark, sf001))
    assert "partial_max" in plan


def test_approximate_trend_reads_two_columns(spark, sf001):
    from arenalytics.plans import approx

    plan = _plan(approx.approx_dau_trend(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "ReadSchema: struct<user_id:string,event_date:date>" in scan
