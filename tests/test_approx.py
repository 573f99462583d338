"""Approximate distinct counts stay inside their error bounds against exact counts."""

import os

import pytest
from pyspark.sql import functions as F

from arenalytics.plans import approx, daily
from arenalytics.operators import approx as approx_ops


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_cells_within_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = daily.daily_kpi_mart(spark, d).select("event_date", "country", "platform", "dau")
    est = approx.approx_dau_by_cell(spark, d)
    keys = ["event_date", "country", "platform"]
    both = exact.join(est, [exact[k].eqNullSafe(est[k]) for k in keys], "full_outer").collect()
    assert all(r.dau is not None and r.dau_approx is not None for r in both)
    errs = [abs(r.dau_approx - r.dau) / r.dau for r in both]
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)
    assert max(errs) <= 0.10
    assert all(r.dau_approx == r.dau for r in both if r.dau < 100)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_daily_and_total_within_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    raw = spark.read.parquet(f"{d}/player_days.parquet")
    exact = {r.event_date: r.n for r in raw.filter("user_id IS NOT NULL AND event_date IS NOT NULL")
             .groupBy("event_date").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.event_date: r.dau_approx for r in approx.approx_dau_trend(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.03 * exact[k] for k in exact)
    total = raw.agg(F.count_distinct("user_id")).collect()[0][0]
    got = approx.approx_distinct_users(spark, d).collect()[0][0]
    assert abs(got - total) <= 0.02 * total


def test_sketches_roll_up(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    stg = daily.staged_player_days(spark, d)
    cells = approx_ops.user_sketches(stg, ["event_date", "country", "platform"])
    per_day = {r.event_date: r.dau_approx for r in approx_ops.estimate(cells, ["event_date"]).collect()}
    exact = {r.event_date: r.dau for r in daily.daily_kpis_by_day(spark, d).collect()}
    assert all(abs(per_day[k] - exact[k]) <= 0.03 * exact[k] for k in exact)
