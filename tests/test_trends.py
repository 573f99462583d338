"""Survival, level shifts, summaries and table differences, against plain readings and hand-worked examples."""

import datetime as dt
import os

import numpy as np
import pytest
from arenalytics.operators.changes import row_changes
from arenalytics.plans import exports
from arenalytics.plans.daily import stage_player_days

FOLDERS = ["sf0.001", "odd"]


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_changes_of_a_merge(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    before = {(r.user_id, r.event_date): r for r in stage_player_days(spark, d).collect()}
    found = {(r.user_id, r.event_date): r for r in exports.player_day_changes(spark, d).collect()}
    after = {(r.user_id, r.event_date): r for r in exports.upsert_player_days_from_exports(spark, d).collect()}
    same = lambda a, b: a == b or (a != a and b != b)
    money = lambda r: 0 if r is None else sum(x for x in (r.iap_revenue, r.ad_revenue) if x is not None and x == x)
    want = {}
    for key in before.keys() | after.keys():
        a, b = before.get(key), after.get(key)
        columns = [c for c in a.__fields__ if not same(a[c], b[c])] if a and b else []
        if columns or not (a and b):
            want[key] = ("changed" if a and b else "removed" if a else "added", columns)
            assert found[key].revenue_change == pytest.approx(money(b) - money(a), abs=1e-8)
    assert {k: (r.change, r.changed_columns) for k, r in found.items()} == want and want


def test_changes_between_tables(spark):
    columns = "k string, day date, x double, y string"
    old = [("a", day(0), 1.0, None), ("b", day(0), float("nan"), "u"), ("c", day(1), None, "v"), ("d", day(2), 4.0, "w")]
    new = [("a", day(0), None, "1.0"), ("b", day(0), float("nan"), "u"), ("c", day(1), None, "V"), ("e", day(2), 4.0, "w")]
    before, after = (spark.createDataFrame(rows, columns) for rows in (old, new))
    got = row_changes(before, after, ["k", "day"], "day").select("k", "change", "changed_columns").collect()
    assert sorted(map(tuple, got)) == [("a", "changed", ["x", "y"]), ("c", "changed", ["y"]), ("d", "removed", []), ("e", "added", [])]
    assert row_changes(before, before, ["k", "day"], "day").collect() == []
