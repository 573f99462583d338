"""Hand-written player-day rows covering each staging and KPI rule."""

import datetime as dt

import pytest

from arenalytics.operators import metrics, staging
from arenalytics.schemas import ACTIVITY_SCHEMA

D = dt.date
# (user, day, install, platform, country, sessions, duration, started, ended, won, lost, errors, iap, ad)
ROWS = [
    ("u1", D(2024, 2, 15), D(2024, 2, 1), "ANDROID", "TR", 2, 600.0, 4, 4, 3, 1, 0, 4.99, 0.10),   # survives
    ("u1", D(2024, 2, 15), D(2024, 2, 1), "IOS", "US", 1, 100.0, 1, 1, 1, 0, 0, 9.99, 0.00),        # dropped, revenue too
    ("u2", D(2024, 2, 15), D(2024, 2, 15), " android ", " TR ", 1, 300.0, 2, 3, 1, 2, 1, 0.00, 0.25),
    ("u3", D(2024, 2, 15), D(2024, 1, 20), "ios", None, 1, 50.0, 1, 0, 0, 0, 0, 0.00, 0.05),      # NULL country
    ("u4", D(2024, 2, 15), D(2024, 1, 21), "IOS", "  ", 1, 60.0, 0, 0, 0, 0, 2, 0.00, 0.00),       # blank country
    ("u1", D(2024, 2, 16), D(2024, 2, 1), "ANDROID", "TR", 3, 900.0, 3, 3, 2, 1, 0, 0.00, 0.30),
    ("u1", D(2024, 2, 16), D(2024, 2, 1), "ANDROID", "TR", 3, 900.0, 3, 3, 2, 1, 0, 0.00, 0.30),   # exact copy
    ("u5", D(2024, 2, 16), None, "IOS", "br", 1, 200.0, 1, 1, 2, 0, 0, None, 0.40),                 # NULL revenue
    ("u5", D(2024, 2, 16), None, "IOS", "BR", 1, None, 0, 0, 0, 0, 0, 1.00, 0.00),                  # NULL duration loses
    ("u6", D(2024, 2, 16), D(2024, 2, 16), "web", "US", 1, 10.0, 1, 1, 0, 2, -1, -1.00, 0.00),
    ("u7", D(2024, 2, 16), D(2024, 2, 16), None, "US", 1, 20.0, 0, 0, 0, 0, 0, 0.00, 0.00),         # NULL platform kept
    (None, D(2024, 2, 16), D(2024, 2, 16), "ANDROID", "TR", 1, 30.0, 0, 0, 0, 0, 0, 2.00, 0.00),    # dropped
    ("u8", None, D(2024, 2, 16), "ANDROID", "TR", 1, 40.0, 0, 0, 0, 0, 0, 0.00, 0.00),              # dropped
]

EXPECTED = [
    (D(2024, 2, 15), "TR", "ANDROID", 2, 4.99, 0.35, 2.67, 6, 3.0, 0.5714, 0.4286, 0.5),
    (D(2024, 2, 15), "UNKNOWN", "IOS", 2, 0.0, 0.05, 0.025, 1, 0.5, None, None, 1.0),
    (D(2024, 2, 16), "TR", "ANDROID", 1, 0.0, 0.3, 0.3, 3, 3.0, 0.6667, 0.3333, 0.0),
    (D(2024, 2, 16), "US", None, 1, 0.0, 0.0, 0.0, 0, 0.0, None, None, 0.0),
    (D(2024, 2, 16), "US", "WEB", 1, -1.0, 0.0, -1.0, 1, 1.0, 0.0, 2.0, -1.0),
    (D(2024, 2, 16), "br", "IOS", 1, None, 0.4, None, 1, 1.0, 2.0, 0.0, 0.0),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(ROWS, ACTIVITY_SCHEMA)


def test_staging_keeps_one_row_per_key(raw):
    stg = staging.stage_player_days(raw)
    assert stg.count() == 8
    u1 = stg.filter("user_id = 'u1' AND event_date = DATE'2024-02-15'").collect()
    assert [(r.platform, r.country, r.iap_revenue) for r in u1] == [("ANDROID", "TR", 4.99)]
    u5 = stg.filter("user_id = 'u5'").collect()[0]
    assert u5.total_session_duration == 200.0 and u5.country == "br"


def test_mart_golden_rows(raw):
    mart = metrics.daily_metrics(staging.stage_player_days(raw))
    got = [tuple(r) for r in mart.collect()]
    assert got == sorted(EXPECTED, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or ""))


def test_staging_ignores_order_and_is_idempotent(spark, raw):
    once = staging.stage_player_days(raw)
    shuffled = staging.stage_player_days(raw.orderBy("ad_revenue").repartition(5))
    twice = staging.stage_player_days(once)
    key = lambda rows: sorted(map(tuple, rows), key=repr)
    assert key(once.collect()) == key(shuffled.collect()) == key(twice.collect())


def test_unicode_whitespace_is_stripped(spark):
    rows = [("u", D(2024, 1, 1), None, "　ios ", "\ttr ", 1, 1.0, 0, 0, 0, 0, 0, 0.0, 0.0)]
    r = staging.stage_player_days(spark.createDataFrame(rows, ACTIVITY_SCHEMA)).collect()[0]
    assert (r.platform, r.country) == ("IOS", "tr")


def test_tie_on_duration_goes_to_larger_columns(spark):
    a = ("u", D(2024, 1, 1), D(2023, 1, 1), "IOS", "TR", 1, 5.0, 0, 0, 0, 0, 0, 1.0, 0.0)
    b = ("u", D(2024, 1, 1), D(2023, 1, 2), "IOS", "TR", 1, 5.0, 0, 0, 0, 0, 0, 2.0, 0.0)
    for rows in ([a, b], [b, a]):
        r = staging.stage_player_days(spark.createDataFrame(rows, ACTIVITY_SCHEMA)).collect()[0]
        assert r.install_date == D(2023, 1, 2) and r.iap_revenue == 2.0


def test_dau_sums_to_staged_rows(raw):
    stg = staging.stage_player_days(raw)
    mart = metrics.daily_metrics(stg)
    assert mart.agg({"dau": "sum"}).collect()[0][0] == stg.count()
