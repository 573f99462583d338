"""Player tables on a few written-out rows."""

import datetime as dt

from arenalytics.operators import players
from arenalytics.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA


def _day(n):
    return dt.date(2025, 3, 1) + dt.timedelta(days=n)


def _staged(spark, *rows):
    """Rows (user, day, install day, platform, iap revenue)."""
    blank = dict.fromkeys(ACTIVITY_COLUMNS)
    return spark.createDataFrame(
        [tuple((blank | {"user_id": u, "event_date": _day(d), "install_date": None if i is None else _day(i),
                         "platform": p, "country": "TR", "iap_revenue": r}).values()) for u, d, i, p, r in rows],
        ACTIVITY_SCHEMA,
    )


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _example(spark):
    return _staged(
        spark,
        ("a", 0, None, "IOS", 1.0), ("a", 1, 0, "ANDROID", 2.5), ("a", 7, 0, None, -0.5),
        ("b", 0, 0, "IOS", None), ("b", 9, 0, "IOS", 4.0),
        ("c", 9, 9, None, 8.0),
        ("old", 3, -5, "IOS", 1.0),
        ("unknown", 4, None, "IOS", 1.0),
    )


def test_installs(spark):
    got = sorted(_rows(players.installs_by_day(_example(spark))), key=str)
    assert got == sorted([(_day(0), "IOS", 2), (_day(9), None, 1), (_day(-5), "IOS", 1)], key=str)


def test_retention(spark):
    assert _rows(players.retention(_example(spark))) == [
        (_day(-5), 1, 0, 0, 0, None, None, None),
        (_day(0), 2, 1, 1, 0, 0.5, 0.5, None),
        (_day(9), 1, 0, 0, 0, None, None, None),
    ]


def test_lifetime_value(spark):
    assert _rows(players.lifetime_value(_example(spark))) == [
        (_day(-5), 1, None, None, None, None, None, None),
        (_day(0), 2, 3.5, 3.0, None, 1.75, 1.5, None),
        (_day(9), 1, None, None, None, None, None, None),
    ]


def test_profiles(spark):
    got = {r.user_id: r for r in players.player_profiles(_example(spark)).collect()}
    a = got["a"]
    assert (a.install_date, a.first_day, a.last_day, a.active_days, a.platform) == (_day(0), _day(0), _day(7), 3, None)
    assert (a.total_iap_revenue, a.total_ad_revenue, a.matches_started) == (3.0, None, None)
    assert len(got) == 5


def test_active_spans(spark):
    """Spans are calendar days: a day without rows has no row, but takes up a day."""
    rows = [("a", 0), ("a", 6), ("b", 0), ("b", 7), ("c", 29), ("a", 36)]
    staged = _staged(spark, *((u, d, 0, "IOS", None) for u, d in rows))
    assert _rows(players.rolling_active_players(staged)) == [
        (_day(0), 2, 2, 2, 1.0),
        (_day(6), 1, 2, 2, 0.5),
        (_day(7), 1, 2, 2, 0.5),
        (_day(29), 1, 1, 3, 0.3333),
        (_day(36), 1, 1, 3, 0.3333),
    ]


def test_no_rows(spark):
    empty = spark.createDataFrame([], ACTIVITY_SCHEMA)
    jobs = (players.installs_by_day, players.retention, players.lifetime_value, players.player_profiles,
            players.rolling_active_players)
    assert all(job(empty).count() == 0 for job in jobs)
