"""A key holding a third of all rows still stages exactly like a brute-force pick."""

import datetime as dt
import random

from arenalytics.operators import metrics, staging
from arenalytics.schemas import ACTIVITY_SCHEMA

HOT = "00000000-0000-0000-0000-000000000000"


def _rows(n=3000, seed=7):
    """Player-day rows made up for the test; every third row uses the shared device id."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        user = HOT if i % 3 == 0 else f"u{rnd.randrange(400)}"
        day = dt.date(2025, 3, 1) + dt.timedelta(days=rnd.randrange(3))
        dur = None if rnd.random() < 0.05 else float(rnd.randrange(50))
        platform = rnd.choice(["IOS", " ios", "ANDROID", None, "web"])
        out.append((user, day, None, platform, rnd.choice(["TR", "BR", None, " "]), 1, dur,
                    rnd.randrange(5), rnd.randrange(5), rnd.randrange(3), rnd.randrange(3), 0,
                    round(rnd.random(), 2), 0.0))
    return out


def _brute_force(rows):
    """Normalise, then keep per key the row greatest in ranking order (NULL lowest)."""
    ws = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    best = {}
    for r in rows:
        r = list(r)
        r[3] = r[3].strip(ws).upper() if r[3] is not None else None
        c = r[4].strip(ws) if r[4] is not None else ""
        r[4] = c if c else "UNKNOWN"
        rank_cols = [6, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13]
        key = tuple((v is not None, v) if v is not None else (False, 0) for v in (r[i] for i in rank_cols))
        k = (r[0], r[1])
        if k not in best or key > best[k][0]:
            best[k] = (key, tuple(r))
    return sorted((v[1] for v in best.values()), key=repr)


def test_hot_key_stages_exactly(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, ACTIVITY_SCHEMA).repartition(7)
    got = sorted(map(tuple, staging.stage_player_days(df).collect()), key=repr)
    assert got == _brute_force(rows)
    mart = metrics.daily_metrics(staging.stage_player_days(df))
    assert sum(r.dau for r in mart.collect()) == len(got)
