"""Streaming jobs: results equal the batch jobs whatever the batch split, and
a restart resumes without double counting."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from arenalytics.operators import clans
from arenalytics.schemas import ACTIVITY_SCHEMA
from arenalytics.streaming import clans as clan_streams
from arenalytics.streaming import player_days as day_streams
from arenalytics.streaming.sources import run_until_caught_up

D = dt.date


def _row(user, day, platform="IOS", country="TR", duration=10.0, iap=1.0, started=2, ended=2):
    return (user, day, D(2024, 1, 1), platform, country, 1, duration, started, ended, 1, 1, 0, iap, 0.5)


# Rows made up for the test, in arrival order: u1's day-1 row is replaced by a later, longer session
# on another platform; u9 arrives eight days late; u2 repeats exactly.
ROWS = [
    _row("u1", D(2024, 2, 1), duration=10.0, iap=5.0),
    _row("u2", D(2024, 2, 1)),
    _row("u2", D(2024, 2, 1)),
    _row("u3", D(2024, 2, 2), country=" br "),
    _row("u1", D(2024, 2, 1), platform="android", duration=30.0, iap=0.0),
    _row(None, D(2024, 2, 2)),
    _row("u4", D(2024, 2, 10), started=1, ended=3),
    _row("u9", D(2024, 2, 2), platform=None),
    _row("u5", None),
]


def _write_files(spark, folder, rows, per_file):
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(rows), per_file):
        spark.createDataFrame(rows[i:i + per_file], ACTIVITY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/_tmp{i}")
        part = [f for f in os.listdir(f"{folder}/_tmp{i}") if f.endswith(".parquet")][0]
        os.replace(f"{folder}/_tmp{i}/{part}", f"{folder}/batch_{i:04d}.parquet")


def _key(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("per_file", [1, 4])
def test_stream_dau_and_quality_counters(spark, tmp_path, per_file):
    src, w = str(tmp_path / "src"), str(tmp_path / "w")
    _write_files(spark, src, ROWS, per_file)
    run_until_caught_up(day_streams.start_dau_trend(spark, src, f"{w}/dau", f"{w}/c1", max_files=1))
    dau = {r.event_date: r.dau for r in day_streams.read_dau_trend(spark, f"{w}/dau").collect()}
    assert dau == {D(2024, 2, 1): 2, D(2024, 2, 2): 2, D(2024, 2, 10): 1}
    for query in day_streams.start_quality_counters(spark, src, f"{w}/q", f"{w}/c2", max_files=1):
        run_until_caught_up(query)
    q = {r.event_date: tuple(r)[1:] for r in day_streams.read_quality_counters(spark, f"{w}/q").collect()}
    # (raw_rows, null_user_rows, key_duplicates, ended_over_started, negative_cells)
    assert q[D(2024, 2, 1)] == (4, 0, 2, 0, 0)
    assert q[D(2024, 2, 2)] == (3, 1, 0, 0, 0)
    assert q[D(2024, 2, 10)] == (1, 0, 0, 1, 0)
    assert q[None] == (1, 0, 0, 0, 0)


T0 = dt.datetime(2025, 1, 1)


def test_stream_replay_orders_late_calls(spark, tmp_path):
    a = "00000000-0000-4000-8000-000000000001"
    reg_path = str(tmp_path / "reg")
    spark.createDataFrame([(a, "A", "TR", T0)], clans.CLAN_SCHEMA).write.parquet(reg_path)
    # Calls made up for the test; one id is deliberately malformed.
    calls = [
        (1, T0 + dt.timedelta(minutes=1), "get", a),
        (3, T0 + dt.timedelta(minutes=3), "get", a),
        (2, T0 + dt.timedelta(minutes=2), "delete", a.upper()),  # arrives after the later get
        (4, T0 + dt.timedelta(minutes=4), "delete", a),
        (5, T0 + dt.timedelta(minutes=5), "get", "bad"),
    ]
    src = str(tmp_path / "ops")
    os.makedirs(src)
    for i, c in enumerate(calls):
        spark.createDataFrame([c], clan_streams.OPS_SCHEMA).coalesce(1).write.parquet(f"{src}/_t{i}")
        part = [f for f in os.listdir(f"{src}/_t{i}") if f.endswith(".parquet")][0]
        os.replace(f"{src}/_t{i}/{part}", f"{src}/call_{i}.parquet")
    state = str(tmp_path / "state")
    run_until_caught_up(clan_streams.start_clan_ops_replay(spark, src, reg_path, state, str(tmp_path / "ck"), max_files=1))
    got = {r.request_id: r.status for r in clan_streams.read_answers(spark, state).collect()}
    assert got == {1: "found", 2: "deleted", 3: "not_found", 4: "not_found", 5: "invalid_id"}
    assert clan_streams.read_registry_state(spark, state).count() == 0
    # Each batch stored its own call only, whatever came before it.
    stored = spark.read.parquet(f"{state}/calls").groupBy("batch").count().collect()
    assert [r["count"] for r in stored] == [1] * len(calls)


def test_stream_intake_creates_each_request_once(spark, tmp_path):
    reqs = [(1, T0, '{"name": "Owls", "region": "TR"}'), (2, T0, '{"name": ""}'),
            (1, T0, '{"name": "Owls", "region": "TR"}')]
    src = str(tmp_path / "req")
    os.makedirs(src)
    for i, r in enumerate(reqs):
        spark.createDataFrame([r], clan_streams.REQUEST_SCHEMA).coalesce(1).write.parquet(f"{src}/_t{i}")
        part = [f for f in os.listdir(f"{src}/_t{i}") if f.endswith(".parquet")][0]
        os.replace(f"{src}/_t{i}/{part}", f"{src}/req_{i}.parquet")
    reg, log = str(tmp_path / "reg"), str(tmp_path / "log")
    run_until_caught_up(clan_streams.start_clan_intake(spark, src, reg, log, str(tmp_path / "ck"), max_files=1))
    receipts = spark.read.parquet(log).collect()
    assert sorted((r.request_id, r.status) for r in receipts) == [(1, "created"), (2, "rejected")]
    assert clans.read_clans(spark, reg).count() == 1
    assert spark.read.parquet(log).filter(F.col("status") == "created").count() == 1


def test_export_stream_waits_for_files(spark, tmp_path):
    from arenalytics.streaming import exports as export_streams

    folder, raw = str(tmp_path / "landing"), str(tmp_path / "raw")
    run_until_caught_up(export_streams.start_export_ingest(spark, folder, raw, str(tmp_path / "ck")))
    assert os.path.isdir(folder) and not os.path.exists(raw)
    import gzip
    header = ",".join(ACTIVITY_SCHEMA.fieldNames())
    with gzip.open(f"{folder}/a.csv.gz", "wt") as f:
        f.write(header + "\nu1,2024-02-01,,IOS,TR,1,5.0,1,1,1,0,0,0.0,0.1\n")
    run_until_caught_up(export_streams.start_export_ingest(spark, folder, raw, str(tmp_path / "ck")))
    run_until_caught_up(export_streams.start_export_ingest(spark, folder, raw, str(tmp_path / "ck")))
    rows = export_streams.read_ingested(spark, raw).collect()
    assert [(r.user_id, r.country) for r in rows] == [("u1", "TR")]


def test_line_stream_waits_for_headers(spark, tmp_path):
    """Lines of an activity file count once, whichever batch brings its header."""
    from arenalytics.streaming import exports as export_streams

    lines = [  # made-up activity files: one table file per entry
        [("landing/a.csv.gz", 2, "u1,2024-02-01"), ("landing/old/x.csv.gz", 1, "user_id,event_date")],
        [("landing/b.csv.gz", 1, "event_date,user_id"), ("landing/b.csv.gz", 2, "2024-02-02,u2")],
        [("landing/a.csv.gz", 1, "user_id,event_date"), ("landing/a.csv.gz", 3, "u3,2024-02-03")],
        [("landing/b.csv.gz", 3, "2024-02-04,u4"), ("landing/never.csv.gz", 2, "u5,2024-02-05")],
    ]
    src, raw = str(tmp_path / "lines"), str(tmp_path / "raw")
    os.makedirs(src)
    assert export_streams.read_ingested(spark, raw).count() == 0
    for rows in lines:
        spark.createDataFrame(rows, export_streams.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        run_until_caught_up(export_streams.start_line_ingest(spark, src, raw, str(tmp_path / "ck"), max_files=1))
    run_until_caught_up(export_streams.start_line_ingest(spark, src, raw, str(tmp_path / "ck")))
    got = sorted((r.user_id, r.event_date.day) for r in export_streams.read_ingested(spark, raw).collect())
    assert got == [("u1", 1), ("u2", 2), ("u3", 3), ("u4", 4)]
