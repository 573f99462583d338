"""Registry rules on rows that well-kept tables don't hold. All bodies and clans are made up for these tests."""

import datetime as dt
import json
import os

import pytest

from arenalytics.operators import clans
from arenalytics.streaming.clans import read_registry_state, start_clan_ops_replay

AT = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("tail,valid", [("", True), (" \n", True), ("},0]", False), (",0]", False), ("]", False),
                                        ("}", False), (' ,"b":1}', False), (" x", False), ("{}", False), (",0],[0", False)])
def test_text_after_a_body(spark, tail, valid):
    body = '{"name":"ab","region":"TR"}' + tail
    requests = spark.createDataFrame([(1, body)], "request_id long, body string")
    row = clans.validate_clan_requests(requests).first()
    assert (row.valid, row.reason) == ((True, None) if valid else (False, "malformed_body"))


def test_json_always_has_all_keys(spark):
    rows = spark.createDataFrame([("i", "n", None, None)], "id string, name string, region string, created_at timestamp")
    assert json.loads(clans.clans_to_json(rows).first().json) == {"id": "i", "name": "n", "region": None, "created_at": None}


@pytest.mark.parametrize("mode", ["like", "literal"])
def test_search_with_repeated_and_missing_ids(spark, mode):
    rows = [("1", "Dragons", "TR", AT), ("1", "Wolves", "TR", AT), (None, "DRAGON", "TR", AT), ("2", None, "TR", AT), ("3", "x", "TR", AT)]
    registry = spark.createDataFrame(rows, "id string, name string, region string, created_at timestamp")
    asked = spark.createDataFrame([(1, "drag"), (2, "wol")], "request_id long, arg string")
    got = clans.search_clans(asked, registry, mode).select("request_id", "id", "name").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "1", "Dragons"), (1, None, "DRAGON"), (2, "1", "Wolves")]


def test_stream_writes_the_registry_after_each_batch(spark, scratch):
    ids = [f"00000000-0000-0000-0000-00000000000{i}" for i in range(5)]
    registry = spark.createDataFrame([(i, "n", "TR", AT) for i in ids], "id string, name string, region string, created_at timestamp")
    registry.write.parquet(f"{scratch}/clans")
    for n in range(3):
        calls = spark.createDataFrame([(n, AT, "delete", ids[n])], "request_id long, requested_at timestamp, op string, arg string")
        calls.coalesce(1).write.mode("append").parquet(f"{scratch}/ops")
        start_clan_ops_replay(spark, f"{scratch}/ops", f"{scratch}/clans", f"{scratch}/state", f"{scratch}/progress").awaitTermination()
        assert {r.id for r in read_registry_state(spark, f"{scratch}/state").collect()} == set(ids[n + 1 :])
