"""What queries shuffle and store grows with their input, not with their output or with what stays the same."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from arenalytics.operators import clans, keys
from arenalytics.operators.changes import row_changes


@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_matches_are_spelled_out_where_their_clans_are(spark, monkeypatch, limit):
    monkeypatch.setattr(clans, "REQUESTS_TOGETHER", 7)
    start = dt.datetime(2024, 1, 1)
    rows = [(f"id {i:03}", "Night Owls" if i % 3 else "Snow Owls", "EU", start + dt.timedelta(days=i // 5)) for i in range(640)]
    registry = spark.createDataFrame(rows, "id string, name string, region string, created_at timestamp")
    asked = [(i, ["owl", "night", "snow o", "wolf"][i % 4]) for i in range(40)] + [(None, "owls"), (0, "owl")]
    terms = spark.createDataFrame(asked, "request_id long, arg string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        got = clans.search_clans(terms, registry, "literal").withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    newest = sorted(rows, key=lambda r: (-r[3].timestamp(), r[0]))
    expected = [(n, rank, r[0]) for n, term in asked for rank, r in enumerate((r for r in newest if term in r[1].lower()), 1)]
    assert sorted(((r.request_id, r["rank"], r.id) for r in got), key=str) == sorted(expected, key=str)
    parts = {}
    for r in got:
        parts.setdefault(r.part, set()).add(r.id)
    assert max(map(len, parts.values())) == len(rows) / clans.RANK_BLOCKS
    assert sum(map(len, parts.values())) == len(rows)


def test_few_column_sets_are_tried_on_all_rows(spark, monkeypatch):
    whole, unrepeated = [], keys._unrepeated

    def counting(rows, sets, share=1):
        if rows.count() == 40_000 and share == 1:
            whole.extend(sets)
        return unrepeated(rows, sets, share)

    monkeypatch.setattr(keys, "_unrepeated", counting)
    # Each value of a comes up twice, far apart, and c and d with it.
    rows = spark.range(40_000).selectExpr("id % 20000 a", "id % 7 b", "id % 20000 % 11 c", "id % 20000 % 13 d", "id div 20000 e")
    got = {tuple(r.columns) for r in keys.minimal_keys(rows.orderBy("e", "a"), most=2).collect()}
    assert got == {("a", "b"), ("a", "e")}
    assert {frozenset(s) for s in whole} == {frozenset(s) for s in got}


def test_equal_rows_are_not_shuffled(spark):
    before = spark.range(1000).selectExpr("id", "date'2024-01-01' + cast(id % 5 as int) day", "id * 2 v")
    after = before.withColumn("v", before["v"] + (before["id"] == 7).cast("long"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = row_changes(before, after, ["id", "day"], "day")
        plan = changes._jdf.queryExecution().executedPlan().toString()
        assert [(r.id, r.change, r.changed_columns) for r in changes.collect()] == [(7, "changed", ["v"])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)
