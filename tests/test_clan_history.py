"""The life of clans rebuilt from a call log, against a replay of one call after another."""

import datetime as dt
import json
import os

import pytest

from arenalytics.operators import clans
from arenalytics.sources.tables import read_table

ID = "135f5be3-e222-46b8-a7ef-ed2c511f40dd"
OTHER = "00000000-0000-0000-0000-000000000001"
SCHEMA = "call_id long, called_at timestamp, op string, clan_id string, body string"


def _replay(calls, verdicts):
    """Apply the calls one by one to an empty registry."""
    present, lives = {}, []
    for c in sorted({r.call_id: r for r in calls}.values(), key=lambda r: (r.called_at, r.call_id)):
        text = (c.clan_id or "").lower()
        digits = text.replace("-", "")
        clan = f"{digits[:8]}-{digits[8:12]}-{digits[12:16]}-{digits[16:20]}-{digits[20:]}"
        if len(digits) != 32 or set(digits) - set("0123456789abcdef") or text not in (digits, clan):
            continue
        if c.op == "create" and verdicts[c.call_id].valid and clan not in present:
            v = verdicts[c.call_id]
            present[clan] = {"call_id": c.call_id, "id": clan, "name": v.name, "region": v.region,
                             "created_at": c.called_at, "deleted_at": None, "reads": 0}
            lives.append(present[clan])
        elif c.op == "get" and clan in present:
            present[clan]["reads"] += 1
        elif c.op == "delete" and clan in present:
            present.pop(clan)["deleted_at"] = c.called_at
    return sorted(tuple(x.values()) for x in lives)


def test_lives_of_one_clan(spark):
    """Ids are taken while a clan is present, and may be used again afterwards."""
    def body(name):
        return json.dumps({"name": name, "region": "tr"})

    def at(minute):
        return dt.datetime(2025, 3, 1, 12, minute)

    rows = [
        (1, at(0), "get", ID, None),  # before the clan exists
        (2, at(1), "create", ID, body(" ")),  # invalid: changes nothing
        (3, at(2), "create", ID.upper(), body(" First ")),
        (4, at(3), "create", ID, body("Taken")),
        (5, at(4), "get", ID.replace("-", ""), None),
        (5, at(4), "get", ID.replace("-", ""), None),  # a copy
        (7, at(5), "delete", ID, None),
        (6, at(5), "get", ID, None),  # same time, lower id: still found
        (8, at(6), "delete", ID, None),
        (9, at(7), "create", ID, body("Second")),
        (10, at(8), "create", "not an id", body("Lost")),
        (11, at(9), "create", OTHER, None),
    ]
    got = clans.clan_lives(spark.createDataFrame(rows[::-1], SCHEMA)).orderBy("call_id").collect()
    assert [tuple(r) for r in got] == [
        (3, ID, "First", "TR", at(2), at(5), 2),
        (9, ID, "Second", "TR", at(7), None, 0),
    ]


def test_empty_log(spark):
    assert clans.clan_lives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_names(spark):
    t = dt.datetime(2025, 3, 1)
    rows = [("b", "Wolf", "TR", t), ("a", "WOLF", "US", t), ("c", "wolf ", "TR", t), ("d", "Bear", "TR", t),
            ("e", "ΝΙΚΟΣ", "GR", t), ("f", "νικοσ", "GR", t - dt.timedelta(days=1))]
    got = clans.shared_names(spark.createDataFrame(rows, "id string, name string, region string, created_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [("wolf", 2, 2, "a", t), ("νικοσ", 2, 2, "f", t - dt.timedelta(days=1))]


def test_what_each_call_found(spark):
    """Answers in order of time, however the calls of one busy clan are shared out."""
    def body(name):
        return json.dumps({"name": name, "region": "tr"})

    start, rows, present, expected = dt.datetime(2025, 3, 1), [], None, []
    for i in range(600):
        op = "create" if i % 97 in (3, 5) else "delete" if i % 151 == 120 else "get"
        rows.append((i, start + dt.timedelta(minutes=i // 2), op, ID.upper() if i % 2 else ID, body(f"n{i}")))
        expected.append((i, "found" if present is not None else "not_found", present, present and f"n{present}"))
        present = None if op == "delete" else i if op == "create" and present is None else present
    rows += [(1000, start, "get", "no id", None), (1001, start, "get", OTHER, None), (1001, start, "get", OTHER, None)]
    expected += [(1000, "invalid_id", None, None), (1001, "not_found", None, None)]
    log = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = clans.clan_history(log).select("call_id", "status", "create_call_id", "name").collect()
    assert sorted(map(tuple, got)) == expected
