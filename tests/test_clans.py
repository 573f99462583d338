"""Clan registry operators: validation, create, get, delete, replay, search, listing."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from arenalytics.functions.text import WHITESPACE
from arenalytics.operators import clans
from arenalytics.schemas import CLAN_SCHEMA

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def _requests(spark, bodies):
    rows = [(i, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")


def _py_validate(body):
    """Plain-Python statement of the create-request rules."""
    try:
        o = json.loads(body)
    except ValueError:
        return ("malformed_body", None, None)
    if not isinstance(o, dict):
        return ("malformed_body", None, None)
    n, g = o.get("name"), o.get("region")
    checks = [
        (n is None, "name_missing"), (not isinstance(n, str), "name_not_string"),
        (isinstance(n, str) and len(n) == 0, "name_too_short"), (isinstance(n, str) and len(n) > 255, "name_too_long"),
        (isinstance(n, str) and n.strip(WHITESPACE) == "", "name_blank"),
        (g is None, "region_missing"), (not isinstance(g, str), "region_not_string"),
        (isinstance(g, str) and len(g) < 2, "region_too_short"), (isinstance(g, str) and len(g) > 10, "region_too_long"),
    ]
    for bad, reason in checks:
        if bad:
            return (reason, None, None)
    return (None, n.strip(WHITESPACE), g.strip(WHITESPACE).upper())


# Request bodies made up for the test, including malformed ones.
CASES = [
    ('{"name": "  Night Owls ", "region": " tr "}', (None, "Night Owls", "TR")),
    ('{"name": "\\tOwls\\n", "region": "us"}', (None, "Owls", "US")),
    ('{"region": "TR"}', ("name_missing", None, None)),
    ('{"name": null, "region": "TR"}', ("name_missing", None, None)),
    ('{"name": "", "region": "TR"}', ("name_too_short", None, None)),
    ('{"name": "   ", "region": "TR"}', ("name_blank", None, None)),
    ('{"name": 7, "region": "TR"}', ("name_not_string", None, None)),
    ('{"name": "' + "x" * 255 + '", "region": "TR"}', (None, "x" * 255, "TR")),
    ('{"name": "' + "x" * 255 + ' ", "region": "TR"}', ("name_too_long", None, None)),
    ('{"name": "Owls"}', ("region_missing", None, None)),
    ('{"name": "Owls", "region": "t"}', ("region_too_short", None, None)),
    ('{"name": "Owls", "region": "abcdefghijk"}', ("region_too_long", None, None)),
    ('{"name": "Owls", "region": " u"}', (None, "Owls", "U")),
    ('{"name": "Owls", "region": "  "}', (None, "Owls", "")),
    ('{"name": "Owls", "region": ["TR"]}', ("region_not_string", None, None)),
    ('{"name": "a", "name": "Owls", "region": "TR"}', (None, "Owls", "TR")),
    ('{"name": "Owls", "region": "TR",}', ("malformed_body", None, None)),
    ('{"name": "Owls", "region": "TR"} trailing', ("malformed_body", None, None)),
    ('{"name": "Owls", "region": "TR"}{"x": 1}', ("malformed_body", None, None)),
    ("", ("malformed_body", None, None)),
    ("[1, 2]", ("malformed_body", None, None)),
    ('"just text"', ("malformed_body", None, None)),
    ("{'name': 'Owls', 'region': 'TR'}", ("malformed_body", None, None)),
]


def test_validation_cases(spark):
    got = {r.request_id: (r.reason, r.name, r.region) for r in
           clans.validate_clan_requests(_requests(spark, [b for b, _ in CASES])).collect()}
    for i, (body, want) in enumerate(CASES):
        assert got[i] == want, body
        assert _py_validate(body) == want, body


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_python_rules(spark, data_root, folder):
    path = os.path.join(data_root, folder, "clan_requests.parquet")
    t = pq.read_table(path).to_pydict()
    want = {r: _py_validate(b) for r, b in zip(t["request_id"], t["body"])}
    got = {r.request_id: (r.reason, r.name, r.region)
           for r in clans.validate_clan_requests(spark.read.parquet(path)).collect()}
    assert got == want


def _registry(spark, names):
    rows = [(f"00000000-0000-4000-8000-{i:012d}", n, "TR", T0 + dt.timedelta(minutes=i)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, CLAN_SCHEMA)


@pytest.mark.parametrize("term,like,literal", [
    ("owl", {"Night Owls", "NIGHT_OWLS"}, {"Night Owls", "NIGHT_OWLS"}),
    ("t_o", {"Night Owls", "NIGHT_OWLS"}, {"NIGHT_OWLS"}),
    ("%%%", {"Night Owls", "NIGHT_OWLS", "Top 100%"}, set()),
    ("o\\wl", {"Night Owls", "NIGHT_OWLS"}, set()),
    ("0\\%", {"Top 100%"}, set()),
    ("100%", {"Top 100%"}, {"Top 100%"}),
])
def test_search_modes(spark, term, like, literal):
    reg = _registry(spark, ["Night Owls", "NIGHT_OWLS", "Top 100%"])
    assert {r.name for r in clans.search_clan_names(reg, term, "like").collect()} == like
    assert {r.name for r in clans.search_clan_names(reg, term, "literal").collect()} == literal


def test_short_term_rejected(spark):
    reg = _registry(spark, ["Night Owls"])
    with pytest.raises(ValueError):
        clans.search_clan_names(reg, "ow")
    terms = spark.createDataFrame([(1, "ow"), (2, None)], "request_id bigint, arg string")
    assert clans.search_clans(terms, reg).count() == 0


def test_search_ranks_newest_first(spark):
    reg = _registry(spark, ["Owls A", "Owls B", "Owls C"])
    rows = clans.search_clan_names(reg, "owls").collect()
    assert sorted(r.rank for r in rows) == [1, 2, 3]
    by_rank = sorted(rows, key=lambda r: r.rank)
    assert [r.name for r in by_rank] == ["Owls C", "Owls B", "Owls A"]


def _calls(spark, rows):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=i), op, arg) for i, (op, arg) in enumerate(rows)],
        "request_id bigint, requested_at timestamp, op string, arg string",
    )


def test_get_and_delete_cases(spark):
    # Ids made up for the test, including malformed ones.
    reg = _registry(spark, ["A", "B"])
    a = "00000000-0000-4000-8000-000000000000"
    calls = _calls(spark, [
        ("get", a), ("get", a.upper()), ("get", a.replace("-", "")),
        ("get", "00000000-0000-4000-8000-999999999999"), ("get", "not-an-id"),
        ("delete", a.upper()), ("delete", a), ("get", a), ("delete", "zz"),
    ])
    got = {r.request_id: r.status for r in clans.get_clans(calls.filter("op = 'get'"), reg).collect()}
    assert [got[i] for i in [0, 1, 2, 3, 4, 7]] == ["found", "found", "found", "not_found", "invalid_id", "found"]
    receipts, survivors = clans.delete_clans(calls, reg)
    rec = {r.request_id: (r.status, r.message) for r in receipts.collect()}
    assert rec[5] == ("deleted", clans.DELETED_MESSAGE)
    assert rec[6] == ("not_found", None) and rec[8] == ("invalid_id", None)
    assert {r.name for r in survivors.collect()} == {"B"}
    answers, _ = clans.replay_calls(calls, reg)
    ans = {r.request_id: r.status for r in answers.collect()}
    assert ans[0] == ans[1] == "found" and ans[5] == "deleted" and ans[7] == "not_found"


def test_create_batch_stores_and_skips_repeats(spark, tmp_path):
    reg_path, log_path = str(tmp_path / "reg"), str(tmp_path / "log")
    bodies = ['{"name": "Owls", "region": "TR"}', '{"name": "Owls", "region": "TR"}', '{"name": ""}']
    verdicts = clans.validate_clan_requests(_requests(spark, bodies))
    out = clans.create_clans(verdicts, reg_path, log_path).collect()
    created = [r for r in out if r.status == "created"]
    assert len(created) == 2 and len({r.id for r in created}) == 2
    assert len({r.created_at for r in created}) == 1
    stored = clans.read_clans(spark, reg_path).collect()
    assert {(r.id, r.name) for r in stored} == {(r.id, r.name) for r in created}
    again = clans.create_clans(verdicts, reg_path, log_path).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))
    assert clans.read_clans(spark, reg_path).count() == 2


def test_json_export_round_trip(spark):
    reg = _registry(spark, ['Quote " and \\ slash', "Ünïcode"])
    out = clans.clans_to_json(reg).collect()
    back = {r.id: json.loads(r.json) for r in out}
    for r in reg.collect():
        o = back[r.id]
        assert set(o) == {"id", "name", "region", "created_at"}
        assert (o["name"], o["region"]) == (r.name, r.region)
        assert dt.datetime.fromisoformat(o["created_at"]).replace(tzinfo=None) == r.created_at


def test_constraints_on_registry_with_faults(spark):
    rows = [("a", "x", "TR", T0), ("a", None, "TR", T0), ("b", "y", None, None)]
    reg = spark.createDataFrame(rows, CLAN_SCHEMA)
    got = {(r.check_name, r.column_name): r.failures for r in clans.check_clan_constraints(reg).collect()}
    assert got == {("unique", "id"): 1, ("not_null", "id"): 0, ("not_null", "name"): 1,
                   ("not_null", "region"): 1, ("not_null", "created_at"): 1}
