"""Drop-folder jobs against a plain Python reading of the same lines, and real files."""

import csv
import datetime as dt
import gzip
import os

import pytest

from arenalytics.operators import staging
from arenalytics.plans import exports, exports_sql
from arenalytics.schemas import ACTIVITY_COLUMNS, ACTIVITY_FIELDS
from arenalytics.sources import drop_folder
from tests.compare import assert_same

TOKENS = {"", *drop_folder.NULL_TOKENS}


def _python_parse(rows):
    """Brute-force reading of the qualifying files with the csv module."""
    files = {}
    for path, no, line in rows:
        rest = path[len("landing/"):] if path.startswith("landing/") else None
        if rest is None or "/" in rest or not rest.endswith("csv.gz"):
            continue
        files.setdefault(path, []).append((no, line))
    out = []
    for path, lines in files.items():
        lines.sort()
        header = lines[0][1].rstrip("\r").split(",")
        for no, line in lines[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            cells = next(csv.reader([text], quotechar='"', doublequote=True))
            rec = []
            for name, t in ACTIVITY_FIELDS:
                v = cells[header.index(name)] if name in header and header.index(name) < len(cells) else None
                if v is None or v in TOKENS:
                    rec.append(None)
                elif t.simpleString() == "date":
                    rec.append(dt.date.fromisoformat(v[:10]))
                elif t.simpleString() == "bigint":
                    rec.append(int(float(v)))
                elif t.simpleString() == "double":
                    rec.append(float(v))
                else:
                    rec.append(v)
            out.append(tuple(rec))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ingest_matches_python_reading(spark, data_root, folder, tmp_path):
    d = os.path.join(data_root, folder)
    spark.conf.set("arenalytics.workspace", str(tmp_path))
    got = exports.ingest_activity_exports(spark, d)
    assert got.columns == ACTIVITY_COLUMNS
    lines = [tuple(r) for r in spark.read.parquet(f"{d}/export_lines.parquet").collect()]
    want = _python_parse(lines)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("name", ["list_export_files", "export_header_layouts"])
def test_listing_matches_statement(spark, sf01, name):
    assert_same(getattr(exports, name)(spark, sf01), sf01, getattr(exports_sql, name.upper() + "_SQL"))


def test_rerun_gives_same_raw_table(spark, sf001, tmp_path):
    spark.conf.set("arenalytics.workspace", str(tmp_path))
    a = exports.ingest_activity_exports(spark, sf001).count()
    b = exports.ingest_activity_exports(spark, sf001).count()
    assert a == b > 0


def test_refresh_equals_full_rebuild(spark, sf001, tmp_path):
    spark.conf.set("arenalytics.workspace", str(tmp_path))
    inc = exports.refresh_mart_with_exports(spark, sf001)
    full = exports.full_rebuild_mart(spark, sf001)
    key = lambda rows: sorted(map(tuple, rows), key=repr)
    assert key(inc.collect()) == key(full.collect())
    # A second refresh over the same files changes nothing.
    again = exports.refresh_mart_with_exports(spark, sf001)
    assert key(again.collect()) == key(full.collect())


def test_upsert_equals_staging_of_union(spark, sf001, tmp_path):
    spark.conf.set("arenalytics.workspace", str(tmp_path))
    up = exports.upsert_player_days_from_exports(spark, sf001)
    old = spark.read.parquet(f"{sf001}/player_days.parquet")
    want = staging.stage_player_days(old.unionByName(exports.parsed_exports(spark, sf001)))
    key = lambda rows: sorted(map(tuple, rows), key=repr)
    assert key(up.collect()) == key(want.collect())


def test_daily_build_keeps_tables_when_checks_fail(spark, sf001, tmp_path):
    spark.conf.set("arenalytics.workspace", str(tmp_path))
    report = exports.run_daily_build(spark, sf001).collect()
    assert len(report) == 9
    assert {(r.relation, r.check_name) for r in report} >= {("raw", "not_null"), ("mart", "unique")}
    again = exports.run_daily_build(spark, sf001).collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, again))


def _write_gz(path, text):
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write(text)


HEADER = ",".join(ACTIVITY_COLUMNS)


def _row(user, day, country="TR", sessions="1"):
    """A CSV record line made up for the test."""
    return f"{user},{day},2024-01-01,IOS,{country},{sessions},10.5,1,1,1,0,0,0.0,0.1"


def test_real_folder_selection_alignment_and_tokens(spark, tmp_path):
    folder = tmp_path / "drop"
    (folder / "sub").mkdir(parents=True)
    _write_gz(folder / "a.csv.gz", HEADER + "\n" + _row("u1", "2024-02-15", "NA", "3.0") + "\n")
    swapped = ",".join(reversed(ACTIVITY_COLUMNS))
    fields = _row("u2", "2024-02-15 23:30:00").split(",")
    _write_gz(folder / "bcsv.gz", swapped + "\r\n" + ",".join(reversed(fields)) + "\r\n\r\n")
    (folder / "c.csv").write_text(HEADER + "\n" + _row("u3", "2024-02-15") + "\n")
    _write_gz(folder / "sub" / "d.csv.gz", HEADER + "\n" + _row("u4", "2024-02-15") + "\n")
    lines = drop_folder.read_drop_folder(spark, str(folder))
    rows = {r.user_id: r for r in drop_folder.parse_records(lines).collect()}
    assert set(rows) == {"u1", "u2"}
    assert rows["u1"].country is None and rows["u1"].total_session_count == 3
    assert rows["u2"].event_date == dt.date(2024, 2, 15) and rows["u2"].country == "TR"
    narrow = drop_folder.parse_records(lines, null_tokens=["NULL"]).filter("user_id = 'u1'").collect()
    assert narrow[0].country == "NA"


def test_missing_column_is_null_and_bad_date_fails(spark, tmp_path):
    # The second file carries a deliberately broken date, made up for the test.
    folder = tmp_path / "drop"
    folder.mkdir()
    short = [c for c in ACTIVITY_COLUMNS if c != "ad_revenue"]
    _write_gz(folder / "a.csv.gz", ",".join(short) + "\n" + ",".join(_row("u1", "2024-02-15").split(",")[:-1]) + "\n")
    rows = drop_folder.parse_records(drop_folder.read_drop_folder(spark, str(folder))).collect()
    assert rows[0].ad_revenue is None and rows[0].iap_revenue == 0.0
    _write_gz(folder / "b.csv.gz", HEADER + "\n" + _row("u1", "not-a-date") + "\n")
    with pytest.raises(Exception):
        drop_folder.parse_records(drop_folder.read_drop_folder(spark, str(folder))).collect()


def test_no_file_raises(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        drop_folder.read_drop_folder(spark, str(tmp_path / "empty"))
    lines = spark.createDataFrame([("landing/x.csv", 1, "a")], "file_path string, line_no bigint, line string")
    with pytest.raises(FileNotFoundError):
        drop_folder.list_input_files(lines)


# Record lines made up for the test; most are deliberately corrupted.
@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("cells,ok", [
    ("u1,2024-02-15T10:00:00,3.0,1.5", True),
    ("u1,2024-02-15,2.5,1", False),
    ("u1,2024-02-15,x,1", False),
    ("u1,15/02/2024,1,1", False),
    ("u1,2024-02-15,1,abc", False),
])
def test_cell_types_fail_loudly(spark, ansi, cells, ok):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        header = "user_id,event_date,total_session_count,iap_revenue"
        lines = spark.createDataFrame([("landing/a.csv.gz", 1, header), ("landing/a.csv.gz", 2, cells)],
                                      "file_path string, line_no bigint, line string")
        if ok:
            r = drop_folder.parse_records(lines).collect()[0]
            assert (r.event_date, r.total_session_count, r.iap_revenue) == (dt.date(2024, 2, 15), 3, 1.5)
        else:
            with pytest.raises(Exception):
                drop_folder.parse_records(lines).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_quoted_header_names_match(spark):
    header = '"user_id","event_date",total_session_count'
    lines = spark.createDataFrame([("landing/a.csv.gz", 1, header), ("landing/a.csv.gz", 2, '"u1","2024-02-15",4')],
                                  "file_path string, line_no bigint, line string")
    r = drop_folder.parse_records(lines).collect()[0]
    assert (r.user_id, r.event_date, r.total_session_count) == ("u1", dt.date(2024, 2, 15), 4)


def test_export_report_fails_without_qualifying_files(spark, tmp_path):
    d = str(tmp_path / "tables")
    # A drop folder made up for the test: only files a load must skip.
    rows = [("landing/a.csv", 1, HEADER), ("landing/b.csv.gz.tmp", 1, HEADER), ("landing/archive/c.csv.gz", 1, HEADER)]
    spark.createDataFrame(rows, "file_path string, line_no bigint, line string").write.parquet(f"{d}/export_lines.parquet")
    with pytest.raises(FileNotFoundError):
        exports.export_quality_report(spark, d)
    with pytest.raises(FileNotFoundError):
        exports.list_export_files(spark, d)
