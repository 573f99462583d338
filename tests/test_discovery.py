"""Keys and column types found in data, against plain readings."""

import os
from itertools import combinations

from arenalytics.operators import keys
from arenalytics.plans.exports import export_column_types
from arenalytics.plans.profiling import player_day_keys
from arenalytics.sources import drop_folder


def test_keys_of_a_small_table(spark, monkeypatch):
    monkeypatch.setattr(keys, "FIRST_ROWS", (2, 3))
    nan = float("nan")
    rows = [(1, "a", None, 1.0), (1, "b", None, nan), (2, "a", "x", nan), (2, "b", "y", nan), (3, None, "y", 2.0), (3, "a", "y", 2.0)]
    names = ["p", "q", "r", "s"]
    found = keys.minimal_keys(spark.createDataFrame(rows, "p int, q string, r string, s double")).collect()
    same = [tuple("nan" if x != x else x for x in row) for row in rows]
    want = []
    for size in (1, 2, 3):
        for places in combinations(range(4), size):
            if not any(set(w) <= set(places) for w in want) and len({tuple(r[i] for i in places) for r in same}) == len(rows):
                want.append(places)
    assert [r.columns for r in found] == [[names[i] for i in w] for w in want] and want
    assert keys.minimal_keys(spark.createDataFrame(rows + rows[:1], "p int, q string, r string, s double")).collect() == []


def test_keys_of_staged_rows(spark, data_root):
    found = [r.columns for r in player_day_keys(spark, os.path.join(data_root, "sf0.001")).collect()]
    assert ["user_id", "event_date"] in found and not any(set(a) < set(b) for a in found for b in found)


def test_column_types_by_hand(spark):
    files = {
        "landing/a.csv.gz": ["n,x,d,t,e", "1,1,2025-01-31,a,", "-2,2.5e3,2025-02-28,\"b,\"\"\",NA", "", "\"+3\",.5,NaN,1,null\r"],
        "landing/b.csv.gz": ["e,d,n,new,x", "7,2025-02-30,9223372036854775808, 1,3"],
        "landing/c.csv.gz": ["n,x"],
    }
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, 1)]
    found = drop_folder.column_types(spark.createDataFrame(rows, "file_path string, line_no long, line string")).collect()
    got = {(r.file_path[8], r.column_name): (r.file_type, r.column_type, r.departs) for r in found}
    assert got == {
        ("a", "n"): ("bigint", "double", True), ("a", "x"): ("double", "double", False), ("a", "d"): ("date", "string", True),
        ("a", "t"): ("string", "string", False), ("a", "e"): (None, "bigint", False), ("b", "e"): ("bigint", "bigint", False),
        ("b", "d"): ("string", "string", False), ("b", "n"): ("double", "double", False), ("b", "new"): ("string", "string", False),
        ("b", "x"): ("bigint", "double", True), ("c", "n"): (None, "double", False), ("c", "x"): (None, "double", False),
    }


def test_column_types_of_the_drop_files(spark, data_root):
    found = export_column_types(spark, os.path.join(data_root, "odd"))
    assert found.dtypes[-1] == ("departs", "boolean") and found.groupBy("file_path", "column_name").count().filter("count > 1").isEmpty()
