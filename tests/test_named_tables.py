"""Named source table, staging view and mart."""

import pytest

from arenalytics.plans import exports
from arenalytics.sources.tables import exact_column_names, scan_table


def _lines(spark, folder, files):
    rows = [(f"landing/{name}", i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    lines.write.mode("overwrite").parquet(f"{folder}/export_lines.parquet")


def test_relations_are_built_by_name(spark, scratch):
    files = {  # made-up activity files, one with a column named in other letters
        "a.csv.gz": ["user_id,event_date,platform,Platform", "u1,2024-02-01,ios,x", "u1,2024-02-01,ios,NA"],
        "b.csv.gz": ["event_date,user_id,note.1", "2024-02-02,u2,hello"],
    }
    _lines(spark, scratch, files)
    for _ in range(2):  # a second run changes nothing
        got = {(r.relation, r.column_name): (r.row_count, r.filled_count)
               for r in exports.build_named_tables(spark, scratch).collect()}
        assert got["user_daily_metrics", "platform"] == (3, 2)
        assert got["user_daily_metrics", "Platform"] == (3, 1)
        assert got["user_daily_metrics", "note.1"] == (3, 1)
        assert got["stg_user_daily_metrics", "user_id"] == (2, 2)
        assert got["daily_metrics", "dau"] == (2, 2)
        assert len(got) == 16 + 14 + 12
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    with exact_column_names(spark):
        assert scan_table(spark, "raw_data.user_daily_metrics", ["user_id", "Platform"]).count() == 3


def test_no_file(spark, scratch):
    _lines(spark, scratch, {"notes.txt": ["user_id,event_date"]})
    with pytest.raises(FileNotFoundError):
        exports.build_named_tables(spark, scratch)
