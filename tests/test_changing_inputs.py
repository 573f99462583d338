"""Tables as folders, replaced inputs, late and extreme values, and writes cut off half-way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenalytics.functions.numeric import money_sum
from arenalytics.operators import clans as clan_ops
from arenalytics.plans import streams
from arenalytics.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA
from arenalytics.sources import drop_folder
from arenalytics.sources.tables import finish_replacements, incoming_folder, overwrite_partitions


def player_days(spark, *rows):
    """Rows of (player, day), all else NULL."""
    filled = [(user, day, *[None] * (len(ACTIVITY_COLUMNS) - 2)) for user, day in rows]
    return spark.createDataFrame(filled, ACTIVITY_SCHEMA)


def test_streams_read_a_folder_of_parts_like_one_file(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/player_days.parquet").repartition(3).write.parquet(f"{scratch}/player_days.parquet")
    parts = streams.stream_dau_trend(spark, scratch).collect()
    assert parts and parts == streams.stream_dau_trend(spark, sf001).collect()


def test_a_wrong_future_day_hides_no_other_day(spark, scratch):
    days = [dt.date(2025, 3, 1), dt.date(2035, 1, 1), dt.date(2025, 3, 2)]
    for day in days:
        player_days(spark, ("a", day), ("b", day)).coalesce(1).write.mode("append").parquet(f"{scratch}/player_days.parquet")
        got = streams.stream_dau_trend(spark, scratch).collect()
    assert [tuple(r) for r in got] == [(day, 2) for day in sorted(days)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_large_amounts_are_summed_exactly(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        amounts = spark.createDataFrame([(2e9,), (0.25,), (None,)], "v double")
        assert float(amounts.select(money_sum("v")).first()[0]) == 2000000000.25
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_a_cut_off_replacement_is_finished_once(spark, scratch):
    table = f"{scratch}/table"
    rows = spark.createDataFrame([(1, "kept"), (2, "old")], "day int, v string")
    rows.filter("day = 1").write.partitionBy("day").parquet(table)  # day 2 was deleted and not yet put back
    spark.createDataFrame([(2, "new")], "day int, v string").write.partitionBy("day").parquet(f"{incoming_folder(table)}/copy")
    finish_replacements(spark, table, ["day"])
    assert sorted(r.v for r in spark.read.parquet(table).collect()) == ["kept", "new"]
    overwrite_partitions(spark.createDataFrame([("newer", 2)], "v string, day int"), table, ["day"])
    finish_replacements(spark, table, ["day"])
    assert sorted(r.v for r in spark.read.parquet(table).collect()) == ["kept", "newer"]


def drop_lines(spark, *lines):
    rows = [("landing/activity_20250401_00001.csv.gz", n + 1, line) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


@pytest.mark.parametrize("day", ["2025-03-01 junk", "2025", "2025-3-1", "2025-02-30"])
def test_only_whole_iso_dates_load(spark, day):
    with pytest.raises(Exception, match="date"):
        drop_folder.parse_records(drop_lines(spark, "user_id,event_date", f"u,{day}")).collect()


def test_extra_columns_may_differ_in_case_only(spark):
    lines = drop_lines(spark, "user_id,country,Country,note", "u,TR,tr,x\r\r")
    row = drop_folder.parse_records(lines, keep_extra=True).first()
    assert (row.country, row.Country_2, row.note) == ("TR", "tr", "x\r")


def test_search_folds_sigma_letter_by_letter(spark):
    registry = spark.createDataFrame([("1", "ΚΟΣΜΟΣ"), ("2", "ΝΙΚΟΣ CLAN")], "id string, name string")
    registry = registry.withColumns({"region": F.lit("GR"), "created_at": F.current_timestamp()})
    for mode in ("like", "literal"):
        for term in ("ΚΟΣ", "κοσ"):
            assert clan_ops.search_clan_names(registry, term, mode).count() == 2


def test_json_names_the_stored_instant(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    clan = spark.sql("SELECT '1' id, 'n' name, 'r' region, timestamp'2025-03-09 02:30:00+00:00' created_at")
    try:
        for zone, text in (("UTC", "2025-03-09T02:30:00.000000+00:00"), ("America/New_York", "2025-03-08T21:30:00.000000-05:00")):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert text in clan_ops.clans_to_json(clan).first().json
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
