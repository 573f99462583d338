"""Rounding rules and whole-table laws of the operators."""

import os
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from arenalytics.functions.numeric import count_decimal, ratio
from arenalytics.plans import daily


def test_ratio_rounds_half_away_from_zero(spark):
    pairs = [(57, 800, 4), (1, 8, 2), (-1, 8, 2), (5, 2, 0), (-5, 2, 0), (2, 3, 4), (7, 0, 4), (None, 3, 4)]
    rows = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a bigint, b bigint").collect()
    for (a, b, scale), row in zip(pairs, rows):
        df = spark.createDataFrame([row], "a bigint, b bigint")
        got = df.select(ratio(count_decimal("a"), count_decimal("b"), scale)).collect()[0][0]
        if a is None or b == 0:
            assert got is None
        else:
            q = (Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
            assert got == float(q), (a, b, scale, got)


def test_mart_dau_sums_to_staged_rows(spark, sf01):
    staged = daily.staged_player_days(spark, sf01)
    mart = daily.mart(spark, sf01)
    assert mart.agg(F.sum("dau")).collect()[0][0] == staged.count()
    assert staged.groupBy("user_id", "event_date").count().filter("count > 1").count() == 0
