"""Stored summaries that answer coarser questions without reading the rows again: quantiles and audience overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.functions.numeric import nan_to_null

#: Size of a quantile summary. Ranks are off by about 0.4 % at this size, and by under 1 % in 99 of 100 answers.
QUANTILE_SIZE = 800
#: An audience keeps the smallest hashes of up to 2 ** this many players; counts are then off by about 0.6 %.
AUDIENCE_BITS = 15
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def play_time_summaries(staged: DataFrame) -> DataFrame:
    """One row per day and country: its ``player_days`` with a known play time, and a mergeable summary of these times."""
    played = staged.select("event_date", "country", nan_to_null("total_session_duration").alias("seconds"))
    return played.filter("seconds IS NOT NULL").groupBy("event_date", "country").agg(
        F.count(F.lit(1)).alias("player_days"),
        F.kll_sketch_agg_double("seconds", QUANTILE_SIZE).alias("summary"),
    )


def play_time_quantiles(summaries: DataFrame) -> DataFrame:
    """Play times that half, 90 and 99 % of player days don't exceed, from ``play_time_summaries``.

    One row per day and country, per day (country NULL), per country (event_date NULL) and for all rows (both NULL).
    """
    merged = summaries.cube("event_date", "country").agg(
        F.sum("player_days").alias("player_days"), F.kll_merge_agg_double("summary", QUANTILE_SIZE).alias("summary")
    )
    quantiles = [F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.filter("player_days > 0").select("event_date", "country", "player_days", *quantiles)


def audiences(staged: DataFrame) -> DataFrame:
    """The players of each month, platform and country as a set summary: ``kind``, ``name`` and ``players``."""
    month = F.date_format("event_date", "yyyy-MM")
    kinds = {"month": month, "platform": F.col("platform"), "country": F.col("country")}
    groups = F.array(*(F.struct(F.lit(kind).alias("kind"), name.alias("name")) for kind, name in kinds.items()))
    return (
        staged.select("user_id", F.inline(groups))
        .filter("name IS NOT NULL")
        .groupBy("kind", "name")
        .agg(F.theta_sketch_agg("user_id", AUDIENCE_BITS).alias("players"))
    )


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """How many players every two ``audiences`` of a kind share, and how many only one of them has.

    There are as many rows as pairs of months, platforms or countries: a few ten thousand, whatever the data's size.
    """
    first = summaries.select("kind", F.col("name").alias("first"), F.col("players").alias("a"))
    second = summaries.select("kind", F.col("name").alias("second"), F.col("players").alias("b"))
    pairs = first.join(second, "kind").filter(F.col("first") < F.col("second"))
    return pairs.select(
        "kind",
        "first",
        "second",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("in_both"),
        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("only_first"),
        F.theta_sketch_estimate(F.theta_difference("b", "a")).alias("only_second"),
    )
