"""Approximate distinct-player jobs over the player-day table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import approx
from arenalytics.plans.daily import raw_player_days, staged_player_days


def approx_dau_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_dau_by_cell(staged_player_days(spark, data_dir))


def approx_dau_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_dau_trend(raw_player_days(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_users(raw_player_days(spark, data_dir))
