"""Daily KPI jobs over the raw player-day table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import loading, metrics, staging
from arenalytics.session import input_tag, workspace
from arenalytics.sources.tables import read_table


def raw_player_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_days")


def staged_player_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_player_days(raw_player_days(spark, data_dir))


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_metrics(staged_player_days(spark, data_dir))


def stage_player_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged player days, published as the view ``stg_player_days``."""
    return staging.staged_view(spark, raw_player_days(spark, data_dir))


def daily_kpi_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily KPI mart table in full and return it, ascending by key.

    The table is written under the work folder, partitioned by activity day.
    """
    path = workspace(spark, input_tag(data_dir), "mart", "daily_metrics")
    loading.build_mart(staged_player_days(spark, data_dir), path)
    return loading.read_mart(spark, path).orderBy("event_date", "country", "platform")


def additive_daily_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive sums per (event_date, country, platform) for the trend charts."""
    return metrics.additive_base(staged_player_days(spark, data_dir))


def daily_kpis_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_kpis(staged_player_days(spark, data_dir), ["event_date"])


def daily_kpis_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_kpis(staged_player_days(spark, data_dir), ["event_date", "platform"])


def daily_kpis_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_kpis(staged_player_days(spark, data_dir), ["event_date", "country"])
