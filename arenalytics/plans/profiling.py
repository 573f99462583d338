"""Profiling jobs over the raw player-day table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import profiling
from arenalytics.operators.keys import minimal_keys
from arenalytics.plans.daily import raw_player_days, staged_player_days


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.nan_as_null(raw_player_days(spark, data_dir))


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_overview(_raw(spark, data_dir))


def platform_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_values(_raw(spark, data_dir), "platform")


def null_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(_raw(spark, data_dir))


def blank_country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.blank_count(_raw(spark, data_dir), "country")


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_counts(_raw(spark, data_dir))


def match_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.match_anomaly_counts(_raw(spark, data_dir))


def negative_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.negative_cell_count(_raw(spark, data_dir))


def platform_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_split(_raw(spark, data_dir), "platform")


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.revenue_summary(_raw(spark, data_dir))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile of the raw table as report rows; changes no data."""
    return profiling.quality_report(_raw(spark, data_dir))


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_key_groups(raw_player_days(spark, data_dir), staged_player_days(spark, data_dir))


def dedup_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dedup_revenue_loss(raw_player_days(spark, data_dir), staged_player_days(spark, data_dir))


def anomalous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.anomalous_rows(_raw(spark, data_dir))


def player_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest set of up to three columns that identifies a staged player-day row."""
    return minimal_keys(staged_player_days(spark, data_dir), most=3)
