"""Check jobs over the raw player-day table and the mart built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import checks
from arenalytics.plans.daily import mart, raw_player_days


def raw_not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.not_null_failures(raw_player_days(spark, data_dir), checks.RAW_NOT_NULL)


def mart_not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.not_null_failures(mart(spark, data_dir), checks.MART_NOT_NULL)


def mart_platform_value_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.accepted_values_failures(mart(spark, data_dir))


def mart_key_unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.unique_failures(mart(spark, data_dir))


def constraint_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine declared checks over the raw table and the mart built from it."""
    return checks.run_checks(raw_player_days(spark, data_dir), mart(spark, data_dir))
