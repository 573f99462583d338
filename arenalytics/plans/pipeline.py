"""The daily build as one job: load the drop files, stage, rebuild the mart, test.

Works on a real drop folder of gzip CSV files (``run_pipeline``) or on any
DataFrame of typed raw records (``daily_build``). Tables are Parquet folders
under ``out_root``; a failed check does not undo the build, and a rerun
replaces the same tables with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import checks, loading, metrics, profiling, staging
from arenalytics.schemas import ACTIVITY_COLUMNS
from arenalytics.sources import drop_folder
from arenalytics.sources.tables import ensure_namespace, publish_table, scan_table, union_by_name, write_table


def daily_build(records: DataFrame, out_root: str, view: str = "stg_player_days") -> DataFrame:
    """Replace the raw table from ``records``, publish the staging view, rebuild
    the mart, and return the nine check verdicts over the stored tables."""
    spark = records.sparkSession
    root = out_root.rstrip("/")
    loading.load_raw(records, f"{root}/raw_player_days")
    raw = loading.read_partitioned(spark, f"{root}/raw_player_days", records.columns, records.schema)
    staged = staging.staged_view(spark, raw.select(*ACTIVITY_COLUMNS), view)
    loading.build_mart(staged, f"{root}/daily_metrics")
    mart = loading.read_mart(spark, f"{root}/daily_metrics")
    return checks.run_checks(raw, mart)


def named_build(records: DataFrame, out_root: str) -> DataFrame:
    """Build the source table, the staging view and the mart as named relations, and describe their columns.

    ``raw_data.user_daily_metrics`` is replaced by ``records``, ``stg_user_daily_metrics`` is a view that is
    computed on each read, and ``daily_metrics`` is rebuilt in full; each reads the one before it by name. Files
    lie under ``out_root``. Returns relation, column_name, row_count and filled_count. If ``records`` has columns
    whose names differ only in case, this and later reads of the source need ``exact_column_names``.
    """
    spark, root = records.sparkSession, out_root.rstrip("/")
    ensure_namespace(spark, "raw_data")
    publish_table(records, "raw_data.user_daily_metrics", f"{root}/user_daily_metrics")
    staging.staged_view(spark, scan_table(spark, "raw_data.user_daily_metrics"), "stg_user_daily_metrics")
    publish_table(metrics.daily_metrics(scan_table(spark, "stg_user_daily_metrics")), "daily_metrics", f"{root}/daily_metrics")
    names = ("raw_data.user_daily_metrics", "stg_user_daily_metrics", "daily_metrics")
    described = [profiling.column_fill(scan_table(spark, name), name.split(".")[-1]) for name in names]
    return write_table(union_by_name(described), f"{root}/relations")


def run_pipeline(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Load the ``*csv.gz`` files directly in ``folder`` and run ``daily_build``."""
    return daily_build(drop_folder.read_csv_gz(spark, folder), out_root)
