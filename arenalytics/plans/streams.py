"""Streaming jobs over the tables of a data folder, run until caught up.

Each job reads its table as a file stream, keeps its progress in a checkpoint
under the session's work folder (tied to the input folder), and returns the
table it maintains. Running a job again resumes from its checkpoint: rows
already processed are not processed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import clans, loading
from arenalytics.session import input_tag, workspace
from arenalytics.sources.tables import has_table, read_table, table_path
from arenalytics.streaming import clans as clan_streams
from arenalytics.streaming import exports as export_streams
from arenalytics.streaming import player_days as day_streams
from arenalytics.streaming.sources import run_until_caught_up, table_files


def _work(spark: SparkSession, data_dir: str, job: str) -> str:
    return workspace(spark, input_tag(data_dir), job)


def stream_daily_kpi_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily KPI mart maintained from player-day rows read as a stream."""
    w = _work(spark, data_dir, "stream_daily_mart")
    source, glob = table_files(spark, table_path(data_dir, "player_days"))
    q = day_streams.start_daily_mart(spark, source, f"{w}/stg_player_days", f"{w}/daily_metrics",
                                     f"{w}/checkpoint", glob=glob)
    run_until_caught_up(q)
    return loading.read_mart(spark, f"{w}/daily_metrics").orderBy("event_date", "country", "platform")


def stream_dau_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players per day kept up to date from streamed player-day rows."""
    w = _work(spark, data_dir, "stream_dau")
    source, glob = table_files(spark, table_path(data_dir, "player_days"))
    q = day_streams.start_dau_trend(spark, source, f"{w}/dau_trend", f"{w}/checkpoint", glob=glob)
    run_until_caught_up(q)
    return day_streams.read_dau_trend(spark, f"{w}/dau_trend")


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day data-quality counters kept up to date from streamed player-day rows."""
    w = _work(spark, data_dir, "stream_day_quality")
    source, glob = table_files(spark, table_path(data_dir, "player_days"))
    for q in day_streams.start_quality_counters(spark, source, f"{w}/counters", f"{w}/checkpoint", glob=glob):
        run_until_caught_up(q)
    return day_streams.read_quality_counters(spark, f"{w}/counters")


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows of all activity files whose lines have streamed in so far."""
    w = _work(spark, data_dir, "stream_exports")
    source, glob = table_files(spark, table_path(data_dir, "export_lines"))
    q = export_streams.start_line_ingest(spark, source, f"{w}/raw_player_days", f"{w}/checkpoint", glob=glob)
    run_until_caught_up(q)
    return export_streams.read_ingested(spark, f"{w}/raw_player_days")


def _registry_copy(spark: SparkSession, data_dir: str, w: str) -> str:
    path = f"{w}/clan_registry"
    if not has_table(spark, path):
        read_table(spark, data_dir, "clan_registry").select(*clans.CLAN_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def stream_clan_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create-clan requests validated and applied as they stream in, each once."""
    w = _work(spark, data_dir, "stream_intake")
    registry = _registry_copy(spark, data_dir, w)
    source, glob = table_files(spark, table_path(data_dir, "clan_requests"))
    q = clan_streams.start_clan_intake(spark, source, registry, f"{w}/create_requests_log",
                                       f"{w}/checkpoint", glob=glob)
    run_until_caught_up(q)
    return spark.read.parquet(f"{w}/create_requests_log").select(
        "request_id", "status", "reason", "name", "region", "id", "created_at"
    )


def stream_clan_ops_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get and delete calls answered in call order as they stream in."""
    w = _work(spark, data_dir, "stream_clan_calls")
    registry = _registry_copy(spark, data_dir, w)
    source, glob = table_files(spark, table_path(data_dir, "clan_ops"))
    q = clan_streams.start_clan_ops_replay(spark, source, registry, f"{w}/state", f"{w}/checkpoint",
                                           glob=glob)
    run_until_caught_up(q)
    return clan_streams.read_answers(spark, f"{w}/state")
