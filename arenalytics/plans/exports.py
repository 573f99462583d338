"""Jobs over the daily CSV drop folder: listing, loading, merging and the full build.

The drop folder is read from the ``export_lines`` table of a data folder (one
row per text line of each dropped file). Jobs that store tables write them
under the session's work folder (see ``arenalytics.session.workspace``), in a
sub-folder tied to the input folder, and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.functions.numeric import money
from arenalytics.operators import loading, metrics, profiling, staging
from arenalytics.operators.changes import row_changes
from arenalytics.plans import pipeline
from arenalytics.schemas import ACTIVITY_COLUMNS, KEY_COLUMNS
from arenalytics.session import input_tag, tables_tag, workspace
from arenalytics.sources import drop_folder
from arenalytics.sources.tables import exact_column_names, has_table, materialize, read_table, table_path


def drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def _work(spark: SparkSession, data_dir: str, job: str) -> str:
    return workspace(spark, input_tag(data_dir), job)


def parsed_exports(spark: SparkSession, data_dir: str, keep_extra: bool = False) -> DataFrame:
    """Typed records of the qualifying drop files; fails when none qualifies."""
    lines = drop_folder.require_files(drop_folder.qualifying_lines(drop_lines(spark, data_dir)))
    return drop_folder.parse_records(lines, keep_extra=keep_extra)


def list_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files a load would read, sorted, with their line counts."""
    return drop_folder.list_input_files(drop_lines(spark, data_dir))


def export_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header layouts among the qualifying files."""
    return drop_folder.header_layouts(drop_lines(spark, data_dir))


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every column of the drop files, naming the files that depart from it; fails when none qualifies."""
    return drop_folder.column_types(drop_folder.require_files(drop_folder.qualifying_lines(drop_lines(spark, data_dir))))


def _load(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Replace the raw table at ``path`` from the drop files and return it."""
    records = parsed_exports(spark, data_dir, keep_extra=True)
    loading.load_raw(records, path)
    return loading.read_partitioned(spark, path, records.columns, records.schema)


def ingest_activity_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop files into the raw table (replacing it) and return its activity columns."""
    raw = _load(spark, data_dir, _work(spark, data_dir, "ingest") + "/raw_player_days")
    return raw.select(*ACTIVITY_COLUMNS)


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw quality report over the parsed drop-file records; changes no data.

    The records are parsed once and stored as Parquet in the checkpoint folder,
    so the report's several aggregate passes read columns instead of parsing
    the CSV text again each time.
    """
    records = materialize(parsed_exports(spark, data_dir))
    return profiling.quality_report(profiling.nan_as_null(records))


def _job(spark: SparkSession, data_dir: str, job: str) -> str:
    """The job's folder for the input tables as they are now: changed inputs start from new base tables."""
    tables = (table_path(data_dir, t) for t in ("player_days", "export_lines"))
    return f"{job}/{tables_tag(spark, *tables)}"


def _base_tables(spark: SparkSession, data_dir: str, job: str, with_mart: bool) -> tuple[str, str]:
    """Staged (and mart) tables built once from the data folder's player days.

    A staged table without its layout record (left by an older layout) is
    rebuilt, and so is everything derived from it.
    """
    root = _work(spark, data_dir, _job(spark, data_dir, job))
    staged_path, mart_path = f"{root}/stg_player_days", f"{root}/daily_metrics"
    rebuilt = False
    if not loading.has_staged_table(spark, staged_path):
        loading.build_staged(read_table(spark, data_dir, "player_days"), staged_path)
        rebuilt = True
    if with_mart and (rebuilt or not has_table(spark, mart_path)
                      or not has_table(spark, loading.base_path(mart_path))):
        loading.build_mart_with_base(spark, staged_path, mart_path)
    return staged_path, mart_path


def upsert_player_days_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the drop files into the staged player-day table, one best row per key."""
    staged_path, _ = _base_tables(spark, data_dir, "upsert_staged", with_mart=False)
    new = _load(spark, data_dir, _work(spark, data_dir, _job(spark, data_dir, "upsert_staged")) + "/raw_exports")
    loading.merge_into_staged(new, staged_path)
    return loading.read_staged(spark, staged_path)


def player_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player day that merging the drop files adds, removes or changes, and what that does to revenue."""
    before = staging.stage_player_days(read_table(spark, data_dir, "player_days"))
    listed = row_changes(before, upsert_player_days_from_exports(spark, data_dir), KEY_COLUMNS, "event_date")

    def revenue(side: str) -> Column:
        return sum(F.coalesce(money(f"{side}.{c}"), F.lit(0)) for c in ("iap_revenue", "ad_revenue"))

    gained = (revenue("after") - revenue("before")).cast("double")
    return listed.select(*KEY_COLUMNS, "change", "changed_columns", gained.alias("revenue_change"))


def refresh_mart_with_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart after the drop files land, rewriting only the touched days."""
    staged_path, mart_path = _base_tables(spark, data_dir, "refresh_mart", with_mart=True)
    new = _load(spark, data_dir, _work(spark, data_dir, _job(spark, data_dir, "refresh_mart")) + "/raw_exports")
    pairs = loading.merge_into_staged(new, staged_path)
    return loading.refresh_mart(staged_path, mart_path, pairs, spark).orderBy("event_date", "country", "platform")


def run_daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop files, publish the staging view, rebuild the mart, then run
    the nine checks over the stored tables. A failed check keeps the tables."""
    records = parsed_exports(spark, data_dir, keep_extra=True)
    return pipeline.daily_build(records, _work(spark, data_dir, "daily_build"))


def build_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop files into a named source table, build view and mart from it by name, and describe all three."""
    with exact_column_names(spark):
        lines = drop_folder.require_files(drop_folder.qualifying_lines(drop_lines(spark, data_dir)))
        records = drop_folder.parse_records(lines, keep_extra=True, exact_names=True)
        return pipeline.named_build(records, _work(spark, data_dir, "named_tables"))


def full_rebuild_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart over player days and drop files together, built from scratch."""
    old = read_table(spark, data_dir, "player_days")
    new = parsed_exports(spark, data_dir)
    return metrics.daily_metrics(staging.stage_player_days(old.unionByName(new)))
