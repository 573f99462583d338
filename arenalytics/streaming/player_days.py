"""Streams of player-day rows: the daily KPI mart, DAU per day and quality counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arenalytics.functions.numeric import nan_to_null
from arenalytics.operators import loading
from arenalytics.schemas import ACTIVITY_SCHEMA, DOUBLE_COLUMNS, NUMERIC_COLUMNS
from arenalytics.streaming.sources import parquet_stream


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def start_daily_mart(
    spark: SparkSession, source: str, staged_path: str, mart_path: str, checkpoint: str,
    glob: str = "*.parquet", max_files: int | None = None, once: bool = True,
    buckets: int | None = None,
) -> StreamingQuery:
    """Keep the staged table and the daily KPI mart up to date from a stream of
    raw player-day files.

    ``buckets`` sets the player buckets per day of a staged table the stream
    starts; an existing table keeps its own.

    Each micro-batch is merged into the staged table (best row per key; only
    the (day, player bucket) folders it touches are rewritten) and the mart
    cells of those days are re-added from the mart's additive base.
    A later row that wins the staging rule replaces the earlier row's
    contribution; rows may arrive any number of days late. Merges are
    idempotent, so a batch replayed after a stop leaves the same tables.
    """
    loading.ensure_empty_mart(spark, mart_path)
    loading.table_buckets(spark, staged_path, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        pairs = loading.merge_into_staged(batch, staged_path)
        loading.refresh_mart(staged_path, mart_path, pairs, spark)
        batch.unpersist()

    stream = parquet_stream(spark, source, ACTIVITY_SCHEMA, glob, max_files)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def start_dau_trend(
    spark: SparkSession, source: str, trend_path: str, checkpoint: str,
    glob: str = "*.parquet", max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Distinct players per day from a stream of raw player-day rows.

    Uses Spark's own state: repeats of a (player, day) are dropped, then days
    are counted. A row counts however late it comes, so the state holds every
    (player, day) seen: use the RocksDB state store for long histories. The
    whole per-day table is rewritten each batch (complete mode; one row per
    day), which makes replays harmless.
    """
    rows = parquet_stream(spark, source, ACTIVITY_SCHEMA, glob, max_files)
    keyed = rows.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
    timed = keyed.select("user_id", F.col("event_date").cast("timestamp").alias("event_ts"))
    unique = timed.dropDuplicates(["user_id", "event_ts"])
    per_day = unique.groupBy("event_ts").agg(F.count(F.lit(1)).alias("dau"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(F.col("event_ts").cast("date").alias("event_date"), "dau")
        out.write.mode("overwrite").parquet(trend_path)

    writer = per_day.writeStream.outputMode("complete").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def read_dau_trend(spark: SparkSession, trend_path: str) -> DataFrame:
    return spark.read.schema("event_date date, dau bigint").parquet(trend_path).orderBy("event_date")


SUMS_SCHEMA = ("event_date date, raw_rows bigint, null_user_rows bigint, ended_over_started bigint, "
               "negative_cells bigint")
KEYS_SCHEMA = "event_date date, keys bigint"


def start_quality_counters(
    spark: SparkSession, source: str, root: str, checkpoint: str,
    glob: str = "*.parquet", max_files: int | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """Running data-quality counters per activity day (NULL day a value of its own), in two streams.

    One adds up rows per day, the other counts the distinct (player, day) keys; their difference is the repeated
    keys. Spark keeps both in its state, with exactly-once progress. Each batch rewrites one row per day, however
    many rows came before. The distinct keys need state for each: use the RocksDB state store for long histories.
    """
    rows = parquet_stream(spark, source, ACTIVITY_SCHEMA, glob, max_files)
    rows = rows.withColumns({c: nan_to_null(c) for c in DOUBLE_COLUMNS})
    negative = sum((F.coalesce(F.col(c) < 0, F.lit(False)).cast("int") for c in NUMERIC_COLUMNS), F.lit(0))
    sums = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_rows"),
        F.count_if(F.col("match_end_count") > F.col("match_start_count")).alias("ended_over_started"),
        F.sum(negative).cast("bigint").alias("negative_cells"),
    )
    known = rows.filter(F.col("user_id").isNotNull()).dropDuplicates(["user_id", "event_date"])
    keys = known.groupBy("event_date").agg(F.count(F.lit(1)).alias("keys"))

    def start(table: DataFrame, name: str) -> StreamingQuery:
        def apply(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{root}/{name}")

        writer = table.writeStream.outputMode("complete").foreachBatch(apply)
        return _trigger(writer.option("checkpointLocation", f"{checkpoint}/{name}"), once).start()

    return [start(sums, "sums"), start(keys, "keys")]


def read_quality_counters(spark: SparkSession, root: str) -> DataFrame:
    """event_date, raw_rows, null_user_rows, key_duplicates, ended_over_started and negative_cells per day."""
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{root}/sums")
    keys = spark.read.schema(KEYS_SCHEMA).parquet(f"{root}/keys").withColumnRenamed("event_date", "_day")
    repeats = F.col("raw_rows") - F.col("null_user_rows") - F.coalesce("keys", F.lit(0))
    return sums.join(keys, F.col("event_date").eqNullSafe(F.col("_day")), "left").select(
        "event_date", "raw_rows", "null_user_rows", repeats.alias("key_duplicates"), "ended_over_started",
        "negative_cells",
    )
