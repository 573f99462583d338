"""Streams of clan requests: create-clan intake and get/delete replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arenalytics.operators import clans
from arenalytics.schemas import CLAN_COLUMNS
from arenalytics.sources.tables import has_table, overwrite_partitions, write_table
from arenalytics.streaming.sources import parquet_stream

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"
OPS_SCHEMA = "request_id bigint, requested_at timestamp, op string, arg string"
DELETES_SCHEMA = "id string, gone struct<t timestamp, r bigint>"


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def start_clan_intake(
    spark: SparkSession, source: str, registry_path: str, log_path: str, checkpoint: str,
    glob: str = "*.parquet", max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Validate create requests as they arrive and create each valid clan once.

    Each batch goes through ``clans.create_clans``: request ids already in the
    request log are skipped (a logged repeat, or a batch replayed after a
    stop), and clans the log holds but the registry lacks are appended. The
    creation time is that of the batch.
    """
    clans.ensure_clan_table(spark, registry_path)
    stream = parquet_stream(spark, source, spark.createDataFrame([], REQUEST_SCHEMA).schema, glob, max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        clans.create_clans(clans.validate_clan_requests(batch), registry_path, log_path)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def start_clan_ops_replay(
    spark: SparkSession, source: str, registry_path: str, state_root: str, checkpoint: str,
    glob: str = "*.parquet", max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Answer get and delete calls in call order as they stream in.

    A call's answer depends only on the first delete of its clan. Each batch therefore stores its own calls and,
    per clan, its first delete; what it writes doesn't grow with the history. The registry's state is the
    registry at the start less the clans with a delete. A delete that arrives late may change earlier answers,
    so ``read_answers`` settles them. A batch replayed after a stop replaces what it wrote before.
    After each batch the clans still there are written as the registry's state; the last two states are kept.
    """
    s = state_root.rstrip("/")
    if not has_table(spark, f"{s}/start"):
        clans.read_clans(spark, registry_path).write.mode("overwrite").parquet(f"{s}/start")
    stream = parquet_stream(spark, source, spark.createDataFrame([], OPS_SCHEMA).schema, glob, max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        calls = clans.parse_clan_ids(batch.filter(F.col("op").isin("get", "delete"))).drop("valid")
        for rows, table in ((calls, "calls"), (clans.first_deletes(calls), "deletes")):
            overwrite_partitions(rows.withColumn("batch", F.lit(batch_id).cast("long")), f"{s}/{table}", ["batch"])
        left = spark.read.parquet(f"{s}/start").join(_first_deletes(spark, s), "id", "left_anti").select(*CLAN_COLUMNS)
        write_table(left, f"{s}/registry_{batch_id % 2}")
        write_table(spark.createDataFrame([(batch_id,)], "batch long"), f"{s}/registry_{batch_id % 2}_batch")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def _first_deletes(spark: SparkSession, state_root: str) -> DataFrame:
    """The first delete of each clan that was there at the start, over all batches so far."""
    s = state_root.rstrip("/")
    deletes = spark.read.schema(DELETES_SCHEMA).parquet(f"{s}/deletes").groupBy("id").agg(F.min("gone").alias("gone"))
    return deletes.join(spark.read.parquet(f"{s}/start").select("id"), "id", "left_semi")


def read_answers(spark: SparkSession, state_root: str) -> DataFrame:
    """The answer to each call so far, as if calls had come in (requested_at, request_id) order."""
    s = state_root.rstrip("/")
    calls = spark.read.schema(f"{OPS_SCHEMA}, id string").parquet(f"{s}/calls").dropDuplicates(["request_id"])
    answers = clans.answer_calls(calls, spark.read.parquet(f"{s}/start"), _first_deletes(spark, s))
    return answers.select("request_id", "op", "status", "id")


def read_registry_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The registry as written after the last batch; the registry at the start before the first."""
    s = state_root.rstrip("/")
    kept = [i for i in (0, 1) if has_table(spark, f"{s}/registry_{i}_batch")]
    last = max(kept, key=lambda i: spark.read.parquet(f"{s}/registry_{i}_batch").first()["batch"], default=None)
    return spark.read.parquet(f"{s}/start" if last is None else f"{s}/registry_{last}").select(*CLAN_COLUMNS)
