"""Stream of activity files landing in the drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arenalytics.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA
from arenalytics.sources import drop_folder
from arenalytics.sources.tables import path_exists, union_by_name
from arenalytics.streaming.sources import text_stream

BATCH_COLUMN = "ingest_batch"


def _ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create the drop folder if it does not exist yet, so the stream can wait for files."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        fs.mkdirs(p)


def start_export_ingest(
    spark: SparkSession, folder: str, raw_path: str, checkpoint: str,
    root: str = drop_folder.DROP_ROOT, suffix: str = drop_folder.FILE_SUFFIX,
    max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Ingest each qualifying file of ``folder`` once, as it lands.

    Only files directly in the folder whose names end with ``suffix`` are read.
    Each micro-batch (a set of whole files) is parsed exactly like a batch load
    and appended to the raw table at ``raw_path`` as its own partition
    ``ingest_batch=<id>``, written with overwrite: a batch replayed after a stop
    rewrites the same partition, so no row is added twice. An unparsable date
    fails the batch and stops the stream. With no file yet, nothing happens.
    """
    _ensure_folder(spark, folder)
    named = text_stream(spark, folder, "*" + suffix, max_files).select(
        F.col("_metadata.file_name").alias("_name"), F.col("value").alias("line")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = drop_folder.number_lines(batch, root)
        if lines.limit(1).count():
            records = drop_folder.parse_records(lines)
            records.write.mode("overwrite").parquet(f"{raw_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
        batch.unpersist()

    writer = named.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


LINE_SCHEMA = "file_path string, line_no long, line string"


def start_line_ingest(
    spark: SparkSession, folder: str, raw_path: str, checkpoint: str, glob: str = "*.parquet",
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest activity files that arrive as a table of text lines (file_path, line_no, line) in ``folder``.

    The lines of one activity file may come in several batches, its header last. Headers are kept beside the raw
    table, and so are records whose header is still to come; each record is added in the first batch that knows its
    header. A batch writes only partitions of its own, with overwrite, so repeating it after a stop adds nothing
    twice. An unparsable date fails the batch and stops the stream.
    """
    raw_path = raw_path.rstrip("/")
    kept = LINE_SCHEMA + f", {BATCH_COLUMN} long"

    def write(rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{raw_path}{table}/{BATCH_COLUMN}={batch_id}")

    def stored(table: str) -> DataFrame:
        return spark.read.schema(kept).parquet(f"{raw_path}{table}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = drop_folder.qualifying_lines(batch).persist()
        write(lines.filter("line_no = 1"), "__headers", batch_id)
        headers = stored("__headers").filter(F.col(BATCH_COLUMN) <= batch_id)
        records = lines.filter("line_no > 1")
        write(records.join(headers, "file_path", "left_anti"), "__waiting", batch_id)
        arrived = headers.filter(F.col(BATCH_COLUMN) == batch_id)
        waited = stored("__waiting").filter(F.col(BATCH_COLUMN) < batch_id).join(arrived, "file_path", "left_semi")
        known = [df.select("file_path", "line_no", "line") for df in (headers, records, waited)]
        write(drop_folder.parse_records(union_by_name(known)), "", batch_id)
        lines.unpersist()

    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = reader.parquet(folder).writeStream.foreachBatch(apply)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_ingested(spark: SparkSession, raw_path: str) -> DataFrame:
    """The rows ingested so far (activity columns); none before the first file."""
    if not path_exists(spark, raw_path):
        return spark.createDataFrame([], ACTIVITY_SCHEMA)
    schema = T.StructType([*ACTIVITY_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(schema).parquet(raw_path).select(*ACTIVITY_COLUMNS)
