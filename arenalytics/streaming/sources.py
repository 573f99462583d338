"""Streaming sources and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def table_files(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and name pattern under which a stream finds the files of the table at ``path``.

    A table is a folder of part files or a single file, which a stream can only name by a pattern.
    """
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(at).isDirectory():
        return path, "*.parquet"
    folder, _, name = path.rpartition("/")
    return folder, name


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, glob: str = "*.parquet",
                   max_files: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` (not recursive) matching ``glob``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def text_stream(spark: SparkSession, folder: str, glob: str, max_files: int | None = None) -> DataFrame:
    """Lines of new text files of ``folder`` (not recursive, gzip decoded) matching ``glob``."""
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
