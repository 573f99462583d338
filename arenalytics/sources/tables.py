"""Reading and writing Parquet tables by folder and name."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from arenalytics.session import workspace


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table or view by name, re-selecting ``columns`` in order.

    Partition columns come back last from a partitioned table, so callers that
    care about column order pass it.
    """
    df = spark.table(name)
    return df.select(*columns) if columns else df


def ensure_namespace(spark: SparkSession, name: str) -> None:
    """Create the catalog database ``name`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Returning the re-read table cuts the lineage: later steps read what was
    written, never a recomputation (which would redraw random ids and times).
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def incoming_folder(path: str) -> str:
    """Where finished copies of partitions wait before they replace those of the table at ``path``."""
    return f"{path.rstrip('/')}__incoming"


def finish_replacements(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Complete partition replacements of ``path`` that a stop has cut off.

    A replacement deletes a partition before it puts the new one in place, so a stop can leave a gap; the
    finished copy still waits in the incoming folder. Each copy is applied once and then marked.
    """
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = fs_path(incoming_folder(path))
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return
    for copy in sorted(files.listStatus(folder), key=lambda f: f.getModificationTime()):
        at, done = copy.getPath().toString(), fs_path(copy.getPath(), "_APPLIED")
        if files.exists(fs_path(copy.getPath(), "_SUCCESS")) and not files.exists(done):
            overwrite_partitions(spark.read.parquet(at), path, partition_by)
            files.create(done).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local or distributed)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def has_table(spark: SparkSession, path: str) -> bool:
    """True when a finished Parquet table exists at ``path``.

    A finished write leaves ``_SUCCESS``; where the cluster turns that marker
    off, a folder holding files and no ``_temporary`` folder counts as finished.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")):
        return True
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return bool(names) and "_temporary" not in names


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from an input is NULL there."""
    out = None
    for df in dfs:
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_by_name needs at least one DataFrame")
    return out


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the catalog table ``name``, stored at ``path``, by ``df`` and return it, read back by its name."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


@contextmanager
def exact_column_names(spark: SparkSession) -> Iterator[None]:
    """Tell columns apart whose names differ only in letter case, while the block runs."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once as Parquet and continue from the stored rows.

    This cuts the lineage in one job (an RDD checkpoint computes its input
    twice). The table goes to the cluster's shared checkpoint folder, or to the
    work folder (see ``arenalytics.session.workspace``) when none is set. It is
    deleted when the application ends.
    """
    spark = df.sparkSession
    name = f"arenalytics-materialized-{uuid.uuid4().hex}"
    ckpt = spark.sparkContext.getCheckpointDir()
    path = f"{ckpt.rstrip('/')}/{name}" if ckpt else workspace(spark, name)
    df.write.mode("overwrite").parquet(path)
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(stored)
    return spark.read.parquet(path)
