"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORKSPACE_CONF = "arenalytics.workspace"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "arenalytics") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, ANSI, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for tables and checkpoints that jobs write.

    Taken from the ``arenalytics.workspace`` setting, else from the cluster's
    shared ``spark.checkpoint.dir``, else from the session's warehouse folder.
    """
    conf = spark.conf
    root = conf.get(WORKSPACE_CONF, None)
    if not root:
        ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        root = f"{ckpt.rstrip('/')}/arenalytics" if ckpt else None
    if not root:
        root = f"{conf.get('spark.sql.warehouse.dir').rstrip('/')}/arenalytics"
    return "/".join([root.rstrip("/"), *parts])


def tables_tag(spark: SparkSession, *paths: str) -> str:
    """A short tag for the present files of some tables: it changes whenever one is replaced, added or removed."""
    found = []
    for path in paths:
        at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(at, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:12]


def input_tag(path: str) -> str:
    """A short stable tag for an input folder, so that outputs of different inputs never mix."""
    key = path.rstrip("/") if "://" in path else os.path.abspath(path)
    return hashlib.sha1(key.encode()).hexdigest()[:12]
