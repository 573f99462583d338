"""Staging: clean raw player-day rows and keep one row per player and day.

Raw rows may repeat a (user_id, event_date) key, with the same or different
values. Staging keeps the row with the longest session time; the losing rows
are discarded whole, revenue included. Ties on session time go to the row that
is larger in the other columns taken in table order, each descending with NULL
lowest, so the result never depends on row order or partitioning.

The choice is an aggregation (``max`` of a struct that sorts like the ranking),
not a window: Spark combines it map-side before the shuffle, so a key that
holds a large share of all rows (the shared default device id) is reduced in
every input task instead of being sorted in a single one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.functions.text import normalize_country, normalize_platform
from arenalytics.schemas import ACTIVITY_FIELDS, KEY_COLUMNS


def drop_null_keys(df: DataFrame, keys: Sequence[str] = tuple(KEY_COLUMNS)) -> DataFrame:
    """Drop rows where any key column is NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond) if cond is not None else df


def conform_activity(df: DataFrame) -> DataFrame:
    """Project to the 14 activity columns with their canonical types.

    A column the input lacks becomes NULL; extra columns are dropped.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(n) if n in present else F.lit(None)).cast(t).alias(n)
            for n, t in ACTIVITY_FIELDS
        ]
    )


def keep_best_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Keep one whole row per key: the greatest by ``order_by``, each column
    compared descending with NULL lowest, then by the remaining columns in
    schema order.

    Implemented as ``max(struct(...))`` per key, which Spark pre-aggregates in
    each input task before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranking = list(order_by) + rest
    best = F.max(F.struct(*[F.col(c) for c in ranking])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in ranking]
    ).select(*df.columns)


def clean_columns(raw: DataFrame) -> DataFrame:
    """Types, platform and country normalisation, before de-duplication."""
    df = conform_activity(raw)
    return df.withColumns(
        {
            "platform": normalize_platform(F.col("platform")),
            "country": normalize_country(F.col("country")),
        }
    )


def stage_player_days(raw: DataFrame) -> DataFrame:
    """Clean and de-duplicate raw player-day rows: one row per (user_id, event_date).

    Rows with a NULL user_id or event_date are dropped; platform is stripped and
    upper-cased (NULL stays NULL); country is stripped with its case kept, NULL
    or blank becoming ``UNKNOWN``. Of a repeated key, the row with the longest
    ``total_session_duration`` survives (see the module notes for ties).
    """
    cleaned = drop_null_keys(clean_columns(raw))
    return keep_best_row(cleaned, KEY_COLUMNS, ["total_session_duration"])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view, recomputed from its sources on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def staged_view(spark: SparkSession, raw: DataFrame, name: str = "stg_player_days") -> DataFrame:
    """Publish the staging of ``raw`` as a view named ``name`` and return it."""
    return publish_view(stage_player_days(raw), name)
