"""Approximate distinct players with mergeable HyperLogLog sketches.

Sketches (``hll_sketch_agg``) are small, fixed-size and mergeable: a table of
per-cell sketches rolls up to any coarser grain with ``hll_union_agg`` without
re-reading player rows, which is what makes them useful for dashboards at scale.
Small sets are held exactly by the sketch's coupon mode, so small cells come out
exact.

Daily and whole-table distinct counts do not depend on de-duplication (a repeated
key names the same player), so they skip staging and its shuffle entirely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.schemas import MART_DIMS

# log2 of the sketch's register count: 2^14 registers, about 0.8% relative
# standard error, 16 KiB per sketch at most.
LG_K = 14


def user_sketches(df: DataFrame, dims: Sequence[str], user: str = "user_id", lg_k: int = LG_K) -> DataFrame:
    """One mergeable sketch of distinct ``user`` values per ``dims`` group."""
    return df.groupBy(*dims).agg(F.hll_sketch_agg(F.col(user), lg_k).alias("users_sketch"))


def estimate(sketches: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Distinct-count estimates from sketches, rolled up to ``dims``."""
    rolled = sketches.groupBy(*dims).agg(F.hll_union_agg("users_sketch").alias("_s"))
    return rolled.select(*dims, F.hll_sketch_estimate("_s").alias("dau_approx"))


def approx_dau_by_cell(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """Estimated daily active users per mart cell (over staged rows)."""
    dims = list(dims)
    s = user_sketches(stg, dims)
    return s.select(*dims, F.hll_sketch_estimate("users_sketch").alias("dau_approx"))


def approx_dau_trend(raw: DataFrame) -> DataFrame:
    """Estimated distinct players per day over raw rows with a complete key."""
    keyed = raw.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
    s = user_sketches(keyed, ["event_date"])
    return s.select("event_date", F.hll_sketch_estimate("users_sketch").alias("dau_approx")).orderBy("event_date")


def approx_distinct_users(raw: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL user ids over all rows."""
    return raw.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), LG_K)).alias("users_approx"))
