"""Daily KPIs: the additive base and the ratios computed from it.

Every measure is defined once here and shared by the mart, the per-day,
per-platform and per-country KPI tables and the dashboard trends.

DAU. Staging leaves one row per player and day, so within any grouping that
includes ``event_date`` the distinct players equal the staged rows, and over
several days the staged rows are user-days. ``dau`` is therefore a row count,
which Spark sums map-side, rather than an exact distinct count, which would
need an extra shuffle of every user id.

Money is summed as nine-place decimals and ratios are divided and rounded in
decimal (half away from zero), so results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.functions.numeric import count_decimal, money_sum, ratio
from arenalytics.schemas import MART_DIMS

# Additive measures: output name -> aggregate over staged rows.
def _additive_aggregates() -> dict[str, Column]:
    return {
        "dau": F.count(F.lit(1)),
        "iap_sum": money_sum("iap_revenue"),
        "ad_sum": money_sum("ad_revenue"),
        "matches_started": F.sum("match_start_count"),
        "matches_ended": F.sum("match_end_count"),
        "victories": F.sum("victory_count"),
        "defeats": F.sum("defeat_count"),
        "server_errors": F.sum("server_connection_error"),
    }


def additive_sums(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """One grouped pass over staged rows giving every additive measure.

    Revenue sums stay decimal (``iap_sum``, ``ad_sum``) for exact ratios later.
    """
    aggs = _additive_aggregates()
    return stg.groupBy(*dims).agg(*[v.alias(k) for k, v in aggs.items()])


def revenue_total(iap: Column, ad: Column) -> Column:
    """IAP plus ad revenue; NULL when either sum is NULL."""
    return iap + ad


def arpdau_expr(iap: Column, ad: Column, dau: Column) -> Column:
    """(IAP + ad revenue) / DAU at six places."""
    return ratio(revenue_total(iap, ad), count_decimal(dau), 6)


def per_user(measure: Column, dau: Column, scale: int = 4) -> Column:
    """A count per daily active user at ``scale`` places."""
    return ratio(count_decimal(measure), count_decimal(dau), scale)


def per_match(measure: Column, ended: Column, scale: int = 4) -> Column:
    """A count per ended match at ``scale`` places."""
    return ratio(count_decimal(measure), count_decimal(ended), scale)


def kpis_from_sums(sums: DataFrame, dims: Sequence[str]) -> DataFrame:
    """The KPI columns of the mart, computed from additive sums."""
    c = F.col
    return sums.select(
        *dims,
        c("dau"),
        c("iap_sum").cast("double").alias("total_iap_revenue"),
        c("ad_sum").cast("double").alias("total_ad_revenue"),
        arpdau_expr(c("iap_sum"), c("ad_sum"), c("dau")).alias("arpdau"),
        c("matches_started"),
        per_user(c("matches_started"), c("dau")).alias("match_per_dau"),
        per_match(c("victories"), c("matches_ended")).alias("win_ratio"),
        per_match(c("defeats"), c("matches_ended")).alias("defeat_ratio"),
        per_user(c("server_errors"), c("dau")).alias("server_error_per_dau"),
    )


def daily_kpis(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """KPIs per ``dims`` recomputed from the group's sums, sorted by ``dims``."""
    dims = list(dims)
    return kpis_from_sums(additive_sums(stg, dims), dims).orderBy(*dims)


def daily_metrics(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """The daily KPI mart: one row per (event_date, country, platform).

    Columns: the key, dau, total_iap_revenue, total_ad_revenue, arpdau (6
    places), matches_started, match_per_dau, win_ratio, defeat_ratio and
    server_error_per_dau (4 places). Rows ascend by key.
    """
    return daily_kpis(stg, dims)


def additive_base(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """The additive base that trend charts re-aggregate, one row per ``dims``.

    Revenue is summed exactly and returned as double; counts are plain sums.
    """
    dims = list(dims)
    sums = additive_sums(stg, dims)
    return sums.select(
        *dims,
        "dau",
        F.col("iap_sum").cast("double").alias("iap_revenue"),
        F.col("ad_sum").cast("double").alias("ad_revenue"),
        "matches_started",
        "matches_ended",
        "victories",
        "defeats",
        "server_errors",
    )


def dau(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """Daily active users per ``dims`` (user-days when ``dims`` omits the date)."""
    return stg.groupBy(*dims).agg(F.count(F.lit(1)).alias("dau"))


def revenue_totals(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """Total IAP and ad revenue per ``dims``, unrounded."""
    return stg.groupBy(*dims).agg(
        money_sum("iap_revenue").cast("double").alias("total_iap_revenue"),
        money_sum("ad_revenue").cast("double").alias("total_ad_revenue"),
    )


def activity_totals(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """Matches started and ended, victories, defeats and server errors per ``dims``."""
    return stg.groupBy(*dims).agg(
        F.sum("match_start_count").alias("matches_started"),
        F.sum("match_end_count").alias("matches_ended"),
        F.sum("victory_count").alias("total_victories"),
        F.sum("defeat_count").alias("total_defeats"),
        F.sum("server_connection_error").alias("total_server_errors"),
    )


def _kpi_column(stg: DataFrame, dims: Sequence[str], name: str) -> DataFrame:
    dims = list(dims)
    return daily_kpis(stg, dims).select(*dims, name)


def arpdau(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """(IAP + ad revenue) / DAU per ``dims`` at six places."""
    return _kpi_column(stg, dims, "arpdau")


def match_per_dau(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """Matches started per daily active user at four places."""
    return _kpi_column(stg, dims, "match_per_dau")


def win_ratio(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """Victories per ended match at four places."""
    return _kpi_column(stg, dims, "win_ratio")


def defeat_ratio(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """Defeats per ended match at four places (not one minus the win ratio)."""
    return _kpi_column(stg, dims, "defeat_ratio")


def server_error_per_dau(stg: DataFrame, dims: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """Server connection errors per daily active user at four places."""
    return _kpi_column(stg, dims, "server_error_per_dau")
