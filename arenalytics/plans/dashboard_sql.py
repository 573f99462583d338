"""DuckDB statements of what the dashboard jobs return (used by tests)."""

from __future__ import annotations

from arenalytics.plans.sql_text import mart_cte, rdiv, staged_cte, sums_cte

_DAY = f"WITH {staged_cte()},{sums_cte('d', ['event_date'])}\n"
_MART = f"WITH {mart_cte()}\n"

FILTERED_DAILY_KPIS_SQL = (
    _MART + "SELECT * FROM mart WHERE event_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-15'\n"
    "  AND country IN ('TR', 'BR') AND platform IN ('ANDROID')\n"
    "ORDER BY event_date, country, platform"
)

DAU_TREND_SQL = _DAY + "SELECT event_date, dau FROM d ORDER BY event_date"

REVENUE_TREND_SQL = (
    _DAY + "SELECT event_date, iap_n / 1e9 AS iap_revenue, ad_n / 1e9 AS ad_revenue,\n"
    "       (iap_n + ad_n) / 1e9 AS total_revenue FROM d ORDER BY event_date"
)

ARPDAU_TREND_SQL = (
    _DAY + f"SELECT event_date, dau, {rdiv('iap_n + ad_n', 'dau * 1000000000', 6)} AS arpdau\n"
    "FROM d ORDER BY event_date"
)

WIN_DEFEAT_TREND_SQL = (
    _DAY + f"SELECT event_date, {rdiv('victories', 'matches_ended', 4)} AS win_ratio,\n"
    f"       {rdiv('defeats', 'matches_ended', 4)} AS defeat_ratio,\n"
    f"       {rdiv('victories + defeats', 'matches_ended', 4)} AS ratio_sum\n"
    "FROM d ORDER BY event_date"
)

SERVER_ERROR_TREND_SQL = (
    _DAY + f"SELECT event_date, dau, server_errors, {rdiv('server_errors', 'dau', 4)} AS server_error_per_dau\n"
    "FROM d ORDER BY event_date"
)

ARPDAU_TREND_MEAN_SQL = (
    _MART + "SELECT event_date, avg(arpdau) AS arpdau_mean, CAST(count(*) AS BIGINT) AS n_cells\n"
    "FROM mart GROUP BY event_date ORDER BY event_date"
)

WIN_DEFEAT_TREND_MEAN_SQL = (
    _MART + "SELECT event_date, avg(win_ratio) AS win_ratio_mean, avg(defeat_ratio) AS defeat_ratio_mean,\n"
    "       avg(win_ratio) + avg(defeat_ratio) AS ratio_sum_mean\n"
    "FROM mart GROUP BY event_date ORDER BY event_date"
)

SERVER_ERROR_TREND_MEAN_SQL = (
    _MART + "SELECT event_date, avg(server_error_per_dau) AS server_error_per_dau_mean\n"
    "FROM mart GROUP BY event_date ORDER BY event_date"
)

PLATFORM_SHARE_SQL = (
    f"WITH {staged_cte()}\n"
    "SELECT platform, CAST(count(*) AS BIGINT) AS dau,\n"
    "       CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM staged) AS share_pct\n"
    "FROM staged GROUP BY platform ORDER BY dau DESC, platform"
)

TOP_COUNTRIES_BY_DAU_SQL = (
    f"WITH {staged_cte()}, c AS (SELECT country, CAST(count(*) AS BIGINT) AS dau FROM staged GROUP BY country)\n"
    "SELECT CAST(row_number() OVER (ORDER BY dau DESC, country) AS INTEGER) AS rank, country, dau\n"
    "FROM c ORDER BY dau DESC, country LIMIT 10"
)

WEEKDAY_DAU_SQL = (
    f"WITH {staged_cte()}, d AS (SELECT event_date, count(*) AS dau FROM staged GROUP BY event_date)\n"
    "SELECT CAST(isodow(event_date) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS n_days,\n"
    "       avg(dau) AS mean_dau FROM d GROUP BY 1 ORDER BY 1"
)
