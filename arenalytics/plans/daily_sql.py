"""DuckDB statements of what the daily KPI jobs return (used by tests)."""

from __future__ import annotations

from arenalytics.plans.sql_text import ALL_COLUMNS, kpi_select, mart_cte, staged_cte, sums_cte

STAGED_PLAYER_DAYS_SQL = f"WITH {staged_cte()}\nSELECT {ALL_COLUMNS} FROM staged"

DAILY_KPI_MART_SQL = f"WITH {mart_cte()}\nSELECT * FROM mart ORDER BY event_date, country, platform NULLS FIRST"

ADDITIVE_DAILY_BASE_SQL = (
    f"WITH {staged_cte()},{sums_cte('base', ['event_date', 'country', 'platform'])}\n"
    "SELECT event_date, country, platform, dau, iap_n / 1e9 AS iap_revenue, ad_n / 1e9 AS ad_revenue,\n"
    "       matches_started, matches_ended, victories, defeats, server_errors FROM base"
)


def _kpis(dims: list[str]) -> str:
    return f"WITH {staged_cte()},{sums_cte('s', dims)}\n{kpi_select(dims, 's')}"


DAILY_KPIS_BY_DAY_SQL = _kpis(["event_date"])
DAILY_KPIS_BY_PLATFORM_SQL = _kpis(["event_date", "platform"])
DAILY_KPIS_BY_COUNTRY_SQL = _kpis(["event_date", "country"])
