"""DuckDB statements of what the check jobs return (used by tests)."""

from __future__ import annotations

from arenalytics.plans.sql_text import ALL_COLUMNS, mart_cte

_MART = f"WITH {mart_cte()}\n"
_MART_COLS = ("event_date, country, platform, dau, total_iap_revenue, total_ad_revenue, arpdau, "
              "matches_started, match_per_dau, win_ratio, defeat_ratio, server_error_per_dau")

RAW_NOT_NULL_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {ALL_COLUMNS} FROM player_days WHERE {c} IS NULL"
    for c in ["user_id", "event_date", "platform"]
)

MART_NOT_NULL_FAILURES_SQL = _MART + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_MART_COLS} FROM mart WHERE {c} IS NULL"
    for c in ["event_date", "country", "platform", "dau"]
)

MART_PLATFORM_VALUE_FAILURES_SQL = _MART + (
    "SELECT platform, CAST(count(*) AS BIGINT) AS n_rows FROM mart\n"
    "WHERE platform IS NOT NULL AND platform NOT IN ('ANDROID', 'IOS') GROUP BY platform"
)

_UNIQUE = ("SELECT event_date, country, platform, CAST(count(*) AS BIGINT) AS n_rows FROM mart\n"
           "WHERE event_date IS NOT NULL AND country IS NOT NULL AND platform IS NOT NULL\n"
           "GROUP BY event_date, country, platform HAVING count(*) > 1")
MART_KEY_UNIQUE_FAILURES_SQL = _MART + _UNIQUE


def _report(raw: str) -> str:
    parts = [
        f"SELECT 'raw' AS relation, 'not_null' AS check_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {raw}"
        for c in ["user_id", "event_date", "platform"]
    ]
    parts += [
        f"SELECT 'mart', 'not_null', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM mart"
        for c in ["event_date", "country", "platform", "dau"]
    ]
    parts.append("SELECT 'mart', 'accepted_values', 'platform', CAST(count(DISTINCT platform) AS BIGINT) FROM mart "
                 "WHERE platform IS NOT NULL AND platform NOT IN ('ANDROID', 'IOS')")
    parts.append(f"SELECT 'mart', 'unique', 'event_date|country|platform', CAST(count(*) AS BIGINT) FROM ({_UNIQUE})")
    return "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


CONSTRAINT_CHECK_REPORT_SQL = _MART + _report("player_days")
