"""DuckDB statements of what the profiling jobs return (used by tests)."""

from __future__ import annotations

from arenalytics.plans.sql_text import ALL_COLUMNS, nano, nano_sum, rdiv, staged_cte, strip
from arenalytics.schemas import ACTIVITY_COLUMNS, DOUBLE_COLUMNS, NUMERIC_COLUMNS

_RAW_COLS = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in DOUBLE_COLUMNS else c
    for c in ACTIVITY_COLUMNS
)
RAW_CTE = f"raw AS (SELECT {_RAW_COLS} FROM player_days)"
_W = f"WITH {RAW_CTE}\n"

PROFILE_OVERVIEW_SQL = (
    _W + "SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(14 AS INTEGER) AS column_count,\n"
    "       min(event_date) AS first_date, max(event_date) AS last_date,\n"
    "       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users FROM raw"
)

PLATFORM_SPELLINGS_SQL = _W + "SELECT platform, CAST(count(*) AS BIGINT) AS rows FROM raw GROUP BY platform"

NULL_COUNTS_BY_COLUMN_SQL = (
    _W + "SELECT column_name, nulls FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM raw"
        for c in ACTIVITY_COLUMNS
    )
    + "\n) WHERE nulls > 0"
)

_BLANK = f"(country IS NULL OR {strip('country')} = '')"
BLANK_COUNTRY_COUNT_SQL = _W + f"SELECT CAST(count(*) FILTER (WHERE {_BLANK}) AS BIGINT) AS blank_countries FROM raw"

_KEY_DUPS = "(SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM raw GROUP BY user_id, event_date))"
_ROW_DUPS = f"(SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM raw GROUP BY {ALL_COLUMNS}))"
DUPLICATE_COUNTS_SQL = _W + f"SELECT {_KEY_DUPS} AS key_duplicates, {_ROW_DUPS} AS row_duplicates"

_ANOMALIES = {
    "victories_over_ended": "victory_count > match_end_count",
    "defeats_over_ended": "defeat_count > match_end_count",
    "ended_over_started": "match_end_count > match_start_count",
}
MATCH_ANOMALY_COUNTS_SQL = _W + "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {v}) AS BIGINT) AS {k}" for k, v in _ANOMALIES.items()
) + " FROM raw"

NEGATIVE_CELL_COUNT_SQL = (
    _W + "SELECT column_name, negatives FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i} AS pos, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS negatives FROM raw"
        for i, c in enumerate(NUMERIC_COLUMNS)
    )
    + "\n) ORDER BY pos"
)

PLATFORM_SPLIT_SQL = (
    _W + "SELECT CAST(row_number() OVER (ORDER BY rows DESC, platform) AS BIGINT) AS rank, platform, rows,\n"
    f"       {rdiv('rows * 100', 'total', 1)} AS pct\n"
    "FROM (SELECT platform, CAST(count(*) AS BIGINT) AS rows FROM raw GROUP BY platform) p,\n"
    "     (SELECT count(*) AS total FROM raw) t\n"
    "WHERE platform IS NOT NULL ORDER BY rank"
)


def _revenue(c: str) -> str:
    return rdiv(f"coalesce({nano_sum(c)}, 0)", "1000000000", 2)


REVENUE_SUMMARY_SQL = _W + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_revenue(c)} AS total,\n"
    f"       CAST(count(*) FILTER (WHERE {c} > 0) AS BIGINT) AS positive_rows FROM raw"
    for c in ["iap_revenue", "ad_revenue"]
)

_NEG_CELLS = " + ".join(f"count(*) FILTER (WHERE {c} < 0)" for c in NUMERIC_COLUMNS)


def _report(source_cte: str) -> str:
    """The quality report over a CTE named ``raw``."""
    parts = [
        "SELECT 'overview' AS section, 'row_count' AS metric, NULL AS item, count(*) AS count, NULL AS amount, false AS flagged FROM raw",
        "SELECT 'overview', 'column_count', NULL, 14, NULL, false",
        "SELECT 'overview', 'distinct_users', NULL, count(DISTINCT user_id), NULL, false FROM raw",
        "SELECT 'overview', 'first_date', strftime(min(event_date), '%Y-%m-%d'), NULL, NULL, false FROM raw",
        "SELECT 'overview', 'last_date', strftime(max(event_date), '%Y-%m-%d'), NULL, NULL, false FROM raw",
    ]
    for c in ACTIVITY_COLUMNS:
        parts.append(
            f"SELECT 'nulls', 'null_count', '{c}', count(*) FILTER (WHERE {c} IS NULL), NULL, true FROM raw "
            f"HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
        )
    quality = {
        "blank_country": f"(SELECT count(*) FILTER (WHERE {_BLANK}) FROM raw)",
        "key_duplicates": _KEY_DUPS,
        "row_duplicates": _ROW_DUPS,
        **{k: f"(SELECT count(*) FILTER (WHERE {v}) FROM raw)" for k, v in _ANOMALIES.items()},
        "negative_cells": f"(SELECT {_NEG_CELLS} FROM raw)",
    }
    for k, v in quality.items():
        parts.append(f"SELECT 'quality', '{k}', NULL, {v}, NULL, {v} > 0")
    parts.append("SELECT 'platform', 'distinct_values', NULL, (SELECT count(*) FROM (SELECT DISTINCT platform FROM raw)), NULL, false")
    parts.append(
        "SELECT 'platform', 'share', platform, rows, " + rdiv("rows * 100", "total", 1) + ", false FROM "
        "(SELECT platform, count(*) AS rows FROM raw GROUP BY platform) p, (SELECT count(*) AS total FROM raw) t "
        "WHERE platform IS NOT NULL"
    )
    for c in ["iap_revenue", "ad_revenue"]:
        parts.append(f"SELECT 'revenue', '{c}', NULL, count(*) FILTER (WHERE {c} > 0), {_revenue(c)}, false FROM raw")
    body = "\nUNION ALL\n".join(parts)
    return (
        f"WITH {source_cte}\nSELECT CAST(section AS VARCHAR) AS section, CAST(metric AS VARCHAR) AS metric,\n"
        "       CAST(item AS VARCHAR) AS item, CAST(count AS BIGINT) AS count, CAST(amount AS DOUBLE) AS amount,\n"
        f"       CAST(flagged AS BOOLEAN) AS flagged FROM (\n{body}\n)"
    )


RAW_QUALITY_REPORT_SQL = _report(RAW_CTE)

_STAGED = staged_cte("raw")
_KEYS_OK = "user_id IS NOT NULL AND event_date IS NOT NULL"
_REV0 = f"coalesce({nano('iap_revenue')}, 0) + coalesce({nano('ad_revenue')}, 0)"

DUPLICATE_KEY_GROUPS_SQL = (
    f"WITH {RAW_CTE}, {_STAGED},\n"
    f"g AS (SELECT user_id, event_date, CAST(count(*) AS BIGINT) AS rows,\n"
    f"        CAST(count(DISTINCT platform) AS BIGINT) AS platforms, CAST(count(DISTINCT country) AS BIGINT) AS countries,\n"
    f"        sum(CAST({_REV0} AS HUGEINT)) AS rev\n"
    f"      FROM raw WHERE {_KEYS_OK} GROUP BY user_id, event_date HAVING count(*) > 1),\n"
    f"d AS (SELECT user_id, event_date, CAST(count(*) AS BIGINT) AS distinct_rows\n"
    f"      FROM (SELECT DISTINCT * FROM raw WHERE {_KEYS_OK}) GROUP BY user_id, event_date),\n"
    f"k AS (SELECT user_id, event_date, {_REV0} AS kept FROM staged)\n"
    "SELECT g.user_id, g.event_date, rows, distinct_rows, platforms, countries,\n"
    "       (rev - coalesce(kept, 0)) / 1e9 AS revenue_lost\n"
    "FROM g JOIN d USING (user_id, event_date) LEFT JOIN k USING (user_id, event_date)"
)

DEDUP_REVENUE_LOSS_SQL = (
    f"WITH {RAW_CTE}, {_STAGED},\n"
    "b AS (SELECT event_date, CAST(count(*) AS BIGINT) AS raw_rows,\n"
    "        CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_rows,\n"
    f"        coalesce(sum(CASE WHEN user_id IS NOT NULL THEN {_REV0} END), 0) AS rr\n"
    "      FROM raw WHERE event_date IS NOT NULL GROUP BY event_date),\n"
    f"a AS (SELECT event_date, CAST(count(*) AS BIGINT) AS staged_rows, coalesce(sum({_REV0}), 0) AS sr\n"
    "      FROM staged GROUP BY event_date)\n"
    "SELECT b.event_date, raw_rows, null_user_rows, CAST(coalesce(staged_rows, 0) AS BIGINT) AS staged_rows,\n"
    "       rr / 1e9 AS raw_revenue, coalesce(sr, 0) / 1e9 AS staged_revenue\n"
    "FROM b LEFT JOIN a USING (event_date) ORDER BY b.event_date"
)

_HAS_NEG = "(" + " OR ".join(f"coalesce({c} < 0, false)" for c in NUMERIC_COLUMNS) + ")"
ANOMALOUS_ROWS_SQL = (
    f"WITH {RAW_CTE}, f AS (SELECT *, "
    + ", ".join(f"coalesce({v}, false) AS {k}" for k, v in _ANOMALIES.items())
    + f", {_HAS_NEG} AS has_negative FROM raw)\n"
    "SELECT * FROM f WHERE victories_over_ended OR defeats_over_ended OR ended_over_started OR has_negative"
)
