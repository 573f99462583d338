"""DuckDB statements of what the streaming jobs return once caught up (used by tests)."""

from __future__ import annotations

from arenalytics.plans import clans_sql, daily_sql, dashboard_sql
from arenalytics.schemas import NUMERIC_COLUMNS

# Once caught up, the streams equal their batch counterparts.
STREAM_DAILY_KPI_MART_SQL = daily_sql.DAILY_KPI_MART_SQL
STREAM_DAU_TREND_SQL = dashboard_sql.DAU_TREND_SQL
STREAM_CLAN_OPS_REPLAY_SQL = clans_sql.REPLAY_CLAN_OPS_SQL

_NEG = " + ".join(f"count(*) FILTER (WHERE {c} < 0 AND NOT isnan({c}))" if c.endswith("revenue") or c == "total_session_duration"
                  else f"count(*) FILTER (WHERE {c} < 0)" for c in NUMERIC_COLUMNS)
STREAM_QUALITY_COUNTERS_SQL = (
    "WITH k AS (SELECT event_date, user_id, count(*) AS n FROM player_days GROUP BY event_date, user_id)\n"
    "SELECT d.event_date, raw_rows, null_user_rows, CAST(coalesce(kd, 0) AS BIGINT) AS key_duplicates,\n"
    "       ended_over_started, negative_cells FROM (\n"
    "  SELECT event_date, CAST(count(*) AS BIGINT) AS raw_rows,\n"
    "         CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_rows,\n"
    "         CAST(count(*) FILTER (WHERE match_end_count > match_start_count) AS BIGINT) AS ended_over_started,\n"
    f"         CAST({_NEG} AS BIGINT) AS negative_cells\n"
    "  FROM player_days GROUP BY event_date) d\n"
    "LEFT JOIN (SELECT event_date, sum(n - 1) AS kd FROM k WHERE user_id IS NOT NULL GROUP BY event_date) x\n"
    "  ON d.event_date IS NOT DISTINCT FROM x.event_date"
)
