"""DuckDB statements of what the drop-folder listing jobs return (used by tests)."""

from __future__ import annotations

_QUALIFY = "regexp_matches(file_path, '^landing/[^/]*csv\\.gz$')"

LIST_EXPORT_FILES_SQL = (
    "SELECT file_path, CAST(count(*) AS BIGINT) AS n_lines,\n"
    "       CAST(row_number() OVER (ORDER BY file_path) AS BIGINT) AS position\n"
    f"FROM export_lines WHERE {_QUALIFY} GROUP BY file_path ORDER BY file_path"
)

_ACTIVITY = ("['user_id', 'event_date', 'install_date', 'platform', 'country', 'total_session_count', "
             "'total_session_duration', 'match_start_count', 'match_end_count', 'victory_count', "
             "'defeat_count', 'server_connection_error', 'iap_revenue', 'ad_revenue']")

EXPORT_HEADER_LAYOUTS_SQL = (
    "WITH h AS (SELECT file_path, string_split(regexp_replace(line, '\\r$', ''), ',') AS columns\n"
    f"           FROM export_lines WHERE line_no = 1 AND {_QUALIFY}),\n"
    "g AS (SELECT columns, CAST(count(*) AS BIGINT) AS n_files FROM h GROUP BY columns)\n"
    f"SELECT columns, n_files,\n"
    f"       list_filter({_ACTIVITY}, lambda x: NOT list_contains(columns, x)) AS missing,\n"
    f"       list_distinct(list_filter(columns, lambda x: NOT list_contains({_ACTIVITY}, x))) AS extra\n"
    "FROM g"
)
