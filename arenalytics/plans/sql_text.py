"""Building blocks for the DuckDB statements that state what the jobs return.

The statements run over views named after the tables (``player_days`` ...).
They are written independently of the Spark code, in plain SQL, so tests can
compare the two.
"""

from __future__ import annotations

from arenalytics.functions.text import WHITESPACE
from arenalytics.schemas import ACTIVITY_COLUMNS

# SQL string literal of the white-space set that stripping removes.
WS_LITERAL = "'" + WHITESPACE.replace("'", "''") + "'"

ALL_COLUMNS = ", ".join(ACTIVITY_COLUMNS)


def strip(expr: str) -> str:
    return f"trim({expr}, {WS_LITERAL})"


def rdiv(a: str, b: str, scale: int) -> str:
    """Exact ``round(a / b, scale)``, half away from zero, for integer ``a`` and ``b``."""
    p = 10**scale
    return (
        f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL OR ({b}) = 0 THEN NULL ELSE "
        f"sign({a}) * sign({b}) * ((2 * abs(CAST({a} AS HUGEINT)) * {p} + abs(CAST({b} AS HUGEINT))) "
        f"// (2 * abs(CAST({b} AS HUGEINT)))) / {float(p)} END)"
    )


def nano(expr: str) -> str:
    """A dollar amount as an integer count of nano-dollars."""
    return f"CAST(round(({expr}) * 1e9) AS BIGINT)"


def nano_sum(expr: str) -> str:
    return f"CAST(sum({nano(expr)}) AS HUGEINT)"


STAGED_CTE = f"""
staged AS (
  SELECT {ALL_COLUMNS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, event_date
      ORDER BY total_session_duration DESC NULLS LAST, install_date DESC NULLS LAST,
               platform DESC NULLS LAST, country DESC NULLS LAST,
               total_session_count DESC NULLS LAST, match_start_count DESC NULLS LAST,
               match_end_count DESC NULLS LAST, victory_count DESC NULLS LAST,
               defeat_count DESC NULLS LAST, server_connection_error DESC NULLS LAST,
               iap_revenue DESC NULLS LAST, ad_revenue DESC NULLS LAST) AS rn
    FROM (
      SELECT user_id, CAST(event_date AS DATE) AS event_date,
             CAST(install_date AS DATE) AS install_date,
             upper({strip('platform')}) AS platform,
             coalesce(nullif({strip('country')}, ''), 'UNKNOWN') AS country,
             total_session_count, total_session_duration, match_start_count,
             match_end_count, victory_count, defeat_count, server_connection_error,
             iap_revenue, ad_revenue
      FROM {{source}}
      WHERE user_id IS NOT NULL AND event_date IS NOT NULL
    ) cleaned
  ) ranked
  WHERE rn = 1
)"""


def staged_cte(source: str = "player_days") -> str:
    return STAGED_CTE.replace("{source}", source)


def sums_cte(name: str, dims: list[str], source: str = "staged") -> str:
    d = ", ".join(dims)
    return f"""
{name} AS (
  SELECT {d}, CAST(count(*) AS BIGINT) AS dau,
         {nano_sum('iap_revenue')} AS iap_n, {nano_sum('ad_revenue')} AS ad_n,
         CAST(sum(match_start_count) AS BIGINT) AS matches_started,
         CAST(sum(match_end_count) AS BIGINT) AS matches_ended,
         CAST(sum(victory_count) AS BIGINT) AS victories,
         CAST(sum(defeat_count) AS BIGINT) AS defeats,
         CAST(sum(server_connection_error) AS BIGINT) AS server_errors
  FROM {source} GROUP BY {d}
)"""


def kpi_select(dims: list[str], source: str) -> str:
    d = ", ".join(dims)
    order = ", ".join(f"{x} NULLS FIRST" for x in dims)
    return f"""
SELECT {d}, dau, iap_n / 1e9 AS total_iap_revenue, ad_n / 1e9 AS total_ad_revenue,
       {rdiv('iap_n + ad_n', 'dau * 1000000000', 6)} AS arpdau,
       matches_started,
       {rdiv('matches_started', 'dau', 4)} AS match_per_dau,
       {rdiv('victories', 'matches_ended', 4)} AS win_ratio,
       {rdiv('defeats', 'matches_ended', 4)} AS defeat_ratio,
       {rdiv('server_errors', 'dau', 4)} AS server_error_per_dau
FROM {source}
ORDER BY {order}"""


MART_DIMS = ["event_date", "country", "platform"]


def mart_cte(source: str = "player_days") -> str:
    """CTEs ``staged``, ``mart_sums`` and ``mart`` over raw rows in ``source``."""
    return (
        staged_cte(source)
        + ","
        + sums_cte("mart_sums", MART_DIMS)
        + ",\nmart AS ("
        + kpi_select(MART_DIMS, "mart_sums")
        + "\n)"
    )
