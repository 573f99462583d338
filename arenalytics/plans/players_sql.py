"""DuckDB statements of what the player jobs return (used by tests)."""

from __future__ import annotations

from arenalytics.plans.sql_text import nano, nano_sum, rdiv, staged_cte

_STAGED = f"WITH {staged_cte()}"

PLAYER_PROFILES_SQL = f"""{_STAGED}
SELECT user_id, min(install_date) AS install_date, min(event_date) AS first_day, max(event_date) AS last_day,
       count(*) AS active_days,
       first(platform ORDER BY event_date DESC) AS platform, first(country ORDER BY event_date DESC) AS country,
       CAST(sum(match_start_count) AS BIGINT) AS matches_started,
       {nano_sum('iap_revenue')} / 1e9 AS total_iap_revenue, {nano_sum('ad_revenue')} / 1e9 AS total_ad_revenue
FROM staged GROUP BY user_id"""

_PLAYERS = f"""{_STAGED},
players AS (
  SELECT user_id, min(install_date) AS install_date, first(platform ORDER BY event_date) AS platform
  FROM staged GROUP BY user_id HAVING min(install_date) IS NOT NULL),
span AS (SELECT min(event_date) AS first_day, max(event_date) AS last_day FROM staged)"""

INSTALLS_BY_DAY_SQL = f"""{_PLAYERS}
SELECT install_date, platform, count(*) AS installs FROM players GROUP BY install_date, platform"""


def _known(days: int, value: str) -> str:
    return f"CASE WHEN install_date >= first_day AND install_date + {days} <= last_day THEN {value} END"


RETENTION_BY_INSTALL_COHORT_SQL = f"""{_PLAYERS},
cohorts AS (
  SELECT p.install_date, count(DISTINCT p.user_id) AS players,
         {", ".join(f"count(*) FILTER (WHERE s.event_date = p.install_date + {n}) AS n{n}" for n in (1, 7, 30))}
  FROM players p JOIN staged s USING (user_id) GROUP BY p.install_date)
SELECT install_date, players, n1 AS day1_players, n7 AS day7_players, n30 AS day30_players,
       {", ".join(f"{_known(n, rdiv(f'n{n}', 'players', 4))} AS day{n}_rate" for n in (1, 7, 30))}
FROM cohorts, span ORDER BY install_date"""

_EARNED = f"coalesce({nano('s.iap_revenue')}, 0) + coalesce({nano('s.ad_revenue')}, 0)"


def _sum_within(days: int) -> str:
    inside = f"s.event_date BETWEEN p.install_date AND p.install_date + {days}"
    return f"CAST(coalesce(sum({_EARNED}) FILTER (WHERE {inside}), 0) AS HUGEINT) AS r{days}"


LIFETIME_VALUE_BY_INSTALL_COHORT_SQL = f"""{_PLAYERS},
cohorts AS (
  SELECT p.install_date, count(DISTINCT p.user_id) AS players, {", ".join(map(_sum_within, (1, 7, 30)))}
  FROM players p JOIN staged s USING (user_id) GROUP BY p.install_date)
SELECT install_date, players,
       {", ".join(f"{_known(n, f'r{n} / 1e9')} AS day{n}_revenue" for n in (1, 7, 30))},
       {", ".join(f"{_known(n, rdiv(f'r{n}', 'players * 1000000000', 6))} AS day{n}_value" for n in (1, 7, 30))}
FROM cohorts, span ORDER BY install_date"""

ROLLING_ACTIVE_PLAYERS_SQL = f"""{_STAGED},
days AS (SELECT event_date AS day, count(*) AS dau FROM staged GROUP BY event_date),
spans AS (
  SELECT day, dau, count(DISTINCT user_id) FILTER (WHERE event_date > day - 7) AS wau, count(DISTINCT user_id) AS mau
  FROM days JOIN staged ON event_date BETWEEN day - 29 AND day GROUP BY day, dau)
SELECT day AS event_date, dau, wau, mau, {rdiv('dau', 'mau', 4)} AS stickiness FROM spans ORDER BY day"""
