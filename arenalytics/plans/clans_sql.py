"""DuckDB statements of what the clan registry jobs return (used by tests)."""

from __future__ import annotations

from arenalytics.plans.sql_text import strip

_HEX = "[0-9a-fA-F]"
_VALID = (f"(coalesce(regexp_full_match(arg, '{_HEX}{{32}}'), false) OR "
          f"coalesce(regexp_full_match(arg, '{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}'), false))")
_H = "lower(replace(arg, '-', ''))"
_CANON = (f"CASE WHEN {_VALID} THEN substr({_H}, 1, 8) || '-' || substr({_H}, 9, 4) || '-' || "
          f"substr({_H}, 13, 4) || '-' || substr({_H}, 17, 4) || '-' || substr({_H}, 21, 12) END")

_CALLS = (f"calls AS (SELECT request_id, requested_at, op, arg, {_VALID} AS valid, {_CANON} AS id "
          "FROM clan_ops WHERE op IN ('get', 'delete'))")

NORMALIZE_CLAN_IDS_SQL = f"WITH {_CALLS}\nSELECT request_id, arg, valid, id FROM calls"

CLAN_LOOKUP_BATCH_SQL = (
    f"WITH {_CALLS}\n"
    "SELECT c.request_id, c.arg,\n"
    "       CASE WHEN NOT c.valid THEN 'invalid_id' WHEN r.id IS NOT NULL THEN 'found' ELSE 'not_found' END AS status,\n"
    "       c.id, r.name, r.region, r.created_at\n"
    "FROM calls c LEFT JOIN clan_registry r ON c.id = r.id WHERE c.op = 'get'"
)


def _replay(ops: str) -> str:
    return (
        f"WITH {_CALLS},\n"
        f"p AS (SELECT c.*, r.id IS NOT NULL AS present FROM calls c LEFT JOIN clan_registry r ON c.id = r.id\n"
        f"      WHERE c.op IN ({ops})),\n"
        "d AS (SELECT id, requested_at AS t0, request_id AS r0 FROM (\n"
        "        SELECT id, requested_at, request_id,\n"
        "               row_number() OVER (PARTITION BY id ORDER BY requested_at, request_id) AS rn\n"
        "        FROM p WHERE op = 'delete' AND present) WHERE rn = 1),\n"
        "s AS (SELECT p.*, CASE\n"
        "        WHEN NOT valid THEN 'invalid_id'\n"
        "        WHEN NOT present THEN 'not_found'\n"
        "        WHEN op = 'delete' THEN CASE WHEN request_id = r0 THEN 'deleted' ELSE 'not_found' END\n"
        "        WHEN t0 IS NULL OR requested_at < t0 OR (requested_at = t0 AND request_id < r0) THEN 'found'\n"
        "        ELSE 'not_found' END AS status\n"
        "      FROM p LEFT JOIN d USING (id))\n"
    )


REPLAY_CLAN_OPS_SQL = _replay("'get', 'delete'") + "SELECT request_id, op, status, id FROM s"

CLAN_DELETE_BATCH_SQL = _replay("'delete'") + (
    "SELECT request_id, status, CASE WHEN status = 'deleted' THEN 'Clan deleted successfully' END AS message, id FROM s"
)

_TERMS = "terms AS (SELECT request_id, arg FROM clan_ops WHERE op = 'search' AND length(arg) >= 3)"


def _search(match: str) -> str:
    return (
        f"WITH {_TERMS},\n"
        f"m AS (SELECT t.request_id, c.* FROM terms t, clan_registry c WHERE {match})\n"
        "SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, id) AS INTEGER) AS rank,\n"
        "       id, name, region, created_at FROM m"
    )


CLAN_SEARCH_BATCH_SQL = _search(
    "lower(c.name) LIKE '%' || regexp_replace(lower(t.arg), '(\\\\[%_\\\\])|\\\\', '\\1', 'g') || '%' ESCAPE '\\'"
)
CLAN_SEARCH_LITERAL_BATCH_SQL = _search("contains(lower(c.name), lower(t.arg))")

LIST_CLANS_NEWEST_FIRST_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS BIGINT) AS rank, id, name, region, created_at\n"
    "FROM clan_registry ORDER BY rank"
)

CLAN_NAME_DUPLICATES_SQL = """
SELECT lower(name) AS name, count(*) AS clans, count(DISTINCT name) AS spellings,
       arg_min(id, (created_at, id)) AS first_id, min(created_at) AS first_created_at
FROM clan_registry WHERE name IS NOT NULL GROUP BY lower(name) HAVING count(*) > 1"""

CLAN_REGISTRY_CONSTRAINTS_SQL = (
    "SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (\n"
    "SELECT 'unique' AS check_name, 'id' AS column_name,\n"
    "       (SELECT count(*) FROM (SELECT id FROM clan_registry GROUP BY id HAVING count(*) > 1)) AS failures\n"
    + "".join(
        f"UNION ALL SELECT 'not_null', '{c}', (SELECT count(*) FROM clan_registry WHERE {c} IS NULL)\n"
        for c in ["id", "name", "region", "created_at"]
    )
    + ")"
)


def _field(key: str) -> tuple[str, str]:
    return f"json_type(body, '$.{key}')", f"json_extract_string(body, '$.{key}')"


_NT, _NV = _field("name")
_RT, _RV = _field("region")
VALIDATE_CLAN_REQUESTS_SQL = (
    "WITH r AS (SELECT DISTINCT ON (request_id) request_id,\n"
    "             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'\n"
    "                    AND NOT regexp_matches(body, ',\\s*[}\\]]') THEN body END AS body\n"
    "           FROM clan_requests),\n"
    f"v AS (SELECT request_id, {_NV} AS n, {_RV} AS g, CASE\n"
    "        WHEN body IS NULL THEN 'malformed_body'\n"
    f"        WHEN {_NT} IS NULL OR {_NT} = 'NULL' THEN 'name_missing'\n"
    f"        WHEN {_NT} <> 'VARCHAR' THEN 'name_not_string'\n"
    f"        WHEN length({_NV}) = 0 THEN 'name_too_short'\n"
    f"        WHEN length({_NV}) > 255 THEN 'name_too_long'\n"
    f"        WHEN {strip(_NV)} = '' THEN 'name_blank'\n"
    f"        WHEN {_RT} IS NULL OR {_RT} = 'NULL' THEN 'region_missing'\n"
    f"        WHEN {_RT} <> 'VARCHAR' THEN 'region_not_string'\n"
    f"        WHEN length({_RV}) < 2 THEN 'region_too_short'\n"
    f"        WHEN length({_RV}) > 10 THEN 'region_too_long'\n"
    "      END AS reason FROM r)\n"
    "SELECT request_id, reason IS NULL AS valid, reason,\n"
    f"       CASE WHEN reason IS NULL THEN {strip('n')} END AS name,\n"
    f"       CASE WHEN reason IS NULL THEN upper({strip('g')}) END AS region\n"
    "FROM v"
)
