"""DuckDB SQL equivalents of the pipelines in ``plans.tables``."""

from curbline.plans.common_sql import (
    ADDRESS_MATCH_CTES,
    LOCATION,
    MATCH_SELECT_LIST,
    REPLY_KEYS,
    REPLY_CTES,
    MATCH_STATUS_EXPR,
    clean,
    utc_day,
)

_TEXT_VALUES = ", ".join(f"item ->> '{key}' AS \"{key}\"" for key in REPLY_KEYS)

GEOCODE_TABLE_WITH_STATUS = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT r.*, {MATCH_SELECT_LIST}, NULL::VARCHAR AS "error", {MATCH_STATUS_EXPR} AS match_status
FROM addresses r LEFT JOIN best m USING (address)"""

GEOCODE_TABLE_TYPED = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT id, address, {MATCH_SELECT_LIST} FROM addresses LEFT JOIN best m USING (address)"""

GEOCODE_TABLE_FROM_REPLIES = f"""
WITH {REPLY_CTES},
latest AS (
    SELECT call_id FROM calls
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY called_at DESC, call_id DESC) = 1)
SELECT r.*, {_TEXT_VALUES}
FROM items JOIN latest USING (call_id) JOIN addresses r USING (address)"""

GEOCODE_SINGLE_BEST = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT r.*, segment_id, {MATCH_SELECT_LIST}, coalesce(n_ties, 0) AS n_ties
FROM addresses r LEFT JOIN single m USING (address)"""

GEOCODE_REPLY_FALLBACK = f"""
WITH {ADDRESS_MATCH_CTES}, {REPLY_CTES},
filled AS (SELECT address, {clean("address")} AS clean FROM texts WHERE clean IS NOT NULL),
offers AS (
    SELECT address, 'streets' AS origin, 0 AS match_no, {LOCATION} FROM single m
    UNION ALL
    SELECT f.address, 'outside', match_no, {LOCATION}
    FROM filled f JOIN cached USING (clean) JOIN expanded m USING (call_id)),
chosen AS (
    FROM offers WHERE score >= 0.5 AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY origin DESC, score DESC, match_no) = 1)
SELECT address, coalesce(origin, 'none') AS origin, {LOCATION}
FROM filled LEFT JOIN chosen m USING (address)"""

GEOCODE_RESUME = f'SELECT * EXCLUDE ("error") FROM ({GEOCODE_TABLE_WITH_STATUS})'

GEOCODE_CACHE_REUSE = f"""
WITH {ADDRESS_MATCH_CTES},
uses AS (
    SELECT date_trunc('month', {utc_day("recorded_at")})::DATE AS batch_month,
           [prenum, number, street, city, state, zip] AS parts,
           address IN (SELECT address FROM best) AS found,
           rank() OVER (PARTITION BY parts ORDER BY batch_month NULLS FIRST) = 1 AS is_new
    FROM addresses JOIN parsed USING (address) WHERE {clean("address")} IS NOT NULL)
SELECT batch_month, count(*) AS n_rows, count(DISTINCT parts) AS n_keys,
       count(DISTINCT parts) FILTER (is_new) AS n_new_keys,
       count(*) FILTER (found) AS n_matched_rows
FROM uses GROUP BY batch_month"""
