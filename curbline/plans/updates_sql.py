"""DuckDB SQL equivalents of the pipelines in ``plans.updates``."""

from curbline.plans.common_sql import (
    ADDRESS_MATCH_CTES,
    LOCATION,
    MATCH_SELECT_LIST,
    MATCH_CTES,
    REPLY_CTES,
    SEGMENTS_CTE,
    MATCH_STATUS_EXPR,
    clean,
    latest_changes_cte,
    haversine_metres,
    distinct_addresses_cte,
    snap_to_zero,
)

ADDRESS_CHANGES_MERGE = f"""
WITH {latest_changes_cte("address_changes", "id")}
SELECT id, address, change_id FROM deciding WHERE op = 'upsert'
UNION ALL
SELECT id, address, NULL FROM addresses ANTI JOIN deciding USING (id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY recorded_at DESC NULLS LAST, address DESC NULLS LAST) = 1"""

SEGMENT_CHANGES_MERGE = f"""
WITH {latest_changes_cte("segment_changes", "segment_id")}
SELECT DISTINCT * FROM street_segments ANTI JOIN deciding USING (segment_id)
UNION ALL BY NAME
SELECT * EXCLUDE (op, changed_at) FROM deciding WHERE op = 'upsert'"""

GEOCODE_UPSERT = f"""
WITH remaining AS ({ADDRESS_CHANGES_MERGE}), {distinct_addresses_cte("remaining")}, {SEGMENTS_CTE}, {MATCH_CTES}
SELECT id, address, segment_id, {MATCH_SELECT_LIST}, {MATCH_STATUS_EXPR} AS match_status
FROM remaining r LEFT JOIN best m USING (address)"""

REPLY_CACHE_MERGE = f"WITH {REPLY_CTES} SELECT * FROM cached"

REGEOCODE_STREET_UPDATE = f"""
WITH earlier AS (WITH {ADDRESS_MATCH_CTES} SELECT * FROM single),
later AS (
    WITH {distinct_addresses_cte("addresses")}, segments AS ({SEGMENT_CHANGES_MERGE}), {MATCH_CTES}
    SELECT * FROM single)
SELECT address,
       CASE WHEN a.precision IS NULL THEN 'gained' WHEN b.precision IS NULL THEN 'lost'
            WHEN a.precision <> b.precision THEN 'precision'
            WHEN a.fips_county IS DISTINCT FROM b.fips_county THEN 'county'
            WHEN {haversine_metres("a", "b")} > 10 THEN 'moved' END AS change_kind,
       a.precision AS old_precision, a.lat AS old_lat, a.lon AS old_lon,
       b.precision AS new_precision, b.lat AS new_lat, b.lon AS new_lon,
       {snap_to_zero(haversine_metres("a", "b"))} AS distance_m
FROM earlier a FULL JOIN later b USING (address) WHERE change_kind IS NOT NULL"""

GEOCODED_ADDRESS_HISTORY = f"""
WITH {distinct_addresses_cte("address_changes")}, {SEGMENTS_CTE}, {MATCH_CTES},
{latest_changes_cte("address_changes", "id, changed_at")},
turns AS (
    SELECT *, {clean("address")} AS clean FROM deciding
    WINDOW timeline AS (PARTITION BY id ORDER BY changed_at)
    QUALIFY op = 'delete' OR lag(op) OVER timeline IS DISTINCT FROM 'upsert'
         OR lag(clean) OVER timeline IS DISTINCT FROM clean)
SELECT id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to, address, {LOCATION}
FROM turns LEFT JOIN single m USING (address) QUALIFY op = 'upsert'"""
