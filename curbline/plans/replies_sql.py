"""DuckDB SQL equivalents of ``plans.replies``."""

from curbline.plans.common_sql import (
    MATCH_CTES,
    REPLY_KEYS,
    REPLY_CTES,
    SEGMENTS_CTE,
    clean,
    haversine_metres,
    distinct_addresses_cte,
    snap_to_zero,
)

REPLY_PARSE = f"""
WITH {REPLY_CTES}
SELECT call_id, address, called_at, outcome, len(objects)::INT AS n_objects, "error" FROM calls"""

REPLY_EXPAND = f"WITH {REPLY_CTES} SELECT * FROM expanded"

REPLY_SCORE_THRESHOLD = f"""
WITH {REPLY_CTES}
SELECT c.call_id, coalesce(m.match_no, 0) AS match_no, c.address,
       if(outcome = 'matched' AND m.match_no IS NULL, 'below_threshold', outcome) AS match_status,
       lat, lon, score, precision
FROM calls c
LEFT JOIN (SELECT *, 'matched' AS outcome FROM expanded WHERE score >= 0.5) m
USING (call_id, outcome)"""

REPLY_KEY_PROFILE = f"""
WITH {REPLY_CTES}
SELECT key_name, list_contains({REPLY_KEYS}, key_name) AS expected, count(*) AS n_objects,
       count(*) FILTER (entries[key_name] IS NULL) AS n_null,
       count(*) FILTER (entries[key_name] = '') AS n_empty,
       min(called_at) AS first_seen, max(called_at) AS last_seen
FROM (SELECT called_at, item::MAP(VARCHAR, VARCHAR) AS entries, unnest(json_keys(item)) AS key_name
      FROM items)
GROUP BY key_name"""

REPLY_RETRY_LIST = f"""
WITH {REPLY_CTES},
numbered AS (
    SELECT *, outcome IN ('error', 'unreadable') AS failed,
           row_number() OVER (PARTITION BY address ORDER BY called_at DESC, call_id DESC) AS back
    FROM calls WHERE {clean("address")} IS NOT NULL)
SELECT address, call_id, outcome, "error", count(*) OVER history AS n_calls,
       coalesce(min(back) FILTER (NOT failed) OVER history - 1, n_calls) AS n_failed_since
FROM numbered WINDOW history AS (PARTITION BY address) QUALIFY back = 1 AND failed"""

REPLY_AGREEMENT = f"""
WITH {REPLY_CTES}, {distinct_addresses_cte("calls")}, {SEGMENTS_CTE}, {MATCH_CTES},
tops AS (
    FROM expanded WHERE lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY score DESC NULLS LAST, match_no) = 1)
SELECT call_id,
       CASE WHEN m.lat + t.lat IS NOT NULL THEN 'both' WHEN m.lat IS NOT NULL THEN 'own'
            WHEN t.lat IS NOT NULL THEN 'outside' ELSE 'neither' END AS found_by,
       m.precision AS own_precision, t.precision AS outside_precision,
       {snap_to_zero(haversine_metres("m", "t"))} AS distance_m, m.fips_county = t.fips_county AS same_county
FROM calls LEFT JOIN single m USING (address) LEFT JOIN tops t USING (call_id)
WHERE outcome IN ('matched', 'no_match')"""

REVIEW_ACCURACY = f"""
WITH {REPLY_CTES}
SELECT precision, (score >= 0.5) IS TRUE AS passes, count(*) AS n_reviews,
       count(DISTINCT (call_id, match_no)) AS n_matches, count(*) FILTER (accepted) AS n_accepted,
       n_accepted / n_reviews AS accuracy
FROM match_reviews JOIN expanded USING (call_id, match_no)
WHERE accepted IS NOT NULL AND match_no >= 1 GROUP BY precision, passes"""
