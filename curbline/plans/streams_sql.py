"""DuckDB SQL equivalents of the final outputs of ``plans.streams``."""

from curbline.plans.common_sql import (
    ADDRESS_MATCH_CTES,
    CSV_MATCH_CTES,
    LOCATION,
    MATCH_SELECT_LIST,
    MATCH_CTES,
    REPLY_CTES,
    SEGMENTS_CTE,
    MATCH_STATUS_EXPR,
    clean,
    latest_changes_cte,
    distinct_addresses_cte,
    utc_day,
)

STREAM_GEOCODE_FILES = f"""
WITH {CSV_MATCH_CTES}
SELECT r.*, {MATCH_SELECT_LIST}, {MATCH_STATUS_EXPR} AS match_status FROM landed r LEFT JOIN best m USING (address)"""

STREAM_CURRENT_GEOCODES = f"""
WITH {latest_changes_cte("address_changes", "id")}, {distinct_addresses_cte("deciding")}, {SEGMENTS_CTE}, {MATCH_CTES}
SELECT id, change_id, changed_at, address, {LOCATION}
FROM deciding LEFT JOIN single m USING (address) WHERE op = 'upsert'"""

STREAM_NEW_ADDRESSES = f"""
WITH {REPLY_CTES}
SELECT {clean("address")} AS clean FROM addresses WHERE clean IS NOT NULL
EXCEPT SELECT clean FROM cached"""

STREAM_MATCH_RATE = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT {utc_day("recorded_at")} AS record_day, site, count(*) AS n_rows,
       count(*) FILTER ({clean("address")} IS NULL) AS n_blank,
       count(*) FILTER (score >= 0.5) AS n_matched, n_matched / n_rows AS match_rate
FROM addresses LEFT JOIN single USING (address) WHERE recorded_at IS NOT NULL
GROUP BY record_day, site"""

STREAM_REPLY_HEALTH = f"""
WITH {REPLY_CTES}
SELECT to_timestamp(21600 * (floor(epoch(called_at) / 21600) - steps_back)) AS period_start,
       count(*) AS n_calls, count(*) FILTER (outcome = 'no_match') AS n_no_match,
       count(*) FILTER (outcome IN ('error', 'unreadable')) AS n_failed,
       n_failed / n_calls AS failure_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM calls) GROUP BY period_start"""
