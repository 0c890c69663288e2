"""DuckDB SQL equivalents of ``plans.reports``."""

from curbline.plans.common_sql import (
    ADDRESS_MATCH_CTES,
    MATCH_STATUS_EXPR,
    haversine_metres,
    snap_to_zero,
)

MATCH_RATE_REPORT = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT site,
       if(score < 0.5, 'below_threshold', coalesce(precision, {MATCH_STATUS_EXPR})) AS outcome,
       count(*) AS n_rows, count(*) FILTER (n_ties > 1) AS n_tied,
       n_rows / sum(n_rows) OVER (PARTITION BY site) AS share, avg(score) AS mean_score
FROM addresses r LEFT JOIN single m USING (address) GROUP BY site, outcome"""

COUNTY_ROLLUP = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT CASE grouping(state, fips_county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END
           AS area_level,
       state, fips_county, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (precision = 'range') AS n_range
FROM addresses JOIN single USING (address) WHERE score >= 0.5
GROUP BY ROLLUP (state, fips_county)"""

SCORE_THRESHOLD_SWEEP = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT percent::INT AS threshold_pct, count(score) AS n_kept,
       coalesce(sum(n_ties), 0)::BIGINT AS n_match_rows,
       n_kept / nullif((SELECT count(*) FROM addresses), 0) AS share
FROM range(0, 101, 5) thresholds(percent)
LEFT JOIN (FROM addresses JOIN single USING (address)) ON score::DECIMAL(5, 4) * 100 >= percent
GROUP BY percent"""

TIE_SPREAD = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT address, a.precision, a.n_ties, count(DISTINCT a.street) AS n_streets,
       count(DISTINCT a.zip) AS n_zips, count(DISTINCT a.fips_county) AS n_counties,
       max({snap_to_zero(haversine_metres("a", "b"))}) AS spread_m, n_rows
FROM best a JOIN best b USING (address)
JOIN (SELECT address, count(*) AS n_rows FROM addresses GROUP BY ALL) USING (address)
WHERE a.n_ties > 1 GROUP BY ALL"""

FALLBACK_ERROR_PROFILE = f"""
WITH {ADDRESS_MATCH_CTES},
errors AS (
    SELECT m.zip, {haversine_metres("m", "s")} AS street_m, {haversine_metres("m", "z")} AS zip_m
    FROM single m JOIN street_centres s ON s.block = m.zip AND s.street = m.street
    JOIN area_centres z ON z.block = m.zip WHERE m.precision = 'range')
SELECT zip, count(*) AS n_addresses,
       {snap_to_zero("avg(street_m)")} AS mean_street_m,
       {snap_to_zero("max(street_m)")} AS max_street_m,
       {snap_to_zero("avg(zip_m)")} AS mean_zip_m, {snap_to_zero("max(zip_m)")} AS max_zip_m
FROM errors GROUP BY zip"""

REVIEW_SAMPLE = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT address, state, precision,
       (row_number() OVER (stratum ORDER BY sha256(address)))::INT AS draw_no, lat, lon, score,
       count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM single WINDOW stratum AS (PARTITION BY state, precision) QUALIFY draw_no <= 20"""
