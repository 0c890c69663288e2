"""DuckDB SQL equivalents of ``plans.streets``."""

from curbline.plans.common_sql import (
    ADDRESS_MATCH_CTES,
    CENTRE_CTES,
    SEGMENTS_CTE,
    SIDE_CTES,
    clean,
)

_RANGES_CTE = """ranges AS (
    SELECT *, least(from_num, to_num) AS low, greatest(from_num, to_num) AS high
    FROM sides WHERE zip IS NOT NULL)"""

STREET_TABLE_BUILD = f"WITH {SEGMENTS_CTE}, {SIDE_CTES} SELECT * FROM sides"

SEGMENT_CHECK = f"""
WITH checked AS (
    SELECT DISTINCT segment_id,
        {clean("street")} IS NULL AS no_street,
        (abs(lat_from) <= 90 AND abs(lat_to) <= 90 AND abs(lon_from) <= 180
            AND abs(lon_to) <= 180) IS NOT TRUE AS bad_coordinates,
        (even_from = even_to) IS NULL AND (odd_from = odd_to) IS NULL AS no_range,
        (zip SIMILAR TO '[0-9]{{5}}') IS NOT TRUE AS bad_zip,
        (fips_county SIMILAR TO '[0-9]{{5}}') IS NOT TRUE AS bad_county,
        {clean("city")} IS NULL OR {clean("state")} IS NULL AS no_town,
        even_from % 2 <> 0 OR even_to % 2 <> 0 OR odd_from % 2 = 0 OR odd_to % 2 = 0
            AS wrong_parity
    FROM street_segments)
SELECT segment_id, problem, problem IN ('no_street', 'bad_coordinates', 'no_range') AS fatal
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (segment_id)) INTO NAME problem VALUE found)
WHERE found"""

STREET_CENTROIDS = f"""
WITH {SEGMENTS_CTE}, {SIDE_CTES}, {CENTRE_CTES}
SELECT kind AS block, zip, state, city, street, lat, lon, fips_county, n_sides
FROM street_centres"""

AREA_CENTROIDS = f"""
WITH {SEGMENTS_CTE}, {SIDE_CTES}, {CENTRE_CTES}
SELECT kind AS precision, zip, state, city, lat, lon, fips_county, n_sides FROM area_centres"""

SEGMENT_RANGE_OVERLAPS = f"""
WITH {SEGMENTS_CTE}, {SIDE_CTES}, {_RANGES_CTE}
SELECT a.segment_id AS segment_a, b.segment_id AS segment_b, side, zip, street,
       greatest(a.low, b.low) AS overlap_from, least(a.high, b.high) AS overlap_to
FROM ranges a JOIN ranges b USING (zip, street, side)
WHERE segment_a < segment_b AND overlap_from <= overlap_to"""

SEGMENT_RANGE_GAPS = f"""
WITH {ADDRESS_MATCH_CTES}, {_RANGES_CTE},
gaps AS (
    SELECT zip, street, side, a.high + 1 AS gap_from, min(b.low) - 1 AS gap_to
    FROM ranges a JOIN ranges b USING (zip, street, side)
    WHERE b.high > a.high GROUP BY zip, street, side, a.high
    HAVING min(b.low)::HUGEINT - a.high > 1)
SELECT g.*, count(p.address) AS n_rows
FROM gaps g LEFT JOIN (FROM addresses JOIN parsed USING (address)) p
    ON p.zip = g.zip AND p.street = g.street AND p.number::BIGINT % 2 = side
    AND p.number::BIGINT BETWEEN gap_from AND gap_to
WHERE gap_from < gap_to OR abs(gap_from % 2) = side GROUP BY ALL"""

STREET_PIECES = f"""
WITH RECURSIVE {SEGMENTS_CTE}, {SIDE_CTES},
kept AS (FROM usable WHERE segment_id IN (SELECT segment_id FROM sides)),
ends AS (SELECT segment_id, street, unnest([from_node, to_node]) AS node FROM kept),
links AS MATERIALIZED (
    SELECT a.segment_id, b.segment_id AS other FROM ends a JOIN ends b USING (street, node)),
reach AS (
    SELECT segment_id, segment_id AS origin FROM kept
    UNION SELECT other, origin FROM reach JOIN links USING (segment_id) WHERE other > origin),
pieces AS (SELECT segment_id, min(origin) AS piece_id FROM reach GROUP BY ALL)
SELECT segment_id, street, piece_id, count(*) OVER (PARTITION BY piece_id) AS n_segments,
       count(DISTINCT zip) OVER (PARTITION BY piece_id) AS n_zips
FROM kept JOIN pieces USING (segment_id)"""

UNKNOWN_STREETS_TOP = f"""
WITH {ADDRESS_MATCH_CTES},
missing AS (
    SELECT zip, street, count(*) AS n_rows, count(DISTINCT id) AS n_ids
    FROM addresses JOIN parsed USING (address) ANTI JOIN readings USING (address)
    WHERE street IS NOT NULL AND zip IN (SELECT zip FROM sides) GROUP BY ALL)
SELECT zip, (row_number() OVER (PARTITION BY zip ORDER BY n_rows DESC, street))::INT AS place,
       street, n_rows, n_ids
FROM missing QUALIFY place <= 10"""

STREET_SPELLING_GROUPS = f"""
WITH RECURSIVE {ADDRESS_MATCH_CTES},
spellings AS MATERIALIZED (
    SELECT zip, street, count(*) AS n_rows
    FROM addresses JOIN parsed USING (address) ANTI JOIN sides USING (zip, street)
    WHERE zip || street IS NOT NULL GROUP BY ALL),
links AS MATERIALIZED (
    SELECT zip, a.street, b.street AS other FROM spellings a JOIN spellings b USING (zip)
    WHERE abs(length(a.street) - length(b.street)) <= 1 AND levenshtein(a.street, b.street) = 1),
reach AS (
    SELECT zip, street, street AS origin FROM spellings
    UNION SELECT zip, other, origin FROM reach JOIN links USING (zip, street) WHERE other > origin)
SELECT zip, street, n_rows,
       first(street) OVER (PARTITION BY zip, origin ORDER BY n_rows DESC, street) AS lead_street,
       count(*) OVER (PARTITION BY zip, origin) AS n_spellings,
       (sum(n_rows) OVER (PARTITION BY zip, origin))::BIGINT AS group_rows
FROM spellings
JOIN (SELECT zip, street, min(origin) AS origin FROM reach GROUP BY ALL) USING (zip, street)"""

APPROX_SIMILAR_STREETS = f"""
WITH {ADDRESS_MATCH_CTES},
named AS (
    SELECT state, street, bool_or(known) AS known,
           list_distinct([street[i:i + 2] FOR i IN range(1, length(street) - 1)]) AS grams
    FROM (SELECT state, street, true AS known FROM sides
          UNION SELECT state, street, false FROM parsed)
    WHERE street IS NOT NULL GROUP BY state, street),
shared AS (SELECT state, street, known, len(grams) AS n, unnest(grams) AS gram FROM named)
SELECT state, a.street AS parsed_street, b.street, count(*) / (a.n + b.n - count(*)) AS similarity
FROM shared a JOIN shared b USING (state, gram) WHERE b.known AND NOT a.known
GROUP BY state, a.street, b.street, a.n, b.n HAVING similarity >= 0.6"""
