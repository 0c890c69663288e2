"""DuckDB reference queries for ``plans.addresses``."""

from curbline.plans.common_sql import ADDRESS_MATCH_CTES, NUMBER_IN_RANGE, clean

ADDRESS_CLEAN = f"""
SELECT address, {clean("address")} AS clean, count(*) AS n_rows
FROM addresses WHERE address IS NOT NULL GROUP BY address"""

ADDRESS_PARSE = f"WITH {ADDRESS_MATCH_CTES} SELECT * FROM parsed"

ADDRESS_DEDUP = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT prenum, number, street, city, state, zip, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, count(DISTINCT address) AS n_spellings
FROM addresses JOIN parsed USING (address)
WHERE coalesce(prenum, number, street, city, state, zip) IS NOT NULL GROUP BY ALL"""

ADDRESS_QUALITY_FLAGS = f"""
WITH {ADDRESS_MATCH_CTES},
counted AS (
    SELECT p.*, {clean("address")} AS clean, n_rows,
           EXISTS (FROM sides s WHERE s.zip = p.zip) AS zip_known,
           EXISTS (FROM sides s WHERE s.zip = p.zip AND s.city = p.city AND s.state = p.state)
               AS place_known
    FROM parsed p JOIN (SELECT address, count(*) AS n_rows FROM addresses GROUP BY ALL)
    USING (address))
SELECT address, n_rows, clean IS NULL AS blank,
       concat(' ', clean, ' ') LIKE '% PO BOX %' OR concat(' ', clean, ' ') LIKE '% P O BOX %'
           AS po_box,
       number IS NULL AS no_number, street IS NULL AS no_street, zip IS NULL AS no_zip,
       zip IS NOT NULL AND NOT zip_known AS unknown_zip,
       zip_known AND city || state IS NOT NULL AND NOT place_known AS town_conflict
FROM counted"""

ZIP_CORRECTIONS = f"""
WITH {ADDRESS_MATCH_CTES},
suggested AS (
    SELECT address, p.zip AS given_zip, min(s.zip) AS suggested_zip
    FROM parsed p JOIN sides s USING (state, city, street)
    WHERE {NUMBER_IN_RANGE}
      AND (p.zip IS NULL OR address NOT IN (SELECT address FROM houses WHERE edits = 0))
    GROUP BY ALL HAVING count(DISTINCT s.zip) = 1)
SELECT *, CASE WHEN given_zip IS NULL THEN 'missing'
               WHEN given_zip IN (SELECT zip FROM sides) THEN 'wrong' ELSE 'unknown' END AS reason
FROM suggested"""

SUFFIX_CORRECTIONS = f"""
WITH {ADDRESS_MATCH_CTES},
stems AS (
    SELECT zip, city, street, regexp_extract(street, '^(.+) ', 1) AS stem FROM sides
    WHERE regexp_extract(street, ' ([^ ]+)$', 1) IN (SELECT suffix FROM street_suffixes)),
meant AS (
    SELECT DISTINCT address, s.street FROM parsed p JOIN stems s USING (zip)
    WHERE p.street IS NULL AND p.city IN (stem, stem || ' ' || s.city)
      AND NOT EXISTS (FROM sides t WHERE t.zip = p.zip AND t.city = p.city))
SELECT *, count(*) OVER (PARTITION BY address) AS n_choices FROM meant"""
