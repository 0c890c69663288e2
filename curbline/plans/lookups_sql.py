"""DuckDB SQL equivalents of ``plans.lookups``."""

ENRICH_LIST_FUNCTION = """
SELECT * EXCLUDE (run), CASE WHEN length(run) = 5 THEN run END AS zip,
       CASE WHEN length(run) <> 5 THEN run END AS number, NULL::VARCHAR AS "error"
FROM (SELECT *, unnest(regexp_extract_all(address, '[0-9]+')) AS run
      FROM addresses WHERE NOT contains(address, '"'))
UNION ALL
SELECT *, NULL, NULL, if(address IS NULL, 'no address', 'stray " in address')
FROM addresses WHERE address IS NULL OR contains(address, '"')"""

ENRICH_JSON_FUNCTION = """
WITH cut AS (
    SELECT id, address, length(address) > 500 AS fails,
           [trim(p, ' ') FOR p IN string_split(address, ';') IF trim(p, ' ') <> ''] AS pieces
    FROM addresses)
SELECT id, address, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS piece,
       NULL::VARCHAR AS "error"
FROM cut WHERE NOT fails
UNION ALL
SELECT id, address, NULL, NULL, CASE WHEN fails THEN 'address "too long"' END
FROM cut WHERE fails OR coalesce(len(pieces), 0) = 0"""

ENRICH_CHUNK_FUNCTION = """
WITH runs AS (
    SELECT id, address, string_split(regexp_extract(address, '^[0-9]+(-[0-9]+)?'), '-') AS found
    FROM addresses),
numbers AS (
    SELECT id, address, CASE WHEN length(found[1]) BETWEEN 1 AND 9
                             THEN [run FOR run IN found IF length(run) <= 9] END AS kept
    FROM runs)
SELECT id, address, unnest(coalesce(kept, [NULL]))::BIGINT AS number, 1 / len(kept) AS weight
FROM numbers"""
