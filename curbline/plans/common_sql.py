"""Shared DuckDB SQL fragments.

Each ``*_CTES`` constant is a comma-separated list of common table expressions. The address CTEs
read ``texts(address)`` and the street CTEs read ``segments``; a query must define these first.
"""


def clean(text: str) -> str:
    """Return SQL that normalizes text to uppercase tokens, or NULL if it has none."""
    return f"nullif(upper(array_to_string(regexp_extract_all({text}, '[A-Za-z0-9/]+'), ' ')), '')"


def haversine_metres(left: str, right: str) -> str:
    """Return SQL for the haversine distance between two table aliases with ``lat`` and ``lon``."""
    return f"""(2 * 6371000 * asin(sqrt(
        pow(sin(radians({right}.lat - {left}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
        * pow(sin(radians({right}.lon - {left}.lon) / 2), 2))))"""


def snap_to_zero(distance: str) -> str:
    """Return SQL that rounds distances under one centimetre down to zero."""
    return f"CASE WHEN {distance} < 0.01 THEN 0 ELSE {distance} END"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def distinct_addresses_cte(table: str) -> str:
    """Build the ``texts`` CTE, which selects a table's distinct non-null addresses."""
    return f"texts AS (SELECT DISTINCT address FROM {table} WHERE address IS NOT NULL)"


MATCH_SELECT_LIST = """m.street, m.zip, m.city, m.state, m.lat, m.lon, m.fips_county, m.score, m.prenum,
    m.number, m.precision"""
LOCATION = "m.lat, m.lon, m.fips_county, m.score, m.precision"
MATCH_STATUS_EXPR = f"""CASE WHEN m.score IS NOT NULL THEN 'matched'
    WHEN {clean("r.address")} IS NULL THEN 'no_address' ELSE 'no_match' END"""

PARSE_CTES = """
words AS (
    SELECT address, [upper(word) FOR word IN regexp_extract_all(address, '[A-Za-z0-9/]+')] AS w
    FROM texts),
after_zip AS (
    SELECT address, CASE WHEN n > 0 THEN w[-n] END AS zip, w[1:len(w) - n] AS w
    FROM (SELECT *, CASE WHEN w[-1] SIMILAR TO '[0-9]{5}' THEN 1
                         WHEN w[-1] SIMILAR TO '[0-9]{4}' AND w[-2] SIMILAR TO '[0-9]{5}' THEN 2
                         ELSE 0 END AS n
          FROM words)),
after_house AS (
    SELECT address, zip, CASE WHEN n > 0 THEN w[1] END AS house, w[n + 1:] AS w
    FROM (SELECT *, CASE WHEN w[1] SIMILAR TO '[A-Z]*[0-9]{1,9}'
                         THEN if(w[2] SIMILAR TO '[0-9]+/[0-9]+', 2, 1) ELSE 0 END AS n
          FROM after_zip)),
street_ends AS (
    SELECT address, min(place) AS n, arg_min(suffix, place) AS suffix
    FROM (SELECT address, unnest(w) AS spelling, generate_subscripts(w, 1) AS place
          FROM after_house)
    JOIN street_suffixes USING (spelling)
    WHERE place >= 2 GROUP BY address),
after_street AS (
    SELECT address, zip, house, array_to_string(w[1:n - 1], ' ') || ' ' || suffix AS street,
           w[coalesce(n, 0) + 1:] AS w
    FROM after_house LEFT JOIN street_ends USING (address)),
parsed AS MATERIALIZED (
    SELECT address, nullif(regexp_extract(house, '^[A-Z]*'), '') AS prenum,
           regexp_extract(house, '[0-9]+') AS number, street,
           nullif(array_to_string(w[1:len(w) - n], ' '), '') AS city,
           CASE WHEN n > 0 THEN w[-1] END AS state, zip
    FROM (SELECT *, if(w[-1] SIMILAR TO '[A-Z]{2}', 1, 0) AS n FROM after_street))"""

SIDE_CTES = f"""
usable AS (
    SELECT s.* REPLACE (coalesce(regexp_replace(street, '[^ ]+$', '') || suffix, street) AS street)
    FROM (SELECT DISTINCT * REPLACE (
              {clean("street")} AS street, {clean("city")} AS city, {clean("state")} AS state,
              CASE WHEN zip SIMILAR TO '[0-9]{{5}}' THEN zip END AS zip)
          FROM segments) s
    LEFT JOIN street_suffixes ON spelling = regexp_extract(street, '[^ ]+$')
    WHERE street IS NOT NULL AND abs(lat_from) <= 90 AND abs(lat_to) <= 90
      AND abs(lon_from) <= 180 AND abs(lon_to) <= 180),
sides AS MATERIALIZED (
    SELECT segment_id, side, street, city, state, zip, from_num, to_num,
           lat_from, lon_from, lat_to, lon_to, fips_county
    FROM (SELECT *, 0 AS side, even_from AS from_num, even_to AS to_num FROM usable
          UNION ALL SELECT *, 1, odd_from, odd_to FROM usable)
    WHERE from_num IS NOT NULL AND to_num IS NOT NULL),
blocks AS (
    SELECT 'zip' AS kind, zip AS block, * FROM sides WHERE zip IS NOT NULL
    UNION ALL
    SELECT 'city', state || '|' || city, * FROM sides WHERE state || city IS NOT NULL)"""


def _majority_vote(column: str) -> str:
    value_counts = f"map_entries(histogram({column}))"
    return (
        f"list_min([{{'n': -(e.value::BIGINT), 'v': e.key}} FOR e IN {value_counts}]).v"
    )


_CENTRE_AGGREGATES = f"""{_majority_vote("state")} AS state, {_majority_vote("city")} AS city,
    avg((lat_from + lat_to) / 2) AS lat, avg((lon_from + lon_to) / 2) AS lon,
    {_majority_vote("fips_county")} AS fips_county, count(*) AS n_sides"""

CENTRE_CTES = f"""
street_centres AS (
    SELECT kind, block, street, {_majority_vote("zip")} AS zip, {_CENTRE_AGGREGATES}
    FROM blocks GROUP BY kind, block, street),
area_centres AS (
    SELECT kind, block, CASE WHEN kind = 'zip' THEN block END AS zip, {_CENTRE_AGGREGATES}
    FROM blocks GROUP BY kind, block)"""

NUMBER_IN_RANGE = """s.side = p.number::BIGINT % 2
    AND p.number::BIGINT BETWEEN least(from_num, to_num) AND greatest(from_num, to_num)"""

MATCH_CTES = f"""
{PARSE_CTES}, {SIDE_CTES}, {CENTRE_CTES},
placed AS (SELECT *, coalesce(zip, state || '|' || city) AS block FROM parsed),
readings AS MATERIALIZED (
    SELECT p.address, p.prenum, p.number, p.street AS parsed_street, c.*,
           levenshtein(p.street, c.street) AS edits
    FROM placed p JOIN street_centres c USING (block)
    WHERE abs(length(p.street) - length(c.street)) <= 1 AND edits <= 1
    QUALIFY edits = min(edits) OVER (PARTITION BY address)),
houses AS (
    SELECT p.address, p.prenum, p.number, p.edits, s.*,
           if(from_num = to_num, 0.5,
              (p.number::HUGEINT - from_num) / (to_num::HUGEINT - from_num)) AS along,
           lat_from + along * (lat_to - lat_from) AS lat,
           lon_from + along * (lon_to - lon_from) AS lon
    FROM readings p JOIN blocks s ON s.block = p.block AND s.street = p.street AND {NUMBER_IN_RANGE}),
candidates AS (
    SELECT address, segment_id, street, zip, city, state, lat, lon, fips_county, prenum, number,
           ['range', 'street', 'zip', 'city'][depth] AS precision
    FROM (SELECT *, 1 AS depth FROM houses
          UNION ALL BY NAME SELECT * EXCLUDE (prenum, number), 2 AS depth FROM readings
          UNION ALL BY NAME SELECT address, c.*, 3 AS depth
              FROM parsed p JOIN area_centres c ON c.block = p.zip
          UNION ALL BY NAME SELECT address, c.*, 4 AS depth
              FROM parsed p JOIN area_centres c ON c.block = p.state || '|' || p.city)
    QUALIFY depth = min(depth) OVER (PARTITION BY address)),
scored AS (
    SELECT c.*, greatest(length(c.street), length(p.street)) AS longer,
           if(c.precision = 'range', 3000, 0) AS number_points,
           coalesce(4000 * (longer - levenshtein(c.street, p.street)) // longer, 0)::INT
               AS street_points,
           if(c.zip = p.zip, 2000, 0) + if(c.city = p.city, 500, 0) + if(c.state = p.state, 500, 0)
               AS place_points,
           (number_points + street_points + place_points) / 10000::DOUBLE AS score
    FROM candidates c JOIN parsed p USING (address)),
best AS MATERIALIZED (
    SELECT address, segment_id, {MATCH_SELECT_LIST}, count(*) OVER (PARTITION BY address, score) AS n_ties
    FROM scored m QUALIFY score = max(score) OVER (PARTITION BY address)),
single AS (
    SELECT * FROM best
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY segment_id, street) = 1)"""

SEGMENTS_CTE = "segments AS (SELECT * FROM street_segments)"
ADDRESS_MATCH_CTES = (
    f"{distinct_addresses_cte('addresses')}, {SEGMENTS_CTE}, {MATCH_CTES}"
)

REPLY_KEYS = "street zip city state lat lon fips_county score prenum number precision error".split()


def _typed_value(key: str) -> str:
    if key not in ("lat", "lon", "score"):
        return f"item ->> '{key}' AS \"{key}\""
    cast_expr = f"try_cast(item ->> '{key}' AS DOUBLE)"
    return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END AS {key}"


REPLY_CTES = f"""
decoded AS (
    SELECT *, CASE WHEN json_valid(reply) THEN
                  CASE WHEN json_type(reply) = 'ARRAY' THEN json_extract(reply, '$[*]') END
              END AS elements
    FROM (SELECT DISTINCT * FROM geocoder_replies)),
calls AS MATERIALIZED (
    SELECT *, CASE WHEN objects IS NULL THEN 'unreadable' WHEN len(objects) = 0 THEN 'no_match'
                   WHEN "error" IS NOT NULL THEN 'error' ELSE 'matched' END AS outcome
    FROM (SELECT *, list_any_value([o ->> 'error' FOR o IN objects]) AS "error"
          FROM (SELECT *, CASE WHEN len(elements)
                                  = len([e FOR e IN elements IF json_type(e) = 'OBJECT'])
                               THEN elements END AS objects
                FROM decoded))),
items AS (
    SELECT call_id, address, called_at, outcome, unnest(objects) AS item,
           generate_subscripts(objects, 1)::INT AS match_no
    FROM calls),
expanded AS (
    SELECT call_id, coalesce(match_no, 0) AS match_no, calls.address,
           {", ".join(map(_typed_value, REPLY_KEYS))}
    FROM calls LEFT JOIN items USING (call_id)),
cached AS (
    SELECT {clean("address")} AS clean, call_id, called_at, outcome, reply
    FROM calls WHERE outcome IN ('matched', 'no_match') AND clean IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY clean ORDER BY called_at DESC, call_id DESC) = 1)"""


def latest_changes_cte(change_feed: str, key: str) -> str:
    """Build the ``deciding`` CTE, which selects the latest upsert or delete for each key."""
    return f"""deciding AS (
    SELECT * FROM {change_feed} WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1)"""


_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n]*)'

CSV_INGEST_CTES = rf"""
bodies AS (SELECT file_id, regexp_replace(csv_text, '^\x{{FEFF}}', '') AS body FROM address_files),
lines AS (
    SELECT file_id, generate_subscripts(found, 1) AS line_no,
           regexp_replace(unnest(found), '\r?\n$', '') AS line
    FROM (SELECT file_id, regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+\n?') AS found
          FROM bodies)),
file_records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
    FROM lines WHERE line <> ''),
verdicts AS (
    SELECT b.file_id,
           CASE WHEN body IS NULL OR body SIMILAR TO '(\r?\n)*' THEN 'empty'
                WHEN body NOT SIMILAR TO '({_CSV_FIELD_PATTERN}(,|\r?\n))*{_CSV_FIELD_PATTERN}' THEN 'bad_quoting'
                WHEN fields IS DISTINCT FROM ['id', 'address', 'site'] THEN 'bad_header'
                ELSE 'ok' END AS status
    FROM bodies b LEFT JOIN file_records r ON r.file_id = b.file_id AND record_no = 1),
landed AS MATERIALIZED (
    SELECT file_id, fields[1] AS id, fields[2] AS address, fields[3] AS site
    FROM file_records JOIN verdicts USING (file_id)
    WHERE status = 'ok' AND record_no > 1 AND len(fields) = 3)"""

CSV_MATCH_CTES = f"{CSV_INGEST_CTES}, {distinct_addresses_cte('landed')}, {SEGMENTS_CTE}, {MATCH_CTES}"
