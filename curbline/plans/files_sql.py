"""DuckDB SQL equivalents of ``plans.files``."""

from curbline.plans.common_sql import CSV_MATCH_CTES, CSV_INGEST_CTES, MATCH_SELECT_LIST

ADDRESS_FILE_CHECK = f"""
WITH {CSV_INGEST_CTES},
counted AS (
    SELECT file_id, count(*) FILTER (len(fields) = 3) - 1 AS n_records,
           count(*) FILTER (len(fields) <> 3) AS n_malformed
    FROM file_records JOIN verdicts USING (file_id) WHERE status = 'ok' GROUP BY file_id)
SELECT file_id, status, n_records, n_malformed,
       (SELECT min(file_id) FROM address_files o
        WHERE o.csv_text = f.csv_text AND o.file_id < f.file_id) AS copy_of
FROM address_files f JOIN verdicts USING (file_id) LEFT JOIN counted USING (file_id)"""

LAND_ADDRESS_CSV = f"WITH {CSV_INGEST_CTES} SELECT * FROM landed"

GEOCODE_CSV_TO_TABLE = f"""
WITH {CSV_MATCH_CTES}
SELECT r.*, {MATCH_SELECT_LIST}, NULL::VARCHAR AS "error" FROM landed r JOIN best m USING (address)"""

GEOCODE_CSV_SINGLE_FILE = f"SELECT * EXCLUDE (file_id) FROM ({GEOCODE_CSV_TO_TABLE})"

GEOCODE_CSV_TO_FOLDER = f"""
WITH {CSV_MATCH_CTES}
SELECT id, address, {MATCH_SELECT_LIST} FROM landed LEFT JOIN best m USING (address)"""

ADDRESS_CSV_EXPORT = """
SELECT nullif(id, '') AS id, nullif(address, '') AS address, nullif(site, '') AS site, recorded_at
FROM addresses"""
