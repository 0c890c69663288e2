"""DuckDB SQL equivalents of ``plans.matching``."""

from curbline.plans.common_sql import ADDRESS_MATCH_CTES

RANGE_MATCH = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT address, segment_id, lat, lon, fips_county FROM houses WHERE edits = 0"""

FUZZY_STREET_MATCH = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT address, parsed_street, street, count(*) OVER (PARTITION BY address) AS n_choices
FROM readings WHERE edits = 1"""

MATCH_CASCADE = f"WITH {ADDRESS_MATCH_CTES} SELECT * FROM candidates"

MATCH_SCORES = f"""
WITH {ADDRESS_MATCH_CTES}
SELECT address, segment_id, street, precision, number_points, street_points, place_points, score
FROM scored"""

BEST_MATCHES = f"WITH {ADDRESS_MATCH_CTES} SELECT * FROM best"
