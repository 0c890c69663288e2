"""DuckDB SQL equivalent of the closed-form model in ``plans.models``."""

from curbline.plans.common_sql import ADDRESS_MATCH_CTES

LEARNED_NUMBER_POSITIONS = f"""
WITH {ADDRESS_MATCH_CTES},
points AS (
    SELECT zip, street, from_num AS x, lat_from AS lat, lon_from AS lon FROM sides
    UNION ALL SELECT zip, street, to_num, lat_to, lon_to FROM sides)
SELECT address, least(greatest(number::BIGINT, min(x)), max(x)) AS used_number,
       if(min(x) = max(x), avg(lat), regr_intercept(lat, x) + regr_slope(lat, x) * used_number)
           AS lat,
       if(min(x) = max(x), avg(lon), regr_intercept(lon, x) + regr_slope(lon, x) * used_number)
           AS lon,
       count(*) AS n_points
FROM parsed JOIN points USING (zip, street)
WHERE number IS NOT NULL AND address NOT IN (SELECT address FROM houses WHERE edits = 0)
GROUP BY address, number"""
