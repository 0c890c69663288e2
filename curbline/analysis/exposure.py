"""Residential highway proximity metrics, reported without addresses or coordinates for privacy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
)

from curbline.functions.geo import zero_below_tolerance
from curbline.geocoder.geocode import DEFAULT_MIN_SCORE, geocode_single
from curbline.geocoder.index import StreetIndex
from curbline.geocoder.sides import ENDPOINT_COLUMNS
from curbline.operators.proximity import line_proximity
from curbline.operators.skew import salted_join
from curbline.schemas import forbid_columns, own_columns
from curbline.workspace import materialize

HIGHWAY_SUFFIX = "HWY"
RADIUS_M = 400.0

_MEASURES = ("nearest_m", "length_m")


def highway_exposure(
    records: DataFrame,
    index: StreetIndex,
    radius_m: float = RADIUS_M,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Replace each record's ``address`` with its match ``precision`` and two exposure metrics.

    ``nearest_m`` is the distance to the nearest highway regardless of radius, or null if there is
    none. ``length_m`` is the length of highway within the radius. All three columns are null if
    the match score is below ``min_score``.
    """
    forbid_columns(records, *_MEASURES)
    passthrough_columns = own_columns(records.drop("address"))
    is_match = col("score") >= min_score
    location = [
        when(is_match, col(name)).alias(name) for name in ("precision", "lat", "lon")
    ]
    geocoded = materialize(
        geocode_single(records, index).select(*passthrough_columns, *location)
    )
    is_highway = substring_index("street", " ", -1) == HIGHWAY_SUFFIX
    highways = (
        index.sides.where(is_highway).select("segment_id", *ENDPOINT_COLUMNS).distinct()
    )
    proximity = line_proximity(geocoded, highways, radius_m)
    length = when(isnotnull("precision"), coalesce("length_m", lit(0.0)))
    # Records without coordinates have null join keys, so they bypass the join and its shuffle.
    matched = geocoded.where(isnotnull("lat"))
    unmatched = geocoded.where(isnull("lat"))
    joined = salted_join(matched, proximity, ["lat", "lon"], "left")
    return joined.unionByName(unmatched, allowMissingColumns=True).select(
        *passthrough_columns,
        "precision",
        zero_below_tolerance(col("nearest_m")).alias("nearest_m"),
        zero_below_tolerance(length).alias("length_m"),
    )
