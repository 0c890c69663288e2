"""Street, zip and city centroids, used as fallbacks when a house number has no match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, posexplode, struct, when

from curbline.geocoder.sides import block_type, explode_blocks, midpoint, number_bounds
from curbline.operators.intervals import interval_level

_LOCATION_COLUMNS = ("zip", "state", "city", "fips_county")


def _weighted_mode(column: str) -> Column:
    """Return the column's non-null mode, weighted by side count. Ties go to the smallest value."""
    is_eligible = (col("label") == _LOCATION_COLUMNS.index(column)) & isnotnull("value")
    return F.min(when(is_eligible, struct(-col("n_sides"), "value")))["value"].alias(
        column
    )


def _preaggregate_sides(sides: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sides by ``keys`` and the location columns, then explode each group by block."""
    aggregated = sides.groupBy(*keys, *_LOCATION_COLUMNS).agg(
        count("*").alias("n_sides"),
        F.sum(midpoint("lat")).alias("lat_sum"),
        F.sum(midpoint("lon")).alias("lon_sum"),
        F.max(interval_level(*number_bounds())).alias("top_level"),
    )
    return explode_blocks(aggregated)


def _compute_centroids(preaggregated: DataFrame, *keys: str) -> DataFrame:
    sum_cols = ("n_sides", "lat_sum", "lon_sum")
    top_level = F.max("top_level").alias("top_level")
    value_totals = (
        preaggregated.select(
            "*", posexplode(array(*_LOCATION_COLUMNS)).alias("label", "value")
        )
        .groupBy(*keys, "label", "value")
        .agg(*[F.sum(name).alias(name) for name in sum_cols], top_level)
    )
    # Each side is counted once per label, so summing over any one label gives the group totals.
    n_sides, lat_sum, lon_sum = (
        F.sum(when(col("label") == 0, col(name))) for name in sum_cols
    )
    return value_totals.groupBy(*keys).agg(
        *[_weighted_mode(column) for column in _LOCATION_COLUMNS],
        (lat_sum / n_sides).alias("lat"),
        (lon_sum / n_sides).alias("lon"),
        n_sides.alias("n_sides"),
        top_level,
    )


def block_centroids(sides: DataFrame) -> DataFrame:
    """Compute one centroid per block and street, plus one per block with a null street.

    A centroid is the mean of the sides' midpoints. Its zip, state, city and county are each
    the mode across its sides, except that a city centroid has no zip. ``top_level`` is the
    highest interval level among the sides. Modes are computed from sums alone, so no task
    has to hold all the sides of a large zip in memory.
    """
    # Repartition by street before exploding the location columns, so fewer rows are shuffled.
    by_street = _preaggregate_sides(sides, "street").repartition("block", "street")
    streets = _compute_centroids(by_street, "block", "street")
    area_zip = when(block_type() == "zip", col("zip"))
    areas = _compute_centroids(_preaggregate_sides(sides), "block").withColumn(
        "zip", area_zip
    )
    return streets.unionByName(areas, allowMissingColumns=True)
