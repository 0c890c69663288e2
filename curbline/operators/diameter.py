"""Maximum pairwise distance within each group of points, without generating a row per pair.

A group's distinct points are packed into tiles of bounded size and compared within a row. Nearly
every group fits in a single tile. Larger groups are first pruned of points that provably cannot
be an endpoint of the diameter, which usually leaves only a few candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    cos,
    count,
    explode,
    inline,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from curbline.functions.geo import distance_m
from curbline.operators.skew import salted_join
from curbline.workspace import materialize

POINTS_PER_TILE = 64
_AXES = ("x", "y", "z")
_EPSILON = 1e-12


def _chord_length(a: Column, b: Column) -> Column:
    return sqrt(sum(F.pow(a[axis] - b[axis], 2) for axis in _AXES))


def _filter_candidate_endpoints(points: DataFrame, key: str) -> DataFrame:
    """Keep points far enough from their group's center to reach a lower bound on the diameter.

    Uses 3D chord lengths, which have the same ordering as great-circle distances.
    """
    lat, lon = radians("lat"), radians("lon")
    coords = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    points_3d = points.withColumn(
        "at", struct([v.alias(axis) for axis, v in zip(_AXES, coords)])
    )
    point = col("at")
    center = struct(
        [((F.min(point[axis]) + F.max(point[axis])) / 2).alias(axis) for axis in _AXES]
    )
    centers = points_3d.groupBy(key).agg(center.alias("middle"))
    center_distance = _chord_length(point, col("middle"))
    points_3d = materialize(
        salted_join(points_3d, centers, [key]).withColumn("reach", center_distance)
    )
    farthest_points = points_3d.groupBy(key).agg(
        F.max("reach").alias("radius"), F.max(struct("reach", point))["at"].alias("rim")
    )
    thresholds = (
        salted_join(points_3d, farthest_points, [key])
        .groupBy(key)
        .agg(
            F.max(_chord_length(point, col("rim")) - col("radius")).alias("least_reach")
        )
    )
    return salted_join(points_3d, thresholds, [key]).where(
        col("reach") + _EPSILON >= col("least_reach")
    )


def _build_tiles(points: DataFrame, key: str, points_per_tile: int) -> DataFrame:
    points = materialize(points.select(key, "lat", "lon").distinct())
    tile_counts = points.groupBy(key).agg(
        ceil(count("*") / points_per_tile).alias("n_tiles")
    )
    return materialize(
        salted_join(points, tile_counts, [key])
        .groupBy(key, "n_tiles", pmod(xxhash64("lat", "lon"), "n_tiles").alias("tile"))
        .agg(collect_list(struct("lat", "lon")).alias("points"))
    )


def _max_pairwise_distance(left_col: str, right_col: str) -> Column:
    def max_distance_from(point: Column) -> Column:
        return array_max(transform(right_col, lambda other: distance_m(point, other)))

    return array_max(transform(left_col, max_distance_from))


def compute_diameters(
    points: DataFrame, key: str, points_per_tile: int = POINTS_PER_TILE
) -> DataFrame:
    """Return the maximum haversine distance between any two ``lat``/``lon`` points of each
    non-null ``key`` as ``diameter_m``."""
    tiles = _build_tiles(points, key, points_per_tile)
    small_groups = tiles.where(col("n_tiles") == 1)
    small_group_diameters = small_groups.select(
        key, _max_pairwise_distance("points", "points").alias("diameter_m")
    )
    large_groups = tiles.where(col("n_tiles") > 1)
    if large_groups.isEmpty():
        return small_group_diameters
    candidate_tiles = _build_tiles(
        _filter_candidate_endpoints(large_groups.select(key, inline("points")), key),
        key,
        points_per_tile,
    )
    paired_tile = explode(sequence("tile", col("n_tiles") - 1))
    large_group_diameters = (
        candidate_tiles.select(
            key, paired_tile.alias("tile"), col("points").alias("others")
        )
        .join(candidate_tiles.hint("merge"), [key, "tile"])
        .groupBy(key)
        .agg(F.max(_max_pairwise_distance("points", "others")).alias("diameter_m"))
    )
    return small_group_diameters.unionByName(large_group_diameters)
