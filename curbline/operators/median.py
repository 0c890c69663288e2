"""Geometric medians for arbitrarily large groups of points.

Each pass aggregates a group's points into a log-polar grid around its current centre, so cells
grow with distance. The grid has a bounded size and is solved in one task. Replacing points with
their centroid never increases the mean distance, so the grid's optimum is a lower bound on the
true optimum. A centre has converged once its exact mean distance is close to that bound;
otherwise it is moved to the grid's optimum. Two passes are nearly always enough.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    atan2,
    avg,
    col,
    collect_list,
    cos,
    count,
    floor,
    greatest,
    hypot,
    least,
    ln,
    radians,
    struct,
)

from curbline.operators.lookup import Lookup
from curbline.session import register_module_by_value
from curbline.workspace import materialize

register_module_by_value(__name__)

RELATIVE_TOLERANCE = 5e-4
ABSOLUTE_TOLERANCE = 1e-10
_INITIAL_CELL_ANGLE = 0.04
_SOLVER_TOLERANCE = 1e-5
_EPSILON = 1e-12


def _minimize_weighted_distances(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray
):
    """Return the geometric median and a lower bound on the weighted sum of distances for each
    contiguous group of weighted planar points.

    Uses the ellipsoid method, vectorized over all groups. Unlike Weiszfeld's fixed-point
    iteration, it doesn't slow down when the points are collinear or the median is one of them.
    """
    starts = np.cumsum(sizes) - sizes
    centres, best_centres = np.zeros((2, 2, len(sizes)))
    axes = np.eye(2)[:, :, None] * np.maximum.reduceat(np.hypot(*points), starts)
    upper = np.full(len(sizes), np.inf)
    lower = np.zeros(len(sizes))
    while True:
        offsets = np.repeat(centres, sizes, axis=1) - points
        distances = np.sqrt((offsets * offsets).sum(axis=0))
        costs = np.add.reduceat(weights * distances, starts)
        point_grads = offsets * (weights / np.where(distances > 0, distances, 1))
        scaled_grads = np.einsum(
            "ig,ijg->jg", np.add.reduceat(point_grads, starts, axis=1), axes
        )
        grad_norms = np.hypot(*scaled_grads)
        best_centres = np.where(costs < upper, centres, best_centres)
        upper = np.minimum(upper, costs)
        lower = np.maximum(lower, costs - grad_norms)
        unconverged = upper - lower > _SOLVER_TOLERANCE * upper + _EPSILON
        if not unconverged.any():
            return best_centres, lower
        directions = scaled_grads / np.where(unconverged, grad_norms, np.inf)
        steps = np.einsum("ijg,jg->ig", axes, directions)
        centres = centres - steps / 3
        scale = np.where(unconverged, np.sqrt(4 / 3), 1)
        axes = scale * axes + (2 / 3 - scale) * steps[:, None] * directions


def _solve_grid_medians(grids: pa.Array) -> pa.Array:
    north, east, n = (field.to_numpy() for field in grids.flatten().flatten())
    offsets, lower = _minimize_weighted_distances(
        np.stack([north, east]), n, grids.value_lengths().to_numpy()
    )
    return pa.StructArray.from_arrays([*offsets, lower], ["north", "east", "lower"])


def _evaluate_centres(
    points: DataFrame, centres: Lookup, cell_angle: float
) -> DataFrame:
    """Add each centre's ``mean_distance``, convergence flag ``settled`` and offset ``better``."""
    north = col("point_lat") - col("lat")
    east = (col("point_lon") - col("lon")) * col("narrowing")
    distance = hypot(north, east)
    solve_udf = arrow_udf(
        _solve_grid_medians, "north double, east double, lower double"
    ).asNondeterministic()
    grids = (
        centres.joined_to(points, ["group"], key_counts=centres.table)
        .groupBy(
            "group",
            floor(ln(distance + _EPSILON) / cell_angle).alias("ring"),
            floor(atan2(north, east) / cell_angle).alias("sector"),
        )
        .agg(
            struct(avg(north), avg(east), count("*")).alias("cell"),
            F.sum(distance).alias("distance"),
        )
        .groupBy("group")
        .agg(collect_list("cell").alias("cells"), F.sum("distance").alias("distance"))
        .select("group", "distance", solve_udf("cells").alias("better"))
    )
    threshold = col("better.lower") / col("n_rows") * (1 + RELATIVE_TOLERANCE)
    return (
        centres.table.join(grids, "group")
        .withColumn("mean_distance", col("distance") / col("n_rows"))
        .withColumn("settled", col("mean_distance") <= threshold + ABSOLUTE_TOLERANCE)
    )


def _move_centres(
    centres: DataFrame, lat: Column | str, lon: Column | str
) -> DataFrame:
    """Move centres, clamping to their points' bounding box, which never increases a distance."""
    return centres.withColumns(
        {
            axis: least(greatest(value, f"min_{axis}"), f"max_{axis}")
            for axis, value in (("lat", lat), ("lon", lon))
        }
    )


def geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Compute the geometric median of the ``lat``/``lon`` points for each non-null string ``key``.

    Returns ``n_rows``, the median as ``lat`` and ``lon``, and the ``mean_distance`` from it.
    Distances are in planar degrees, with longitudes scaled by the cosine of the mean latitude.
    """
    points = (
        points.select(key, "lat", "lon")
        .toDF("group", "point_lat", "point_lon")
        .dropna()
    )
    group_stats = points.groupBy("group").agg(
        count("*").alias("n_rows"),
        cos(radians(avg("point_lat"))).alias("narrowing"),
        *[
            agg_fn(f"point_{axis}").alias(f"{prefix}{axis}")
            for prefix, agg_fn in (("", avg), ("min_", F.min), ("max_", F.max))
            for axis in ("lat", "lon")
        ],
    )
    centres = _move_centres(group_stats, "lat", "lon")
    cell_angle, medians = _INITIAL_CELL_ANGLE, None
    while medians is None or not centres.isEmpty():
        evaluated = materialize(
            _evaluate_centres(points, Lookup.of(centres), cell_angle)
        )
        converged = evaluated.where("settled")
        medians = converged if medians is None else medians.unionByName(converged)
        centres = _move_centres(
            evaluated.where(~col("settled")),
            col("lat") + col("better.north"),
            col("lon") + col("better.east") / col("narrowing"),
        ).select(centres.columns)
        cell_angle /= 2
    return medians.select(
        col("group").alias(key), "n_rows", "lat", "lon", "mean_distance"
    )
