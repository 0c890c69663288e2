"""Distance from each point to the nearest line at any range, and line length within a radius.

Lines are split into segments no longer than a grid cell, and segments and points are indexed in a
hierarchical grid. Cell pairs are traversed from the root down, and a pair is pruned as soon as
the bounding boxes show that another cell must be nearer. Each point is therefore compared only
with the segments around it, or with those along the nearest edge of a distant network.

Distances use a local planar projection around the point and don't wrap at the antimeridian.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    radians,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    try_divide,
)

from curbline.operators.skew import salted_join
from curbline.workspace import materialize

METRES_PER_DEGREE = 111_195.0
CELLS_PER_DEGREE = 128

_AXES = {"lat": 90, "lon": 180}
# Right shift applied to a cell's row and column index at each grid level, from the root down.
_LEVEL_SHIFTS = (16, 12, 9, 6, 4, 2, 0)
_TOLERANCE_M = 0.001


def _cell_id(lat: Column, lon: Column) -> Column:
    offsets = zip((lat, lon), _AXES.values())
    row, column = (
        floor((degrees + offset) * CELLS_PER_DEGREE) for degrees, offset in offsets
    )
    return shiftleft(row, 32) + column


def _ancestor_cell_id(cell_col: str, shift: int) -> Column:
    row = shiftright(cell_col, 32)
    column = col(cell_col).bitwiseAND(2**32 - 1)
    return shiftleft(shiftright(row, shift), 32) + shiftright(column, shift)


def _split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into equal segments, assigning each only to the cell of its start point."""
    deltas = {axis: col(f"{axis}_to") - col(f"{axis}_from") for axis in _AXES}
    n_segments = floor(greatest(*map(F.abs, deltas.values())) * CELLS_PER_DEGREE) + 1
    exploded = lines.withColumn("piece", explode(sequence(lit(0), n_segments - 1)))
    endpoints = [
        (col(f"{axis}_from") + delta * (col("piece") + step) / n_segments).alias(
            f"{axis}_{end}"
        )
        for axis, delta in deltas.items()
        for step, end in enumerate(("from", "to"))
    ]
    return exploded.select(endpoints).withColumn(
        "target", _cell_id(col("lat_from"), col("lon_from"))
    )


def _bounding_boxes(
    df: DataFrame, cell_col: str, endpoints: dict[str, tuple[str, str]]
) -> DataFrame:
    """Compute the ``low`` and ``high`` of each dimension's endpoints per cell and grid level."""
    lows = [
        F.min(least(*pair)).alias(f"{name}_low") for name, pair in endpoints.items()
    ]
    highs = [
        F.max(greatest(*pair)).alias(f"{name}_high") for name, pair in endpoints.items()
    ]
    leaf_boxes = df.groupBy(cell_col).agg(*lows, *highs, count("*").alias("n_rows"))
    levels = [
        struct(lit(n).alias("shift"), _ancestor_cell_id(cell_col, n).alias(cell_col))
        for n in _LEVEL_SHIFTS
    ]
    bounds = [
        agg_fn(f"{name}_{side}").alias(f"{name}_{side}")
        for name in endpoints
        for side, agg_fn in (("low", F.min), ("high", F.max))
    ]
    return materialize(
        leaf_boxes.select(inline(array(levels)), *leaf_boxes.columns[1:])
        .groupBy("shift", cell_col)
        .agg(struct(bounds).alias(f"{cell_col}_box"), F.sum("n_rows").alias("n_rows"))
    )


def _distance_bounds() -> tuple[Column, Column]:
    """Return lower and upper bounds on the distance between ``home_box`` and ``target_box``."""
    point_box = col("home_box")
    segment_box = col("target_box")
    gaps, spans = [], []
    for low, high in ((f"{axis}_low", f"{axis}_high") for axis in _AXES):
        gaps.append(
            greatest(
                segment_box[low] - point_box[high],
                point_box[low] - segment_box[high],
                lit(0.0),
            )
        )
        spans.append(
            greatest(
                segment_box[high] - point_box[low], point_box[high] - segment_box[low]
            )
        )
    min_dist = hypot(gaps[0], gaps[1] * point_box["narrowing_low"])
    max_dist = hypot(spans[0], spans[1] * point_box["narrowing_high"])
    return min_dist * METRES_PER_DEGREE, max_dist * METRES_PER_DEGREE


def _candidate_cell_pairs(
    point_boxes: DataFrame, segment_boxes: DataFrame, radius_m: float
) -> DataFrame:
    """Pair each leaf cell of points with cells that may hold its nearest or in-radius segments."""

    def get_child_cells(
        boxes: DataFrame, cell_col: str, parent_shift: int, shift: int
    ) -> DataFrame:
        parent = _ancestor_cell_id(cell_col, parent_shift - shift).alias(
            f"{cell_col}_parent"
        )
        return boxes.where(col("shift") == shift).select(
            parent, cell_col, f"{cell_col}_box"
        )

    min_dist, max_dist = _distance_bounds()
    search_radius = (
        greatest(F.min(max_dist).over(Window.partitionBy("home")), lit(radius_m))
        + _TOLERANCE_M
    )
    pairs = point_boxes.where(col("shift") == _LEVEL_SHIFTS[0]).select("home", "home")
    for parent_shift, shift in zip(_LEVEL_SHIFTS, _LEVEL_SHIFTS[1:]):
        pairs = (
            pairs.toDF("home_parent", "target_parent")
            .join(
                get_child_cells(segment_boxes, "target", parent_shift, shift).hint(
                    "merge"
                ),
                "target_parent",
            )
            .join(
                get_child_cells(point_boxes, "home", parent_shift, shift).hint("merge"),
                "home_parent",
            )
            .select("home", "target", (min_dist <= search_radius).alias("matters"))
            .where("matters")
            .drop("matters")
        )
    return pairs


def _distance_and_length_in_radius(radius_m: float) -> tuple[Column, Column]:
    """Return the point-to-segment distance and the segment's length within the radius."""
    scales = {
        "lat": lit(METRES_PER_DEGREE),
        "lon": METRES_PER_DEGREE * col("narrowing"),
    }
    y, x = ((col(f"{axis}_from") - col(axis)) * scale for axis, scale in scales.items())
    dy, dx = (
        (col(f"{a}_to") - col(f"{a}_from")) * scale for a, scale in scales.items()
    )
    length = hypot(dx, dy)
    # The point's projection along the segment, and its perpendicular distance from the line.
    projection = coalesce(try_divide(-(x * dx + y * dy), length), lit(0.0))
    perp_dist = coalesce(try_divide(x * dy - y * dx, length), hypot(x, y))

    def clamp(position: Column) -> Column:
        return least(greatest(position, lit(0.0)), length)

    half_chord = sqrt(greatest(radius_m**2 - perp_dist * perp_dist, lit(0.0)))
    length_in_radius = clamp(projection + half_chord) - clamp(projection - half_chord)
    return hypot(perp_dist, projection - clamp(projection)), length_in_radius


def line_proximity(points: DataFrame, lines: DataFrame, radius_m: float) -> DataFrame:
    """Compute ``nearest_m`` and the ``length_m`` within the radius per distinct ``lat``/``lon``.

    ``lines`` run from ``lat_from`` and ``lon_from`` to ``lat_to`` and ``lon_to``. Overlapping lines
    are counted separately. Null points are dropped, and the result is empty if there are no lines.
    """
    grid_cols = {
        "home": _cell_id(col("lat"), col("lon")),
        "narrowing": cos(radians("lat")),
    }
    indexed_points = materialize(
        points.select(*_AXES).dropna().distinct().withColumns(grid_cols)
    )
    segments = materialize(_split_lines(lines))
    point_boxes = _bounding_boxes(
        indexed_points, "home", {name: (name, name) for name in (*_AXES, "narrowing")}
    )
    segment_boxes = _bounding_boxes(
        segments, "target", {axis: (f"{axis}_from", f"{axis}_to") for axis in _AXES}
    )
    candidates = _candidate_cell_pairs(point_boxes, segment_boxes, radius_m).join(
        segments.hint("merge"), "target"
    )
    distance, length_in_radius = _distance_and_length_in_radius(radius_m)
    return (
        salted_join(
            indexed_points,
            candidates,
            ["home"],
            key_counts=point_boxes.where(col("shift") == 0),
        )
        .groupBy(*_AXES)
        .agg(
            F.min(distance).alias("nearest_m"),
            F.sum(length_in_radius).alias("length_m"),
        )
    )
