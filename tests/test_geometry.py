"""Test line proximity, diameters and geometric medians against brute-force references."""

import math
from itertools import product

import numpy as np
import pytest

from curbline.operators.diameter import compute_diameters
from curbline.operators.median import geometric_medians
from curbline.operators.proximity import METRES_PER_DEGREE, line_proximity
from curbline.plans.streets import zip_median_centers
from curbline.plans.streets_sql import STREET_TABLE_BUILD
from tests.compare import run_sql


def haversine(point_a, point_b):
    (lat1, lon1), (lat2, lon2) = np.radians([point_a, point_b])
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def brute_force_proximity(lat, lon, lines, radius):
    """Return the nearest distance and line length within the radius (line-circle intersection)."""
    scale = METRES_PER_DEGREE * np.array([1, math.cos(math.radians(lat))])
    starts = (lines[:, :2] - (lat, lon)) * scale
    deltas = (lines[:, 2:] - lines[:, :2]) * scale
    length_sq = np.maximum((deltas**2).sum(axis=1), 1e-30)
    t = -(starts * deltas).sum(axis=1) / length_sq
    nearest = np.hypot(*(starts + t.clip(0, 1)[:, None] * deltas).T).min()
    perp_dist_sq = ((starts + t[:, None] * deltas) ** 2).sum(axis=1)
    half_chord = np.sqrt(np.maximum(radius**2 - perp_dist_sq, 0) / length_sq)
    return nearest, (
        (t + half_chord).clip(0, 1) - (t - half_chord).clip(0, 1)
    ) @ np.sqrt(length_sq)


def test_line_proximity_matches_brute_force(frame, draw):
    def jitter(lat, lon, sigma):
        return lat + draw.gauss(0, sigma), lon + draw.gauss(0, sigma)

    towns = [(draw.uniform(-85, 85), draw.uniform(-175, 175)) for _ in range(8)] + [
        (0.0, 0.0)
    ]
    starts = [jitter(*draw.choice(towns[3:]), 0.01) for _ in range(300)]
    lines = [(*start, *jitter(*start, 0.005)) for start in starts]
    lines += [lines[0], (*towns[0], *towns[0]), (*towns[1], towns[1][0], -towns[1][1])]
    points = [jitter(*draw.choice(towns), draw.choice([0.01, 0.5])) for _ in range(400)]
    points += [*towns, (90.0, 180.0), (-90.0, -180.0), (0.0, 180.0)]
    actual = line_proximity(
        frame([*points, points[0], (None, 1.0)], "lat double, lon double"),
        frame(lines, "lat_from double, lon_from double, lat_to double, lon_to double"),
        400,
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(points)
    for lat, lon, *metrics in actual:
        assert metrics == pytest.approx(
            brute_force_proximity(lat, lon, np.array(lines), 400), abs=1e-4
        )


def test_diameters_equal_max_pairwise_distance(frame, draw):
    groups = {
        "one place": [(40.0, -80.0)] * 3,
        "date line": [(0.0, 179.9), (0.0, -179.9)],
        "cloud": [(draw.gauss(40, 0.01), draw.gauss(-80, 0.01)) for _ in range(80)],
        "ring": [(math.sin(step), math.cos(step)) for step in range(60)],
        "globe": [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)],
    }
    rows = [(key, *point) for key, points in groups.items() for point in points]
    result = compute_diameters(
        frame(rows, "key string, lat double, lon double"), "key", points_per_tile=8
    )
    assert dict(result.collect()) == pytest.approx(
        {
            key: max(haversine(*pair) for pair in product(pts, pts))
            for key, pts in groups.items()
        }
    )


def min_mean_distance(points):
    """Estimate the minimum mean distance to the points with a coarse-to-fine grid search."""
    grid = np.array(list(product(np.linspace(-1, 1, 21), repeat=2)))
    centre = points.mean(axis=0)
    radius = np.ptp(points, axis=0).max()
    for _ in range(60):
        candidates = centre + radius * grid
        means = np.linalg.norm(candidates[:, None] - points, axis=2).mean(axis=1)
        centre = candidates[means.argmin()]
        radius = radius / 1.5
    return means.min()


def assert_nearly_optimal(median, points):
    scale = np.array([1, math.cos(math.radians(np.mean(points, axis=0)[0]))])
    planar = np.array(points) * scale
    mean_distance = np.linalg.norm(
        planar - scale * (median.lat, median.lon), axis=1
    ).mean()
    assert median.mean_distance == pytest.approx(mean_distance)
    assert mean_distance <= min_mean_distance(planar) * 1.001 + 1e-9


def test_geometric_medians_are_nearly_optimal(frame, draw):
    cloud = [(draw.gauss(40, 0.01), draw.gauss(-80, 0.01)) for _ in range(200)]
    groups = {
        "one place": [(40.1, -80.1)] * 7,
        "two places": [(40.0, -80.0), (41.0, -81.0)],
        "majority": [(40.0, -80.0)] * 51 + [(40.5, -80.5)] * 49,
        "line": [(40 + step**2 / 1000, -80.0) for step in range(31)],
        "cloud": cloud,
        "outliers": [*cloud, (-40.0, 80.0), (40.0, 80.0)],
        "pole": [(90.0, 0.0), (90.0, 120.0)],
    }
    rows = [(key, *point) for key, points in groups.items() for point in points]
    medians = geometric_medians(
        frame(rows, "key string, lat double, lon double"), "key"
    )
    medians_by_key = {row.key: row for row in medians.collect()}
    assert tuple(medians_by_key["one place"]) == ("one place", 7, 40.1, -80.1, 0.0)
    for key, points in groups.items():
        assert medians_by_key[key].n_rows == len(points)
        assert_nearly_optimal(medians_by_key[key], points)


def test_zip_centers_are_medians_of_street_side_midpoints(spark, odd_dir):
    query = f"""
        SELECT zip, list([(lat_from + lat_to) / 2, (lon_from + lon_to) / 2]) AS points
        FROM ({STREET_TABLE_BUILD}) WHERE zip IS NOT NULL GROUP BY zip ORDER BY zip"""
    medians = sorted(zip_median_centers(spark, odd_dir).collect())
    for median, area in zip(medians, run_sql(query, odd_dir).to_pylist(), strict=True):
        assert (median.zip, median.n_sides) == (area["zip"], len(area["points"]))
        assert_nearly_optimal(median, area["points"])
