"""Spherical measures and spatial joins against closed forms and brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from haulgeo.functions import sphere
from haulgeo.operators.spatial import point_in_polygon_join, prepare_polygons, within_distance_join


def _poly(*rings):
    return [[[{"lon": float(x), "lat": float(y)} for x, y in ring] for ring in rings]]


def test_equator_degree_and_unit_square_area():
    a, b = sphere.to_xyz(0.0, 0.0), sphere.to_xyz(1.0, 0.0)
    assert abs(float(sphere.distance_m(a, b)) - 111_195.08) < 0.01
    ring = sphere.to_xyz(np.array([0, 1, 1, 0.0]), np.array([0, 0, 1, 1.0]))
    s = sphere.polygon_summary([ring], [True])
    assert abs(s["area_m2"] / 1e6 - 12_364.03) < 0.01
    clockwise = sphere.polygon_summary([ring[::-1]], [True])
    assert abs(clockwise["area_m2"] - s["area_m2"]) < 1e-6


def test_hole_subtracts_and_centroid_of_symmetric_shape():
    shell = sphere.to_xyz(np.array([9, 11, 11, 9.0]), np.array([-1, -1, 1, 1.0]))
    hole = sphere.to_xyz(np.array([9.5, 10.5, 10.5, 9.5]), np.array([-0.5, -0.5, 0.5, 0.5]))
    full = sphere.polygon_summary([shell], [True])
    holed = sphere.polygon_summary([shell, hole], [True, False])
    inner = sphere.polygon_summary([hole], [True])
    assert abs(holed["area_m2"] - (full["area_m2"] - inner["area_m2"])) < 1e-3
    lon, lat = holed["centroid"]
    assert abs(lon - 10.0) < 1e-9 and abs(lat) < 1e-9


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [
        (1, _poly([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (1, 3), (3, 3), (3, 1), (1, 1)])),
        (2, _poly([(10, 0), (14, 0), (14, 2), (12, 2), (12, 4), (10, 4)])),
    ]
    return spark.createDataFrame(rows, "id long, geom array<array<array<struct<lon:double,lat:double>>>>")


def test_containment_excludes_holes_edges_and_notches(spark, shapes):
    prepared = prepare_polygons(shapes, "id")
    pts = spark.createDataFrame(
        [("in_ring", 0.5, 2.0), ("in_hole", 2.0, 2.0), ("on_edge", 4.0, 2.0), ("in_l", 11.0, 3.0), ("in_notch", 13.0, 3.0)],
        "name string, lon double, lat double",
    )
    got = {(r["name"], r["pid"]) for r in point_in_polygon_join(pts, prepared).collect()}
    assert got == {("in_ring", 1), ("in_l", 2)}


def test_distance_join_is_zero_inside_and_exact_outside(spark, shapes):
    prepared = prepare_polygons(shapes, "id")
    pts = spark.createDataFrame([("a", 2.0, 2.0), ("b", 15.0, 1.0), ("c", 12.5, 3.0)], "name string, lon double, lat double")
    got = {r["name"]: (r["pid"], r["distance_m"]) for r in within_distance_join(pts, prepared, 200_000).collect()}
    # In the hole of polygon 1: distance to the hole's nearest edge, the meridian one degree west or east.
    assert got["a"][0] == 1 and abs(got["a"][1] - 111_127.34) < 1
    # One degree east of the edge at lon 14 near the equator.
    assert got["b"][0] == 2 and abs(got["b"][1] - 111_178.14) < 20
    # In the notch of the L: half a degree of longitude from the inner edge at lat 3.
    assert got["c"][0] == 2 and abs(got["c"][1] - 55_521.34) < 1


def _brute_inside(p, rings):
    """Even-odd crossings in the gnomonic frame of the point itself (an independent frame)."""
    e1, e2 = sphere.tangent_basis(p)
    count = 0
    for ring in rings:
        if np.any(ring @ p <= 0):
            return False
        xy = sphere.gnomonic(ring, p, e1, e2)
        for (x1, y1), (x2, y2) in zip(xy, np.roll(xy, -1, axis=0)):
            if (y1 > 0) != (y2 > 0):
                x = x1 + (0 - y1) * (x2 - x1) / (y2 - y1)
                if x > 0:
                    count += 1
    return count % 2 == 1


def _brute_distance(p, rings, samples=400):
    best = math.inf
    for ring in rings:
        for a, b in zip(ring, np.roll(ring, -1, axis=0)):
            t = np.linspace(0, 1, samples)[:, None]
            pts = sphere.normalize(a[None, :] * (1 - t) + b[None, :] * t)
            best = min(best, float(sphere.distance_m(pts, p[None, :]).min()))
    return best
