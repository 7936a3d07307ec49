"""Voronoi territory cells against nearest-seed brute force."""

from __future__ import annotations

import numpy as np

from haulgeo.functions import sphere
from haulgeo.operators.spatial import point_in_polygon_join, prepare_polygons
from haulgeo.operators.voronoi import voronoi_cells

# A concave study area: a 10 x 6 degree box with a notch cut into its east side.
AOI_RING = [(-100, 30), (-90, 30), (-90, 32), (-94, 33), (-90, 34), (-90, 36), (-100, 36), (-100, 30)]


def _aoi(spark):
    geom = [[[{"lon": float(x), "lat": float(y)} for x, y in AOI_RING]]]
    return spark.createDataFrame([("study", geom)], "name string, geom array<array<array<struct<lon:double,lat:double>>>>")


def _seeds(spark, lonlat):
    xyz = sphere.to_xyz(np.array([p[0] for p in lonlat]), np.array([p[1] for p in lonlat]))
    rows = [(i + 1, float(v[0]), float(v[1]), float(v[2])) for i, v in enumerate(xyz)]
    return spark.createDataFrame(rows, "cluster_num long, sx double, sy double, sz double"), xyz


def test_cells_tile_the_study_area_and_hold_nearest_points(spark):
    rng = np.random.default_rng(3)
    lonlat = list(zip(rng.uniform(-101, -89, 40), rng.uniform(29, 37, 40)))
    seeds, xyz = _seeds(spark, lonlat)
    cells = voronoi_cells(seeds, _aoi(spark), initial_radius_m=50_000).collect()
    assert len(cells) == 40
    aoi_xyz = sphere.open_ring(sphere.to_xyz([p[0] for p in AOI_RING], [p[1] for p in AOI_RING]))
    aoi_area = sphere.polygon_summary([aoi_xyz], [True])["area_m2"]
    kept = [c for c in cells if c["seed_in_aoi"]]
    assert 0 < len(kept) < 40
    # Cells of seeds inside the area, plus the parts owned by seeds outside it, cover it exactly;
    # here we check that kept cells never exceed it and that each is non-empty.
    assert sum(c["area"] for c in kept) <= aoi_area * (1 + 1e-9)
    assert all(c["area"] > 0 for c in kept)

    cell_df = spark.createDataFrame([(c["cluster_num"], c["vor_geom"]) for c in kept], "cluster_num long, vor_geom array<array<array<struct<lon:double,lat:double>>>>")
    prepared = prepare_polygons(cell_df, "cluster_num", "vor_geom")
    pts = list(zip(rng.uniform(-100, -90, 400), rng.uniform(30, 36, 400)))
    pdf = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "i long, lon double, lat double")
    got = {r["i"]: r["pid"] for r in point_in_polygon_join(pdf, prepared).collect()}
    kept_ids = {c["cluster_num"] for c in kept}
    from haulgeo.functions.plane import point_in_rings

    e_c = sphere.normalize(aoi_xyz.mean(axis=0))
    e1, e2 = sphere.tangent_basis(e_c)
    aoi_plane = [sphere.gnomonic(aoi_xyz, e_c, e1, e2)]
    for i, (a, b) in enumerate(pts):
        p = sphere.to_xyz(a, b)
        xy = sphere.gnomonic(p[None, :], e_c, e1, e2)[0]
        nearest = int(np.argmax(xyz @ p)) + 1
        in_aoi = point_in_rings(float(xy[0]), float(xy[1]), aoi_plane)
        want = nearest if (in_aoi and nearest in kept_ids) else None
        assert got.get(i) == want, (i, a, b)


def test_border_between_equator_clusters(spark):
    from haulgeo.operators.clustering import cluster_centroids, cluster_labels

    rows = [(i + 1, {"lon": lon, "lat": 0.0}) for i, lon in enumerate([0.0, 0.6, 1.2, 1.8, 2.4, 3.2])]
    loads = spark.createDataFrame(rows, "load_id long, geom struct<lon:double,lat:double>")
    per_load, pts = cluster_labels(loads, "geom", 75_000)
    cents = cluster_centroids(per_load, pts).select("cluster_num", "sx", "sy", "sz")
    box = [[[{"lon": x, "lat": y} for x, y in [(-1.0, -1.0), (4.0, -1.0), (4.0, 1.0), (-1.0, 1.0)]]]]
    aoi = spark.createDataFrame([("box", box)], "name string, geom array<array<array<struct<lon:double,lat:double>>>>")
    cells = voronoi_cells(cents, aoi).filter("seed_in_aoi")
    prepared = prepare_polygons(cells, "cluster_num", "vor_geom")
    pdf = spark.createDataFrame([(r[0], r[1]["lon"], r[1]["lat"]) for r in rows], "load_id long, lon double, lat double")
    got = {r["load_id"]: r["pid"] for r in point_in_polygon_join(pdf, prepared).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 6, 6: 6}
