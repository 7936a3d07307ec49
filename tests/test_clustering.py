"""Density clusters and connected components against brute-force union-find."""

from __future__ import annotations

import os

import numpy as np
import pytest

from haulgeo.functions.sphere import chord_of_distance, to_xyz
from haulgeo.operators import components
from haulgeo.operators.clustering import cluster_centroids, cluster_labels
from haulgeo.operators.components import connected_components


def _union_find_labels(ids, xyz, eps_m):
    parent = list(range(len(ids)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    chord2 = chord_of_distance(eps_m) ** 2
    for i in range(len(ids)):
        d2 = np.sum((xyz[i + 1:] - xyz[i]) ** 2, axis=1)
        for j in np.nonzero(d2 <= chord2)[0]:
            a, b = find(i), find(i + 1 + int(j))
            if a != b:
                parent[a] = b
    groups = {}
    for i in range(len(ids)):
        groups.setdefault(find(i), []).append(ids[i])
    return {m: min(g) for g in groups.values() for m in g}


def _loads(spark, rows):
    return spark.createDataFrame(rows, "load_id long, geom struct<lon:double,lat:double>")


def test_chaining_on_the_equator(spark):
    rows = [(i + 1, {"lon": lon, "lat": 0.0}) for i, lon in enumerate([0.0, 0.6, 1.2, 2.0])]
    at75 = {r["load_id"]: r["cluster_num"] for r in cluster_labels(_loads(spark, rows), "geom", 75_000)[0].collect()}
    at100 = {r["load_id"]: r["cluster_num"] for r in cluster_labels(_loads(spark, rows), "geom", 100_000)[0].collect()}
    assert at75 == {1: 1, 2: 1, 3: 1, 4: 4}
    assert at100 == {1: 1, 2: 1, 3: 1, 4: 1}


def test_centroid_counts_each_point_once(spark):
    rows = [(i + 1, {"lon": 0.0, "lat": 0.0}) for i in range(99)] + [(100, {"lon": 0.5, "lat": 0.0})]
    per_load, pts = cluster_labels(_loads(spark, rows), "geom", 75_000)
    (c,) = cluster_centroids(per_load, pts).collect()
    assert c["points"] == 2 and len(c["rowids"]) == 100 and c["rowids"][0] == 1
    assert abs(c["lon"] - 0.25) < 1e-9 and abs(c["lat"]) < 1e-9


@pytest.mark.parametrize("eps", [25_000.0, 75_000.0, 150_000.0])
def test_labels_match_union_find(spark, data_dir, eps):
    rng = np.random.default_rng(7)
    lon = rng.uniform(-100, -90, 600)
    lat = rng.uniform(30, 36, 600)
    rows = [(int(i) + 1000, {"lon": float(a), "lat": float(b)}) for i, (a, b) in enumerate(zip(lon, lat))]
    rows += [(5, {"lon": float(lon[3]), "lat": float(lat[3])})]  # a second load on an existing point
    got = {r["load_id"]: r["cluster_num"] for r in cluster_labels(_loads(spark, rows), "geom", eps)[0].collect()}
    pts = {}
    for lid, g in rows:
        key = (g["lon"], g["lat"])
        pts[key] = min(pts.get(key, lid), lid)
    keys = list(pts)
    xyz = to_xyz(np.array([k[0] for k in keys]), np.array([k[1] for k in keys]))
    by_point = _union_find_labels([pts[k] for k in keys], xyz, eps)
    want = {lid: by_point[pts[(g["lon"], g["lat"])]] for lid, g in rows}
    assert got == want


def test_components_of_a_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)] + [(1000, 1001), (1001, 1000), (7, 7)], "u long, v long")
    cc = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert all(cc[i] == 1 for i in range(1, n + 1))
    assert cc[1000] == 1000 and cc[1001] == 1000


def test_fact_table_clusters_match_union_find(spark, data_dir):
    from haulgeo.plans import territories

    sf = os.path.join(data_dir, "sf0.01")
    got = {r["load_id"]: r["cluster_num"] for r in territories.consignee_dbscan_labels(spark, sf).collect()}
    from haulgeo.plans.context import JobContext
    from haulgeo.plans.loads import fact_table

    rows = fact_table(JobContext(spark, sf)).select("load_id", "consignee_geom").collect()
    pts = {}
    for lid, g in rows:
        key = (g["lon"], g["lat"])
        pts[key] = min(pts.get(key, lid), lid)
    keys = list(pts)
    xyz = to_xyz(np.array([k[0] for k in keys]), np.array([k[1] for k in keys]))
    by_point = _union_find_labels([pts[k] for k in keys], xyz, 75_000.0)
    want = {lid: by_point[pts[(g["lon"], g["lat"])]] for lid, g in rows}
    assert got == want


def test_component_rounds_end_once_only_stars_are_left(spark, monkeypatch):
    made, cut = [], components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: made.append(1) or cut(df))
    edges = spark.createDataFrame([(1, 2), (3, 1), (4, 5), (5, 5), (None, 7)], "u long, v long")
    found = {r["vertex"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    # The edges themselves and one round.
    assert len(made) == 2
