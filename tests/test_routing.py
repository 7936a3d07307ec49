"""Snapping, corridors and shortest paths against brute force in plain Python."""

from __future__ import annotations

import heapq
import os

import numpy as np
import pytest

from table_compare import duck


def _seg_dist(p, a, b):
    d = b - a
    l2 = float(d @ d)
    t = 0.0 if l2 == 0 else min(1.0, max(0.0, float((p - a) @ d) / l2))
    return float(np.hypot(*(p - (a + t * d))))


def _line_dist(p, line):
    pts = [np.array([q["lon"], q["lat"]]) for q in line]
    return min(_seg_dist(p, a, b) for a, b in zip(pts[:-1], pts[1:]))


def _dijkstra(adj, s, t):
    best = {s: 0.0}
    heap = [(0.0, s)]
    while heap:
        d, u = heapq.heappop(heap)
        if u == t:
            return d
        if d > best[u]:
            continue
        for v, w in adj.get(u, ()):
            if d + w < best.get(v, float("inf")):
                best[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return None


@pytest.fixture(scope="module")
def network(data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    con = duck(sf)
    edges = con.execute("select id, source, target, km, geom_way from road_edges").fetchall()
    lanes = con.execute("select id, shipper_geom, consignee_geom from lanes").fetchall()
    return sf, edges, lanes


def _snap(p, edges):
    if p is None:
        return None
    q = np.array([p["lon"], p["lat"]])
    best = None
    for eid, src, _t, _km, line in edges:
        d = _line_dist(q, line)
        if d <= 0.1:
            key = (round(d, 9), eid)
            if best is None or key < best[0]:
                best = (key, src)
    return best[1] if best else None


def _whole_network(edges):
    adj = {}
    for _eid, a, b, km, _line in edges:
        adj.setdefault(a, []).append((b, km))
        adj.setdefault(b, []).append((a, km))
    return adj


def test_long_roads_take_few_rounds(spark, monkeypatch):
    from haulgeo.operators import road_network

    made, cut = [], road_network.cut_lineage
    monkeypatch.setattr(road_network, "cut_lineage", lambda df: made.append(1) or cut(df))
    point = "struct<lon: double, lat: double>"
    road = [(i, i, i + 1, 1.5, [(i / 2, 0.5), (i / 2 + 0.5, 0.5)]) for i in range(60)]
    edges = spark.createDataFrame(road, f"id long, source long, target long, km double, geom_way array<{point}>")
    ends = [spark.createDataFrame([(v,)], "vertex long") for v in (0, 60)]
    (row,) = road_network.network_distances(*ends, edges).collect()
    assert (row["source"], row["target"], row["km"]) == (0, 60, 90.0)
    assert len(made) < 25
