"""Nearest-seed (Voronoi) territory cells on the sphere, clipped to the study area.

All work happens in the gnomonic plane about the study area's mean vertex, where the
bisector of two seeds (a great circle) is a straight line and the condition "nearer
to seed s than to seed t" is the half-plane ``p.(s - t) > 0``.

Cells are built per seed in parallel. A seed's neighbour list comes from a 3-D grid
self-join of the seeds within a chord radius ``r``; its cell is the study area clipped
by the bisectors of those neighbours, nearest first. The cell is certified when ``r``
reaches the chord of twice the angular distance from the seed to the cell's farthest
vertex: no seed farther than that can cut it. Uncertified seeds repeat with a larger
radius, so dense regions finish in the first round and only sparse seeds search wide.

The study area is a one-row reference table; its vertices are checked against a bound
and shipped to tasks as a broadcast variable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulgeo.functions import plane, sphere
from haulgeo.runtime import cut_lineage, spread
from haulgeo.sources.tables import POLYGON

# Largest study area (in vertices) shipped to tasks; larger ones must be tiled first.
MAX_AOI_VERTICES = 2_000_000
# First neighbour search radius (m); doubled for seeds whose cell is not certified.
INITIAL_RADIUS_M = 400_000.0

CELL_SCHEMA = T.StructType([
    T.StructField("cluster_num", T.LongType()),
    T.StructField("done", T.BooleanType()),
    T.StructField("need_chord", T.DoubleType()),
    T.StructField("seed_in_aoi", T.BooleanType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("vor_geom", POLYGON),
])


class StudyArea:
    """The study area in its own gnomonic frame, rings as plane coordinates."""

    def __init__(self, geoms: list):
        rings_xyz, shells = [], []
        for geom in geoms:
            for part in geom or []:
                for i, ring in enumerate(part or []):
                    xyz = sphere.open_ring(sphere.to_xyz([v["lon"] for v in ring], [v["lat"] for v in ring]))
                    if len(xyz) >= 3:
                        rings_xyz.append(xyz)
                        shells.append(i == 0)
        n = sum(len(r) for r in rings_xyz)
        if n == 0:
            raise ValueError("the study area has no rings")
        if n > MAX_AOI_VERTICES:
            raise ValueError(f"study area has {n} vertices, above the {MAX_AOI_VERTICES} that tasks can hold")
        self.center = sphere.normalize(np.concatenate(rings_xyz).mean(axis=0))
        self.e1, self.e2 = sphere.tangent_basis(self.center)
        for r in rings_xyz:
            if np.any(r @ self.center <= 0):
                raise ValueError("the study area must lie within the hemisphere around its mean vertex")
        self.rings = [sphere.gnomonic(r, self.center, self.e1, self.e2) for r in rings_xyz]
        # The inside on the left of every ring, whatever the source's orientation.
        self.oriented = [r if (plane.signed_area(r) > 0) == shell else r[::-1] for r, shell in zip(self.rings, shells)]
        allxy = np.concatenate(self.rings)
        lo, hi = allxy.min(axis=0), allxy.max(axis=0)
        pad = 0.01 * float(np.max(hi - lo)) + 1e-9
        self.frame = np.array([[lo[0] - pad, lo[1] - pad], [hi[0] + pad, lo[1] - pad], [hi[0] + pad, hi[1] + pad], [lo[0] - pad, hi[1] + pad]])

    def to_plane(self, xyz: np.ndarray) -> np.ndarray:
        return sphere.gnomonic(np.atleast_2d(xyz), self.center, self.e1, self.e2)

    def bisector(self, s: np.ndarray, t: np.ndarray) -> tuple[float, float, float]:
        w = s - t
        a, b, k = float(self.e1 @ w), float(self.e2 @ w), float(self.center @ w)
        norm = math.hypot(a, b) or 1.0
        return a / norm, b / norm, k / norm

    def contains(self, xy: np.ndarray) -> bool:
        return plane.point_in_rings(float(xy[0]), float(xy[1]), self.rings)


def _ring_area_sr(study: StudyArea, ring_xy: np.ndarray) -> float:
    xyz = sphere.inverse_gnomonic(ring_xy, study.center, study.e1, study.e2)
    return sphere.ring_signed_area(xyz, sphere.normalize(xyz.mean(axis=0)))


def seed_cell(study: StudyArea, seed: np.ndarray, neighbours: np.ndarray) -> dict:
    """The study area clipped to the region nearer ``seed`` than any of ``neighbours``.

    Returns the clipped rings (plane), the cell area (m²) and the chord radius that
    certifies the cell against seeds outside ``neighbours``.
    """
    seed_xy = study.to_plane(seed)[0]
    inside = seed @ study.center > 0 and study.contains(seed_xy)
    if not inside:
        return {"seed_in_aoi": False, "rings": [], "area": 0.0, "need_chord": 0.0}
    order = np.argsort(-(neighbours @ seed)) if len(neighbours) else np.array([], dtype=int)
    planes = np.array([study.bisector(seed, neighbours[i]) for i in order]) if len(order) else np.zeros((0, 3))
    cell = plane.clip_ring_all(study.frame, planes)
    rings = plane.clip_polygon_convex(study.oriented, cell) if len(cell) >= 3 else []
    # Holes run the other way round, so their areas are negative.
    area = sum(_ring_area_sr(study, ring) for ring in rings)
    far = 0.0
    for ring in rings:
        xyz = sphere.inverse_gnomonic(ring, study.center, study.e1, study.e2)
        far = max(far, float(np.max(np.arccos(np.clip(xyz @ seed, -1.0, 1.0)))))
    need = 2.0 * math.sin(min(math.pi, 2.0 * far) / 2.0)
    return {"seed_in_aoi": True, "rings": rings, "area": area * sphere.EARTH_RADIUS_M ** 2, "need_chord": need}


def _geom(study: StudyArea, rings: list) -> list:
    """Parts of a shell and the holes inside it, as longitudes and latitudes."""
    parts = [[ring] for ring in rings if plane.signed_area(ring) > 0]
    for hole in (ring for ring in rings if plane.signed_area(ring) < 0):
        holders = [part for part in parts if any(plane.point_in_rings(float(x), float(y), part[:1]) for x, y in hole)]
        min(holders or parts, key=lambda part: plane.signed_area(part[0])).append(hole)
    out = []
    for part in parts:
        out.append([])
        for ring in part:
            lon, lat = sphere.to_lonlat(sphere.inverse_gnomonic(ring, study.center, study.e1, study.e2))
            out[-1].append([{"lon": float(a), "lat": float(b)} for a, b in zip(lon, lat)])
    return out


def _cells_fn(study_bc, radius_chord: float):
    arrow_schema = None

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal arrow_schema
        from pyspark.sql.pandas.types import to_arrow_schema

        if arrow_schema is None:
            arrow_schema = to_arrow_schema(CELL_SCHEMA)
        study = study_bc.value
        for batch in batches:
            rows = []
            for rec in batch.to_pylist():
                seed = np.array([rec["sx"], rec["sy"], rec["sz"]])
                nb = rec["neighbours"] or []
                nbrs = np.array([[n["tx"], n["ty"], n["tz"]] for n in nb]) if nb else np.zeros((0, 3))
                cell = seed_cell(study, seed, nbrs)
                done = (not cell["seed_in_aoi"]) or cell["need_chord"] <= radius_chord or radius_chord >= 2.0
                rows.append({
                    "cluster_num": rec["cluster_num"],
                    "done": bool(done),
                    "need_chord": float(cell["need_chord"]),
                    "seed_in_aoi": bool(cell["seed_in_aoi"]),
                    "area": float(cell["area"]),
                    "vor_geom": _geom(study, cell["rings"]) if cell["seed_in_aoi"] else [],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return fn


def _neighbours(pending: DataFrame, seeds: DataFrame, chord: float) -> DataFrame:
    """Per pending seed, the other seeds within ``chord`` (3-D grid self-join)."""
    side = max(chord, 1e-9)
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k")) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    probe = pending.select(
        "cluster_num", "sx", "sy", "sz",
        F.explode(offsets).alias("o"),
        F.floor(F.col("sx") / side).cast("long").alias("bx"),
        F.floor(F.col("sy") / side).cast("long").alias("by"),
        F.floor(F.col("sz") / side).cast("long").alias("bz"),
    ).select(
        "cluster_num", "sx", "sy", "sz",
        (F.col("bx") + F.col("o.i")).alias("gx"), (F.col("by") + F.col("o.j")).alias("gy"), (F.col("bz") + F.col("o.k")).alias("gz"),
    )
    target = seeds.select(
        F.col("cluster_num").alias("t_num"), F.col("sx").alias("tx"), F.col("sy").alias("ty"), F.col("sz").alias("tz"),
        F.floor(F.col("sx") / side).cast("long").alias("gx"),
        F.floor(F.col("sy") / side).cast("long").alias("gy"),
        F.floor(F.col("sz") / side).cast("long").alias("gz"),
    )
    near = probe.join(target, ["gx", "gy", "gz"]).filter(
        (F.col("t_num") != F.col("cluster_num"))
        & ((F.col("sx") - F.col("tx")) ** 2 + (F.col("sy") - F.col("ty")) ** 2 + (F.col("sz") - F.col("tz")) ** 2 <= chord * chord)
    )
    lists = near.groupBy("cluster_num").agg(F.collect_list(F.struct("tx", "ty", "tz")).alias("neighbours"))
    return pending.join(lists, "cluster_num", "left")


def voronoi_cells(seeds: DataFrame, aoi: DataFrame, initial_radius_m: float = INITIAL_RADIUS_M, max_rounds: int = 40) -> DataFrame:
    """``cluster_num, seed_in_aoi, area, vor_geom`` for every seed (columns ``cluster_num, sx, sy, sz``).

    ``area`` is in m²; ``vor_geom`` is empty for seeds outside the study area, whose
    cells callers drop (those seeds still cut their neighbours' cells).
    """
    from haulgeo.runtime import ship_package

    spark = seeds.sparkSession
    ship_package(spark)
    n_aoi = aoi.count()
    if n_aoi == 0:
        raise ValueError("the study area table is empty")
    vertex_count = aoi.select(F.sum(F.size(F.flatten(F.flatten("geom"))))).first()[0] or 0
    if vertex_count > MAX_AOI_VERTICES:
        raise ValueError(f"study area has {vertex_count} vertices, above {MAX_AOI_VERTICES}")
    study = StudyArea([r["geom"] for r in aoi.select("geom").collect()])
    study_bc = spark.sparkContext.broadcast(study)

    norm = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)
    seeds = seeds.select("cluster_num", (F.col("sx") / norm).alias("sx"), (F.col("sy") / norm).alias("sy"), (F.col("sz") / norm).alias("sz")).persist()
    pending = seeds
    chord = sphere.chord_of_distance(initial_radius_m)
    finished = None
    for _ in range(max_rounds):
        with_nb = _neighbours(pending, seeds, chord)
        cells = cut_lineage(spread(with_nb, "cluster_num").mapInArrow(_cells_fn(study_bc, chord), CELL_SCHEMA))
        done = cells.filter("done").select("cluster_num", "seed_in_aoi", "area", "vor_geom")
        finished = done if finished is None else finished.unionByName(done)
        todo = cells.filter(~F.col("done"))
        if todo.limit(1).count() == 0:
            break
        need = todo.agg(F.max("need_chord")).first()[0]
        chord = min(2.0, max(2.0 * chord, need * 1.0000001))
        pending = seeds.join(todo.select("cluster_num"), "cluster_num", "left_semi")
    else:
        seeds.unpersist()
        raise RuntimeError("Voronoi cells did not certify within the round limit")
    # Every round's cells are checkpointed, so the result no longer needs the cached seeds.
    seeds.unpersist()
    return finished
