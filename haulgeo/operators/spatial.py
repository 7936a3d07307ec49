"""Spatial joins between point and polygon tables on the sphere.

Spark has no spatial predicates, and a theta join would plan as a nested loop, so every
join here is an equi-join on lon/lat tiles followed by an exact test (filter-and-refine):

* each point gets the one tile that holds it;
* each prepared polygon is exploded to the tiles its bounding box covers (widened by the
  search distance, including the bulge of great-circle edges toward the pole);
* the exact test runs on the joined pairs as JVM-side higher-order expressions over the
  polygon's edge array, so no Python runs per pair.

Polygon preparation (area, centroid, frame, edges, box) is one ``mapInPandas`` pass over
the polygon table, distributed by polygon.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulgeo.functions.sphere import EARTH_RADIUS_M, polygon_summary, split_rings

ARC_FIELDS = ["ax", "ay", "az", "bx", "by", "bz", "nx", "ny", "nz", "ux", "uy", "uz", "vx", "vy", "vz"]
EDGE_FIELDS = ["x1", "y1", "x2", "y2"]
FRAME_FIELDS = ["cx", "cy", "cz", "e1x", "e1y", "e1z", "e2x", "e2y", "e2z"]

_DOUBLES = T.ArrayType(T.DoubleType())
PREPARED_SCHEMA = T.StructType(
    [T.StructField("pid", T.LongType())]
    + [T.StructField(n, T.DoubleType()) for n in ["area_m2", "centroid_lon", "centroid_lat"]]
    + [T.StructField(n, T.DoubleType()) for n in FRAME_FIELDS]
    + [T.StructField(n, T.DoubleType()) for n in ["lon_min", "lat_min", "lon_max", "lat_max"]]
    + [T.StructField("parts", T.IntegerType()), T.StructField("vertices", T.LongType())]
    + [T.StructField(f"e_{n}", _DOUBLES) for n in EDGE_FIELDS]
    + [T.StructField(f"a_{n}", _DOUBLES) for n in ARC_FIELDS]
)


def _prepare_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for rec in pdf.itertuples(index=False):
            rings = split_rings(rec.lons, rec.lats, rec.ring_sizes)
            s = polygon_summary(rings, list(rec.ring_shell))
            row = {"pid": rec.pid, "area_m2": s["area_m2"], "parts": int(rec.parts), "vertices": s["vertices"]}
            cen = s["centroid"] or (None, None)
            row["centroid_lon"], row["centroid_lat"] = cen
            frame = np.concatenate([s["center"], s.get("e1", np.zeros(3)), s.get("e2", np.zeros(3))])
            row.update(dict(zip(FRAME_FIELDS, map(float, frame))))
            box = s["bbox"] or (None, None, None, None)
            row.update(dict(zip(["lon_min", "lat_min", "lon_max", "lat_max"], box)))
            for i, n in enumerate(EDGE_FIELDS):
                row[f"e_{n}"] = s["edges"][:, i].astype(float)
            for i, n in enumerate(ARC_FIELDS):
                row[f"a_{n}"] = s["arcs"][:, i].astype(float)
            rows.append(row)
        yield pd.DataFrame(rows, columns=PREPARED_SCHEMA.fieldNames())


def flatten_polygon(geom: Column) -> list[Column]:
    """Ring sizes, shell flags and flat vertex coordinates of a ``Polygon`` column."""
    rings = F.flatten(geom)
    return [
        F.transform(rings, lambda r: F.size(r)).alias("ring_sizes"),
        F.flatten(F.transform(geom, lambda part: F.transform(part, lambda r, i: i == 0))).alias("ring_shell"),
        F.flatten(F.transform(rings, lambda r: F.transform(r, lambda p: p["lon"]))).alias("lons"),
        F.flatten(F.transform(rings, lambda r: F.transform(r, lambda p: p["lat"]))).alias("lats"),
        F.size(geom).alias("parts"),
    ]


def prepare_polygons(df: DataFrame, id_col: str, geom_col: str = "geom") -> DataFrame:
    """One row per polygon: ``pid`` (= ``id_col``), area, centroid, frame, box, ``edges`` and ``arcs``."""
    from haulgeo.runtime import ship_package, spread

    ship_package(df.sparkSession)
    flat = spread(df.select(F.col(id_col).cast("long").alias("pid"), *flatten_polygon(F.col(geom_col))), "pid")
    prepared = flat.mapInPandas(_prepare_batches, PREPARED_SCHEMA)
    return prepared.select(
        *[c for c in PREPARED_SCHEMA.fieldNames() if not c.startswith(("e_", "a_"))],
        F.arrays_zip(*[F.col(f"e_{n}").alias(n) for n in EDGE_FIELDS]).alias("edges"),
        F.arrays_zip(*[F.col(f"a_{n}").alias(n) for n in ARC_FIELDS]).alias("arcs"),
    )


# ---- tiles -------------------------------------------------------------------------------

_TILE_OFFSET = 1 << 20


def _tile_key(tx: Column, ty: Column) -> Column:
    return (tx.cast("long") + _TILE_OFFSET) * (1 << 21) + (ty.cast("long") + _TILE_OFFSET)


def point_tile(lon: Column, lat: Column, tile_deg: float) -> Column:
    return _tile_key(F.floor(lon / tile_deg), F.floor(lat / tile_deg))


def box_tiles(lon_min: Column, lat_min: Column, lon_max: Column, lat_max: Column, tile_deg: float) -> Column:
    """Array of the tile keys a lon/lat box covers."""
    xs = F.sequence(F.floor(lon_min / tile_deg), F.floor(lon_max / tile_deg))
    ys = F.sequence(F.floor(lat_min / tile_deg), F.floor(lat_max / tile_deg))
    return F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: _tile_key(x, y))))


def buffered_box(prepared: DataFrame, metres: float) -> DataFrame:
    """Widen each polygon's box by ``metres``; longitude is widened at the most poleward latitude."""
    dlat = math.degrees(metres / EARTH_RADIUS_M)
    lat_min = F.greatest(F.col("lat_min") - dlat, F.lit(-90.0))
    lat_max = F.least(F.col("lat_max") + dlat, F.lit(90.0))
    pole = F.greatest(F.abs(lat_min), F.abs(lat_max))
    dlon = F.when(pole >= 89.0, F.lit(180.0)).otherwise(F.lit(dlat) / F.cos(F.radians(pole)))
    return prepared.withColumns({
        "b_lon_min": F.col("lon_min") - dlon,
        "b_lon_max": F.col("lon_max") + dlon,
        "b_lat_min": lat_min,
        "b_lat_max": lat_max,
    })


# ---- exact predicates as column expressions ---------------------------------------------------

def unit_vector_cols(lon: Column, lat: Column, prefix: str = "p") -> dict[str, Column]:
    rl, rt = F.radians(lon), F.radians(lat)
    return {f"{prefix}x": F.cos(rt) * F.cos(rl), f"{prefix}y": F.cos(rt) * F.sin(rl), f"{prefix}z": F.sin(rt)}


def inside_expr(prefix: str = "p", tol: float = 1e-12) -> Column:
    """Even-odd containment of point ``<prefix>x/y/z`` in the joined polygon; boundary points are outside."""
    px, py, pz = F.col(f"{prefix}x"), F.col(f"{prefix}y"), F.col(f"{prefix}z")
    d = px * F.col("cx") + py * F.col("cy") + pz * F.col("cz")
    gx = F.try_divide(px * F.col("e1x") + py * F.col("e1y") + pz * F.col("e1z"), d)
    gy = F.try_divide(px * F.col("e2x") + py * F.col("e2y") + pz * F.col("e2z"), d)

    def crossing(acc, e):
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        straddles = (e["y1"] > gy) != (e["y2"] > gy)
        side = ((gx - e["x1"]) * dy - (gy - e["y1"]) * dx) * F.signum(dy)
        return acc + F.when(straddles & (side < 0), 1).otherwise(0)

    def on_edge(e):
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        cross = (gx - e["x1"]) * dy - (gy - e["y1"]) * dx
        scale = F.abs(dx) + F.abs(dy)
        within = (
            (gx >= F.least(e["x1"], e["x2"]) - tol)
            & (gx <= F.greatest(e["x1"], e["x2"]) + tol)
            & (gy >= F.least(e["y1"], e["y2"]) - tol)
            & (gy <= F.greatest(e["y1"], e["y2"]) + tol)
        )
        return (F.abs(cross) <= tol * scale) & within

    crossings = F.aggregate(F.col("edges"), F.lit(0), crossing)
    return (d > 0) & ((crossings % 2) == 1) & ~F.exists(F.col("edges"), on_edge)


def boundary_distance_expr(prefix: str = "p") -> Column:
    """Great-circle distance (m) from point ``<prefix>x/y/z`` to the nearest point of any ring."""
    px, py, pz = F.col(f"{prefix}x"), F.col(f"{prefix}y"), F.col(f"{prefix}z")

    def dot(e, a):
        return px * e[f"{a}x"] + py * e[f"{a}y"] + pz * e[f"{a}z"]

    def chord_m(e, a):
        ch = F.sqrt((px - e[f"{a}x"]) ** 2 + (py - e[f"{a}y"]) ** 2 + (pz - e[f"{a}z"]) ** 2)
        return 2.0 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), ch / 2.0))

    def step(acc, e):
        interior = (dot(e, "u") >= 0) & (dot(e, "v") >= 0)
        perp = EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.abs(dot(e, "n"))))
        return F.least(acc, F.when(interior, perp).otherwise(F.least(chord_m(e, "a"), chord_m(e, "b"))))

    return F.aggregate(F.col("arcs"), F.lit(float("inf")), step)


# ---- joins -------------------------------------------------------------------------------

def _points_with_tiles(points: DataFrame, lon: str, lat: str, tile_deg: float) -> DataFrame:
    return points.withColumns({**unit_vector_cols(F.col(lon), F.col(lat)), "__tile": point_tile(F.col(lon), F.col(lat), tile_deg)})


def _polygon_tiles(prepared: DataFrame, metres: float, tile_deg: float) -> DataFrame:
    boxed = buffered_box(prepared.filter(F.col("lon_min").isNotNull()), metres)
    return boxed.withColumn(
        "__tile", F.explode(box_tiles(F.col("b_lon_min"), F.col("b_lat_min"), F.col("b_lon_max"), F.col("b_lat_max"), tile_deg))
    )


def point_in_polygon_join(points: DataFrame, prepared: DataFrame, lon: str = "lon", lat: str = "lat", tile_deg: float = 1.0) -> DataFrame:
    """Pairs of point rows and prepared polygons (``pid``) that strictly contain them.

    Output: the point columns plus ``pid``. Points with NULL coordinates never match.
    """
    pts = _points_with_tiles(points.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull()), lon, lat, tile_deg)
    polys = _polygon_tiles(prepared, 0.0, tile_deg)
    joined = pts.join(polys, "__tile").filter(
        (F.col(lon) >= F.col("b_lon_min")) & (F.col(lon) <= F.col("b_lon_max"))
        & (F.col(lat) >= F.col("b_lat_min")) & (F.col(lat) <= F.col("b_lat_max"))
    )
    return joined.filter(inside_expr()).select(*points.columns, "pid")


def within_distance_join(
    points: DataFrame, prepared: DataFrame, metres: float, lon: str = "lon", lat: str = "lat", tile_deg: float = 1.0, same: Sequence[str] = ()
) -> DataFrame:
    """Pairs of point rows and prepared polygons within ``metres`` (0 inside), with ``distance_m``.

    Columns named in ``same`` must be equal on both sides; they are compared before any distance.
    """
    pts = _points_with_tiles(points.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull()), lon, lat, tile_deg)
    polys = _polygon_tiles(prepared, metres, tile_deg)
    joined = pts.join(polys, ["__tile", *same]).filter(
        (F.col(lon) >= F.col("b_lon_min")) & (F.col(lon) <= F.col("b_lon_max"))
        & (F.col(lat) >= F.col("b_lat_min")) & (F.col(lat) <= F.col("b_lat_max"))
    )
    dist = F.when(inside_expr(), F.lit(0.0)).otherwise(boundary_distance_expr())
    return joined.withColumn("distance_m", dist).filter(F.col("distance_m") <= metres).select(*points.columns, "pid", "distance_m")


def point_struct_cols(geom: str) -> list[Column]:
    return [F.col(geom)["lon"].alias("lon"), F.col(geom)["lat"].alias("lat")]
