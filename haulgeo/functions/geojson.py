"""Polygons and their properties as GeoJSON text (RFC 7946), as JVM expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _turns_left(ring: Column) -> Column:
    """Whether a closed ring of positions runs counter-clockwise, by its signed area around its first position."""
    origin = ring[0]
    pairs = F.arrays_zip(F.slice(ring, 1, F.size(ring) - 1).alias("a"), F.slice(ring, 2, F.size(ring) - 1).alias("b"))

    def cross(total: Column, pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return total + (a[0] - origin[0]) * (b[1] - origin[1]) - (b[0] - origin[0]) * (a[1] - origin[1])

    return F.aggregate(pairs, F.lit(0.0), cross) > 0


def multipolygon_coordinates(geom: Column) -> Column:
    """Coordinates of ``geom`` (parts of a shell and its holes, as points): closed rings, shells counter-clockwise, holes clockwise.

    Rings with fewer than three different points enclose nothing and are left out, with their holes if they are shells.
    """
    position = lambda p: F.array(p["lon"], p["lat"])

    def closed(ring: Column) -> Column:
        points = F.transform(ring, position)
        return F.when(points[0] == F.element_at(points, -1), points).otherwise(F.concat(points, F.slice(points, 1, 1)))

    def part_rings(part: Column) -> Column:
        rings = F.transform(part, lambda ring, i: F.struct(closed(ring).alias("points"), (i == 0).alias("shell")))
        rings = F.filter(rings, lambda r: F.size(F.array_distinct(r["points"])) >= 3)
        return F.transform(rings, lambda r: F.struct(F.when(_turns_left(r["points"]) == r["shell"], r["points"]).otherwise(F.reverse(r["points"])).alias("points"), r["shell"].alias("shell")))

    parts = F.filter(F.transform(geom, part_rings), lambda part: F.exists(part, lambda r: r["shell"]))
    return F.transform(parts, lambda part: F.transform(part, lambda r: r["points"]))


def polygon_feature(feature_id: Column, properties: Sequence[str | Column], geom: Column) -> Column:
    """The text of a Feature with a MultiPolygon; properties that are NULL are written as null."""
    geometry = F.struct(F.lit("MultiPolygon").alias("type"), multipolygon_coordinates(geom).alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), feature_id.alias("id"), F.struct(*properties).alias("properties"), geometry.alias("geometry"))
    return F.to_json(feature, {"ignoreNullFields": "false"})
