"""Density clustering of load ends on the sphere (DBSCAN with a minimum of one point).

With one point minimum there is no noise: clusters are the connected components of the
graph linking distinct points whose great-circle distance is at most ``eps``.

Distribution:

1. Loads are reduced to distinct points; a point's vertex id is the smallest load id
   at it, so a component's smallest vertex id is the smallest load id of the cluster.
2. Points are binned on the 3-D unit-vector grid with side ``chord(eps) / sqrt(3)``.
   Any two points of one bin are linked (the bin diagonal is the chord), so the points
   of a bin are one vertex, its representative (smallest point id): no pairs.
3. Two bins up to two steps apart are linked when any of their points are. This is a
   left-semi join of points against neighbouring bins with the chord test as the join
   condition; a semi join stops at the first match, so pairs are never materialised.
4. Components of the graph of bins give the clusters; each point takes its bin's.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulgeo.functions.sphere import chord_of_distance
from haulgeo.operators.components import components_with_isolated
from haulgeo.operators.spatial import unit_vector_cols
from haulgeo.runtime import cut_lineage

# Linking radius (m) per side of the load.
SIDE_EPS_M = {"shipper": 100_000.0, "consignee": 75_000.0}

_OFFSETS = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3)]


def _bin(c, side):
    return F.floor(c / side).cast("long")


def distinct_points(loads: DataFrame, geom: str) -> DataFrame:
    """Distinct points of a geometry column: vertex id (smallest load id), unit vector, load count."""
    pts = (
        loads.filter(F.col(geom).isNotNull())
        .groupBy(F.col(geom).alias("pt"))
        .agg(F.min("load_id").alias("vertex"), F.count(F.lit(1)).alias("loads"))
    )
    return pts.withColumns(unit_vector_cols(F.col("pt.lon"), F.col("pt.lat")))


def point_clusters(points: DataFrame, eps_m: float) -> DataFrame:
    """``(vertex, component)`` for distinct points (columns ``vertex, px, py, pz``)."""
    chord = chord_of_distance(eps_m)
    side = chord / math.sqrt(3.0)
    binned = points.select(
        "vertex", "px", "py", "pz",
        _bin(F.col("px"), side).alias("bx"), _bin(F.col("py"), side).alias("by"), _bin(F.col("pz"), side).alias("bz"),
    )
    reps = binned.groupBy("bx", "by", "bz").agg(F.min("vertex").alias("rep"))
    binned = binned.join(reps, ["bx", "by", "bz"])

    # Probe each point against the neighbouring bins that could hold a linked point,
    # keeping only bins that are lexicographically larger (each bin pair is tested once
    # from its smaller side) and whose cube lies within the chord of the point.
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k")) for i, j, k in _OFFSETS if (i, j, k) > (0, 0, 0)])
    probes = binned.select("vertex", "rep", "px", "py", "pz", "bx", "by", "bz", F.explode(offsets).alias("o")).select(
        "rep", "px", "py", "pz",
        (F.col("bx") + F.col("o.i")).alias("nx"), (F.col("by") + F.col("o.j")).alias("ny"), (F.col("bz") + F.col("o.k")).alias("nz"),
    )

    def gap(p, n):
        lo, hi = n * side, (n + 1) * side
        return F.greatest(F.lit(0.0), lo - F.col(p), F.col(p) - hi)

    probes = probes.filter(gap("px", F.col("nx")) ** 2 + gap("py", F.col("ny")) ** 2 + gap("pz", F.col("nz")) ** 2 <= chord * chord)
    occupied = reps.select(F.col("bx").alias("nx"), F.col("by").alias("ny"), F.col("bz").alias("nz"), F.col("rep").alias("nrep"))
    probes = probes.join(occupied, ["nx", "ny", "nz"])
    targets = binned.select(
        F.col("bx").alias("tx"), F.col("by").alias("ty"), F.col("bz").alias("tz"),
        F.col("px").alias("qx"), F.col("py").alias("qy"), F.col("pz").alias("qz"),
    )
    cond = (
        (probes["nx"] == targets["tx"]) & (probes["ny"] == targets["ty"]) & (probes["nz"] == targets["tz"])
        & ((probes["px"] - targets["qx"]) ** 2 + (probes["py"] - targets["qy"]) ** 2 + (probes["pz"] - targets["qz"]) ** 2 <= chord * chord)
    )
    linked = probes.join(targets, cond, "left_semi").select(F.col("rep").alias("u"), F.col("nrep").alias("v"))
    # Components run over bins (one vertex per representative); every point then takes its
    # bin's component. A bin's representative is its smallest point id, so the smallest
    # representative of a component is also its smallest point id.
    bins = components_with_isolated(reps.select(F.col("rep").alias("vertex")), linked)
    return binned.join(bins.select(F.col("vertex").alias("rep"), "component"), "rep").select("vertex", "component")


def cluster_labels(loads: DataFrame, geom: str, eps_m: float) -> tuple[DataFrame, DataFrame]:
    """(per-load ``load_id, cluster_num``, per-point ``pt, vertex, loads, px, py, pz, cluster_num``)."""
    pts = cut_lineage(distinct_points(loads, geom))
    comps = point_clusters(pts, eps_m)
    labelled_pts = pts.join(comps, "vertex").withColumnRenamed("component", "cluster_num")
    per_load = (
        loads.filter(F.col(geom).isNotNull())
        .select("load_id", F.col(geom).alias("pt"))
        .join(labelled_pts.select("pt", "cluster_num"), "pt")
        .select("load_id", "cluster_num")
    )
    return per_load, labelled_pts


def cluster_centres(labelled_points: DataFrame) -> DataFrame:
    """``cluster_num, points, sx, sy, sz``: each cluster's number of distinct points and the sum of their unit vectors."""
    return labelled_points.groupBy("cluster_num").agg(
        F.count(F.lit(1)).alias("points"), F.sum("px").alias("sx"), F.sum("py").alias("sy"), F.sum("pz").alias("sz")
    )


def cluster_centroids(per_load: DataFrame, labelled_points: DataFrame) -> DataFrame:
    """Per cluster: sorted member load ids, distinct point count and the centroid of its distinct points.

    The centroid is the normalised sum of the unit vectors of distinct points, so a point
    counts once however many loads share it. The member ids are one array per cluster; jobs
    that only need the centroids use ``cluster_centres``.
    """
    members = per_load.groupBy("cluster_num").agg(F.sort_array(F.collect_list("load_id")).alias("rowids"))
    return members.join(cluster_centres(labelled_points), "cluster_num").select(
        "cluster_num", "rowids", "points",
        F.degrees(F.atan2("sy", "sx")).alias("lon"),
        F.degrees(F.atan2(F.col("sz"), F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2))).alias("lat"),
        "sx", "sy", "sz",
    )


def cluster_size_summary(per_load: DataFrame, labelled_points: DataFrame) -> DataFrame:
    """One row: cluster count, most loads in one cluster, clusters of exactly one distinct point."""
    loads_per = per_load.groupBy("cluster_num").agg(F.count(F.lit(1)).alias("n"))
    pts_per = labelled_points.groupBy("cluster_num").agg(F.count(F.lit(1)).alias("points"))
    return loads_per.join(pts_per, "cluster_num").agg(
        F.count(F.lit(1)).alias("clusters"),
        F.max("n").alias("largest_loads"),
        F.count_if(F.col("points") == 1).alias("singleton_clusters"),
    )
