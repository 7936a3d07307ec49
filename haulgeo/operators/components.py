"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014): each round is two
groupings and two joins keyed by vertex, and the number of rounds grows with the log of
the component size rather than its diameter. Each round's edges are written to the
shared checkpoint folder so lineage stays short; only whether the rounds are done returns
to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulgeo.runtime import cut_lineage


def _normalise(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").filter(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = sym.groupBy("u").agg(F.min("v").alias("m"))
    return (
        sym.join(low, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least(F.col("m"), F.col("u")).alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    ordered = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    low = ordered.groupBy("u").agg(F.min("v").alias("m"))
    joined = ordered.join(low, "u")
    moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
    anchor = low.select(F.col("u"), F.col("m").alias("v"))
    return moved.unionByName(anchor).filter(F.col("u") != F.col("v")).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every vertex either has one smaller neighbour or is one; another round then changes nothing."""
    several = edges.groupBy("u").agg(F.count("*").alias("n")).filter("n > 1").select("u")
    chained = edges.join(edges.select(F.col("v").alias("u")), "u", "left_semi").select("u")
    return several.unionByName(chained).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex on an edge; the component is its smallest vertex id.

    ``edges`` has columns ``u`` and ``v`` of one orderable type (ids or text keys); direction,
    self-loops, repeats and edges with a null end are ignored. The rounds always end: each
    one only ever moves edges to smaller vertices.
    Vertices on no edge do not appear; callers add them as their own components.
    """
    current = cut_lineage(_normalise(edges))
    while True:
        current = cut_lineage(_small_star(_large_star(current)))
        if _all_stars(current):
            break
    # At convergence every edge is (member, root) with root < member.
    members = current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("vertex"), F.col("v").alias("component"))
    return members.unionByName(roots).groupBy("vertex").agg(F.min("component").alias("component"))


def components_with_isolated(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every row of ``vertices`` (column ``vertex``), isolated ones included."""
    cc = connected_components(edges)
    return (
        vertices.select("vertex").distinct()
        .join(cc, "vertex", "left")
        .select("vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component"))
    )
