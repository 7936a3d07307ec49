"""Shortest distances over the whole road network, from many starting vertices at once.

The network is cut into blocks of neighbouring edges. In each round, a task searches one block from
all vertices whose distances became shorter, and passes on those of the vertices that other blocks
share. So there are about as many rounds as a path has blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulgeo.operators.road_areas import RoadGraph
from haulgeo.operators.routing import valid_line
from haulgeo.runtime import cut_lineage, ship_package, spread

#: Degrees of the tiles whose edges form a block.
BLOCK_DEGREES = 8.0

_REACHED = pa.schema([("source", pa.int64()), ("node", pa.int64()), ("km", pa.float64())])


def _search_block(known: pa.Table, edges: pa.Table) -> pa.Table:
    """Distances from each ``start`` to the block's kept vertices, given those at some of its vertices."""
    if not known.num_rows or not edges.num_rows:
        return _REACHED.empty_table()
    graph = RoadGraph(edges)
    ends = np.concatenate([edges.column(c).to_numpy()[edges.column(f"keep_{c}").to_numpy()] for c in ("source", "target")])
    kept = np.flatnonzero(np.isin(graph.vertices, ends))
    starts, nodes, km = (known.column(c).to_numpy() for c in ("start", "node", "so_far"))
    present = np.isin(nodes, graph.vertices)
    places, parts = np.searchsorted(graph.vertices, nodes), []
    for start in np.unique(starts[present]):
        own = present & (starts == start)
        costs = np.array(graph.costs_from(dict(zip(places[own].tolist(), km[own].tolist()))))[kept]
        reached = np.isfinite(costs)
        parts.append(pa.table([np.full(reached.sum(), start), graph.vertices[kept[reached]], costs[reached]], schema=_REACHED))
    return pa.concat_tables(parts) if parts else _REACHED.empty_table()


def network_distances(sources: DataFrame, targets: DataFrame, edges: DataFrame, tile: float = BLOCK_DEGREES) -> DataFrame:
    """``source, target, km`` of the shortest path from each of ``sources`` to each of ``targets`` (both ``vertex``) that it reaches.

    Edges run both ways; a vertex is 0 km from itself. Edges without a length are left out, a
    negative one raises.
    """
    ship_package(edges.sparkSession)
    sources, targets = (cut_lineage(x.select("vertex").filter("vertex is not null").distinct()) for x in (sources, targets))
    start = F.when(valid_line(F.col("geom_way")), F.col("geom_way")[0])
    # Edges without a usable line count too; they form blocks by their first vertex.
    block = F.when(start.isNotNull(), F.concat_ws(",", F.floor(start["lon"] / tile), F.floor(start["lat"] / tile))).otherwise(F.concat(F.lit("v"), F.col("source")))
    checked = F.when(F.col("km") < 0, F.raise_error(F.lit("negative edge cost"))).otherwise(F.col("km")).cast("double")
    blocks = cut_lineage(edges.select("id", "source", "target", checked.alias("km"), block.alias("block")))
    ends = blocks.select("block", F.explode(F.array("source", "target")).alias("node")).distinct()
    shared = ends.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1").select("node")
    kept = cut_lineage(shared.unionByName(targets.select(F.col("vertex").alias("node"))).distinct())
    for end in ("source", "target"):
        blocks = blocks.join(kept.select(F.col("node").alias(end), F.lit(True).alias(f"keep_{end}")), end, "left").fillna(False, [f"keep_{end}"])
    blocks = cut_lineage(blocks)
    doors = cut_lineage(ends.join(kept.unionByName(sources.select(F.col("vertex").alias("node"))).distinct(), "node").withColumnRenamed("block", "of_block"))
    best = frontier = cut_lineage(sources.select(F.col("vertex").alias("source"), F.col("vertex").alias("node"), F.lit(0.0).alias("km")))
    while not frontier.isEmpty():
        entered = frontier.withColumnsRenamed({"source": "start", "km": "so_far"}).join(doors, "node")
        steps = spread(entered, "of_block").groupBy("of_block").cogroup(spread(blocks, "block").groupBy("block")).applyInArrow(_search_block, "source long, node long, km double")
        steps = steps.groupBy("source", "node").agg(F.min("km").alias("km"))
        known = best.withColumnRenamed("km", "known")
        frontier = cut_lineage(steps.join(known, ["source", "node"], "left").filter("known is null or km < known").select("source", "node", "km"))
        best = cut_lineage(best.unionByName(frontier).groupBy("source", "node").agg(F.min("km").alias("km")))
    return best.join(targets.withColumnRenamed("vertex", "node"), "node").select("source", F.col("node").alias("target"), "km")
