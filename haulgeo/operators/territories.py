"""Assigning load ends to territory cells, and comparing two such assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulgeo.operators.relational import join_on_values
from haulgeo.operators.spatial import point_in_polygon_join
from haulgeo.runtime import cut_lineage


def assign_territories(loads: DataFrame, prepared_cells: DataFrame, side: str) -> DataFrame:
    """Add ``<side>_cid``: the cell strictly containing ``<side>_geom``, else NULL.

    Cells do not overlap, so at most one contains a point; containment runs once per
    distinct point and is joined back to the loads on the point.
    """
    geom = f"{side}_geom"
    pts = loads.select(F.col(geom).alias("__pt")).filter(F.col("__pt").isNotNull()).distinct()
    pts = pts.select("__pt", F.col("__pt.lon").alias("lon"), F.col("__pt.lat").alias("lat"))
    hits = point_in_polygon_join(pts, prepared_cells).groupBy("__pt").agg(F.min("pid").alias(f"{side}_cid"))
    hits = hits.withColumnRenamed("__pt", f"__{side}_cell_pt")
    out = loads.join(hits, F.col(geom) == F.col(f"__{side}_cell_pt"), "left")
    return out.select(*loads.columns, f"{side}_cid")


def partition_overlap(rows: DataFrame, first: str, second: str) -> DataFrame:
    """``rows`` with the sizes of their groups in two partitions of the same rows, and how far the groups agree.

    Adds ``first_size`` and ``second_size`` (0 where the group is NULL), ``shared`` (rows in both
    groups) and ``stability``: shared rows over rows in either group, NULL where there are none.
    Sizes come from the counts of group pairs, so no group is ever gathered.
    """
    rows = cut_lineage(rows)
    pairs = rows.groupBy(first, second).agg(F.count("*").alias("both"))
    sizes = [pairs.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias(f"{name}_of")).agg(F.sum("both").alias(f"{name}_size")) for name, c in (("first", first), ("second", second))]
    pairs = pairs.join(sizes[0], F.col(first) == F.col("first_of"), "left").join(sizes[1], F.col(second) == F.col("second_of"), "left").drop("first_of", "second_of")
    pairs = pairs.fillna(0, ["first_size", "second_size"])
    pairs = pairs.withColumn("shared", F.when(F.col(first).isNotNull() & F.col(second).isNotNull(), F.col("both")).otherwise(F.lit(0))).drop("both")
    either = F.col("first_size") + F.col("second_size") - F.col("shared")
    pairs = cut_lineage(pairs.withColumn("stability", F.when(either > 0, F.col("shared") / either)))
    return join_on_values(rows, pairs, [first, second])
