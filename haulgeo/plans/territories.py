"""Jobs clustering load ends into density clusters and territory cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulgeo.operators import clustering, voronoi
from haulgeo.operators.kpis import mean_prices_rounded, volume_and_price
from haulgeo.operators.spatial import point_in_polygon_join, prepare_polygons
from haulgeo.operators.territories import assign_territories, partition_overlap
from haulgeo.plans.context import JobContext
from haulgeo.plans.loads import fact_table
from haulgeo.runtime import cut_lineage

# Territory price columns and the fact-table columns they average.
TERRITORY_PRICES = {
    "contract_price": "contract_price",
    "freight_price": "freight_price",
    "discrepancy_price": "discrepancy_amount",
    "final_price": "final_price",
}

# Radii (m) compared by the clustering sweep.
SWEEP_EPS_M = (25_000, 50_000, 75_000, 100_000, 150_000)


def side_clusters(ctx: JobContext, side: str, eps_m: float | None = None) -> tuple[DataFrame, DataFrame]:
    eps = eps_m if eps_m is not None else clustering.SIDE_EPS_M[side]

    def build():
        per_load, pts = clustering.cluster_labels(fact_table(ctx), f"{side}_geom", eps)
        return cut_lineage(per_load), cut_lineage(pts)

    return ctx.memo(f"clusters:{side}:{eps}", build)


def side_centroids(ctx: JobContext, side: str) -> DataFrame:
    return ctx.persisted(f"centroids:{side}", lambda: clustering.cluster_centroids(*side_clusters(ctx, side)))


def shipper_dbscan_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Density cluster (100 km links) of every load's shipper point, labelled by its smallest load id."""
    return side_clusters(JobContext(spark, source_dir), "shipper")[0]


def consignee_dbscan_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Density cluster (75 km links) of every load's consignee point, labelled by its smallest load id."""
    return side_clusters(JobContext(spark, source_dir), "consignee")[0]


def _centroid_output(df: DataFrame) -> DataFrame:
    return df.select("cluster_num", "rowids", "points", "lon", "lat")


def shipper_cluster_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members, distinct points and centroid of each shipper cluster."""
    return _centroid_output(side_centroids(JobContext(spark, source_dir), "shipper"))


def consignee_cluster_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members, distinct points and centroid of each consignee cluster."""
    return _centroid_output(side_centroids(JobContext(spark, source_dir), "consignee"))


def cluster_eps_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster count, largest cluster and singleton clusters for a range of linking radii, per side."""
    ctx = JobContext(spark, source_dir)
    out = None
    for side in ("shipper", "consignee"):
        for eps in SWEEP_EPS_M:
            per_load, pts = side_clusters(ctx, side, float(eps))
            row = clustering.cluster_size_summary(per_load, pts).select(
                F.lit(side).alias("side"), F.lit(eps).cast("bigint").alias("eps_m"), "clusters", "largest_loads", "singleton_clusters"
            )
            row = spark.createDataFrame(row.collect(), row.schema)
            out = row if out is None else out.unionByName(row)
    return out


# ---- territory cells ------------------------------------------------------------------------

def side_cells(ctx: JobContext, side: str, eps_m: float | None = None) -> DataFrame:
    """Kept cells of one side: ``cluster_num, area, vor_geom`` (seeds inside the study area)."""
    eps = eps_m or clustering.SIDE_EPS_M[side]

    def build():
        centres = clustering.cluster_centres(side_clusters(ctx, side, eps)[1])
        cells = voronoi.voronoi_cells(centres.select("cluster_num", "sx", "sy", "sz"), ctx.input("aoi"))
        return cells.filter("seed_in_aoi").select("cluster_num", "area", "vor_geom")

    return ctx.persisted(f"cells:{side}:{eps}", build)


def cells_with_members(ctx: JobContext, side: str) -> DataFrame:
    """Kept cells with their cluster's member load ids: ``cluster_num, rowids, area, vor_geom``.

    Member ids are attached only for output; the cells reused by later steps stay narrow.
    """
    members = side_centroids(ctx, side).select("cluster_num", "rowids")
    return side_cells(ctx, side).join(members, "cluster_num").select("cluster_num", "rowids", "area", "vor_geom")


def prepared_cells(ctx: JobContext, side: str, eps_m: float | None = None) -> DataFrame:
    eps = eps_m or clustering.SIDE_EPS_M[side]
    return ctx.persisted(f"prepared_cells:{side}:{eps}", lambda: prepare_polygons(side_cells(ctx, side, eps), "cluster_num", "vor_geom"))


def territory_loads(ctx: JobContext) -> DataFrame:
    """The fact table with ``shipper_cid`` and ``consignee_cid``: the kept cell strictly containing each end."""

    def build():
        loads = fact_table(ctx)
        for side in ("shipper", "consignee"):
            loads = assign_territories(loads, prepared_cells(ctx, side), side)
        return loads

    return ctx.persisted("territory_loads", build)


def territory_kpis(ctx: JobContext, side: str) -> DataFrame:
    def build():
        tagged = territory_loads(ctx).filter(F.col(f"{side}_cid").isNotNull())
        k = mean_prices_rounded(tagged, f"{side}_cid", TERRITORY_PRICES).withColumnRenamed(f"{side}_cid", "cid")
        geoms = side_cells(ctx, side).select(F.col("cluster_num").alias("cid"), F.col("vor_geom").alias("geom"))
        return k.join(geoms, "cid").select("cid", "loads", *TERRITORY_PRICES, "geom")

    return ctx.persisted(f"territory_kpis:{side}", build)


def shipper_voronoi_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest-centroid cells of the shipper clusters clipped to the study area; table ``voronoi_shipper``."""
    ctx = JobContext(spark, source_dir)
    return ctx.store.write(cells_with_members(ctx, "shipper"), "voronoi_shipper")


def consignee_voronoi_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest-centroid cells of the consignee clusters clipped to the study area; table ``voronoi_consignee``."""
    ctx = JobContext(spark, source_dir)
    return ctx.store.write(cells_with_members(ctx, "consignee"), "voronoi_consignee")


def load_territories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shipper and consignee territory cell of every geocoded load."""
    return territory_loads(JobContext(spark, source_dir)).select("load_id", "shipper_cid", "consignee_cid")


def shipper_territory_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load count, rounded mean prices and polygon per shipper territory; table ``dbscan_shipper``."""
    ctx = JobContext(spark, source_dir)
    return ctx.store.write(territory_kpis(ctx, "shipper"), "dbscan_shipper")


def consignee_territory_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load count, rounded mean prices and polygon per consignee territory; table ``dbscan_consignee``."""
    ctx = JobContext(spark, source_dir)
    return ctx.store.write(territory_kpis(ctx, "consignee"), "dbscan_consignee")


# The two radii (m) whose territories are compared, by the columns' ending.
COMPARED_EPS_M = {"75km": 75_000.0, "100km": 100_000.0}


def territory_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many loads each load's territory keeps when the linking radius changes, for both ends of the loads."""
    ctx = JobContext(spark, source_dir)
    sides = []
    for side in ("shipper", "consignee"):
        loads = fact_table(ctx).select("load_id", f"{side}_geom")
        for name, eps in COMPARED_EPS_M.items():
            loads = assign_territories(loads, prepared_cells(ctx, side, eps), side).withColumnRenamed(f"{side}_cid", f"cid_{name}")
        sides.append(partition_overlap(loads, "cid_75km", "cid_100km").select(
            F.lit(side).alias("side"), "load_id", "cid_75km", "cid_100km", F.col("first_size").alias("loads_75km"), F.col("second_size").alias("loads_100km"),
            F.col("shared").alias("shared_loads"), "stability",
        ))
    return sides[0].unionByName(sides[1])


def territory_load_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads per 1,000 km² of every shipper and consignee territory cell."""
    ctx = JobContext(spark, source_dir)
    out = None
    for side in ("shipper", "consignee"):
        k = territory_kpis(ctx, side).select("cid", "loads")
        areas = side_cells(ctx, side).select(F.col("cluster_num").alias("cid"), (F.col("area") / 1e6).alias("area_km2"))
        part = k.join(areas, "cid").select(
            F.lit(side).alias("side"), "cid", "loads", "area_km2", (1000.0 * F.col("loads") / F.col("area_km2")).alias("loads_per_1000_km2")
        )
        out = part if out is None else out.unionByName(part)
    return out


def territory_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin-destination matrix of loads and prices between shipper and consignee territories."""
    tagged = territory_loads(JobContext(spark, source_dir))
    both = tagged.filter(F.col("shipper_cid").isNotNull() & F.col("consignee_cid").isNotNull())
    return volume_and_price(both, ["shipper_cid", "consignee_cid"])


def aoi_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load end: loads with a point, inside the study area, and inside a territory."""
    ctx = JobContext(spark, source_dir)
    tagged = territory_loads(ctx)
    prepared_aoi = prepare_polygons(ctx.input("aoi").withColumn("__aoi_id", F.monotonically_increasing_id()), "__aoi_id")
    out = None
    for side in ("shipper", "consignee"):
        # Loads are first reduced to one row per distinct point, so a point holding many
        # loads costs one row in the containment join.
        per_pt = tagged.groupBy(F.col(f"{side}_geom").alias("pt")).agg(
            F.count(F.lit(1)).alias("n"), F.count(F.col(f"{side}_cid")).alias("n_cid")
        )
        pts = per_pt.filter(F.col("pt").isNotNull()).select("pt", F.col("pt.lon").alias("lon"), F.col("pt.lat").alias("lat"))
        inside = point_in_polygon_join(pts, prepared_aoi).select("pt").distinct().withColumn("inside", F.lit(True))
        part = per_pt.join(inside, "pt", "left").agg(
            F.coalesce(F.sum(F.when(F.col("pt").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("loads"),
            F.coalesce(F.sum(F.when(F.col("inside"), F.col("n"))), F.lit(0)).cast("bigint").alias("inside_aoi"),
            F.coalesce(F.sum("n_cid"), F.lit(0)).cast("bigint").alias("with_territory"),
        )
        part = part.select(F.lit(side).alias("side"), "loads", "inside_aoi", "with_territory")
        out = part if out is None else out.unionByName(part)
    return out


def approx_price_quantiles_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile final price per consignee territory."""
    tagged = territory_loads(JobContext(spark, source_dir)).filter(F.col("consignee_cid").isNotNull())
    q = F.percentile_approx("final_price", [0.5, 0.9, 0.99], 10_000)
    return tagged.groupBy(F.col("consignee_cid").alias("cid")).agg(F.count(F.lit(1)).alias("loads"), q.alias("q")).select(
        "cid", "loads", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
