"""Map layers of territories and economic areas for dashboards and web maps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulgeo.functions.geojson import polygon_feature
from haulgeo.plans.context import JobContext
from haulgeo.plans.regions import region_kpis
from haulgeo.plans.territories import TERRITORY_PRICES, territory_kpis
from haulgeo.runtime import cut_lineage, warehouse_dir


def layer_features(ctx: JobContext) -> DataFrame:
    """``layer, feature_id, feature``: every territory and economic area with its prices as a GeoJSON Feature."""
    measures = ["loads", *TERRITORY_PRICES]
    areas = ctx.input("economic_areas").select("code", "geom")
    layers = []
    for side in ("shipper", "consignee"):
        layers.append((f"dbscan_{side}", "cid", territory_kpis(ctx, side), measures))
        layers.append((f"wave_{side}", "code", region_kpis(ctx, side).join(areas, "code"), ["name", *measures]))
    features = None
    for layer, key, rows, properties in layers:
        part = rows.select(F.lit(layer).alias("layer"), F.col(key).alias("feature_id"), polygon_feature(F.col(key), properties, F.col("geom")).alias("feature"))
        features = part if features is None else features.unionByName(part)
    return features


def write_layers(features: DataFrame, folder: str) -> None:
    """Writes text files with one Feature a line to ``folder/layer=<name>``; ``folder`` must not exist yet."""
    features.select("layer", "feature").write.partitionBy("layer").text(folder)


def map_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """All map layers, also written as GeoJSON text to a new folder ``map_layers-<id>`` in the warehouse."""
    features = cut_lineage(layer_features(JobContext(spark, source_dir)))
    write_layers(features, f"{warehouse_dir(spark).rstrip('/')}/map_layers-{uuid.uuid4().hex[:12]}")
    return features
