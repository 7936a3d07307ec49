"""GeoJSON features: orientation, closing and holes of rings, and the written layers."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from haulgeo.functions.geojson import polygon_feature

SQUARE, INNER = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)], [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0)]


def signed_area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2


def test_rings_are_closed_and_turned(spark):
    parts = [[SQUARE[::-1] + SQUARE[-1:], INNER], [[(9.0, 9.0), (9.0, 9.0)]]]
    rows = [(7, parts, 'L\'"Île" \\ x', None)]
    table = spark.createDataFrame(rows, "id long, geom array<array<array<struct<lon: double, lat: double>>>>, name string, price double")
    feature = json.loads(table.select(polygon_feature(F.col("id"), ["name", "price"], F.col("geom"))).first()[0])
    assert (feature["type"], feature["id"], feature["properties"]) == ("Feature", 7, {"name": rows[0][2], "price": None})
    (shell, hole), = feature["geometry"]["coordinates"]
    assert feature["geometry"]["type"] == "MultiPolygon"
    assert shell[0] == shell[-1] and hole[0] == hole[-1]
    assert (signed_area(shell), signed_area(hole)) == (16, -1)


def test_every_layer_is_written_as_text(spark, data_dir, tmp_path):
    from haulgeo.plans.context import JobContext
    from haulgeo.plans.maps import layer_features, write_layers

    features = layer_features(JobContext(spark, os.path.join(data_dir, "sf0.001"))).cache()
    write_layers(features, f"{tmp_path}/layers")
    written = {(r["layer"], json.loads(r["value"])["id"]) for r in spark.read.text(f"{tmp_path}/layers").collect()}
    assert written == {(r["layer"], r["feature_id"]) for r in features.collect()}
    assert {layer for layer, _ in written} == {"dbscan_shipper", "dbscan_consignee", "wave_shipper", "wave_consignee"}
    for row in features.collect():
        for part in json.loads(row["feature"])["geometry"]["coordinates"]:
            assert signed_area(part[0]) > 0 and all(signed_area(hole) < 0 for hole in part[1:])
            assert all(len(ring) >= 4 and ring[0] == ring[-1] for ring in part)
