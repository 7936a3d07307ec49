"""Census places, economic areas and territories of load ends, on small square polygons near the equator."""

from __future__ import annotations

import pytest

POLYGON = "array<array<array<struct<lon:double,lat:double>>>>"
LOADS = "load_id long, shipper_id string, shipper_city string, shipper_state string, shipper_geom struct<lon:double,lat:double>"


def square(lon, lat, size=0.1):
    return [[[(lon, lat), (lon + size, lat), (lon + size, lat + size), (lon, lat + size), (lon, lat)]]]


def places_table(spark):
    rows = [(10, "Alma", 0.0), (5, "Alma", 0.3), (20, "Box", 1.0), (7, "Al_a", 2.0), (9, "%ton", 3.0), (3, None, 4.0)]
    return spark.createDataFrame([(i, name, "TX", lon + 0.01, 0.02, square(lon, 0.0)) for i, name, lon in rows], f"id long, name string, state string, lon double, lat double, geom {POLYGON}")


def test_averages_are_weighted_by_area_and_loads(spark):
    from haulgeo.operators.kpis import weighted_average

    rows = [(1, 2.0, 10, 100.0), (1, 1.0, 40, 50.0), (2, 1.0, 4, None), (2, 3.0, 4, 8.0), (3, 0.0, 5, 7.0), (4, 1.0, 3, None)]
    got = weighted_average(spark.createDataFrame(rows, "code int, area double, loads long, price double"), "code", "area", ["price"])
    # Code 1 has the weights 20 and 40; a missing price counts as 0; without any weight there is no average.
    assert {r["code"]: (r["loads"], r["price"]) for r in got.collect()} == {1: (30, 66.67), 2: (4, 6.0), 3: (None, None), 4: (3, 0.0)}
