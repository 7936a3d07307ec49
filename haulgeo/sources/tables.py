"""Declared schemas of the input tables and readers for them.

The raw sheet tabs are read under their declared schema (never inferred), so a file
whose columns drift fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
LINE = T.ArrayType(POINT)
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Layout A: the "data" and "accessorials" tabs, in export column order.
RAW_LAYOUT_A = _schema([
    ("Shipping_Warehouse", T.StringType()),
    ("Assigned_Customer_Warehouse", T.StringType()),
    ("Base_T_L_H_Nbr", T.LongType()),
    ("SO____T_R_", T.StringType()),
    ("Customer", T.LongType()),
    ("custname", T.StringType()),
    ("shipdate", T.DateType()),
    ("Zip", T.StringType()),
    ("Has_Stops_Over", T.BooleanType()),
    ("_Contract__Freight_", T.StringType()),
    ("_Freight_Amount_", T.StringType()),
    ("_Discrepancy_Amount_", T.StringType()),
    ("_Grand_Total_", T.StringType()),
    ("T_L_H_Comments", T.StringType()),
    ("Posted", T.StringType()),
    ("Customer_PO_Number", T.StringType()),
    ("Carrier", T.StringType()),
    ("Shipment_", T.StringType()),
    ("State", T.StringType()),
])

# Layout B: the "zip to zip" tab, in export column order.
RAW_LAYOUT_B = _schema([
    ("Ship_Zip", T.LongType()),
    ("Deliver_Zip", T.LongType()),
    ("_Grand_Total_", T.StringType()),
    ("State", T.StringType()),
    ("Customer", T.LongType()),
    ("custname", T.StringType()),
    ("shipdate", T.DateType()),
    ("Has_Stops_Over", T.BooleanType()),
    ("_Contract__Freight_", T.StringType()),
    ("_Freight_Amount_", T.StringType()),
    ("_Discrepancy_Amount_", T.StringType()),
    ("T_L_H_Comments", T.StringType()),
    ("Posted", T.BooleanType()),
    ("Customer_PO_Number", T.StringType()),
    ("Carrier", T.StringType()),
    ("Shipment_", T.StringType()),
])

RAW_TABS = {
    "raw_data": RAW_LAYOUT_A,
    "raw_accessorials": RAW_LAYOUT_A,
    "raw_zip_to_zip": RAW_LAYOUT_B,
}

# Clean table each raw tab becomes.
CLEAN_NAME = {"raw_data": "data", "raw_accessorials": "accessorials", "raw_zip_to_zip": "zip_to_zip"}

INPUT_SCHEMAS = {
    "zip_codes": _schema([
        ("zip_code", T.StringType()), ("city", T.StringType()),
        ("state_code", T.StringType()), ("internal_point_geom", POINT),
    ]),
    "census_places": _schema([
        ("id", T.LongType()), ("name", T.StringType()), ("state", T.StringType()),
        ("lon", T.DoubleType()), ("lat", T.DoubleType()), ("geom", POLYGON),
    ]),
    "economic_areas": _schema([("code", T.LongType()), ("name", T.StringType()), ("geom", POLYGON)]),
    "aoi": _schema([("name", T.StringType()), ("geom", POLYGON)]),
    "lanes": _schema([("id", T.LongType()), ("shipper_geom", POINT), ("consignee_geom", POINT)]),
    "road_edges": _schema([
        ("id", T.LongType()), ("source", T.LongType()), ("target", T.LongType()),
        ("km", T.DoubleType()), ("geom_way", LINE),
    ]),
    "lane_prices": _schema([
        ("load_id", T.LongType()), ("miles", T.DoubleType()), ("customer_price", T.DoubleType()),
        ("fuel_surcharge", T.DoubleType()), ("carrier_price", T.DoubleType()),
    ]),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_tab(spark: SparkSession, source_dir: str, tab: str) -> DataFrame:
    """Read one raw sheet tab under its declared schema."""
    return spark.read.schema(RAW_TABS[tab]).parquet(table_path(source_dir, tab))


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a map, network or price input table under its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_exported_tab(spark: SparkSession, path: str, tab: str) -> DataFrame:
    """Read a sheet tab exported as CSV (header row, quoted multi-line cells) under its schema."""
    return (
        spark.read.schema(RAW_TABS[tab])
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
