"""Geocoding loads by ZIP code and building the load fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulgeo.operators.relational import exclude_keys

# Destinations in these states are overseas and leave the fact table.
OVERSEAS_STATES = ("HI", "GU")

LOADS_LOCATIONS_COLUMNS = [
    "load_id", "shipper_id", "consignee_id", "carrier_id", "shipped_date", "has_stops_over",
    "contract_price", "freight_price", "discrepancy_amount", "final_price",
    "shipper_city", "shipper_state", "shipper_geom", "consignee_city", "consignee_state", "consignee_geom",
]


def find_inconsistent_entities(df: DataFrame, entity: str, attr: str) -> DataFrame:
    """Entities (NULL forming its own group) with more than one distinct non-NULL ``attr``.

    ``zips`` is that number of distinct values and ``loads`` the entity's row count.
    """
    return (
        df.groupBy(entity)
        .agg(F.count_distinct(F.col(attr)).alias("zips"), F.count(F.lit(1)).alias("loads"))
        .filter(F.col("zips") > 1)
    )


def zip_text(col: str, pad_zip: bool = False):
    """ZIP integer as text: plain decimal digits (codes below 10000 then never match
    five-character codes) or, with ``pad_zip``, codes from 0 to 9999 with leading zeros."""
    text = F.col(col).cast("string")
    return F.when(F.col(col).between(0, 9999), F.lpad(text, 5, "0")).otherwise(text) if pad_zip else text


def side_lookup(zips: DataFrame, side: str) -> DataFrame:
    return zips.select(
        F.col("zip_code").alias(f"__{side}_zip_code"),
        F.col("city").alias(f"{side}_city"),
        F.col("state_code").alias(f"{side}_state"),
        F.col("internal_point_geom").alias(f"{side}_geom"),
    )


def geocode_by_zip(df: DataFrame, zips: DataFrame, zip_col: str, side: str, how: str = "inner", pad_zip: bool = False) -> DataFrame:
    """Attach ``<side>_city``, ``<side>_state`` and ``<side>_geom`` from the ZIP dimension.

    The ZIP dimension is a bounded reference table; Spark broadcasts it when its file
    statistics are under the broadcast threshold and sort-merges otherwise.
    """
    lookup = side_lookup(zips, side)
    joined = df.join(lookup, zip_text(zip_col, pad_zip) == F.col(f"__{side}_zip_code"), how)
    return joined.withColumn(f"__{side}_matched", F.col(f"__{side}_zip_code").isNotNull()).drop(f"__{side}_zip_code")


def accessorial_warehouses(accessorials: DataFrame) -> DataFrame:
    return accessorials.filter(F.col("load_id").isNotNull()).select("load_id", F.col("shipper_wh").alias("shipper_id"))


def loads_locations(
    zip_to_zip: DataFrame,
    accessorials: DataFrame,
    zips: DataFrame,
    overseas: Sequence[str] = OVERSEAS_STATES,
    pad_zip: bool = False,
) -> DataFrame:
    """The geocoded load fact table.

    Clean zip-to-zip loads that also appear in the clean accessorials tab (which brings
    the shipping warehouse), with both ZIPs found, a destination outside ``overseas`` and a
    consignee not among those sending loads to several ZIPs (SQL ``NOT IN`` semantics).
    """
    bad = find_inconsistent_entities(zip_to_zip, "consignee_id", "consignee_zip").select("consignee_id")
    z = zip_to_zip.join(accessorial_warehouses(accessorials), "load_id", "inner")
    z = geocode_by_zip(z, zips, "shipper_zip", "shipper", pad_zip=pad_zip)
    z = geocode_by_zip(z, zips, "consignee_zip", "consignee", pad_zip=pad_zip)
    z = z.filter(~F.col("consignee_state").isin(*overseas))
    z = exclude_keys(z, "consignee_id", bad)
    return z.select(*[F.col("carrier").alias("carrier_id") if c == "carrier_id" else F.col(c) for c in LOADS_LOCATIONS_COLUMNS])


def padding_recovery(plain: DataFrame, padded: DataFrame) -> DataFrame:
    """Loads per side and state in two fact tables, ``padded`` being built with ``pad_zip``.

    ``recovered`` counts the padded rows whose load is not in ``plain``, whichever of its
    ZIPs was the cause, and ``recovered_final_price`` adds up what they cost.
    """
    known = plain.select("load_id", F.lit(True).alias("known"))
    new = F.col("known").isNull()
    states = ["shipper_state", "consignee_state"]
    rows = plain.select(*states, F.lit(1).alias("plain"), F.lit(0).alias("padded"), F.lit(0).alias("new"), F.lit(0.0).alias("price")).unionByName(
        padded.join(known, "load_id", "left").select(
            *states, F.lit(0).alias("plain"), F.lit(1).alias("padded"), new.cast("int").alias("new"),
            F.when(new, F.col("final_price")).otherwise(0.0).alias("price"),
        )
    )
    sides = F.array(*[F.struct(F.lit(s[:-6]).alias("side"), F.col(s).alias("state")) for s in states])
    return rows.select(F.inline(sides), "plain", "padded", "new", "price").groupBy("side", "state").agg(
        F.sum("plain").alias("loads"), F.sum("padded").alias("padded_loads"), F.sum("new").alias("recovered"), F.sum("price").alias("recovered_final_price")
    )


def geocode_drop_report(
    zip_to_zip: DataFrame,
    accessorials: DataFrame,
    zips: DataFrame,
    overseas: Sequence[str] = OVERSEAS_STATES,
    pad_zip: bool = False,
) -> DataFrame:
    """Every clean zip-to-zip row that the fact table leaves out, with the first rule that drops it."""
    bad = find_inconsistent_entities(zip_to_zip, "consignee_id", "consignee_zip").select(F.col("consignee_id").alias("__bad"))
    n_bad = bad.select(F.count(F.lit(1))).scalar()
    n_null = bad.select(F.count_if(F.col("__bad").isNull())).scalar()
    wh = accessorial_warehouses(accessorials).select(F.col("load_id").alias("__acc_id"))
    z = zip_to_zip.join(wh, F.col("load_id") == F.col("__acc_id"), "left")
    z = geocode_by_zip(z, zips, "shipper_zip", "shipper", how="left", pad_zip=pad_zip)
    z = geocode_by_zip(z, zips, "consignee_zip", "consignee", how="left", pad_zip=pad_zip)
    z = z.join(bad.filter(F.col("__bad").isNotNull()), F.col("consignee_id") == F.col("__bad"), "left")
    inconsistent = (n_null > 0) | (F.col("consignee_id").isNull() & (n_bad > 0)) | F.col("__bad").isNotNull()
    reason = (
        F.when(F.col("__acc_id").isNull(), "no_accessorials_load")
        .when(~F.col("__shipper_matched"), "shipper_zip_unmatched")
        .when(~F.col("__consignee_matched"), "consignee_zip_unmatched")
        .when(F.col("consignee_state").isin(*overseas), "overseas")
        .when(inconsistent, "inconsistent_consignee")
    )
    return z.select("load_id", "consignee_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
