"""Raw sheet tab to clean load table.

A tab is normalised in one projection (canonical names, upper-cased warehouse and
carrier, typed money and load ids, comments dropped); rows whose shipment id does not
parse are set aside; every load id that occurs on more than one remaining row loses all
its rows (counted before the price filter); rows without a final price drop last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulgeo.functions.text import clean_currency, load_id_unparsed, parse_load_id
from haulgeo.operators.relational import drop_repeated_keys

MONEY = {
    "contract_price": "_Contract__Freight_",
    "freight_price": "_Freight_Amount_",
    "discrepancy_amount": "_Discrepancy_Amount_",
    "final_price": "_Grand_Total_",
}


def _layout_a() -> list[Column]:
    return [
        F.upper(F.col("Shipping_Warehouse")).alias("shipper_wh"),
        F.col("Assigned_Customer_Warehouse").alias("assigned_cust_wh"),
        F.col("Base_T_L_H_Nbr").alias("base_tlh"),
        F.col("SO____T_R_").alias("soid_trid"),
        F.col("Customer").alias("consignee_id"),
        F.col("custname").alias("consignee_name"),
        F.col("shipdate").alias("shipped_date"),
        F.col("Zip").alias("zip"),
        F.col("Has_Stops_Over").alias("has_stops_over"),
        *[clean_currency(F.col(src)).alias(dst) for dst, src in MONEY.items()],
        F.col("Posted").alias("was_posted"),
        F.col("Customer_PO_Number").alias("cust_po"),
        F.upper(F.col("Carrier")).alias("carrier"),
        parse_load_id(F.col("Shipment_")).alias("load_id"),
        F.col("State").alias("state"),
    ]


def _layout_b() -> list[Column]:
    return [
        F.col("Customer").alias("consignee_id"),
        F.col("custname").alias("consignee_name"),
        F.col("shipdate").alias("shipped_date"),
        F.col("Ship_Zip").alias("shipper_zip"),
        F.col("Deliver_Zip").alias("consignee_zip"),
        F.col("Has_Stops_Over").alias("has_stops_over"),
        *[clean_currency(F.col(src)).alias(dst) for dst, src in MONEY.items()],
        F.col("Posted").alias("was_posted"),
        F.col("Customer_PO_Number").alias("cust_po"),
        F.upper(F.col("Carrier")).alias("carrier"),
        parse_load_id(F.col("Shipment_")).alias("load_id"),
        F.col("State").alias("state"),
    ]


LAYOUTS = {"A": _layout_a, "B": _layout_b}
TAB_LAYOUT = {"raw_data": "A", "raw_accessorials": "A", "raw_zip_to_zip": "B"}


def normalize_shipments(raw: DataFrame, layout: str) -> DataFrame:
    """Rename to canonical columns and type money and ids; quarantined rows must be removed first."""
    return raw.select(*LAYOUTS[layout]())


@dataclass
class CleanResult:
    clean: DataFrame
    quarantine: DataFrame


def split_unparsed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to clean, rows whose non-NULL ``Shipment_`` does not read as an integer)."""
    bad = load_id_unparsed(F.col("Shipment_"))
    return raw.filter(~bad), raw.filter(bad)


def quarantine_rows(rows: DataFrame, tab: str, reason: str = "unparsed_load_id") -> DataFrame:
    """Raw rows set aside for review, tagged with their tab and the failed check."""
    return rows.select(F.lit(tab).alias("tab"), F.array(F.lit(reason)).alias("failed_checks"), F.to_json(F.struct(*rows.columns)).alias("raw_row"))


def clean_tab(raw: DataFrame, tab: str) -> CleanResult:
    """Full cleaning of one raw tab: normalise, drop repeated load ids, drop unpriced rows."""
    kept, bad = split_unparsed(raw)
    normal = normalize_shipments(kept, TAB_LAYOUT[tab])
    unique = drop_repeated_keys(normal, "load_id")
    clean = unique.filter(F.col("final_price").isNotNull())
    return CleanResult(clean=clean, quarantine=quarantine_rows(bad, tab))
