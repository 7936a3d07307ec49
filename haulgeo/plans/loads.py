"""Jobs from raw sheet tabs to the geocoded load fact table.

Each job takes ``(spark, source_dir)``: ``source_dir`` holds the input tables as
``<name>.parquet``; outputs are published in the session's table store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulgeo.functions.text import strip_line_breaks
from haulgeo.operators import geocoding
from haulgeo.operators.cleaning import CleanResult, clean_tab
from haulgeo.operators.incremental import initial_state
from haulgeo.operators.relational import add_missing_columns, merge_by_priority
from haulgeo.operators.runs import runs_in_order
from haulgeo.plans.context import JobContext
from haulgeo.runtime import cut_lineage
from haulgeo.sources.tables import CLEAN_NAME, RAW_TABS, read_exported_tab

IMPORTED_COLUMNS = [
    "Shipping_Warehouse", "Assigned_Customer_Warehouse", "Base_T_L_H_Nbr", "SO____T_R_", "Ship_Zip", "Deliver_Zip", "Customer", "custname",
    "shipdate", "Zip", "Has_Stops_Over", "_Contract__Freight_", "_Freight_Amount_", "_Discrepancy_Amount_", "_Grand_Total_",
    "T_L_H_Comments", "Posted", "Customer_PO_Number", "Carrier", "Shipment_", "State",
]
_IMPORTED_SCHEMA = StructType([*RAW_TABS["raw_data"], *[f for f in RAW_TABS["raw_zip_to_zip"] if f.name not in RAW_TABS["raw_data"].names]])


def clean(ctx: JobContext, tab: str) -> CleanResult:
    return ctx.memo(f"clean:{tab}", lambda: clean_tab(ctx.tab(tab), tab))


def clean_table(ctx: JobContext, tab: str) -> DataFrame:
    return clean(ctx, tab).clean


def publish_clean(ctx: JobContext, tab: str) -> DataFrame:
    """Write the clean table of ``tab`` (replacing any earlier version) and its quarantine.

    The table is committed together with its per-load-id raw row counts, which later
    incremental batches need to detect repeats across batches.
    """
    state = initial_state(ctx.tab(tab), tab)
    ctx.store.write(state.quarantine, f"quarantine_{CLEAN_NAME[tab]}")
    return ctx.store.write_parts({"rows": state.rows, "id_counts": state.id_counts}, CLEAN_NAME[tab])


def fact_table(ctx: JobContext) -> DataFrame:
    """The 16-column geocoded fact table, planned once per run and cached for reuse."""
    return ctx.persisted(
        "loads_locations",
        lambda: geocoding.loads_locations(
            clean_table(ctx, "raw_zip_to_zip"), clean_table(ctx, "raw_accessorials"), ctx.input("zip_codes")
        ),
    )


# ---- jobs ------------------------------------------------------------------------------

def clean_data_tab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the ``raw_data`` tab into table ``data``."""
    return publish_clean(JobContext(spark, source_dir), "raw_data")


def clean_accessorials_tab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the ``raw_accessorials`` tab into table ``accessorials``."""
    return publish_clean(JobContext(spark, source_dir), "raw_accessorials")


def clean_zip_to_zip_tab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the ``raw_zip_to_zip`` tab into table ``zip_to_zip``."""
    return publish_clean(JobContext(spark, source_dir), "raw_zip_to_zip")


def loads_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the geocoded fact table ``loads_locations``."""
    ctx = JobContext(spark, source_dir)
    return ctx.store.write(fact_table(ctx), "loads_locations")


def inconsistent_consignees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consignees whose clean zip-to-zip loads go to more than one destination ZIP."""
    ctx = JobContext(spark, source_dir)
    return geocoding.find_inconsistent_entities(clean_table(ctx, "raw_zip_to_zip"), "consignee_id", "consignee_zip")


def consignee_zip_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each consignee's stays at a delivery ZIP in order of time, and whether it moved for good each time.

    A consignee that returns to an earlier ZIP has bad ZIP data rather than a new address.
    """
    columns = ["consignee_id", "consignee_zip", "shipped_date", "load_id"]
    loads = clean_table(JobContext(spark, source_dir), "raw_zip_to_zip").select(*columns).dropna()
    stays = cut_lineage(runs_in_order(loads, "consignee_id", ["shipped_date", "load_id"], "consignee_zip"))
    zips = stays.groupBy("group", "value").agg(F.count("*").alias("stays"))
    moves = zips.groupBy("group").agg(((F.count("*") > 1) & (F.max("stays") == 1)).alias("moved"))
    return stays.join(moves, "group").select(
        F.col("group").alias("consignee_id"), F.col("run").alias("stay"), F.col("value").alias("consignee_zip"),
        F.col("first").alias("first_shipped"), F.col("last").alias("last_shipped"), F.col("rows").alias("loads"), "moved",
    )


def geocode_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean load missing from the fact table, with the first rule that drops it."""
    ctx = JobContext(spark, source_dir)
    return geocoding.geocode_drop_report(
        clean_table(ctx, "raw_zip_to_zip"), clean_table(ctx, "raw_accessorials"), ctx.input("zip_codes")
    )


def zip_padding_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads per side and state that the fact table loses because their ZIPs lost leading zeros, and their cost."""
    ctx = JobContext(spark, source_dir)
    padded = geocoding.loads_locations(
        clean_table(ctx, "raw_zip_to_zip"), clean_table(ctx, "raw_accessorials"), ctx.input("zip_codes"), pad_zip=True
    )
    return geocoding.padding_recovery(fact_table(ctx), padded)


MERGED_COLUMNS = [
    "load_id", "source", "shipper_wh", "assigned_cust_wh", "base_tlh", "soid_trid", "consignee_id", "consignee_name", "shipped_date", "shipper_zip", "consignee_zip",
    "zip", "has_stops_over", "contract_price", "freight_price", "discrepancy_amount", "final_price", "was_posted", "cust_po", "carrier", "state",
]


def merge_load_tabs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One complete load table: the zip-to-zip tab, its gaps filled from the accessorials and then the data tab."""
    ctx = JobContext(spark, source_dir)
    tables = {CLEAN_NAME[tab]: clean_table(ctx, tab) for tab in ("raw_zip_to_zip", "raw_accessorials", "raw_data")}
    posted = F.lower(F.col("was_posted").cast("string"))
    tables = {name: t.withColumn("was_posted", F.when(posted.isin("true", "false"), posted == "true")) for name, t in tables.items()}
    return merge_by_priority(tables, "load_id").select(*MERGED_COLUMNS)


def import_exported_tabs(spark: SparkSession, exports: dict[str, str]) -> DataFrame:
    """One raw load table from CSV exports of the sheet tabs (tab name to path), without line breaks inside cells.

    ``tab`` names each row's tab; columns that a tab lacks are NULL, and so is empty text.
    """
    whole = None
    for tab, path in exports.items():
        raw = read_exported_tab(spark, path, tab)
        text = {f.name: F.nullif(strip_line_breaks(F.col(f.name)), F.lit("")) for f in raw.schema if f.dataType.simpleString() == "string"}
        if "Posted" not in text:
            text["Posted"] = F.upper(F.col("Posted").cast("string"))
        rows = add_missing_columns(raw.withColumns(text), _IMPORTED_SCHEMA).select(F.lit(tab).alias("tab"), *IMPORTED_COLUMNS)
        whole = rows if whole is None else whole.unionByName(rows)
    return whole


# ---- reference SQL (DuckDB dialect) for tests ---------------------------------------------

def _money_sql(col: str) -> str:
    return (
        f"CASE WHEN \"{col}\" LIKE '%$ -%' THEN NULL "
        f"ELSE TRY_CAST(regexp_replace(\"{col}\", '[^0-9.]', '', 'g') AS DOUBLE) END"
    )


def _clean_sql(tab: str, layout: str) -> str:
    money = (
        f"{_money_sql('_Contract__Freight_')} AS contract_price, {_money_sql('_Freight_Amount_')} AS freight_price, "
        f"{_money_sql('_Discrepancy_Amount_')} AS discrepancy_amount, {_money_sql('_Grand_Total_')} AS final_price"
    )
    if layout == "A":
        cols = (
            "upper(Shipping_Warehouse) AS shipper_wh, Assigned_Customer_Warehouse AS assigned_cust_wh, "
            "Base_T_L_H_Nbr AS base_tlh, SO____T_R_ AS soid_trid, Customer AS consignee_id, custname AS consignee_name, "
            f"shipdate AS shipped_date, Zip AS zip, Has_Stops_Over AS has_stops_over, {money}, Posted AS was_posted, "
            "Customer_PO_Number AS cust_po, upper(Carrier) AS carrier, lid AS load_id, State AS state"
        )
    else:
        cols = (
            "Customer AS consignee_id, custname AS consignee_name, shipdate AS shipped_date, Ship_Zip AS shipper_zip, "
            f"Deliver_Zip AS consignee_zip, Has_Stops_Over AS has_stops_over, {money}, Posted AS was_posted, "
            "Customer_PO_Number AS cust_po, upper(Carrier) AS carrier, lid AS load_id, State AS state"
        )
    return f"""
WITH parsed AS (
  SELECT *, TRY_CAST(replace(Shipment_, '-SH', '') AS BIGINT) AS lid FROM {tab}
), kept AS (
  SELECT * FROM parsed WHERE Shipment_ IS NULL OR lid IS NOT NULL
), repeated AS (
  SELECT lid FROM kept WHERE lid IS NOT NULL GROUP BY lid HAVING count(*) > 1
), rows AS (
  SELECT {cols} FROM kept WHERE lid IS NULL OR lid NOT IN (SELECT lid FROM repeated)
)
SELECT * FROM rows WHERE final_price IS NOT NULL
"""


CLEAN_DATA_TAB_SQL = _clean_sql("raw_data", "A")
CLEAN_ACCESSORIALS_TAB_SQL = _clean_sql("raw_accessorials", "A")
CLEAN_ZIP_TO_ZIP_TAB_SQL = _clean_sql("raw_zip_to_zip", "B")

INCONSISTENT_CONSIGNEES_SQL = f"""
WITH z AS ({CLEAN_ZIP_TO_ZIP_TAB_SQL})
SELECT consignee_id, count(DISTINCT consignee_zip) AS zips, count(*) AS loads
FROM z GROUP BY consignee_id HAVING count(DISTINCT consignee_zip) > 1
"""

CONSIGNEE_ZIP_HISTORY_SQL = f"""
WITH z AS (
  SELECT consignee_id, consignee_zip, shipped_date, load_id FROM ({CLEAN_ZIP_TO_ZIP_TAB_SQL})
  WHERE consignee_id IS NOT NULL AND consignee_zip IS NOT NULL AND shipped_date IS NOT NULL AND load_id IS NOT NULL),
marked AS (
  SELECT *, coalesce(consignee_zip <> lag(consignee_zip) OVER w, true)::int AS starts
  FROM z WINDOW w AS (PARTITION BY consignee_id ORDER BY shipped_date, load_id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY consignee_id ORDER BY shipped_date, load_id)::bigint AS stay FROM marked),
stays AS (
  SELECT consignee_id, stay, any_value(consignee_zip) AS consignee_zip, min(shipped_date) AS first_shipped,
         max(shipped_date) AS last_shipped, count(*) AS loads
  FROM numbered GROUP BY consignee_id, stay)
SELECT *, count(*) OVER (PARTITION BY consignee_id) > 1
          AND consignee_id NOT IN (SELECT consignee_id FROM stays GROUP BY consignee_id, consignee_zip HAVING count(*) > 1) AS moved
FROM stays
"""

LOADS_LOCATIONS_SQL = f"""
WITH z AS ({CLEAN_ZIP_TO_ZIP_TAB_SQL}),
a AS ({CLEAN_ACCESSORIALS_TAB_SQL}),
bad AS (SELECT consignee_id FROM z GROUP BY consignee_id HAVING count(DISTINCT consignee_zip) > 1)
SELECT z.load_id, a.shipper_wh AS shipper_id, z.consignee_id, z.carrier AS carrier_id, z.shipped_date,
       z.has_stops_over, z.contract_price, z.freight_price, z.discrepancy_amount, z.final_price,
       s.city AS shipper_city, s.state_code AS shipper_state, s.internal_point_geom AS shipper_geom,
       c.city AS consignee_city, c.state_code AS consignee_state, c.internal_point_geom AS consignee_geom
FROM z
JOIN a ON z.load_id = a.load_id
JOIN zip_codes s ON CAST(z.shipper_zip AS VARCHAR) = s.zip_code
JOIN zip_codes c ON CAST(z.consignee_zip AS VARCHAR) = c.zip_code
WHERE c.state_code NOT IN ('HI', 'GU')
  AND z.consignee_id NOT IN (SELECT consignee_id FROM bad)
"""

PADDED_LOADS_LOCATIONS_SQL = LOADS_LOCATIONS_SQL
for _zip in ("z.shipper_zip", "z.consignee_zip"):
    PADDED_LOADS_LOCATIONS_SQL = PADDED_LOADS_LOCATIONS_SQL.replace(
        f"CAST({_zip} AS VARCHAR)", f"CASE WHEN {_zip} BETWEEN 0 AND 9999 THEN lpad(CAST({_zip} AS VARCHAR), 5, '0') ELSE CAST({_zip} AS VARCHAR) END"
    )

ZIP_PADDING_RECOVERY_SQL = f"""
WITH plain AS ({LOADS_LOCATIONS_SQL}),
padded AS ({PADDED_LOADS_LOCATIONS_SQL}),
both_sets AS (
  SELECT shipper_state, consignee_state, 1 AS a, 0 AS b, 0 AS n, 0.0 AS price FROM plain
  UNION ALL
  SELECT shipper_state, consignee_state, 0, 1, CASE WHEN fresh THEN 1 ELSE 0 END, CASE WHEN fresh THEN final_price ELSE 0 END
  FROM (SELECT *, load_id NOT IN (SELECT load_id FROM plain) AS fresh FROM padded)
), sides AS (
  SELECT 'shipper' AS side, shipper_state AS state, a, b, n, price FROM both_sets
  UNION ALL
  SELECT 'consignee', consignee_state, a, b, n, price FROM both_sets
)
SELECT side, state, CAST(sum(a) AS BIGINT) AS loads, CAST(sum(b) AS BIGINT) AS padded_loads, CAST(sum(n) AS BIGINT) AS recovered,
       CAST(sum(price) AS DOUBLE) AS recovered_final_price
FROM sides GROUP BY side, state
"""

GEOCODE_DROP_REPORT_SQL = f"""
WITH z AS ({CLEAN_ZIP_TO_ZIP_TAB_SQL}),
a AS ({CLEAN_ACCESSORIALS_TAB_SQL}),
bad AS (SELECT consignee_id FROM z GROUP BY consignee_id HAVING count(DISTINCT consignee_zip) > 1),
flags AS (
  SELECT z.load_id, z.consignee_id,
    EXISTS (SELECT 1 FROM a WHERE a.load_id = z.load_id) AS has_acc,
    EXISTS (SELECT 1 FROM zip_codes s WHERE s.zip_code = CAST(z.shipper_zip AS VARCHAR)) AS s_ok,
    (SELECT c.state_code FROM zip_codes c WHERE c.zip_code = CAST(z.consignee_zip AS VARCHAR)) AS c_state,
    COALESCE(z.consignee_id NOT IN (SELECT consignee_id FROM bad), FALSE) AS consistent
  FROM z
)
SELECT load_id, consignee_id,
  CASE WHEN NOT has_acc THEN 'no_accessorials_load'
       WHEN NOT s_ok THEN 'shipper_zip_unmatched'
       WHEN c_state IS NULL THEN 'consignee_zip_unmatched'
       WHEN c_state IN ('HI', 'GU') THEN 'overseas'
       WHEN NOT consistent THEN 'inconsistent_consignee' END AS reason
FROM flags
WHERE NOT (has_acc AND s_ok AND c_state IS NOT NULL AND c_state NOT IN ('HI', 'GU') AND consistent)
"""


def _merge_sql() -> str:
    tabs = {"zip_to_zip": CLEAN_ZIP_TO_ZIP_TAB_SQL, "accessorials": CLEAN_ACCESSORIALS_TAB_SQL, "data": CLEAN_DATA_TAB_SQL}
    zips, sheet_only = ("shipper_zip", "consignee_zip"), ("shipper_wh", "assigned_cust_wh", "base_tlh", "soid_trid", "zip")

    def merged(column: str) -> str:
        held = [t for t in tabs if not (column in zips and t != "zip_to_zip" or column in sheet_only and t == "zip_to_zip")]
        flag = "CASE lower(CAST({0}.was_posted AS VARCHAR)) WHEN 'true' THEN true WHEN 'false' THEN false END"
        values = [flag.format(t) if column == "was_posted" else f"{t}.{column}" for t in held]
        return f"coalesce({', '.join(values)}) AS {column}"

    ctes = ", ".join(f"{t} AS ({sql})" for t, sql in tabs.items())
    ids = " UNION ".join(f"SELECT load_id FROM {t} WHERE load_id IS NOT NULL" for t in tabs)
    source = "CASE " + " ".join(f"WHEN {t}.load_id IS NOT NULL THEN '{t}'" for t in tabs) + " END AS source"
    joins = " ".join(f"LEFT JOIN {t} ON {t}.load_id = ids.load_id" for t in tabs)
    return f"WITH {ctes}, ids AS ({ids}) SELECT ids.load_id, {source}, {', '.join(map(merged, MERGED_COLUMNS[2:]))} FROM ids {joins}"


MERGE_LOAD_TABS_SQL = _merge_sql()
