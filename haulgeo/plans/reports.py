"""Profiling, data-quality and summary jobs over the clean tabs and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulgeo.operators import kpis, quality
from haulgeo.operators.profiling import compare_profiles
from haulgeo.plans.context import JobContext
from haulgeo.plans.loads import clean_table, fact_table
from haulgeo.sources.tables import CLEAN_NAME, RAW_TABS


def _clean_tables(ctx: JobContext) -> dict[str, DataFrame]:
    return {CLEAN_NAME[tab]: clean_table(ctx, tab) for tab in RAW_TABS}


def profile_clean_tabs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, exact distincts, NULLs, ranges and means of the three clean tables, stacked."""
    return compare_profiles(_clean_tables(JobContext(spark, source_dir)))


def approx_profile_clean_tabs(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`profile_clean_tabs` with HyperLogLog++ distinct counts (about 1% error)."""
    return compare_profiles(_clean_tables(JobContext(spark, source_dir)), approx_rsd=0.01)


def validate_raw_tabs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing each data-quality check per raw tab; failing rows go to table ``raw_quarantine``."""
    ctx = JobContext(spark, source_dir)
    counts, rejects = None, None
    for tab in RAW_TABS:
        c, q = quality.validate_tab(ctx.tab(tab), tab)
        counts = c if counts is None else counts.unionByName(c)
        rejects = q if rejects is None else rejects.unionByName(q)
    ctx.store.write(rejects, "raw_quarantine")
    return counts


def repeated_load_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load ids on several raw rows of a tab, with copy counts and whether the copies agree."""
    ctx = JobContext(spark, source_dir)
    out = None
    for tab in RAW_TABS:
        part = quality.repeated_load_ids(ctx.tab(tab), tab)
        out = part if out is None else out.unionByName(part)
    return out


def tab_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load id: which clean tables hold it and which shared columns disagree."""
    return quality.reconcile_tabs(_clean_tables(JobContext(spark, source_dir)))


def clean_comment_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load notes from every raw tab as single-line text keyed by load id."""
    ctx = JobContext(spark, source_dir)
    out = None
    for tab in RAW_TABS:
        part = quality.comment_text(ctx.tab(tab), tab)
        out = part if out is None else out.unionByName(part)
    return out


def lane_rate_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit, rates per mile and margin of every lane price quote."""
    return kpis.lane_rate_metrics(JobContext(spark, source_dir).input("lane_prices"))


def carrier_price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier: volume, mean price and frequency and size of billing discrepancies."""
    return kpis.carrier_summary(fact_table(JobContext(spark, source_dir)))


def state_lane_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads and prices per origin and destination state."""
    return kpis.volume_and_price(fact_table(JobContext(spark, source_dir)), ["shipper_state", "consignee_state"])


def lane_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, active dates, mean price and carrier count of each warehouse-to-consignee lane."""
    return kpis.lane_history(fact_table(JobContext(spark, source_dir)))


def approx_consignee_distinct_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly load counts with estimated active consignees and carriers."""
    return kpis.monthly_distinct_estimates(fact_table(JobContext(spark, source_dir)))


# ---- reference SQL (DuckDB dialect) for tests ---------------------------------------------

def _profile_sql(table_sql: str, name: str) -> str:
    from haulgeo.operators.profiling import PROFILE_SPEC

    parts = ["count(*) AS row_count"]
    for col, kinds in PROFILE_SPEC:
        for kind in kinds:
            expr = {
                "dstc": f"count(DISTINCT {col})",
                "null": f"nullif(count(*) FILTER (WHERE {col} IS NULL), 0)",
                "min": f"min({col})",
                "max": f"max({col})",
                "avg": f"avg({col})",
            }[kind]
            parts.append(f"{expr} AS {kind}_{col}")
    return f"SELECT '{name}' AS table_name, {', '.join(parts)} FROM ({table_sql}) t"


def _profiles_sql() -> str:
    from haulgeo.plans import loads

    return " UNION ALL ".join(
        [
            _profile_sql(loads.CLEAN_DATA_TAB_SQL, "data"),
            _profile_sql(loads.CLEAN_ACCESSORIALS_TAB_SQL, "accessorials"),
            _profile_sql(loads.CLEAN_ZIP_TO_ZIP_TAB_SQL, "zip_to_zip"),
        ]
    )


PROFILE_CLEAN_TABS_SQL = _profiles_sql()

LANE_RATE_METRICS_SQL = """
SELECT load_id,
  customer_price + fuel_surcharge - carrier_price AS profit,
  (customer_price + fuel_surcharge) / nullif(miles, 0) AS customer_rate,
  carrier_price / nullif(miles, 0) AS carrier_rate,
  (customer_price + fuel_surcharge - carrier_price) / nullif(miles, 0) AS profit_rate,
  (customer_price + fuel_surcharge - carrier_price) / nullif(customer_price, 0) AS margin_pct
FROM lane_prices
"""

CLEAN_COMMENT_TEXT_SQL = " UNION ALL ".join(
    f"""SELECT '{tab}' AS tab, TRY_CAST(replace(Shipment_, '-SH', '') AS BIGINT) AS load_id,
       regexp_replace(T_L_H_Comments, '[\\r\\n]+', '', 'g') AS comment
FROM {tab} WHERE T_L_H_Comments IS NOT NULL AND TRY_CAST(replace(Shipment_, '-SH', '') AS BIGINT) IS NOT NULL"""
    for tab in ("raw_data", "raw_accessorials", "raw_zip_to_zip")
)


def _over_fact(select: str) -> str:
    from haulgeo.plans.loads import LOADS_LOCATIONS_SQL

    return f"WITH ll AS ({LOADS_LOCATIONS_SQL}) {select}"


CARRIER_PRICE_SUMMARY_SQL = _over_fact(
    """SELECT carrier_id, count(*) AS loads, avg(final_price) AS avg_final_price,
       count(discrepancy_amount) AS with_discrepancy, count(discrepancy_amount) / count(*) AS discrepancy_share,
       avg(discrepancy_amount) AS avg_discrepancy FROM ll GROUP BY carrier_id"""
)

STATE_LANE_VOLUMES_SQL = _over_fact(
    """SELECT shipper_state, consignee_state, count(*) AS loads, avg(final_price) AS avg_final_price,
       sum(final_price) AS total_final_price FROM ll GROUP BY shipper_state, consignee_state"""
)

LANE_HISTORY_SQL = _over_fact(
    """SELECT shipper_id, consignee_id, count(*) AS loads, min(shipped_date) AS first_shipped,
       max(shipped_date) AS last_shipped, avg(final_price) AS avg_final_price,
       count(DISTINCT carrier_id) AS carriers FROM ll GROUP BY shipper_id, consignee_id"""
)

REPEATED_LOAD_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{tab}' AS tab, lid AS load_id, count(*) AS copies,
       count(DISTINCT t) = 1 AS identical,
       coalesce(list_sort(list_distinct(list(_Grand_Total_) FILTER (WHERE _Grand_Total_ IS NOT NULL))), []::VARCHAR[]) AS final_totals
FROM (SELECT *, TRY_CAST(replace(Shipment_, '-SH', '') AS BIGINT) AS lid, to_json(x) AS t FROM {tab} x) s
WHERE lid IS NOT NULL GROUP BY lid HAVING count(*) > 1"""
    for tab in ("raw_data", "raw_accessorials", "raw_zip_to_zip")
)
