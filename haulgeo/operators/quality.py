"""Data-quality checks over the raw tabs and reconciliation of the clean tabs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulgeo.functions.text import (
    MONEY_BLANK,
    clean_currency,
    has_line_break,
    load_id_unparsed,
    parse_load_id,
    strip_line_breaks,
)
from haulgeo.runtime import cut_lineage
from haulgeo.sources.tables import RAW_TABS

MONEY_COLUMNS = ("_Contract__Freight_", "_Freight_Amount_", "_Discrepancy_Amount_", "_Grand_Total_")

# Most repeated load ids sent to every task; some 100 MB.
MOST_SENT_IDS = 2_000_000

# Checks of validate_raw_tabs, in report order.
CHECKS = (
    "null_load_id",
    "unparsed_load_id",
    "repeated_load_id",
    "unparsed_money",
    "no_final_price",
    "line_break",
    "bad_zip",
    "null_state",
)


def _money_unreadable(c: Column) -> Column:
    digits = F.regexp_replace(c, r"[^0-9.]", "")
    return c.isNotNull() & ~c.contains(MONEY_BLANK) & digits.try_cast("double").isNull()


def _zip_in_range(c: Column) -> Column:
    return c.isNotNull() & (c >= 1) & (c <= 99999)


def check_conditions(raw: DataFrame, tab: str) -> dict[str, Column]:
    """Boolean column per check; ``__copies`` (rows per parsed load id) must be present."""
    schema = RAW_TABS[tab]
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    line_break = F.lit(False)
    for name in strings:
        line_break = line_break | F.coalesce(has_line_break(F.col(name)), F.lit(False))
    money_bad = F.lit(False)
    for name in MONEY_COLUMNS:
        money_bad = money_bad | _money_unreadable(F.col(name))
    if "Zip" in raw.columns:
        bad_zip = ~F.coalesce(F.col("Zip").rlike(r"^[0-9]{5}\z"), F.lit(False))
    else:
        bad_zip = ~(_zip_in_range(F.col("Ship_Zip")) & _zip_in_range(F.col("Deliver_Zip")))
    return {
        "null_load_id": F.col("Shipment_").isNull(),
        "unparsed_load_id": load_id_unparsed(F.col("Shipment_")),
        "repeated_load_id": F.coalesce(F.col("__copies") > 1, F.lit(False)),
        "unparsed_money": money_bad,
        "no_final_price": clean_currency(F.col("_Grand_Total_")).isNull(),
        "line_break": line_break,
        "bad_zip": bad_zip,
        "null_state": F.col("State").isNull(),
    }


def with_copies(raw: DataFrame, most_sent: int = MOST_SENT_IDS) -> DataFrame:
    """Adds ``__load_id`` and ``__copies``, the number of rows of the tab with the same parsed id if more than one.

    Only repeated ids are joined. Up to ``most_sent`` of them are sent to all tasks, so that
    the wide raw rows stay where they are.
    """
    parsed = raw.withColumn("__load_id", parse_load_id(F.col("Shipment_")))
    repeated = cut_lineage(
        parsed.filter(F.col("__load_id").isNotNull())
        .groupBy("__load_id")
        .agg(F.count(F.lit(1)).alias("__copies"))
        .filter("__copies > 1")
    )
    return parsed.join(F.broadcast(repeated) if repeated.count() <= most_sent else repeated, "__load_id", "left")


def validate_tab(raw: DataFrame, tab: str) -> tuple[DataFrame, DataFrame]:
    """(counts per check with zero counts included, failing raw rows with their checks)."""
    rows = with_copies(raw)
    conds = check_conditions(rows, tab)
    counts = rows.agg(*[F.count_if(conds[c]).alias(c) for c in CHECKS])
    stacked = counts.select(
        F.lit(tab).alias("tab"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("bad_rows")) for c in CHECKS])).alias("s"),
    ).select("tab", "s.check", "s.bad_rows")
    failed = F.filter(F.array(*[F.when(conds[c], F.lit(c)) for c in CHECKS]), lambda x: x.isNotNull())
    quarantine = (
        rows.withColumn("failed_checks", failed)
        .filter(F.size("failed_checks") > 0)
        .select(F.lit(tab).alias("tab"), "failed_checks", F.to_json(F.struct(*raw.columns)).alias("raw_row"))
    )
    return stacked, quarantine


def repeated_load_ids(raw: DataFrame, tab: str) -> DataFrame:
    """Load ids on two or more rows of a tab: copy count, whether the copies are identical,
    and the sorted distinct final-total texts among them.

    Identity is a distinct count of whole raw rows per id, which Spark plans as a two-level
    aggregation, so a hot id never has to be held in one task.
    """
    parsed = raw.withColumn("load_id", parse_load_id(F.col("Shipment_"))).filter(F.col("load_id").isNotNull())
    whole_row = F.struct(*[F.col(c) for c in raw.columns])
    return (
        parsed.groupBy("load_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(whole_row).alias("__variants"),
            F.sort_array(F.collect_set("_Grand_Total_")).alias("final_totals"),
        )
        .filter(F.col("copies") > 1)
        .select(
            F.lit(tab).alias("tab"),
            "load_id",
            "copies",
            (F.col("__variants") == 1).alias("identical"),
            "final_totals",
        )
    )


RECONCILED_COLUMNS = (
    "consignee_id", "consignee_name", "shipped_date", "has_stops_over", "contract_price",
    "freight_price", "discrepancy_amount", "final_price", "cust_po", "carrier", "state",
)


def reconcile_tabs(tables: Mapping[str, DataFrame], columns: Sequence[str] = RECONCILED_COLUMNS) -> DataFrame:
    """Per load id: which tables hold it and which shared columns disagree.

    The tables are stacked and grouped once by load id; each holds an id at most once,
    so groups have at most one row per table and cannot skew. A column differs when
    its non-NULL values differ (``min != max``) or NULLs mix with values.
    """
    stacked = None
    for name, df in tables.items():
        part = df.filter(F.col("load_id").isNotNull()).select(
            "load_id", F.lit(name).alias("__table"), *[F.col(c) for c in columns]
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    aggs = [F.max(F.col("__table") == F.lit(name)).alias(f"in_{name}") for name in tables]
    aggs.append(F.count(F.lit(1)).alias("__n"))
    for c in columns:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"), F.count(c).alias(f"__cnt_{c}")]
    grouped = stacked.groupBy("load_id").agg(*aggs)
    differs = [
        F.when(
            (F.col(f"__min_{c}") != F.col(f"__max_{c}"))
            | ((F.col(f"__cnt_{c}") > 0) & (F.col(f"__cnt_{c}") < F.col("__n"))),
            F.lit(c),
        )
        for c in sorted(columns)
    ]
    out = grouped.select(
        "load_id",
        *[F.col(f"in_{name}") for name in tables],
        F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("differing"),
    )
    missing = F.lit(False)
    for name in tables:
        missing = missing | ~F.col(f"in_{name}")
    return out.filter(missing | (F.size("differing") > 0))


def comment_text(raw: DataFrame, tab: str) -> DataFrame:
    """Single-line notes keyed by parsed load id, one row per raw row with a note."""
    load_id = parse_load_id(F.col("Shipment_"))
    return raw.filter(F.col("T_L_H_Comments").isNotNull() & load_id.isNotNull()).select(
        F.lit(tab).alias("tab"), load_id.alias("load_id"), strip_line_breaks(F.col("T_L_H_Comments")).alias("comment")
    )
