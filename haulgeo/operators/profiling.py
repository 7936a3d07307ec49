"""Column profiles of the clean load tables, and their side-by-side comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measures per profiled column of a clean load table, in output order.
PROFILE_SPEC: list[tuple[str, tuple[str, ...]]] = [
    ("consignee_id", ("dstc", "null", "min", "max")),
    ("shipped_date", ("null", "min", "max")),
    ("contract_price", ("dstc", "null", "min", "max", "avg")),
    ("freight_price", ("dstc", "null", "min", "max", "avg")),
    ("discrepancy_amount", ("dstc", "null", "min", "max", "avg")),
    ("final_price", ("dstc", "null", "min", "max", "avg")),
    ("consignee_name", ("dstc", "null")),
    ("has_stops_over", ("dstc", "null")),
    ("was_posted", ("dstc", "null")),
    ("cust_po", ("dstc", "null")),
    ("carrier", ("dstc", "null")),
    ("load_id", ("dstc", "null")),
    ("state", ("dstc", "null")),
]


def _measure(kind: str, col: str, approx_rsd: float | None) -> Column:
    c = F.col(col)
    if kind == "dstc":
        if approx_rsd is None:
            return F.count_distinct(c)
        return F.approx_count_distinct(c, approx_rsd)
    if kind == "null":
        # The count of NULLs, itself NULL (not 0) when the column has none.
        return F.nullif(F.count_if(c.isNull()), F.lit(0))
    if kind == "min":
        return F.min(c)
    if kind == "max":
        return F.max(c)
    if kind == "avg":
        return F.avg(c)
    raise ValueError(kind)


def profile_table(
    df: DataFrame,
    spec: Sequence[tuple[str, Sequence[str]]] = PROFILE_SPEC,
    approx_rsd: float | None = None,
) -> DataFrame:
    """One row: ``row_count`` and ``<measure>_<column>`` for every entry of ``spec``.

    A single aggregation; exact distinct counts make Spark expand each row once per
    distinct column, ``approx_rsd`` switches them to HyperLogLog++ sketches instead.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for col, kinds in spec:
        for kind in kinds:
            aggs.append(_measure(kind, col, approx_rsd).alias(f"{kind}_{col}"))
    return df.agg(*aggs)


def compare_profiles(
    tables: Mapping[str, DataFrame],
    spec: Sequence[tuple[str, Sequence[str]]] = PROFILE_SPEC,
    approx_rsd: float | None = None,
) -> DataFrame:
    """Profiles of several tables stacked with a ``table_name`` column so they can be reconciled."""
    out = None
    for name, df in tables.items():
        row = profile_table(df, spec, approx_rsd).select(F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out
