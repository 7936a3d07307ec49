"""Predicting prices of loads from what comparable earlier loads cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulgeo.operators.ranks import values_at_shares
from haulgeo.operators.relational import join_on_values

#: What makes loads comparable, closest first.
LEVELS = (("shipper_id", "consignee_id"), ("shipper_id", "consignee_state"), ("shipper_id",))
#: A level is used where it has at least this many earlier loads; fewer make its median unsteady.
MIN_LOADS = 100


def split_by_age(loads: DataFrame, date: str, days: int) -> tuple[DataFrame, DataFrame]:
    """``loads`` less than ``days`` older than the latest ``date``, and all others, undated ones included."""
    latest = loads.select(F.max(date)).scalar()
    recent = F.coalesce(F.date_diff(latest, F.col(date)) < days, F.lit(False))
    return loads.filter(recent), loads.filter(~recent)


def _with_unit(loads: DataFrame) -> DataFrame:
    """Adds the agreed price, if there is one, as the ``unit`` that the final price is a multiple of."""
    agreed = F.when(F.col("contract_price") > 0, F.col("contract_price"))
    return loads.withColumns({"contracted": agreed.isNotNull(), "unit": F.coalesce(agreed, F.lit(1.0))})


def _key(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("string") for c in columns]).cast("array<string>")


def typical_rates(earlier: DataFrame, levels: Sequence[Sequence[str]] = LEVELS) -> DataFrame:
    """``level, contracted, key, n, rate``: the median final price of each group of ``earlier`` loads, at every level.

    Loads with a contract price are grouped apart, and their rate is a multiple of that price.
    The level after the last of ``levels`` holds all loads of a kind. All levels are ranked in
    one go, and no group is sorted in one task.
    """
    groups = F.array(*[F.struct(F.lit(i).alias("level"), _key(columns).alias("key")) for i, columns in enumerate([*levels, ()])])
    rows = _with_unit(earlier).select("contracted", (F.col("final_price") / F.col("unit")).alias("price"), F.explode(groups).alias("group"))
    return values_at_shares(rows.select("group.level", "contracted", "group.key", "price"), ["level", "contracted", "key"], "price", {"rate": 0.5})


def predict_prices(loads: DataFrame, earlier: DataFrame, levels: Sequence[Sequence[str]] = LEVELS, min_loads: int = MIN_LOADS) -> DataFrame:
    """``loads`` with ``predicted_price``, the typical price of the closest comparable ``earlier`` loads.

    The closest level with ``min_loads`` earlier loads counts, else all loads of the kind. If
    no earlier load is of that kind, the contract price itself is predicted, or 0 without one.
    Only ``contract_price`` and the columns of ``levels`` are read from ``loads``; NULL is a
    value like any other. Predictions are never negative.
    """
    rates = typical_rates(earlier, levels)
    priced = _with_unit(loads)
    for i, columns in enumerate(levels):
        level = rates.filter((F.col("level") == i) & (F.col("n") >= min_loads)).select("contracted", "key", F.col("rate").alias(f"rate_{i}"))
        priced = join_on_values(priced.withColumn("key", _key(columns)), level, ["contracted", "key"], "left").drop("key")
    overall = rates.filter(F.col("level") == len(levels))
    any_rate = F.when(F.col("contracted"), overall.filter("contracted").select("rate").scalar()).otherwise(overall.filter("not contracted").select("rate").scalar())
    rate = F.coalesce(*[F.col(f"rate_{i}") for i in range(len(levels))], any_rate, F.col("contracted").cast("double"))
    return priced.select(*loads.columns, F.greatest(rate * F.col("unit"), F.lit(0.0)).alias("predicted_price"))
