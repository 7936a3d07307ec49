"""Price and volume measures over load tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulgeo.operators.relational import drop_repeated_keys


def lane_rate_metrics(df: DataFrame) -> DataFrame:
    """Profit, rates per mile and margin per lane price quote.

    Revenue is customer price plus fuel surcharge; profit is revenue minus carrier price;
    the margin is profit over customer price (a ratio). NULL operands and zero
    denominators give NULL.
    """
    revenue = F.col("customer_price") + F.col("fuel_surcharge")
    profit = revenue - F.col("carrier_price")
    return df.select(
        "load_id",
        profit.alias("profit"),
        F.try_divide(revenue, F.col("miles")).alias("customer_rate"),
        F.try_divide(F.col("carrier_price"), F.col("miles")).alias("carrier_rate"),
        F.try_divide(profit, F.col("miles")).alias("profit_rate"),
        F.try_divide(profit, F.col("customer_price")).alias("margin_pct"),
    )


def volume_and_price(df: DataFrame, keys: Sequence[str], price: str = "final_price") -> DataFrame:
    """Load count, mean and total price per key combination (NULL keys form their own groups)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loads"),
        F.avg(price).alias(f"avg_{price}"),
        F.sum(price).alias(f"total_{price}"),
    )


def carrier_summary(loads: DataFrame) -> DataFrame:
    """Per carrier: volume, mean price, discrepancy frequency and mean discrepancy."""
    return loads.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.avg("final_price").alias("avg_final_price"),
        F.count("discrepancy_amount").alias("with_discrepancy"),
        (F.count("discrepancy_amount") / F.count(F.lit(1))).alias("discrepancy_share"),
        F.avg("discrepancy_amount").alias("avg_discrepancy"),
    )


def lane_history(loads: DataFrame) -> DataFrame:
    """Per warehouse-to-consignee lane: volume, active dates, mean price, carrier count."""
    return loads.groupBy("shipper_id", "consignee_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("shipped_date").alias("first_shipped"),
        F.max("shipped_date").alias("last_shipped"),
        F.avg("final_price").alias("avg_final_price"),
        F.count_distinct("carrier_id").alias("carriers"),
    )


def month_of(c: Column) -> Column:
    return F.trunc(c, "month")


def price_index(loads: DataFrame, area: Sequence[str]) -> DataFrame:
    """Per month and ``area`` (an id and its name): loads, mean final price, and 100 times its ratio to the month's mean over all loads.

    Loads without a ship date count nowhere. Only the monthly sums of each area are shuffled.
    """
    priced = loads.filter(F.col("shipped_date").isNotNull()).groupBy(month_of(F.col("shipped_date")).alias("month"), area[0]).agg(
        F.first(area[1]).alias(area[1]), F.count(F.lit(1)).alias("loads"), F.sum("final_price").alias("total"), F.count("final_price").alias("priced")
    )
    months = priced.groupBy("month").agg(F.try_divide(F.sum("total"), F.sum("priced")).alias("all_areas_price"))
    mean = F.try_divide(F.col("total"), F.col("priced"))
    return priced.join(months, "month").select(
        "month", *area, "loads", mean.alias("avg_final_price"), "all_areas_price", F.try_divide(100 * mean, F.col("all_areas_price")).alias("price_index")
    )


def monthly_distinct_estimates(loads: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Per month: exact load count and HyperLogLog++ estimates of active consignees and carriers."""
    return (
        loads.filter(F.col("shipped_date").isNotNull())
        .groupBy(month_of(F.col("shipped_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.approx_count_distinct("consignee_id", rsd).alias("consignees"),
            F.approx_count_distinct("carrier_id", rsd).alias("carriers"),
        )
    )


def mean_prices_rounded(df: DataFrame, key: str, prices: dict[str, str]) -> DataFrame:
    """Per key: load count and exact means of the price columns rounded to cents.

    Sums are decimals and each mean is rounded once, halves away from zero, so the result
    is exact and does not depend on the order of summation.
    """
    aggs = [F.count(F.lit(1)).alias("loads")]
    for out, src in prices.items():
        total = F.sum(F.col(src).cast("decimal(18,6)")).cast("decimal(24,6)")
        aggs.append(F.round(total / F.nullif(F.count(src), F.lit(0)).cast("decimal(12,0)"), 2).cast("double").alias(out))
    return df.groupBy(key).agg(*aggs)


def weighted_average(pairs: DataFrame, key: str, area: str, prices: Sequence[str]) -> DataFrame:
    """Per ``key``: KPIs averaged with weight ``w = area * loads`` over the pairs.

    ``loads`` is ``sum(w * loads) / sum(w)`` rounded to 0 places; each price is the sum
    of ``w * price`` over pairs where it is non-NULL, divided by ``sum(w)`` over all pairs
    (so a NULL price lowers the mean), rounded to 2 places. Everything is NULL when
    ``sum(w)`` is 0.
    """
    w = F.col(area) * F.col("loads")
    total = F.sum(w)
    aggs = [F.round(F.try_divide(F.sum(w * F.col("loads")), F.nullif(total, F.lit(0.0))), 0).alias("loads")]
    for p in prices:
        aggs.append(F.round(F.try_divide(F.sum(F.when(F.col(p).isNotNull(), w * F.col(p))), F.nullif(total, F.lit(0.0))), 2).alias(p))
    out = pairs.groupBy(key).agg(*aggs)
    return out.withColumns({p: F.coalesce(F.col(p), F.when(F.col("loads").isNotNull(), F.lit(0.0))) for p in prices})


def lane_profits(loads: DataFrame, quotes: DataFrame, lane: Sequence[str]) -> DataFrame:
    """Per ``lane``: loads, loads with a quote, loads quoted at a loss, total profit and margin.

    A quote counts if it is complete and the only one of its load. The margin is profit over
    customer prices, NULL when those add up to 0; profit is NULL without any quote.
    """
    profit = F.col("customer_price") + F.col("fuel_surcharge") - F.col("carrier_price")
    single = drop_repeated_keys(quotes.select("load_id", "customer_price", profit.alias("profit")), "load_id").filter("profit is not null")
    total, charged = F.sum("profit"), F.sum("customer_price")
    return loads.join(single, "load_id", "left").groupBy(*lane).agg(
        F.count("*").alias("loads"), F.count("profit").alias("quoted_loads"),
        # The margin keeps rounding from turning a quote that breaks even into a loss.
        F.count_if(F.col("profit") < -0.000001).alias("loss_loads"),
        total.alias("profit"), (total / F.nullif(charged, F.lit(0.0))).alias("margin_pct"),
    )
