"""Unbroken runs of equal values in ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulgeo.runtime import cut_lineage


def runs_in_order(rows: DataFrame, group: str, order: Sequence[str], value: str) -> DataFrame:
    """``group, run, value, first, last, rows``: the longest runs of one ``value``, numbered from 1 in each ``group``.

    ``first`` and ``last`` are the values of the first of the ``order`` columns, which together
    are unique in a group. ``group`` and ``value`` are not NULL. Rows are dealt out by ranges of
    group and order, so that a large group spreads over many tasks. Each range finds its own
    pieces of runs; the ranges of a group then tell each other only how many pieces they
    have and with which value they start and end.
    """
    dealt = rows.select(F.col(group).alias("group"), F.col(value).alias("value"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)])
    orders = [f"order_{i}" for i in range(len(order))]
    dealt = cut_lineage(dealt.repartitionByRange("group", *orders).withColumn("range", F.spark_partition_id()))
    inside = Window.partitionBy("group", "range").orderBy(*orders)
    starts = dealt.withColumn("starts", F.coalesce(F.col("value") != F.lag("value").over(inside), F.lit(True)))
    pieces = cut_lineage(
        starts.withColumn("piece", F.sum(F.col("starts").cast("long")).over(inside))
        .groupBy("group", "range", "piece")
        .agg(F.first("value").alias("value"), F.min("order_0").alias("first"), F.max("order_0").alias("last"), F.count("*").alias("rows"))
    )
    ranges = pieces.groupBy("group", "range").agg(
        F.max("piece").alias("pieces"), F.min_by("value", "piece").alias("opening"), F.max_by("value", "piece").alias("closing")
    )
    along = Window.partitionBy("group").orderBy("range")
    # A range that opens with the value that closed the one before it goes on with that run.
    ranges = ranges.withColumn("joined", F.coalesce(F.col("opening") == F.lag("closing").over(along), F.lit(False)).cast("long"))
    ranges = ranges.withColumn("before", F.sum(F.col("pieces") - F.col("joined")).over(along) - F.col("pieces"))
    return (
        pieces.join(ranges.select("group", "range", "before"), ["group", "range"])
        .groupBy("group", (F.col("before") + F.col("piece")).alias("run"))
        .agg(F.first("value").alias("value"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"))
    )
