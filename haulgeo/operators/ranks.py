"""Exact values at given ranks of very large groups, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulgeo.operators.relational import join_on_values
from haulgeo.runtime import cut_lineage

#: Bins into which each round cuts the range that holds the wanted value.
BINS = 1024


def values_at_shares(rows: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, float]) -> DataFrame:
    """For each group ``keys`` (NULL is a value): ``n``, its number of non-NULL ``value``, and a column for each of ``shares``.

    A share's column holds the value at the ascending 1-based rank ``ceil(share * n)``, equal
    values each taking a rank. Rounds count the group's values in ``BINS`` bins between the
    smallest and the largest that may be the wanted one, until only one value is left. So a
    group of any size costs its tasks a partial count, and one task sees at most its bins.
    """
    counts = cut_lineage(rows.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("times")))
    groups = cut_lineage(counts.groupBy(*keys).agg(F.sum("times").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("share"), F.ceil(F.col("n") * F.lit(share)).alias("rank")) for name, share in shares.items()]))
    left = groups.select(*keys, "low", "high", wanted.alias("w")).select(*keys, "low", "high", "w.share", "w.rank")
    found = None
    while True:
        done = left.filter("low = high").select(*keys, "share", F.col("low").alias("value"))
        found = done if found is None else found.unionByName(done)
        left = left.filter("low < high")
        if left.isEmpty():
            break
        inside = join_on_values(counts, left, keys).filter(F.col("value").between(F.col("low"), F.col("high")))
        place = F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * BINS)
        inside = inside.withColumn("bin", F.least(place, F.lit(BINS - 1))).drop("low", "high")
        bins = inside.groupBy(*keys, "share", "rank", "bin").agg(F.sum("times").alias("times"), F.min("value").alias("low"), F.max("value").alias("high"))
        before = F.sum("times").over(Window.partitionBy(*keys, "share").orderBy("bin")) - F.col("times")
        bins = bins.withColumn("before", before).filter((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("times")))
        left = cut_lineage(bins.select(*keys, "low", "high", "share", (F.col("rank") - F.col("before")).alias("rank")))
    values = found.groupBy(*keys).agg(*[F.max(F.when(F.col("share") == name, F.col("value"))).alias(name) for name in shares])
    return join_on_values(groups, values, keys).select(*keys, "n", *shares)
