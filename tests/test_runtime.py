"""Intermediate tables keep their rows and take no more tasks than their size needs."""

from haulgeo.runtime import cut_lineage


def test_small_intermediates_take_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        kept = cut_lineage(spark.range(100).selectExpr("id % 10 as k").groupBy("k").count())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert kept.rdd.getNumPartitions() <= 8
    assert sorted(map(tuple, kept.collect())) == [(k, 10) for k in range(10)]
