"""Updates and key filters keep their SQL meaning for NULLs, unmatched rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haulgeo.operators.relational import join_on_values, keep_known_keys, update_from, update_where

SCHEMA = "id long, a long, b long"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_update_where_reads_old_values(spark):
    table = spark.createDataFrame([(1, 5, 6), (2, None, 7), (3, 1, 2)], SCHEMA)
    assert rows(update_where(table, F.col("a") > 4, {"a": F.col("b"), "b": F.col("a")})) == [(1, 6, 5), (2, None, 7), (3, 1, 2)]


def test_update_from_overwrites_matched_rows_only(spark):
    table = spark.createDataFrame([(1, 5, 6), (2, 5, 7), (None, 5, 8)], SCHEMA)
    source = spark.createDataFrame([(1, None, 0), (9, 1, 1), (None, 1, 1)], SCHEMA)
    assert rows(update_from(table, source, "id", {"a": "a"})) == [(1, None, 6), (2, 5, 7), (None, 5, 8)]
    assert rows(update_from(table, source, "id", {"a": "a"}, F.col("b") > 6)) == [(1, 5, 6), (2, 5, 7), (None, 5, 8)]
    with pytest.raises(Exception, match="ambiguous update"):
        update_from(table, source.unionAll(source), "id", {"a": "a"}).collect()


def test_known_keys_and_null_keys(spark):
    table = spark.createDataFrame([(1, None, 6), (2, 5, 7), (2, 5, 7), (None, 5, 8)], SCHEMA)
    known = spark.createDataFrame([(2,), (2,), (None,)], "id long")
    assert rows(keep_known_keys(table, known, "id")) == [(2, 5, 7), (2, 5, 7)]
    sizes = spark.createDataFrame([(None, "none"), (5, "five")], "a long, size string")
    assert rows(join_on_values(table, sizes, ["a"])) == [(1, None, 6, "none"), (2, 5, 7, "five"), (2, 5, 7, "five"), (None, 5, 8, "five")]
