"""Merged tabs, price index, suspect prices and territory agreement against plain computations."""

from __future__ import annotations

import datetime
import math
import os
import random
from collections import Counter

import pytest

from table_compare import duck, rows_of_duck, rows_of_spark


def test_merged_tabs_match_reference_sql(spark, data_dir):
    from haulgeo.plans import loads

    sf = os.path.join(data_dir, "sf0.001")
    assert rows_of_spark(loads.merge_load_tabs(spark, sf)) == rows_of_duck(duck(sf), loads.MERGE_LOAD_TABS_SQL)


def test_earlier_tables_win_column_by_column(spark):
    from haulgeo.operators.relational import merge_by_priority

    first = spark.createDataFrame([(1, "a", None), (2, None, None), (None, "lost", 1)], "id long, name string, size long")
    second = spark.createDataFrame([(1, "b", 5, True), (3, "c", None, None)], "id long, name string, size long, extra boolean")
    merged = merge_by_priority({"one": first, "two": second}, "id")
    assert merged.columns == ["id", "source", "name", "size", "extra"]
    assert sorted(map(tuple, merged.collect())) == [(1, "one", "a", 5, True), (2, "one", None, None, None), (3, "two", "c", None, None)]


def test_values_at_ranks_match_a_plain_sort(spark):
    from haulgeo.operators.ranks import values_at_shares

    rng = random.Random(8)
    rows = [("hot", None, round(rng.lognormvariate(6, 2), 2)) for _ in range(4000)]
    rows += [(rng.choice(["a", "b", None]), rng.choice([1, 2, None]), rng.choice([1.0, 2.5, rng.uniform(0, 1e9), 1e-9 * rng.random()])) for _ in range(6000)]
    rows += [("one", 1, 7.0), ("none", 1, None)]
    groups = {}
    for a, b, price in rows:
        if price is not None:
            groups.setdefault((a, b), []).append(price)
    want = {k: (len(v), *(sorted(v)[math.ceil(s * len(v)) - 1] for s in (0.25, 0.75))) for k, v in groups.items()}
    table = spark.createDataFrame(rows, "warehouse string, area long, price double")
    got = {(r["warehouse"], r["area"]): (r["n"], r["q1"], r["q3"]) for r in values_at_shares(table, ["warehouse", "area"], "price", {"q1": 0.25, "q3": 0.75}).collect()}
    assert got == want


def test_price_index_averages_to_a_hundred(spark):
    from haulgeo.operators.kpis import price_index

    day = datetime.date
    rows = [(day(2020, 1, 5), 1, "A", 10.0), (day(2020, 1, 9), 1, "A", 30.0), (day(2020, 1, 31), 2, "B", 80.0), (day(2020, 2, 1), 2, "B", 0.0), (None, 2, "B", 5.0)]
    got = price_index(spark.createDataFrame(rows, "shipped_date date, area long, name string, final_price double"), ["area", "name"])
    assert sorted(map(tuple, got.collect())) == [(day(2020, 1, 1), 1, "A", 2, 20.0, 40.0, 50.0), (day(2020, 1, 1), 2, "B", 1, 80.0, 40.0, 200.0), (day(2020, 2, 1), 2, "B", 1, 0.0, 0.0, None)]


def test_agreement_of_two_partitions(spark):
    from haulgeo.operators.territories import partition_overlap

    rng = random.Random(2)
    rows = [(i, rng.choice([1, 2, None]), rng.choice([7, 8, 9, None])) for i in range(200)] + [(900, 50, 60), (901, 50, 60)]
    first, second, both = Counter(r[1] for r in rows), Counter(r[2] for r in rows), Counter(r[1:] for r in rows)
    for r in partition_overlap(spark.createDataFrame(rows, "load_id long, a long, b long"), "a", "b").collect():
        sizes = first[r["a"]] if r["a"] else 0, second[r["b"]] if r["b"] else 0
        shared = both[r["a"], r["b"]] if r["a"] and r["b"] else 0
        assert (r["first_size"], r["second_size"], r["shared"]) == (*sizes, shared)
        assert r["stability"] == (shared / (sum(sizes) - shared) if sum(sizes) else None)
        assert (r["stability"] == 1) == (r["load_id"] >= 900)
