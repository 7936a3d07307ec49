"""Runs of equal values against a plain scan, and lane profits on a few quotes."""

from __future__ import annotations

import random
from itertools import groupby


def test_runs_match_a_plain_scan_when_a_group_spans_many_tasks(spark):
    from haulgeo.operators.runs import runs_in_order

    rng = random.Random(4)
    rows = [("hot", rng.randrange(400), i, rng.choice([1, 1, 1, 1, 2])) for i in range(5000)]
    rows += [("steady", i, i, 7) for i in range(3000)] + [(f"g{i % 50}", rng.randrange(9), 9000 + i, rng.choice([1, 2])) for i in range(300)]
    want = set()
    for group in {r[0] for r in rows}:
        ordered = sorted(r[1:] for r in rows if r[0] == group)
        for n, (value, run) in enumerate(groupby(ordered, key=lambda r: r[2]), 1):
            days = [r[0] for r in run]
            want.add((group, n, value, days[0], days[-1], len(days)))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "who string, day int, id int, zip int")
    got = [tuple(r) for r in runs_in_order(table, "who", ["day", "id"], "zip").collect()]
    assert len(got) == len(want) and set(got) == want
    assert runs_in_order(table.limit(0), "who", ["day", "id"], "zip").count() == 0


def test_lane_profits_count_only_single_complete_quotes(spark):
    from haulgeo.operators.kpis import lane_profits

    loads = spark.createDataFrame([(1, "A", 1), (2, "A", 1), (3, "A", 1), (4, "A", None), (5, "A", None), (6, None, 1), (7, "B", 1)], "load_id long, shipper_id string, area long")
    quotes = [(1, 100.0, 10.0, 80.0), (2, 50.0, 0.0, 60.0), (3, 9.0, 9.0, 9.0), (3, 8.0, 9.0, 9.0), (4, 10.0, None, 5.0), (6, 0.0, 5.0, 5.0), (7, 0.1, 0.2, 0.3), (99, 1.0, 1.0, 1.0)]
    table = spark.createDataFrame(quotes, "load_id long, customer_price double, fuel_surcharge double, carrier_price double")
    got = {(r["shipper_id"], r["area"]): tuple(r)[2:] for r in lane_profits(loads, table, ["shipper_id", "area"]).collect()}
    assert got[("A", 1)] == (3, 2, 1, 20.0, 20.0 / 150.0)
    assert got[("A", None)] == (2, 0, 0, None, None)
    assert got[(None, 1)] == (1, 1, 0, 0.0, None)
    assert got[("B", 1)][:3] == (1, 1, 0)
