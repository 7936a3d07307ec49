"""Predicted prices against a plain computation, and on held-out loads."""

from __future__ import annotations

import datetime
import math
import os
import random
import statistics

import pytest

SCHEMA = "load_id long, shipper_id string, consignee_id long, consignee_state string, contract_price double, final_price double"


def made_loads(count, seed):
    rng = random.Random(seed)
    pick = rng.choice
    return [(i, pick(["A", "A", "B", None]), pick([1, 2, 3, None]), pick(["TX", "CA", None]), pick([None, None, 0.0, 100.0, 250.5]), round(rng.lognormvariate(5, 1), 2)) for i in range(count)]


def plain_prediction(load, earlier, min_loads):
    def rate(row):
        return row[5] / (row[4] or 1.0)

    comparable = [r for r in earlier if bool(r[4]) == bool(load[4])]
    for columns in ((1, 2), (1, 3), (1,), ()):
        group = sorted(rate(r) for r in comparable if all(r[c] == load[c] for c in columns))
        if len(group) >= (min_loads if columns else 1):
            return group[math.ceil(len(group) / 2) - 1] * (load[4] or 1.0)
    return load[4] or 0.0


@pytest.mark.parametrize("earlier", [made_loads(600, 1), [r for r in made_loads(300, 2) if not r[4]], []])
def test_predictions_are_medians_of_the_closest_comparable_loads(spark, earlier):
    from haulgeo.operators.price_model import predict_prices

    loads = [*made_loads(80, 3), (900, "new", 77, "ZZ", None, 1.0), (901, "new", 77, "ZZ", 40.0, None)]
    got = predict_prices(spark.createDataFrame(loads, SCHEMA), spark.createDataFrame(earlier, SCHEMA), min_loads=20).collect()
    assert {r["load_id"]: r["predicted_price"] for r in got} == {r[0]: pytest.approx(plain_prediction(r, earlier, 20)) for r in loads}


def test_loads_are_split_by_days_before_the_latest(spark):
    from haulgeo.operators.price_model import split_by_age

    latest = datetime.date(2022, 7, 1)
    rows = [(n, latest - datetime.timedelta(days=n)) for n in (0, 179, 180, 400)] + [(-1, None)]
    recent, earlier = split_by_age(spark.createDataFrame(rows, "n int, day date"), "day", 180)
    assert (sorted(r["n"] for r in recent.collect()), sorted(r["n"] for r in earlier.collect())) == ([0, 179], [-1, 180, 400])


def test_recent_loads_are_predicted_better_than_by_the_median_price(spark, data_dir):
    from haulgeo.operators.price_model import split_by_age
    from haulgeo.plans import loads, prices

    sf = os.path.join(data_dir, "sf0.01")
    predicted = prices.predict_final_price(spark, sf).collect()
    recent, earlier = split_by_age(loads.loads_locations(spark, sf), "shipped_date", 180)
    assert sorted((r["load_id"], r["final_price"]) for r in predicted) == sorted(map(tuple, recent.select("load_id", "final_price").collect()))
    assert all(r["predicted_price"] >= 0 and math.isfinite(r["predicted_price"]) for r in predicted)
    middle = statistics.median(r["final_price"] for r in earlier.collect())
    plain = statistics.median(abs(r["final_price"] - middle) for r in predicted)
    assert statistics.median(abs(r["final_price"] - r["predicted_price"]) for r in predicted) <= 0.8 * plain


def test_billed_prices_of_predicted_loads_are_not_used(spark):
    from haulgeo.operators.price_model import predict_prices

    earlier = spark.createDataFrame(made_loads(400, 5), SCHEMA)
    loads = made_loads(60, 6)
    first, second = (
        sorted((r["load_id"], r["predicted_price"]) for r in predict_prices(spark.createDataFrame(rows, SCHEMA), earlier, min_loads=20).collect())
        for rows in (loads, [(*r[:5], r[5] * 1000) for r in loads])
    )
    assert first == second
