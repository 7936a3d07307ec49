"""Mean prices are rounded once, from the exact sum."""

from haulgeo.operators.kpis import mean_prices_rounded


def test_means_are_rounded_once(spark):
    near = [("near", 10.0)] * 50_001 + [("near", 10.01)] * 49_999
    rows = [*near, ("three", 10.005), ("three", 10.004), ("none", None), ("half", 0.01), ("half", 0.02)]
    got = {r["k"]: (r["loads"], r["mean"]) for r in mean_prices_rounded(spark.createDataFrame(rows, "k string, p double"), "k", {"mean": "p"}).collect()}
    assert got == {"near": (100_000, 10.0), "three": (2, 10.0), "none": (1, None), "half": (2, 0.02)}
