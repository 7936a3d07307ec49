"""Jobs predicting what loads will cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulgeo.operators.price_model import predict_prices, split_by_age
from haulgeo.plans.context import JobContext
from haulgeo.plans.loads import fact_table

#: Loads of this many latest days are predicted from all earlier ones.
RECENT_DAYS = 180


def predict_final_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final prices of recent loads as predicted from older ones, beside the prices that were billed."""
    recent, earlier = split_by_age(fact_table(JobContext(spark, source_dir)), "shipped_date", RECENT_DAYS)
    return predict_prices(recent, earlier).select("load_id", "final_price", "predicted_price")
