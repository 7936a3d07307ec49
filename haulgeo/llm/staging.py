"""Intermediate tables in the shared folder, and joins with a side of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulgeo.runtime import scratch_path

#: Rows of a narrow key table (ids and small numbers) that are still sent to every executor.
BROADCAST_ROWS = 1_000_000


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    It cuts lineage, so a lost executor costs a reread instead of a recomputation, and it
    computes its input once however many later steps read it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows; otherwise Spark shuffles it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
