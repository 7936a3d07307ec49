"""Exact deduplication of texts: a Bloom filter finds possible repeats, and only those rows shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulgeo.llm.repeats import DEFAULT_BITS, RepeatFilter, build_repeat_filter
from haulgeo.llm.staging import stage
from haulgeo.runtime import ship_package


def _short(digest: Column) -> Column:
    """The first 8 bytes of a hex digest."""
    return F.unhex(F.substring(digest, 1, 16))


def _maybe_repeated(spark: SparkSession, repeats: RepeatFilter):
    shared = spark.sparkContext.broadcast(repeats)

    @F.pandas_udf("boolean")
    def test(short: pd.Series) -> pd.Series:
        return pd.Series(shared.value.maybe_repeated(np.frombuffer(b"".join(short), np.uint64)))

    return test


def label_exact_copies(docs: DataFrame, filter_bits: int = DEFAULT_BITS) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): its group of equal texts and the row that stays.

    Texts are equal when identical; null counts as the empty text. Of equal texts the row
    with the largest ``doc_id`` stays (null ids rank lowest; of rows that share that id
    exactly one stays). Two passes: the first builds a Bloom filter of text hashes, the
    second sends only rows whose hash may repeat to the grouping; all others are final.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = stage(
        docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")).withColumn("row", F.monotonically_increasing_id()),
        "text-digests",
    )
    repeated = _maybe_repeated(spark, build_repeat_filter(rows.select(_short(F.col("text_sha256"))), filter_bits))
    rows = stage(rows.withColumn("suspect", repeated(_short(F.col("text_sha256")))), "text-suspects")
    single = rows.filter(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    suspects = rows.filter("suspect")
    # Staged, so that the join deals out both sides anew and Spark can split a very large group.
    groups = stage(suspects.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")), "text-groups")
    grouped = suspects.join(groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"
    )
    return single.unionByName(grouped)


def drop_exact_copies(docs: DataFrame, filter_bits: int = DEFAULT_BITS) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept; see ``label_exact_copies`` for the rules.

    Rows whose text hash is certainly unique pass straight through without a shuffle.
    """
    spark = docs.sparkSession
    ship_package(spark)
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    repeated = _maybe_repeated(spark, build_repeat_filter(docs.select(_short(digest)), filter_bits))(_short(digest))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), digest.alias("digest"), repeated.alias("suspect"))
    single = whole.filter(~F.col("suspect")).select("doc.*")
    grouped = whole.filter("suspect").groupBy("digest").agg(F.max_by("doc", F.struct("doc.doc_id")).alias("doc")).select("doc.*")
    return single.unionByName(grouped)


def label_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return label_exact_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
