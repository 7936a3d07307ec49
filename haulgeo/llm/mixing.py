"""Mixing sources to target weights by weighted sampling without replacement, repeated where a source is short.

Each document draws the key ``u ** (1 / weight)`` (Efraimidis and Spirakis), ``u`` from a
hash of its id, so reruns agree. Within a source documents rank by falling key. Whole
epochs of a source come first; the rest of its target is filled from the top of the ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulgeo.llm.staging import small_side, stage

#: A source is repeated at most this often.
MAX_EPOCHS = 3
#: The key range is cut into this many bins; only the bin where a source's target ends is ranked row by row.
BINS = 65_536


def word_count(text: str | Column) -> Column:
    """Number of runs of non-white-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: str | Column) -> Column:
    """A cheap quality weight in (0, 1]: the share of the text left once digits and symbols are taken out."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    letters = F.length(F.translate(text, "0123456789|#$%&*<>[]{}=+_~^/@\\", ""))
    return F.greatest(F.lit(0.01), (letters + 1) / (F.length(text) + 1))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets for ``sizes`` (``source``, ``source_size``, one row a source).

    Sources by code point, null last, weigh 1, 2, 3, repeating, and share the total. A target
    stops at ``MAX_EPOCHS`` times its source; what it leaves is reshared by weight. That
    fixed point is one common level times the weight, up to each source's stop: sources are
    ordered by the level at which they stop, and the level is the one left for the others
    after the first that need not stop. One row a source, so plain windows do.
    """
    weighed = sizes.select(
        "source", "source_size",
        ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1).cast("double").alias("weight"),
    ).withColumn("stop", F.lit(float(MAX_EPOCHS)) * F.col("source_size"))
    order = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = weighed.withColumn("place", F.row_number().over(order)).withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    free = F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.struct("place", "level"))
    common = levels.withColumn("common", F.min(free).over(everything)["level"])
    return common.select("source", "source_size", F.least(F.col("stop"), F.coalesce(F.col("common") * F.col("weight"), F.col("stop"))).alias("target"))


def _keyed(docs: DataFrame, weight: Column | None, seed: int) -> DataFrame:
    """``docs`` with ``mix_size``, the sampling ``mix_key`` and its ``mix_bin``; bin 0 holds the highest keys."""
    weight = letter_share("text") if weight is None else weight
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    key = F.pow(uniform, 1 / F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(1e-3)))
    return docs.withColumns({"mix_size": word_count("text"), "mix_key": key}).withColumn("mix_bin", F.floor((1 - F.col("mix_key")) * BINS).cast("int"))


def _plan(keyed: DataFrame) -> DataFrame:
    """For each source its target, whole epochs, and the key and id of the last document taken once more."""
    rows = stage(keyed.select("doc_id", "source", F.col("mix_size").alias("size"), F.col("mix_key").alias("key"), F.col("mix_bin").alias("bin")), "mix-keys")
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("long")
    ).select(F.col("source").alias("of"), "source_size", "target", "epochs", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"))
    targets = small_side(stage(targets, "mix-targets"))
    same = F.col("source").eqNullSafe(F.col("of"))
    upto = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin"))
    end = (
        bins.withColumn("before", upto - F.col("bin_size")).join(targets, same)
        .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("bin_size") >= F.col("rest")))
        .select(F.col("source").alias("of"), F.col("bin").alias("end_bin"), "before", "rest")
    )
    ahead = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy(F.col("key").desc(), "doc_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = (
        rows.join(small_side(end), same & (F.col("bin") == F.col("end_bin")))
        .withColumn("ahead", F.col("before") + ahead)
        .groupBy("source", "end_bin")
        .agg(F.max(F.when(F.col("ahead") + F.col("size") / 2 <= F.col("rest"), F.struct("ahead", "key", "doc_id"))).alias("last"))
    )
    return stage(
        targets.join(cut, same, "left").select(
            F.col("of").alias("mix_of"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"), F.col("epochs").alias("mix_epochs"),
            F.col("end_bin").alias("mix_end_bin"), F.col("last.key").alias("mix_cut_key"), F.col("last.doc_id").alias("mix_cut_id"),
        ),
        "mix-plan",
    )


def _taken(docs: DataFrame, weight: Column | None = None, seed: int = 7) -> DataFrame:
    """``docs``, none of whose columns starts with ``mix_``, with the columns that ``mix_sources`` adds."""
    keyed = _keyed(docs, weight, seed)
    plan = small_side(_plan(keyed))
    key, cut = F.col("mix_key"), F.col("mix_cut_key")
    in_bin = F.coalesce((key > cut) | ((key == cut) & F.coalesce(F.col("doc_id") <= F.col("mix_cut_id"), F.col("doc_id").isNull())), F.lit(False))
    extra = F.when(F.col("mix_bin") == F.col("mix_end_bin"), in_bin).otherwise(F.coalesce(F.col("mix_bin") < F.col("mix_end_bin"), F.lit(False)))
    return keyed.join(plan, F.col("source").eqNullSafe(F.col("mix_of"))).select(
        *docs.columns, "mix_size", "mix_source_size", "mix_target", (F.col("mix_epochs") + extra.cast("long")).alias("mix_copies")
    )


def mix_sources(docs: DataFrame, weight: Column | None = None, seed: int = 7) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source`` and any others) with how often each row is taken.

    Adds ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and ``mix_copies``; given
    columns whose names start with ``mix_`` are left out.
    Documents are taken whole, so a source misses its target by about half a document at
    most. ``weight`` is a quality weight above 0 (``letter_share`` by default; null or not
    positive counts as the smallest weight). Texts stay where they are: only ids, sizes and
    keys are grouped, and each source's end point is sent back to the rows. Empty texts
    count 0 words; equal rows are taken alike; an empty table gives an empty result.
    """
    return _taken(docs.drop(*[c for c in docs.columns if c.lower().startswith("mix_")]), weight, seed)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row repeated as often as it is taken, all columns unchanged."""
    names = {c: f"given_{i}" if c.lower().startswith(("mix_", "given_")) else c for i, c in enumerate(docs.columns)}
    taken = _taken(docs.toDF(*names.values())).filter("mix_copies > 0")
    repeated = taken.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))))
    return repeated.select(*[F.col(name).alias(c) for c, name in names.items()])


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from every document when its source is mixed to its target."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "source", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        "mix_copies", (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
    )
