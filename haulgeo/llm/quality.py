"""A quality classifier: documents that a language model of trusted text finds too surprising are rejected.

The model is an interpolated modified Kneser-Ney model (Chen and Goodman, 1999) over the
bytes of lower-cased text. Its counts come from all trusted text, as grouped counts and
joins of gram and context tables, and every gram keeps its exact chance in tables that grow
with the text. The most common grams also go to the executors, where they settle most of
each document without a shuffle; the other grams of a document are joined to the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulgeo.llm.staging import small_side, stage
from haulgeo.llm.words import text_bytes, text_parts
from haulgeo.runtime import ship_package

ORDER = 5
#: Bits of a slot in the largest table of common grams. Fewer slots leave more grams to the join; the scores stay the same.
SLOT_BITS = 20
#: A document's score starts from this many bytes at its language's mean, so short texts need more than a few odd words to fail.
PRIOR_BYTES = 200
#: Share of trusted documents of a language that the threshold lets pass.
TRUSTED_SHARE = 0.99
#: A language's quantile counts as its number of trusted documents, the one over all languages as this many.
PRIOR_DOCUMENTS = 100
#: Documents from which on a language has a usual score of its own where trusted ones are few.
LANGUAGE_DOCUMENTS = 10
#: Bits per byte that scores of a language spread at least.
LEAST_SPREAD = 0.005
#: Marks the grams of the second of two models that are trained together; grams take the bits below it.
_SECOND = 1 << 8 * ORDER
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: More than any gram, so that an empty slot matches none.
_NO_GRAM = np.uint64((1 << 64) - 1)
_PAD = b"\n" * (ORDER - 1)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text the last ``ORDER`` bytes as one number, and the texts' lengths. Texts start after line feeds."""
    data = np.frombuffer(b"".join(_PAD + x.lower() for x in texts), np.uint8)
    grams = np.zeros(len(data), np.uint64)
    for back in range(ORDER):
        grams[back:] |= data[: len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    sizes = np.array([len(x) for x in texts], np.int64)
    starts = np.cumsum(sizes + len(_PAD)) - sizes - len(_PAD)
    real = np.ones(len(data), bool)
    real[(starts[:, None] + np.arange(len(_PAD))).reshape(-1)] = False
    return grams[real], sizes


def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
    spread = grams * _SPREAD
    return (spread ^ spread >> np.uint64(32)) * _SPREAD >> np.uint64(64 - bits)


def _last(size: int) -> Column:
    """The last ``size`` bytes of ``gram``, and its model."""
    return F.col("gram").bitwiseAND(F.lit(_SECOND | (1 << 8 * size) - 1))


def _marked(grams: np.ndarray, sizes: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``grams`` of texts of ``sizes`` bytes as those of the second model where ``second`` says so."""
    return grams | np.repeat(second.astype(np.uint64) * np.uint64(_SECOND), sizes)


def _count(batches):
    for batch in batches:
        for part, texts in text_parts(batch):
            second = part.column("second").to_numpy(zero_copy_only=False)
            grams, counts = np.unique(_marked(*_grams(texts), second), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], names=["gram", "n"])


def _interpolation(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From counts of grams of one size: each gram's discounted share, and each context's weight for the next lower order."""
    second = F.col("gram") >= _SECOND
    seen = {(r["second"], r["n"]): r["count"] for r in counts.groupBy(second.alias("second"), F.least("n", F.lit(5)).alias("n")).count().collect()}

    def discount(model: bool) -> Column:
        n1, n2, n3, n4 = (seen.get((model, i), 0) for i in range(1, 5))
        base = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        # Few grams may leave a count of counts empty; its discount is then the plain one.
        discounts = [i - (i + 1) * base * b / a if a and b else base for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discounts = [min(max(d, 0.0), float(i)) for i, d in enumerate(discounts, 1)]
        return F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])

    own = counts.withColumn("context", F.shiftrightunsigned("gram", 8)).withColumn("discount", F.when(second, discount(True)).otherwise(discount(False)))
    contexts = own.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("left"))
    shares = own.join(contexts, "context").select("gram", "n", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share"), (F.col("left") / F.col("total")).alias("weight"))
    return shares, contexts.select("context", (F.col("left") / F.col("total")).alias("weight"))


@dataclass
class ByteModel:
    """By gram size: ``chances`` (``gram, n, chance``) of all grams seen, and ``weights`` (``context, weight``) of the next lower order.

    It can hold two models, whose grams differ by a mark.
    """

    chances: dict[int, DataFrame]
    weights: dict[int, DataFrame]

    def common(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Grams and their surprise by slot; each slot holds the most common of its grams."""

        def slotted(batches):
            for batch in batches:
                slots = _slots(batch.column(0).to_numpy().view(np.uint64), bits)
                yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), *batch.columns], names=["slot", "gram", "n", "bits"])

        rows = self.chances[ORDER].select("gram", "n", _surprise("chance")).mapInArrow(slotted, "slot int, gram long, n long, bits float")
        rows = rows.groupBy("slot").agg(F.max(F.struct("n", "gram", "bits")).alias("top")).select("slot", "top.gram", "top.bits").toArrow()
        grams, surprise = np.full(1 << bits, _NO_GRAM, np.uint64), np.zeros(1 << bits, np.float32)
        slots = rows.column("slot").to_numpy()
        grams[slots], surprise[slots] = rows.column("gram").to_numpy().view(np.uint64), rows.column("bits").to_numpy()
        return grams, surprise

    def look_up(self, grams: DataFrame) -> DataFrame:
        """``gram, bits`` for distinct grams, seen in the trusted text or not."""
        rows = grams.select("gram", F.lit(1 / 256).alias("chance"))
        for size in range(1, ORDER + 1):
            seen = self.chances[size].select(F.col("gram").alias("of"), F.col("chance").alias("seen"))
            rows = rows.join(small_side(seen), _last(size) == F.col("of"), "left").drop("of")
            rows = rows.join(small_side(self.weights[size]), F.shiftrightunsigned(_last(size), 8) == F.col("context"), "left")
            rows = rows.select("gram", F.coalesce("seen", F.coalesce("weight", F.lit(1.0)) * F.col("chance")).alias("chance"))
        return rows.select("gram", _surprise("chance"))


def _surprise(chance: str) -> Column:
    return (-F.log2(F.greatest(F.col(chance), F.lit(1e-9)))).cast("float").alias("bits")


def train_model(trusted: DataFrame, second: Column | None = None) -> ByteModel:
    """The model of all rows of ``trusted`` (``text``). Below the top order a gram counts once for each byte seen before it.

    With ``second``, rows for which it is true train a second model in the same run.
    """
    ship_package(trusted.sparkSession)
    counts = trusted.select(text_bytes("text").alias("text"), (F.lit(False) if second is None else second).alias("second")).mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    shares, weights, chances = {}, {}, {}
    for size in range(ORDER, 0, -1):
        counts = stage(counts, f"grams-{size}")
        shares[size], contexts = _interpolation(counts)
        weights[size] = stage(contexts, f"contexts-{size}")
        counts = counts.groupBy(_last(size - 1).alias("gram")).agg(F.count("*").alias("n"))
    for size in range(1, ORDER + 1):
        rows, lower = shares[size], F.lit(1 / 256)
        if size > 1:
            rows = rows.join(chances[size - 1].select(F.col("gram").alias("of"), F.col("chance").alias("lower")), _last(size - 1) == F.col("of"))
            lower = F.col("lower")
        chances[size] = stage(rows.select("gram", "n", (F.col("share") + F.col("weight") * lower).alias("chance")), f"chances-{size}")
    return ByteModel(chances, weights)


def measure_surprise(docs: DataFrame, model: ByteModel, slot_bits: int = SLOT_BITS, second: Column | None = None) -> DataFrame:
    """``doc_id, lang, second, bits, size`` for every row of ``docs``: the text's surprise in bits and its length in bytes.

    Rows for which ``second`` is true are measured by the second model.
    """
    # Twice as many slots as grams keep most grams in the table.
    slot_bits = min(slot_bits, model.chances[ORDER].count().bit_length() + 1)
    common = docs.sparkSession.sparkContext.broadcast(model.common(slot_bits))

    def score(batches):
        known_grams, surprise = common.value
        for batch in batches:
            for part_rows, texts in text_parts(batch, 2_000_000):
                grams, sizes = _grams(texts)
                grams = _marked(grams, sizes, part_rows.column("second").to_numpy(zero_copy_only=False))
                total, known = np.zeros(len(grams) + 1, np.float64), np.empty(len(grams), bool)
                for at in range(0, len(grams), 262_144):
                    part = grams[at:at + 262_144]
                    slots = _slots(part, slot_bits)
                    known[at:at + len(part)] = same = known_grams[slots] == part
                    total[at + 1:at + 1 + len(part)] = np.where(same, surprise[slots], 0.0)
                np.cumsum(total, out=total)
                ends = np.cumsum(sizes)
                others = np.flatnonzero(~known)
                # A gram has 41 bits with its mark, which leaves 23 for the text's number in this group.
                pairs, times = np.unique(np.searchsorted(ends, others, "right").astype(np.uint64) << np.uint64(41) | grams[others], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs >> np.uint64(41), np.arange(len(sizes) + 1, dtype=np.uint64)).astype(np.int32))
                others = pa.array((pairs & np.uint64((1 << 41) - 1)).view(np.int64))
                columns = [*(part_rows.column(c) for c in ("doc_id", "lang", "second")), pa.array(total[ends] - total[ends - sizes]), pa.array(sizes), pa.ListArray.from_arrays(offsets, others), pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "second", "bits", "size", "others", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), text_bytes("text").alias("text"), (F.lit(False) if second is None else second).alias("second"))
    rows = rows.mapInArrow(score, f"doc_id {kind}, lang string, second boolean, bits double, size long, others array<long>, times array<long>")
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()), "common-surprise")
    common.destroy()
    others = rows.select("row", F.explode(F.arrays_zip("others", "times")).alias("x")).select("row", F.col("x.others").alias("gram"), F.col("x.times").alias("times"))
    found = stage(model.look_up(stage(others.select("gram").distinct(), "other-grams")), "other-surprise")
    more = others.join(small_side(found), "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("bits")).alias("more"))
    return rows.drop("others", "times").join(more, "row", "left").select("doc_id", "lang", "second", (F.col("bits") + F.coalesce("more", F.lit(0.0))).alias("bits"), "size")


def judge_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id, lang, bits_per_byte, threshold, accepted`` for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    The documents named in ``trusted_ids`` (``doc_id``) train two models, one for each half of
    all ids, and every document is scored by the model of the other half. So no document is
    scored by a model that it trained, and trusted documents score like equally clean others.
    The score is the mean surprise in bits (the logarithm of the perplexity), drawn towards the
    usual score for short texts. What is usual depends on the language and the model: it is the
    trusted documents' mean, drawn towards the median of all documents where trusted ones are few;
    languages with few documents at all take the mean of all trusted ones. Distances from the
    usual score are measured in the spread of the language's less surprising half. A document
    passes up to the ``TRUSTED_SHARE`` quantile of the trusted documents' distances, which is
    drawn towards the one over all languages where trusted documents are few.
    Empty texts have no surprise and pass. Without any trusted text all pass.
    """
    trusted_ids = small_side(trusted_ids.filter("doc_id is not null").select("doc_id").distinct())
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    model = train_model(docs.join(trusted_ids, "doc_id", "left_semi"), half)
    scored = stage(measure_surprise(docs, model, second=~half), "surprise")
    trusted = scored.join(trusted_ids, "doc_id", "left_semi").filter("size > 0")
    per_byte = F.col("bits") / F.col("size")
    low_and_middle = F.percentile_approx(per_byte, F.array(F.lit(0.1), F.lit(0.5)), F.lit(10_000))
    overall, (low, middle) = trusted.agg(F.sum("bits") / F.sum("size"), F.coalesce(low_and_middle, F.array(F.lit(0.0), F.lit(0.0)))).first()
    if overall is None:
        return scored.select("doc_id", "lang", (F.col("bits") / F.greatest("size", F.lit(1))).alias("bits_per_byte"), F.lit(float("inf")).alias("threshold"), F.lit(True).alias("accepted"))
    own = [F.coalesce("lang", F.lit("")).alias("of_lang"), F.col("second").alias("of_second")]
    all_scores = scored.filter("size > 0").groupBy(*own).agg(F.count("*").alias("n_all"), low_and_middle.alias("scores"))
    means = trusted.groupBy(*own).agg(F.count("*").alias("n"), (F.sum("bits") / F.sum("size")).alias("mean"))
    few = F.col("n_all") < LANGUAGE_DOCUMENTS
    usual = F.when(few, overall).otherwise(F.col("scores")[1])
    spread = F.greatest(F.when(few, middle - low).otherwise(F.col("scores")[1] - F.col("scores")[0]), F.lit(LEAST_SPREAD))
    drawn = (F.coalesce(F.col("n") * F.col("mean"), F.lit(0.0)) + PRIOR_DOCUMENTS * usual) / (F.coalesce("n", F.lit(0)) + PRIOR_DOCUMENTS)
    usual = stage(all_scores.join(means, ["of_lang", "of_second"], "left").select("of_lang", "of_second", drawn.alias("usual"), spread.alias("spread")), "usual-scores")

    def with_score(rows: DataFrame) -> DataFrame:
        rows = rows.join(small_side(usual), (F.coalesce("lang", F.lit("")) == F.col("of_lang")) & (F.col("second") == F.col("of_second")), "left").drop("of_second")
        # Languages that only have empty texts have no usual score, and need none.
        rows = rows.withColumns({"usual": F.coalesce("usual", F.lit(overall)), "spread": F.coalesce("spread", F.lit(LEAST_SPREAD))})
        # Rounded, so that the order in which grams are added up decides no verdict.
        score = (F.col("bits") + PRIOR_BYTES * F.col("usual")) / (F.col("size") + PRIOR_BYTES)
        return rows.withColumn("bits_per_byte", F.round(score, 6)).withColumn("distance", F.round((score - F.col("usual")) / F.col("spread"), 6))

    cut = F.percentile_approx("distance", F.lit(TRUSTED_SHARE), F.lit(10_000))
    ranked = stage(with_score(trusted), "trusted-scores")
    common_cut = ranked.agg(cut).first()[0]
    cuts = ranked.groupBy(F.col("of_lang").alias("cut_lang")).agg(cut.alias("own"), F.count("*").alias("n"))
    cuts = stage(cuts.select("cut_lang", ((F.col("n") * F.col("own") + PRIOR_DOCUMENTS * F.lit(common_cut)) / (F.col("n") + PRIOR_DOCUMENTS)).alias("cut")), "language-thresholds")
    judged = with_score(scored).join(small_side(cuts), F.col("of_lang") == F.col("cut_lang"), "left")
    limit = F.coalesce("cut", F.lit(common_cut))
    return judged.select("doc_id", "lang", "bits_per_byte", (F.col("usual") + limit * F.col("spread")).alias("threshold"), ((F.col("size") == 0) | (F.col("distance") <= limit)).alias("accepted"))


def keep_accepted(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` rejects; rows without an id stay."""
    rejected = stage(judge_quality(docs, trusted_ids).filter(~F.col("accepted")).select("doc_id").distinct(), "rejected")
    return docs.join(small_side(rejected), "doc_id", "left_anti").select(*docs.columns)


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return spark.read.parquet(f"{source_dir}/labels.parquet").filter("quality = 1 and toxic = 0").select("doc_id")


def classify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's surprise, its language's threshold and the verdict."""
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet"), trusted_documents(spark, source_dir))
