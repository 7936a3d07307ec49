"""The byte model's chances add up, and it tells ordinary text from noise, on texts made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from haulgeo.llm.quality import judge_quality, keep_accepted, measure_surprise, train_model

WORDS = {"en": "the of and to in is that it for was on are with as his they at be this from".split(), "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein".split()}


def made(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def surprise(spark, model, texts, **kw):
    docs = spark.createDataFrame([(i, x, "en") for i, x in enumerate(texts)], "doc_id long, text binary, lang string")
    docs = docs.withColumn("text", F.col("text").cast("string"))
    return [r["bits"] for r in measure_surprise(docs, model, **kw).orderBy("doc_id").collect()]


def sums_of_chances(spark, model, contexts, **kw):
    """For each context the chances of all bytes after it, without capitals, which count as small letters."""
    after = [bytes([b]) for b in range(256) if not 65 <= b <= 90]
    bits = np.array(surprise(spark, model, [c + b for c in contexts for b in [b"", *after]], **kw)).reshape(len(contexts), -1)
    return np.sum(2.0 ** (bits[:, :1] - bits[:, 1:]), axis=1)


def test_chances_after_any_context_add_up(spark):
    rng = random.Random(1)
    model = train_model(spark.createDataFrame([(made(rng, "en", 200),) for _ in range(30)], "text string"))
    sums = sums_of_chances(spark, model, [b"the o", b"zzzz", b""])
    assert all(0.9 < x < 1.000001 for x in sums)


def test_chances_add_up_with_millions_of_grams(spark):
    # Random characters made up for the test: nearly every gram of four or five bytes is a new one.
    data = np.random.default_rng(3).choice(np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789 .,;:!?()[]{}<>+-*/=_#%&@$", np.uint8), 2_000_000).tobytes().decode()
    model = train_model(spark.createDataFrame([(data[i:i + 50_000],) for i in range(0, len(data), 50_000)], "text string"))
    contexts = [data[i:i + 4].encode() for i in range(0, 50_000, 5_000)]
    assert all(0.9 < x < 1.000001 for x in sums_of_chances(spark, model, contexts))


def test_scores_do_not_depend_on_the_table_of_common_grams(spark):
    rng = random.Random(4)
    model = train_model(spark.createDataFrame([(made(rng, "en", 200),) for _ in range(30)], "text string"))
    texts = [made(rng, lang, 50).encode() for lang in ("en", "de")] + [b"", b"qqqq" * 20]
    assert np.allclose(surprise(spark, model, texts, slot_bits=3), surprise(spark, model, texts))


def test_noise_is_rejected_and_held_out_text_kept(spark):
    rng = random.Random(2)
    rows = [(i, made(rng, lang, rng.randint(20, 300)), lang) for i, lang in enumerate(["en", "de"] * 200)]
    noise = [(1000 + i, "".join(rng.choice("qxzjkvw#%|9") for _ in range(900)), "en") for i in range(20)]
    odd = [(2000, None, "en"), (2001, "", None), (2002, "the", "fr"), (None, noise[0][1], None), (2003, "the of and " * 50_000, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows + noise + odd], "doc_id long, text string, lang string, size long")
    trusted = spark.createDataFrame([(i,) for i in range(300)] + [(5,), (None,)], "doc_id long")
    got = {r["doc_id"]: r["accepted"] for r in judge_quality(docs, trusted).collect()}
    assert len(got) == docs.count()
    assert sum(got[i] for i in range(300, 400)) >= 94
    assert not any(got[1000 + i] for i in range(20))
    assert got[2000] and got[2001] and got[2002] and not got[None]
    kept = keep_accepted(docs, trusted)
    assert kept.columns == docs.columns and kept.filter("doc_id is null").count() == 1
    assert judge_quality(docs.limit(0), trusted.limit(0)).count() == 0
    assert judge_quality(docs, trusted.limit(0)).filter(F.col("accepted")).count() == docs.count()


def test_one_trusted_document_does_not_cost_a_language_its_others(spark):
    rng = random.Random(5)
    rows = [(i, made(rng, "de" if i >= 200 else "en", 150), "de" if i >= 200 else "en") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in [*range(150), 200]], "doc_id long")
    assert judge_quality(docs, trusted).filter("accepted and lang = 'de'").count() >= 38
