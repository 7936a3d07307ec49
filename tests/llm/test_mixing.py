"""Source targets against the step-by-step resharing, and what the mix takes against the targets."""

import random

from pyspark.sql import functions as F

from haulgeo.llm.mixing import MAX_EPOCHS, mix_sources, mixed_documents, source_targets


def reshared(sizes):
    """Targets by the rule as stated: share by weight, stop at three times the source, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free, left = dict.fromkeys(order, 0.0), set(order), float(sum(sizes.values()))
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] > MAX_EPOCHS * sizes[s]:
                left += target[s] - MAX_EPOCHS * sizes[s]
                target[s] = float(MAX_EPOCHS * sizes[s])
                free.discard(s)
    return target


def test_targets_match_the_stated_rule(spark):
    rng = random.Random(3)
    for sizes in ({"a": 10}, {"a": 1000, "b": 1, "c": 0, None: 5}, {f"s{i}é": rng.choice([0, 3, 50, 10**6]) for i in range(30)} | {None: 17}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        expected = reshared(sizes)
        assert len(rows) == len(sizes)
        for r in rows:
            assert abs(r["target"] - expected[r["source"]]) <= 1e-6 * max(1, expected[r["source"]])


def test_taken_words_come_near_the_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 40) + "|" * rng.randint(0, 9), rng.choice(["hot", "hot", "hot", "b", "c", None]), "extra") for i in range(3000)]
    rows += [(None, "no id here", "b", None), (5000, None, "c", None), (5001, "one two", "tiny", None), (5001, "one two", "tiny", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    mixed = mix_sources(docs)
    again = {(r["doc_id"], r["mix_copies"]) for r in mix_sources(docs.repartition(5)).select("doc_id", "mix_copies").collect()}
    assert {(r["doc_id"], r["mix_copies"]) for r in mixed.select("doc_id", "mix_copies").collect()} == again
    assert mixed.count() == len(rows)
    for r in mixed.groupBy("source").agg(F.sum(F.col("mix_copies") * F.col("mix_size")).alias("taken"), F.first("mix_target").alias("target"), F.max("mix_copies").alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 41 and r["most"] <= MAX_EPOCHS
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    assert out.count() == mixed.agg(F.sum("mix_copies")).first()[0]


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_given_columns_keep_their_names_and_values(spark):
    docs = spark.createDataFrame([(i, "one two", "a", f"s{i}", i, f"g{i}") for i in range(20)], "doc_id long, text string, source string, mix_size string, MIX_key long, given_3 string")
    mixed = mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert set(map(tuple, mixed.collect())) == set(map(tuple, docs.collect()))
    added = ["mix_size", "mix_source_size", "mix_target", "mix_copies"]
    assert mix_sources(docs).columns == ["doc_id", "text", "source", "given_3", *added]
