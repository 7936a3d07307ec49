"""Each stage's decisions on a small corpus made up for the test, with nulls, copies and a column of its own."""

import random

import corpus_pipeline
from haulgeo.llm.staging import stage

WORDS = "the of and to in is that it for was on are with as his they at be this from have or by one had not but what all were when".split()


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    rows = [(i, text(rng.randint(60, 200)), "en", f"s{i % 3}") for i in range(240)]
    item = text(30)
    rows += [(300 + i, "".join(rng.choice("qxzjkvw#%|9") for _ in range(900)), "en", "s0") for i in range(5)]
    rows += [(400 + i, rows[0][1], "en", "s1") for i in range(6)]
    rows += [(500, f"{text(40)} {item} {text(40)}", "en", "s2"), (600, None, None, None), (601, "", "en", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, component string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", item), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, step in corpus_pipeline.STAGES:
        kept = stage(step(spark, kept, str(tmp_path)), "test")
        left.append([r["doc_id"] for r in kept.select("doc_id").collect()])
        assert name == corpus_pipeline.STAGES[-1][0] or kept.columns == docs.columns
    good, single, clean, mixed, written = map(set, left)
    assert not good & set(range(300, 305)) and len(good & set(range(240))) >= 230 and {600, 601} <= good
    assert len(single & {0, *range(400, 406)}) == 1 and single <= good and len({600, 601} & single) == 1
    assert single - clean == {500}
    assert mixed <= clean and sorted(left[3]) == sorted(left[4]) and written == mixed
