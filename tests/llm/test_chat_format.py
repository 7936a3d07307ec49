"""Conversations, all made up for the test, are formatted and read back."""

import hashlib
import random

from pyspark.sql import functions as F

from haulgeo.llm.chat_format import conversation_digests, escape, format_conversations, formatted_text, read_turns, unescape

PIECES = ["[", "]", "<", ">", "\\", "/", "s>", "INST]", "[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<</SYS>>", "<turn>", "<|>", "</turn>", "|>", "$1", "é\n", " ok "]


def test_any_text_survives_and_hides_its_control_strings(spark):
    rng = random.Random(1)
    texts = [("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 9))),) for _ in range(3000)]
    rows = spark.createDataFrame(texts, "text string").select("text", escape(F.col("text")).alias("out")).withColumn("back", unescape(F.col("out"))).collect()
    for r in rows:
        assert r["back"] == r["text"]
        assert not any(x in r["out"] for x in PIECES[8:17])


def test_output_reads_back(spark):
    rng = random.Random(2)
    talks = {i: [(rng.choice(["user", "assistant", "system", "tool<|>x", ""]), "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 6)))) for _ in range(rng.randint(1, 6))] for i in range(200)}
    talks |= {500: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")], 501: [("user", "long [INST] " * 20_000), ("assistant", "")], 502: [("system", "a"), ("user", "b"), ("assistant", "c"), ("user", "d"), ("assistant", "e")]}
    rows = [(i, n, role or None, text or None, "x") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss string")
    got = {r["conv_id"]: r for r in conversation_digests(frame).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got.keys() == talks.keys()
    for i, turns in talks.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[i]["n_turns"] == len(turns)
        assert got[i]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[i]["loss_chars"], got[i]["loss_sha256"]) == (len(loss), digest(loss))
    assert got[500]["valid"] and got[501]["valid"] and got[502]["valid"]
    order = spark.createDataFrame([(1, 0, "assistant", "a"), (2, 0, "user", "a"), (3, 0, "user", "a"), (3, 1, "user", "b"), (None, None, None, None)], "conv_id long, turn long, role string, text string")
    assert not any(r["valid"] for r in format_conversations(order).collect())
    assert conversation_digests(order.limit(0)).count() == 0
