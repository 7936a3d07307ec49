"""Encoding, packing, files and edit-aware counts against the tokenizer itself, on texts made up for the test."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulgeo.llm import token_files
from haulgeo.llm.token_encoder import TextEncoder, tokenizer_json
from haulgeo.llm.token_files import encode_documents, pack, unpack
from haulgeo.llm.token_trees import build_token_trees, edit_token_trees

PIECES = [" ", "  ", "\n", " \n ", "\t", "word", "Été", "it's", "12", "|", "...", " ", "\x1c", "<|endoftext|>", "漢字", " a", "é"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_str(tokenizer_json())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def some_text(rng, most):
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, most)))


def test_word_by_word_encoding_is_exact(plain):
    rng = random.Random(1)
    texts = [some_text(rng, 12) for _ in range(4000)] + [""]
    encoder = TextEncoder(tokenizer_json())
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts)).to_pylist()] == [plain(t) for t in texts]


def test_packing_round_trip():
    rng = np.random.default_rng(2)
    for n in (0, 1, 255, 256, 257, 5000):
        for top in (1, 2, 300, 50_257, 1 << 32):
            ids = rng.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
            ids[rng.random(n) < 0.05] = (1 << 32) - 1
            assert (unpack(n, **pack(ids)) == ids).all()


def test_files_hold_all_documents_in_order(spark, plain, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 500)
    rng = random.Random(3)
    docs = [(i, some_text(rng, 40)) for i in rng.sample(range(10_000), 400)] + [(10_001, None), (10_002, "long text " * 20_000), (10_003, "same"), (10_003, "same"), (None, "no id")]
    got = encode_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, start string").repartition(7)).collect()
    start, expected = 0, []
    for doc_id, text in sorted(docs, key=lambda d: -1 if d[0] is None else d[0]):
        ids = [*plain(text or ""), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_counts_follow_edits(spark, plain):
    rng = random.Random(4)
    docs = []
    for i in range(300):
        text = " ".join(some_text(rng, 4) for _ in range(rng.randint(0, 400)))
        edits = [(rng.randint(-3, len(text) + 3), rng.randint(0, len(text) + 3), some_text(rng, 3)) for _ in range(rng.randint(0, 3))]
        docs.append((i, text, [(a, max(a, min(b, a + 50)), t) for a, b, t in edits]))
    docs += [(1000, None, [(0, 0, "new")]), (1001, "", None), (1002, "some words " * 20_000, [(70_000, 70_001, "")]), (1002, "twice", [])]
    frame = spark.createDataFrame(docs, "doc_id long, text string, edits array<struct<start:int,stop:int,text:string>>")
    trees = build_token_trees(frame)
    assert {(r[0], r[1]): r[2] for r in trees.select("doc_id", "text", F.col("tokens")[1]).collect()} == {(d, t or ""): len(plain(t or "")) for d, t, _ in docs}
    given = frame.select(F.col("doc_id").alias("of"), F.coalesce("text", F.lit("")).alias("own"), "edits")
    edited = edit_token_trees(trees.join(given, (F.col("doc_id") == F.col("of")) & (F.col("text") == F.col("own")))).collect()
    texts = {}
    for doc_id, text, edits in docs:
        out, last = "", 0
        text = text or ""
        for start, stop, new in sorted(edits or [], key=lambda e: e[:2]):
            start = min(max(start, last), len(text))
            out, last = out + text[last:start] + new, min(max(stop, start), len(text))
        texts.setdefault(doc_id, []).append(out + text[last:])
    assert len(edited) == len(docs)
    for r in edited:
        assert r["text"] in texts[r["doc_id"]]
        assert r["tokens"][1] == len(plain(r["text"])) and r["chars"][1] == len(r["text"])
    assert next(r["encoded_chars"] for r in edited if r["doc_id"] == 1002 and len(r["text"]) > 10) < 1_500
