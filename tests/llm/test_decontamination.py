"""Phrase search against plain scanning, on texts made up for the test."""

import random

import numpy as np

from haulgeo.llm import decontamination
from haulgeo.llm.decontamination import benchmark_spans, benchmark_words, drop_contaminated
from haulgeo.llm.fm_index import FMIndex


def test_index_finds_what_scanning_finds():
    rng = np.random.default_rng(1)
    for largest, runs in ((1, 3), (2, 40), (9, 200)):
        symbols = np.concatenate([np.append(rng.integers(1, largest + 1, rng.integers(1, 60)), 0) for _ in range(runs)])
        phrases = np.zeros((50, 6), np.int32)
        for row in phrases:
            n = rng.integers(1, 7)
            row[6 - n:] = rng.integers(1, largest + 1, n)
        phrases = np.unique(phrases, axis=0)
        text = symbols.tolist()
        expected = {(i, at) for i, row in enumerate(phrases.tolist()) for p in [[x for x in row if x]] for at in range(len(text)) if text[at:at + len(p)] == p}
        found, at = FMIndex(symbols, largest).find(phrases)
        assert set(zip(found.tolist(), at.tolist())) == expected and len(found) == len(expected)


def scanned(text, items):
    words = benchmark_words((text or "").encode())
    hit, names = set(), set()
    for name, item in items:
        phrase = benchmark_words((item or "").encode())
        for i in range(max(min(1, len(phrase)), len(phrase) - 9)):
            part = phrase[i:i + 10]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_spans_match_scanning_in_one_or_many_blocks(spark, monkeypatch):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["the", "Of", "été", "b2", "x-y"]) for _ in range(n))
    items = [(1, text(14)), (2, text(10)), (3, "b2, THE"), (4, None), (5, "..."), (10, text(30)), (10, "rare words")]
    docs = []
    for i in range(60):
        body = text(rng.randint(0, 80))
        planted = rng.choice([t for _, t in items if t])
        docs.append((i, body + "\n" + planted.upper() + " " + text(5) if i % 3 else body, "keep"))
    docs += [(100, None, None), (101, "", ""), (None, items[0][1], ""), (102, "no such " * 50_000, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (32_000_000, 60):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        got = {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), list(r["items"])) for r in benchmark_spans(frame, benchmark).collect()}
        assert got == {d: scanned(t, items) for d, t, _ in docs}
    kept = drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, t, _ in docs if d is None or not scanned(t, items)[1]}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r["spans"] for r in benchmark_spans(docs, items).collect()] == [[]]
    assert benchmark_spans(docs.limit(0), items).count() == 0
