"""Removed passages against a plain look-up of every window, on texts made up for the test."""

import random

from haulgeo.llm.passages import WINDOW, remove_repeated_passages


def plain(docs):
    """Kept words of each row by the rule as stated."""
    first = {}
    split = [(d, (t or "").encode().split()) for d, t in docs]
    for d, words in split:
        for i in range(len(words) - WINDOW + 1):
            key = tuple(words[i:i + WINDOW])
            if d is not None:
                first[key] = min(d, first.get(key, d))
    out = []
    for d, words in split:
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if d is not None and first[tuple(words[i:i + WINDOW])] < d:
                gone.update(range(i, i + WINDOW))
        out.append((d, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_matches_the_stated_rule(spark):
    rng = random.Random(1)
    words = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    shared = [words(n) for n in (49, 50, 51, 67, 120, 400)]
    docs = []
    for i in range(120):
        parts = words(rng.randint(0, 90))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 30)
            parts += passage[cut:] + words(rng.randint(0, 40))
        docs.append((i * 7 % 121, rng.choice([" ", "\n", "\t "]).join(parts)))
    docs += [(500, None), (501, ""), (None, " ".join(shared[4])), (502, " ".join(["same"] * 300)), (503, " ".join(["same"] * 70)), docs[3], (docs[5][0], " ".join(shared[3] + shared[5])), (504, " ".join(words(60_000)))]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, at string").repartition(5)
    key = lambda x: (x[0] is None, x[0] or 0, x[1:])
    got = sorted(((r["doc_id"], r["n_words"], r["n_removed"], bytes(r["kept"])) for r in remove_repeated_passages(frame, 20).collect()), key=key)
    assert got == sorted(plain(docs), key=key)
    assert remove_repeated_passages(frame.limit(0), 16).count() == 0
