"""Fingerprints against a bit-by-bit count, links against all pairs."""

import random

import pytest
import xxhash

from haulgeo.llm import simhash
from haulgeo.llm.simhash import covering_masks, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups


def plain_fingerprint(text):
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups_of(pairs, members):
    root = {m: m for m in members}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {m: find(m) for m in members}


def test_fingerprint():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4, 5, 200):
        text = " ".join(rng.choice(["the", "Of", "été", "b"]) for _ in range(n))
        assert fingerprint(text.encode()) == plain_fingerprint(text.replace("É", "É"))


@pytest.mark.parametrize("free", [(1 << 64) - 1, 0xFFFF0000FFFF0000, 0b10110])
def test_every_small_difference_is_hidden_by_a_mask(free):
    rng = random.Random(2)
    masks, bits = covering_masks(free, 3), [i for i in range(64) if free >> i & 1]
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(bits, min(3, len(bits))))
        assert any(not difference & m for m in masks)


@pytest.mark.parametrize("limit", [4096, 3])
def test_links_connect_as_all_pairs_do(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "RUN_LIMIT", limit)
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for base in list(prints)[:25]:
        for _ in range(12):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 3).collect()
    assert {tuple(sorted(x)) for x in links} <= {tuple(sorted(x)) for x in near}
    assert groups_of(links, signed) == groups_of(near, signed)


def test_groups_and_dropping(spark):
    long = "one two three four five six seven eight nine ten " * 40
    rows = [(7, long), (3, long + "eleven"), (9, None), (5, " \n"), (8, "something else entirely here"), (None, long), (4, long.upper())]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fp string, component long")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert got == {7: 3, 3: 3, 4: 3, None: 3, 9: 5, 5: 5, 8: 8}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 5, 8, None}
    assert near_duplicate_groups(docs.limit(0)).count() == 0
