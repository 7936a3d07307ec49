"""The trie against one built from dictionaries, on conversations made up for the test."""

import hashlib
import random

import pytest

from haulgeo.llm import prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role:string, text:string>>, node string, depth int"


def plain_trie(conversations):
    """Nodes by their tuple of turns, as rows of the operator."""
    members = {}
    for conv_id, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((conv_id, len(path)))
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(map(str, sorted(c for c, n in own if n == len(path))))
        parent = min(c for c, _ in members[path[:-1]]) if path else None
        rows.append((min(own)[0], len(path), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [4096, 7])
def test_nodes_against_a_plain_trie(spark, shard):
    rng = random.Random(1)
    texts = ["hi", "", "two words", "a b\tc", None]
    rows = [(i, [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randint(0, 5))]) for i in range(-5, 150)]
    rows += [(200 + i, [("user", "the same first turn"), ("assistant", "and its answer")]) for i in range(90)]
    rows += [(400, None), (401, [("u", "ser")]), (402, [("us", "er")]), (403, [("user", "deep")] * 40)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    got = trie.prefix_trie(table, shard)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_trie(rows)


def test_shards_of_any_size_give_the_same_nodes():
    talks = [[b"a", b"b"], [b"a"], [b"a", b"b"], [], [b"c"]]
    nodes = list(trie.shard_nodes([1, 2, 3, 4, 5], talks, [[1] * len(t) for t in talks]))
    assert [(n[2], n[3], n[4], n[6]) for n in nodes] == [(0, 1, 5, b"4"), (1, 5, 1, b"5"), (1, 1, 3, b"2"), (2, 1, 2, b"1,3")]


def test_empty_table_and_order_of_turns(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    turns = spark.createDataFrame([(1, 2, "b", "x"), (1, None, "z", None), (1, 2, "a", None), (1, 2, "a", None)], "conv_id long, turn long, role string, text string")
    assert trie.ordered_conversations(turns).collect() == [(1, [("z", ""), ("a", ""), ("a", ""), ("b", "x")])]
