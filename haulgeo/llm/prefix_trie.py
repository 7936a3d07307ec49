"""A trie of conversation openings: which first turns conversations share, and what sharing them saves.

Conversations are dealt into shards by id. A shard keeps, for each turn at each position, a
bitset of its conversations; intersecting a node's bitset with these postings, depth first,
gives its children. Shards send the nodes they found with their counts and their lists of
conversations that end there, and nodes of different shards merge by the path to them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulgeo.llm.staging import stage
from haulgeo.runtime import ship_package

#: Conversations of a shard, the length of its bitsets.
SHARD_SIZE = 4_096
_ROOT = bytes(16)
_NODES = "node binary, parent binary, depth long, conv_id long, n_convs long, words long, ends binary"


def count_words(text: Column) -> Column:
    """Words of ``text``, split at ASCII white space."""
    return F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))


def shard_nodes(ids: list[int], turns: list[list[bytes]], words: list[list[int]]):
    """``node, parent, depth, conv_id, n_convs, words, ends`` of each distinct opening of the conversations.

    ``ids`` ascend. A node is named by a digest of its turns. ``ends`` joins the ids of the
    conversations that have no further turn; it is None where there are none.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        for turn in enumerate(own):
            postings[turn] |= 1 << i
        ending[len(own)] |= 1 << i
    stack = [((1 << len(ids)) - 1, 0, _ROOT, None, 0)]
    while stack:
        members, depth, node, parent, length = stack.pop()
        over = left = members & ending.get(depth, 0)
        ends = []
        while over:
            ends.append(b"%d" % ids[(over & -over).bit_length() - 1])
            over &= over - 1
        yield node, parent, depth, ids[(members & -members).bit_length() - 1], members.bit_count(), length, b",".join(ends) or None
        rest = members ^ left
        while rest:
            first = (rest & -rest).bit_length() - 1
            turn = turns[first][depth]
            child = members & postings[depth, turn]
            rest ^= child
            stack.append((child, depth + 1, hashlib.sha256(node + turn).digest()[:16], node, words[first][depth]))


def _shards(size: int):
    """Finds the nodes of every ``size`` conversations in a row."""
    kinds = (pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())

    def nodes(ids: list, turns: list, words: list) -> pa.RecordBatch:
        columns = zip(*shard_nodes(ids, turns, words))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["node", "parent", "depth", "conv_id", "n_convs", "words", "ends"])

    def run(batches):
        held: tuple[list, list, list] = ([], [], [])
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                for own, value in zip(held, row):
                    own.append(value)
                if len(held[0]) == size:
                    yield nodes(*held)
                    held = ([], [], [])
        if held[0]:
            yield nodes(*held)

    return run


def _digest_ends(batches):
    """One digest for each node from its lists in rising order of ids, however many batches they fill."""
    at, digest = None, None
    for batch in batches:
        done = []
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if node == at:
                digest.update(b",")
            else:
                if at is not None:
                    done.append((at, digest.hexdigest()))
                at, digest = node, hashlib.sha256()
            digest.update(ends)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], k) for i, k in enumerate((pa.binary(), pa.string()))], names=["node", "ends_sha256"])
    if at is not None:
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def subtree_sums(nodes: DataFrame, *values: str) -> DataFrame:
    """``node`` and the sums of ``values`` over the node and all below it, for ``nodes`` with ``node`` and ``parent``.

    Each round adds up twice as many levels as the one before, so their number grows with
    the logarithm of the depth.
    """
    sums = stage(nodes.select("node", F.col("parent").alias("above"), *values), "subtrees")
    while not sums.filter("above is not null").isEmpty():
        below = sums.filter("above is not null").groupBy(F.col("above").alias("node")).agg(*[F.sum(v).alias(f"{v}_below") for v in values])
        above = sums.filter("above is not null").select(F.col("node").alias("above"), F.col("above").alias("next"))
        sums = sums.join(below, "node", "left").join(above, "above", "left")
        sums = stage(sums.select("node", F.col("next").alias("above"), *[(F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values]), "subtrees")
    return sums.drop("above")


def prefix_trie(conversations: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """One row for each distinct opening of ``conversations`` (``conv_id long``, ``turns array<struct<role, text>>``).

    The root is the empty opening and every conversation, also one without turns, is a member
    of it. Null roles, texts and turns count as empty, a null array as one without turns. Each
    row is a conversation; null ids are left out. Returns, all over members of the node:
    ``conv_id`` (the smallest), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or below it),
    ``saved_tokens`` (words that need no second pass when shared openings are computed once, at
    or below it) and ``ends_sha256`` (digest of the ids that end here). An empty table has no nodes.
    One conversation must fit in a task's memory, as digests of its turns.
    """
    ship_package(conversations.sparkSession)
    role, text = (lambda t, k=k: F.coalesce(t[k], F.lit("")) for k in ("role", "text"))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    # The length of the role keeps "a" + "bc" apart from "ab" + "c".
    digest = lambda t: F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role(t)), role(t), text(t)), 256)), 1, 16)
    rows = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, digest).alias("turns"), F.transform(turns, lambda t: count_words(text(t))).alias("words")
    )
    # Ranges of ids, so that the lists of ending conversations follow one another from shard to shard.
    shards = stage(stage(rows, "turn-digests").repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(_shards(shard_size), _NODES), "shard-nodes")
    ends = shards.filter("ends is not null").select("node", "conv_id", "ends", F.regexp_extract(F.col("ends").cast("string"), "^-?[0-9]+", 0).cast("long").alias("first_end"))
    ends = ends.repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends").mapInArrow(_digest_ends, "node binary, ends_sha256 string")
    nodes = shards.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("words").alias("words")
    )
    nodes = stage(nodes, "trie-nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(children, "node", "left").fillna(0, ["n_children"]).join(ends, "node", "left"), "trie-nodes")
    own = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(subtree_sums(own, "n_leaves", "saved_tokens"), "node").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )


def ordered_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by ``turn`` (null first), equal ones by role and text; null roles and texts are empty.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return talks.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
