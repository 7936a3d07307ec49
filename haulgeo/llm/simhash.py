"""Near-duplicate detection by SimHash fingerprints and covering locality-sensitive hashing.

A covering family of bit masks (Pagh, "Locality-sensitive hashing without false negatives",
2016) has one mask that hides every difference for any two fingerprints within the radius,
so such a pair meets in at least one table; no link is missed.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulgeo.llm.staging import small_side, stage
from haulgeo.llm.words import text_bytes, text_parts
from haulgeo.operators.components import connected_components
from haulgeo.runtime import ship_package

#: Fingerprints that share a key are compared in memory up to this many; larger runs get longer keys.
RUN_LIMIT = 4_096
#: Keys that leave no more free bits than this grow no longer: at most ``2 ** FEW_BITS`` fingerprints share one.
FEW_BITS = 12
_ALL_BITS = (1 << 64) - 1
_HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of ``text``: bit i is 1 if it is set in over half of the shingles' hashes.

    A-Z are lower-cased; words are split at ASCII white space; shingles are
    ``shingle_words`` words joined by a space, repeats included. Fewer words make one
    shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else iter([b" ".join(words)])
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 65_536):
        part = hashes[start:start + 65_536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the bits of ``free`` such that any ``radius`` of these bits lie outside at least one mask.

    Each bit gets a nonzero vector of ``radius + 1`` bits; mask v holds the bits whose
    vector has an odd number of ones in common with v. ``radius`` vectors cannot span the
    space, so some nonzero v is orthogonal to them all, and its mask skips their bits.
    """
    bits = [i for i in range(64) if free >> i & 1]
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << bit for at, bit in enumerate(bits) if ((at % vectors + 1) & v).bit_count() & 1) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _tree(run: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all members of ``run`` that are connected by steps of at most ``radius`` bits."""
    links, rest = [], run
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(rest ^ one) <= radius
            if near.any():
                found = rest[near]
                links.extend((one, other) for other in found)
                queue.extend(found)
                rest = rest[~near]
    return links


def _compare(radius: int):
    """Reads ``mask, key, fp`` rows sorted by mask and key; yields links, and rows of oversized runs under longer keys."""
    schema = pa.schema([("mask", pa.int64()), ("key", pa.int64()), ("fp", pa.int64()), ("other", pa.int64())])

    def rekeyed(mask: int, run: np.ndarray) -> pa.RecordBatch:
        longer = [mask | more for more in covering_masks(~mask & _ALL_BITS, radius)]
        masks = np.repeat(np.array(longer, np.uint64), len(run))
        fps = np.tile(run, len(longer))
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (masks, fps & masks, fps)] + [pa.nulls(len(fps), pa.int64())], schema=schema)

    def links_of(run: np.ndarray) -> list[tuple[int, int]]:
        return _tree(run, radius) if len(run) > 1 else []

    def compare(batches):
        held, at, oversized = np.zeros(0, np.uint64), None, False
        for batch in batches:
            mask, key, fp = (batch.column(i).to_numpy().view(np.uint64) for i in range(3))
            if not len(fp):
                continue
            cuts = np.concatenate([[0], np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1, [len(fp)]])
            links: list[tuple[int, int]] = []
            sizes = np.diff(cuts)
            # Only runs of two or more need a look, besides the first and last, which may go on in another batch.
            for i in np.unique(np.concatenate([[0], np.flatnonzero(sizes > 1), [len(sizes) - 1]])):
                run, of = fp[cuts[i]:cuts[i + 1]], (mask[cuts[i]], key[cuts[i]])
                if of != at:
                    links += links_of(held)
                    held, at, oversized = np.zeros(0, np.uint64), of, False
                held = np.concatenate([held, run])
                if oversized or (len(held) > RUN_LIMIT and 64 - int(of[0]).bit_count() > FEW_BITS):
                    yield rekeyed(int(of[0]), held)
                    held, oversized = np.zeros(0, np.uint64), True
            if links:
                a, b = np.array(links, np.uint64).T
                none = pa.nulls(len(a), pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, pa.array(a.copy().view(np.int64)), pa.array(b.copy().view(np.int64))], schema=schema)
        last = links_of(held)
        if last:
            a, b = np.array(last, np.uint64).T
            none = pa.nulls(len(a), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, pa.array(a.copy().view(np.int64)), pa.array(b.copy().view(np.int64))], schema=schema)

    return compare


def fingerprint_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``u, v`` that connect the distinct values of ``fingerprints.fp`` exactly as all pairs within ``radius`` bits do.

    Each fingerprint goes to one bucket in each table of the covering family. A bucket
    yields the links of a spanning forest, never all pairs. A bucket over ``RUN_LIMIT`` is
    dealt out again under longer keys; as longer keys leave fewer free bits, this ends.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(_ALL_BITS, radius)])
    keyed = fingerprints.select("fp", F.explode(masks).alias("mask")).select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp")
    links = None
    while True:
        out = stage(
            keyed.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(_compare(radius), "mask long, key long, fp long, other long"),
            "simhash-links",
        )
        found = out.filter("other is not null").select(F.col("fp").alias("u"), F.col("other").alias("v"))
        links = found if links is None else links.unionByName(found)
        keyed = out.filter("other is null").select("mask", "key", "fp").distinct()
        if keyed.isEmpty():
            return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Rows are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included. Equal
    fingerprints are grouped first, so copies cost nothing further. Null and empty texts
    have fingerprint 0; null ids never name a group.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def prints(batches):
        for batch in batches:
            for part, texts in text_parts(batch):
                values = np.array([fingerprint(x, shingle_words) for x in texts], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view(np.int64))], names=["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stage(docs.select("doc_id", text_bytes("text").alias("text")).mapInArrow(prints, f"doc_id {kind}, fp long"), "simhash")
    distinct = stage(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    linked = connected_components(fingerprint_links(distinct, radius))
    members = distinct.join(linked, F.col("fp") == F.col("vertex"), "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(members.join(first, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``; see ``near_duplicate_groups``.

    Rows without an id stay, as no id names them.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    gone = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(small_side(gone), "doc_id", "left_anti").select(*docs.columns)


def label_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
