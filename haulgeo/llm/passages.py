"""Removal of long passages that repeat across documents.

Fixed, non-overlapping blocks of every text are indexed in a filter, and every rolling
window of every text probes it. A passage of ``WINDOW`` words holds two whole blocks in a
row wherever the blocks begin, so two hits one block apart mark where it may lie. These
hits are extended to the ``WINDOW``-word windows around them, which are then matched exactly
by hash, and matching windows merge into maximal repeats.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulgeo.llm.repeats import DEFAULT_BITS, build_repeat_filter
from haulgeo.llm.staging import small_side, stage
from haulgeo.llm.words import WindowHasher, split_groups, text_bytes, word_hashes
from haulgeo.runtime import ship_package

#: Words of the shortest passage that counts as a repeat.
WINDOW = 50
#: Words of an indexed block: the longest for which every window holds two in a row.
BLOCK = (WINDOW + 1) // 3


def _hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, WindowHasher]:
    """First word and number of words of each text, and a hasher over all their words."""
    hashes = [word_hashes(t.split()) for t in texts]
    counts = np.array([len(h) for h in hashes], np.int64)
    return np.cumsum(counts) - counts, counts, WindowHasher(np.concatenate(hashes))


def _starts(first: np.ndarray, counts: np.ndarray, length: int, step: int = 1) -> np.ndarray:
    """Positions in each text where a window of ``length`` words begins, every ``step`` words."""
    n = np.where(counts >= length, (counts - length) // step + 1, 0)
    return np.repeat(first - step * (np.cumsum(n) - n), n) + step * np.arange(n.sum())


def _block_hashes(batches):
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for start, end in split_groups(texts):
            first, counts, hasher = _hashed(texts[start:end])
            yield pa.RecordBatch.from_arrays([pa.array([hasher.at(_starts(first, counts, BLOCK, BLOCK), BLOCK).tobytes()], pa.binary())], names=["hashes"])


def _candidates(shared):
    """``doc_id, at, window`` for each window around hits; ``at`` is the row's tag and the first word."""

    def probe(batches):
        for batch in batches:
            texts, tags = batch.column("text").to_pylist(), batch.column("tag").to_numpy()
            for start, end in split_groups(texts):
                first, counts, hasher = _hashed(texts[start:end])
                at = _starts(first, counts, BLOCK)
                if not len(at):
                    continue
                doc = np.searchsorted(first, at, side="right") - 1
                own = (at - first[doc]) % BLOCK == 0
                hashes = hasher.at(at, BLOCK)
                # A text's own blocks are in the filter once; only a second one makes them a repeat.
                hit = np.zeros(int(counts.sum()) + 1, bool)
                hit[at[own]] = shared.value.maybe_repeated(hashes[own])
                hit[at[~own]] = shared.value.maybe_present(hashes[~own])
                pair = np.flatnonzero(hit[:-BLOCK] & hit[BLOCK:]) if len(hit) > BLOCK else np.zeros(0, np.int64)
                near = np.zeros(len(hit) + 1, np.int32)
                np.add.at(near, np.maximum(pair - (WINDOW - 2 * BLOCK), 0), 1)
                np.add.at(near, pair + 1, -1)
                windows = _starts(first, counts, WINDOW)
                windows = windows[np.cumsum(near)[windows] > 0]
                doc = np.searchsorted(first, windows, side="right") - 1
                ids = batch.column("doc_id").slice(start, end - start).take(pa.array(doc))
                place = tags[start:end][doc] | windows - first[doc]
                yield pa.RecordBatch.from_arrays([ids, pa.array(place), pa.array(hasher.at(windows, WINDOW).view(np.int64))], names=["doc_id", "at", "window"])

    return probe


def repeated_windows(docs: DataFrame, filter_bits: int = DEFAULT_BITS) -> DataFrame:
    """``doc_id, tag, starts``: where windows start in ``docs`` that also start in a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id``, ``text`` (bytes) and ``tag``, the upper half of a long that tells
    rows with the same id apart. Each window's smallest id comes from a pre-aggregated
    grouping and is joined back, so a passage in very many documents never meets in one task.
    """
    repeats = build_repeat_filter(docs.select("text").mapInArrow(_block_hashes, "hashes binary"), filter_bits)
    shared = docs.sparkSession.sparkContext.broadcast(repeats)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stage(docs.filter("doc_id is not null").mapInArrow(_candidates(shared), f"doc_id {kind}, at long, window long"), "windows")
    first = found.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id").drop("last_id")
    # Staged, so that the join deals out both sides anew and Spark can split a very common window.
    first = stage(first, "first-windows")
    later = found.join(first, "window").filter("doc_id > first_id")
    tag = F.col("at").bitwiseAND(F.lit(-1 << 32))
    return later.groupBy("doc_id", tag.alias("tag")).agg(F.collect_list((F.col("at") - tag).cast("int")).alias("starts"))


def _cut(batches):
    for batch in batches:
        texts, starts = batch.column("text").to_pylist(), batch.column("starts")
        n_words, n_removed, kept = [], [], []
        for i, text in enumerate(texts):
            words = text.split()
            n_words.append(len(words))
            if starts[i].is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                at = starts[i].values.to_numpy()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW, -1)
                words = list(compress(words, np.cumsum(edges[:-1]) == 0))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in kept]), pa.array(kept, pa.binary())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, filter_bits: int = DEFAULT_BITS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are split at ASCII white space. A word goes if a window of ``WINDOW`` words covers
    it that also starts in a document with a smaller ``doc_id``; windows are judged on the
    input. ``kept`` holds the remaining words joined by a space, as UTF-8 bytes. Null and
    empty texts have no words. Rows without an id neither lose words nor cause a loss; rows
    that share an id are judged each on its own text. Texts without repeats are not shuffled.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", text_bytes("text").alias("text"), F.shiftleft(F.xxhash64("text"), 32).alias("tag"))
    starts = stage(repeated_windows(rows, filter_bits), "window-starts")
    keys = small_side(starts.select("doc_id", "tag"))
    touched = rows.join(keys, ["doc_id", "tag"], "left_semi").join(starts, ["doc_id", "tag"]).select("doc_id", "text", "starts")
    others = rows.join(keys, ["doc_id", "tag"], "left_anti").select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string, kept binary"
    return touched.mapInArrow(_cut, schema).unionByName(others.mapInArrow(_cut, schema))


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages repeated from earlier documents, and a digest of the rest."""
    return remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("kept")
