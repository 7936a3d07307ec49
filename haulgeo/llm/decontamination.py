"""Benchmark decontamination: phrases of test items are searched in an FM-index of each training shard."""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulgeo.llm.fm_index import FMIndex
from haulgeo.llm.staging import small_side, stage
from haulgeo.llm.words import text_bytes, text_parts
from haulgeo.runtime import ship_package

#: Words of a test item that make one phrase.
PHRASE_WORDS = 10
#: Test items are searched in blocks of about this many bytes, so what a task holds is bounded.
BLOCK_BYTES = 32_000_000
#: Texts indexed together.
SHARD_BYTES = 4_000_000
#: After lower-casing, bytes outside digits, a-z and non-ASCII letters separate words.
_SEPARATORS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SCHEMA = "doc_id {}, text binary, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def benchmark_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, a-z and non-ASCII characters."""
    return text.lower().translate(_SEPARATORS).split()


class Phrases:
    """The distinct phrases of test items as rows of word numbers, and the items that hold each."""

    def __init__(self, items: list[tuple[str, bytes]]):
        held = defaultdict(set)
        for item, text in items:
            words = benchmark_words(text)
            for i in range(max(min(1, len(words)), len(words) - PHRASE_WORDS + 1)):
                held[tuple(words[i:i + PHRASE_WORDS])].add(item)
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for p in held for w in p}), 1)}
        self.items = [sorted(x) for x in held.values()]
        self.lengths = np.array([len(p) for p in held], np.int64)
        self.rows = np.zeros((len(held), PHRASE_WORDS), np.int32)
        for row, phrase in zip(self.rows, held):
            row[PHRASE_WORDS - len(phrase):] = [self.vocabulary[w] for w in phrase]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; touching spans become one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def search_shard(texts: list[bytes], phrases: Phrases) -> tuple[np.ndarray, dict[int, list[tuple[int, int]]], dict[int, set[str]]]:
    """Word counts of ``texts``, and for those with occurrences the merged word spans and the items.

    A word that no phrase holds ends a run, and runs shorter than the shortest phrase hold
    no occurrence, so only longer runs are indexed.
    """
    numbers = []
    for text in texts:
        words = benchmark_words(text)
        numbers.append(np.fromiter(map(phrases.vocabulary.get, words, repeat(0)), np.int32, len(words)))
        numbers.append(np.zeros(1, np.int32))
    counts = np.array([len(x) for x in numbers[::2]], np.int64)
    spans, items = defaultdict(list), defaultdict(set)
    if not len(phrases.rows):
        return counts, spans, items
    sequence = np.concatenate(numbers)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], sequence != 0, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= phrases.lengths.min()
    inside = np.zeros(len(sequence) + 1, np.int8)
    inside[starts[long]] += 1
    inside[ends[long] + 1] -= 1
    origin = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    if len(origin):
        found, at = FMIndex(sequence[origin], len(phrases.vocabulary)).find(phrases.rows)
        first = np.cumsum(counts + 1) - counts - 1
        place = origin[at]
        doc = np.searchsorted(first, place, side="right") - 1
        for p, d, start in zip(found.tolist(), doc.tolist(), (place - first[doc]).tolist()):
            spans[d].append((start, start + int(phrases.lengths[p])))
            items[d].update(phrases.items[p])
    return counts, {d: merge_spans(x) for d, x in spans.items()}, items


def _search(rows: DataFrame, items: DataFrame, carry_text: bool) -> DataFrame:
    """Adds the occurrences of one block of test items to ``rows``; the text goes on only to a further block."""
    held = [(str(r["item_id"]), bytes(r["text"])) for r in items.select("item_id", text_bytes("text").alias("text")).toLocalIterator()]
    shared = rows.sparkSession.sparkContext.broadcast(Phrases(held))

    def search(batches):
        for batch in batches:
            for part, texts in text_parts(batch, SHARD_BYTES):
                counts, spans, found = search_shard(texts, shared.value)
                before = zip(part.column("spans").to_pylist(), part.column("items").to_pylist())
                merged, names = [], []
                for i, (old_spans, old_items) in enumerate(before):
                    merged.append([{"start": a, "end": b} for a, b in merge_spans([(x["start"], x["end"]) for x in old_spans or ()] + spans.get(i, []))])
                    names.append(sorted({*(old_items or ()), *found.get(i, ())}))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text") if carry_text else pa.nulls(len(texts), pa.binary()), pa.array(counts), pa.array(merged, _SPANS), pa.array(names, pa.list_(pa.string()))],
                    names=["doc_id", "text", "n_words", "spans", "items"],
                )

    return rows.mapInArrow(search, _SCHEMA.format(rows.schema["doc_id"].dataType.simpleString()))


def benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, spans, items`` for every row of ``docs``: merged word spans that repeat phrases of test items.

    ``benchmark`` has ``item_id`` and ``text``. A phrase is ``PHRASE_WORDS`` consecutive
    words of an item, or the whole item if it has fewer. Null and empty texts have no words
    and no phrases; an empty benchmark finds nothing; repeated items count once.
    """
    ship_package(docs.sparkSession)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    none = [F.lit(None).cast(t).alias(n) for n, t in (("spans", "array<struct<start:long,end:long>>"), ("items", "array<string>"))]
    rows = docs.select("doc_id", text_bytes("text").alias("text"), *none)
    for block in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = _search(rows, part, carry_text=block + 1 < blocks)
        if block + 1 < blocks:
            rows = stage(rows, "benchmark-search")
    return rows.drop("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a phrase of a test item; rows without an id stay."""
    hit = stage(benchmark_spans(docs, benchmark).filter(F.size("spans") > 0).select("doc_id").distinct(), "contaminated")
    return docs.join(small_side(hit), "doc_id", "left_anti").select(*docs.columns)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark phrases, and of which items."""
    found = benchmark_spans(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
