"""Token ids of documents in patched frame-of-reference blocks, written in id order and read back."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulgeo.llm.staging import small_side
from haulgeo.llm.token_encoder import text_encoder, tokenizer_json
from haulgeo.llm.words import split_groups
from haulgeo.runtime import scratch_path, ship_package

#: Ids in a block: ``ROWS`` rows of ``LANES`` ids that are packed side by side.
ROWS, LANES = 32, 8
BLOCK = ROWS * LANES
#: Share of a block's ids that its packed width must hold; the others are exceptions.
PACKED_SHARE = 0.9
#: Ids after which a chunk (one row of the files) ends, at the next document end.
CHUNK_IDS = 2_000_000
END_ID = 0


def _shifts(width: int):
    """For each row of a block: its word, the shift in it, and whether it runs on into the next word."""
    return [(row * width // 32, row * width % 32, row * width % 32 + width > 32) for row in range(ROWS)]


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """``ids`` (uint32) as patched frame-of-reference blocks.

    Each block stores its ids less their minimum at the width that holds ``PACKED_SHARE`` of
    them. An id that needs more keeps its low bits in place, and its high bits go to the
    exception list with its position. ``starts`` indexes each block's first word.
    """
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[: len(ids)] = ids
    grid = padded.reshape(blocks, BLOCK)
    least = grid.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = grid - least[:, None]
    place = int(PACKED_SHARE * (BLOCK - 1))
    typical = np.partition(rest, place, axis=1)[:, place] if blocks else np.zeros(0, np.uint32)
    widths = np.frexp(typical.astype(np.float64))[1].astype(np.uint8)
    high = rest >> np.minimum(widths, 31)[:, None] >> (widths == 32)[:, None]
    patched = np.flatnonzero(high)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * LANES)])
    words = np.zeros(starts[-1], np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        rows = np.ascontiguousarray((rest[own] & np.uint32((1 << width) - 1)).reshape(-1, ROWS, LANES).transpose(1, 0, 2))
        packed = np.zeros((width, len(own), LANES), np.uint32)
        for row, (word, shift, runs_on) in zip(rows, _shifts(width)):
            packed[word] |= row << np.uint32(shift)
            if runs_on:
                packed[word + 1] |= row >> np.uint32(32 - shift)
        words[starts[own][:, None] + np.arange(width * LANES)] = packed.transpose(1, 0, 2).reshape(len(own), -1)
    return {
        "least": least.astype("<u4").tobytes(), "widths": widths.tobytes(), "starts": starts[:-1].astype("<u4").tobytes(), "words": words.astype("<u4").tobytes(),
        "exceptions": patched.astype("<u4").tobytes(), "high_bits": high.reshape(-1)[patched].astype("<u4").tobytes(),
    }


def unpack(n: int, least: bytes, widths: bytes, starts: bytes, words: bytes, exceptions: bytes, high_bits: bytes) -> np.ndarray:
    """The first ``n`` ids of what ``pack`` returned."""
    least, starts, words, at, high = (np.frombuffer(x, "<u4") for x in (least, starts, words, exceptions, high_bits))
    widths = np.frombuffer(widths, np.uint8)
    rest = np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        packed = np.ascontiguousarray(words[starts[own].astype(np.int64)[:, None] + np.arange(width * LANES)].reshape(-1, width, LANES).transpose(1, 0, 2))
        rows = np.empty((ROWS, len(own), LANES), np.uint32)
        for row, (word, shift, runs_on) in zip(rows, _shifts(width)):
            np.right_shift(packed[word], np.uint32(shift), out=row)
            if runs_on:
                row |= packed[word + 1] << np.uint32(32 - shift)
        rest[own] = (rows & np.uint32((1 << width) - 1)).transpose(1, 0, 2).reshape(len(own), -1)
    flat = rest.reshape(-1)
    flat[at] |= high << widths[at // BLOCK].astype(np.uint32)
    return (rest + least[:, None]).reshape(-1)[:n]


_PACKED = ["least", "widths", "starts", "words", "exceptions", "high_bits"]


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encodes ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order into a new folder ``path``.

    Every document ends with ``END_ID``; null texts are empty; rows without an id come
    first; rows with equal ids follow each other by text. Documents are dealt out by ranges
    of ids, so each task writes one stretch of the order. The files are Parquet with one
    chunk of packed blocks a row, so any store that Spark writes to holds them, and a task
    that is repeated leaves nothing behind. ``tokenizer`` is a path that the driver reads.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer_json(tokenizer))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def chunks(batches):
        encoder, stretch, number = text_encoder(content.value), TaskContext.get().partitionId(), 0
        ids, parts, lengths, held = [], [], [], 0
        end = np.array([END_ID], "<u4").tobytes()

        def chunk() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(parts), "<u4"))
            row = {"stretch": stretch, "number": number, "n_ids": held, "doc_ids": pa.concat_arrays(ids).to_pylist(), "lengths": lengths} | packed
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema(
                [("stretch", pa.int32()), ("number", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(batch.schema.field(0).type)), ("lengths", pa.list_(pa.int64()))]
                + [(x, pa.binary()) for x in _PACKED]
            )
            texts = batch.column(1)
            for start, stop in split_groups(texts.to_pylist(), 8_000_000):
                encoded = encoder.encode(texts.slice(start, stop - start))
                for i, tokens in enumerate(encoded.to_pylist(), start):
                    ids.append(batch.column(0).slice(i, 1))
                    parts += [tokens, end]
                    lengths.append(len(tokens) // 4 + 1)
                    held += lengths[-1]
                    if held >= CHUNK_IDS:
                        yield chunk()
                        ids, parts, lengths, held, number = [], [], [], 0, number + 1
        if held:
            yield chunk()

    (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(chunks, f"stretch int, number int, n_ids long, doc_ids array<{kind}>, lengths array<long>, " + ", ".join(f"{x} binary" for x in _PACKED))
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files: its place in the whole stream of ids and a checksum."""
    ship_package(spark)
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ["stretch", "number", "n_ids", "lengths", *_PACKED]}
                packed = unpack(row["n_ids"], *(row[x] for x in _PACKED)).astype("<u4").tobytes()
                ends = np.cumsum(np.array(row["lengths"], np.int64))
                begins = ends - row["lengths"]
                sums = [zlib.crc32(packed[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array([row["stretch"]] * n, pa.int32()), pa.array([row["number"]] * n, pa.int32()), pa.array(begins), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "stretch", "number", "inner_start", "n_tokens", "ids_crc32"],
                )

    # A chunk starts after all chunks of earlier stretches and the earlier ones of its own.
    sizes = files.select("stretch", "number", "n_ids")
    stretches = sizes.groupBy("stretch").agg(F.sum("n_ids").alias("size"))
    stretches = stretches.select("stretch", (F.sum("size").over(Window.orderBy("stretch")) - F.col("size")).alias("before"))
    inner = F.sum("n_ids").over(Window.partitionBy("stretch").orderBy("number")) - F.col("n_ids")
    places = sizes.withColumn("inner", inner).join(stretches, "stretch").select("stretch", "number", (F.col("before") + F.col("inner")).alias("chunk_start"))
    docs = files.mapInArrow(documents, f"doc_id {kind}, stretch int, number int, inner_start long, n_tokens long, ids_crc32 long")
    return docs.join(small_side(places), ["stretch", "number"]).select("doc_id", (F.col("chunk_start") + F.col("inner_start")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Writes the token files of ``docs`` to a new folder in the shared checkpoint folder and reads them back."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path)
    return read_token_files(docs.sparkSession, path)


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files."""
    return encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
