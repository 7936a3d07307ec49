"""Word splitting, word hashes and hashes of word windows for Arrow batches of texts.

Texts are handled as UTF-8 bytes. All functions are exact on any text; one text must fit
in a Python worker's memory several times over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_bytes(text: str | Column) -> Column:
    """A text column as UTF-8 bytes; null is the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def size_groups(sizes: list[int], max_size: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items of about ``max_size`` together; a larger item is a range of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > max_size:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def split_groups(texts: list[bytes], max_bytes: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``max_bytes`` together; a longer text is a range of its own."""
    return size_groups([len(t) for t in texts], max_bytes)


def text_parts(batch: pa.RecordBatch, max_bytes: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of ``batch`` of about ``max_bytes`` of text with their texts, so that only one slice's texts are copied at a time."""
    for start, end in size_groups(pc.binary_length(batch.column("text")).to_pylist(), max_bytes):
        part = batch.slice(start, end - start)
        yield part, part.column("text").to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WindowHasher:
    """Hashes of all windows of consecutive words, whatever their length, from one running sum.

    A window's hash is the sum of its word hashes times the powers of an odd step, brought
    back to power 0, so equal windows have equal hashes at any position.
    """

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        powers = np.cumprod(np.full(n, _STEP, np.uint64))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
        self._back = np.cumprod(np.full(n, _UNSTEP, np.uint64))

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self._sums[starts + length] - self._sums[starts]) * self._back[starts])
