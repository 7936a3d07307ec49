"""Bloom filters that tell which hashes may occur at all, and which may occur more than once.

The filter has a fixed number of cells, so what is sent to executors does not grow with the
data. As data outgrows it, more rows are taken for possible repeats and go the exact way:
results stay the same and only the saving shrinks. ``bits`` sets the size: 2 to the power
of ``bits`` cells, two bits each; about 10 cells a hash keep false alarms low.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulgeo.llm.words import mix

DEFAULT_BITS = 27
_SLICE_BITS = 20


def _cells(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - bits)
    return mix(hashes) >> shift, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) >> shift


def _test(packed: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (packed[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & np.uint8(1) != 0


@dataclass
class RepeatFilter:
    bits: int
    once: np.ndarray
    twice: np.ndarray

    def maybe_present(self, hashes: np.ndarray) -> np.ndarray:
        """False where a hash certainly does not occur."""
        a, b = _cells(hashes, self.bits)
        return _test(self.once, a) & _test(self.once, b)

    def maybe_repeated(self, hashes: np.ndarray) -> np.ndarray:
        """False where a hash certainly occurs at most once."""
        a, b = _cells(hashes, self.bits)
        return _test(self.twice, a) & _test(self.twice, b)


def build_repeat_filter(hashes: DataFrame, bits: int = DEFAULT_BITS) -> RepeatFilter:
    """The filter over all rows of ``hashes``, whose single column holds packed little-endian uint64 hashes.

    Tasks send the cells they touched, at most twice each, to the owner of the cell's slice;
    owners merge them into bitmaps of fixed size, which the driver joins.
    """
    slice_bits = min(_SLICE_BITS, bits)
    size = 1 << slice_bits

    def touched(batches):
        for batch in batches:
            packed = b"".join(x for x in batch.column(0).to_pylist() if x)
            if not packed:
                continue
            a, b = _cells(np.frombuffer(packed, np.uint64), bits)
            cells = np.sort(np.concatenate([a, b[b != a]]))
            keep = np.ones(len(cells), bool)
            keep[2:] = cells[2:] != cells[:-2]
            cells = cells[keep]
            owner = (cells >> np.uint64(slice_bits)).astype(np.int32)
            cuts = np.flatnonzero(np.diff(owner)) + 1
            inner = (cells & np.uint64(size - 1)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner[np.concatenate([[0], cuts])], pa.int32()), pa.array([x.tobytes() for x in np.split(inner, cuts)], pa.binary())],
                names=["slice", "cells"],
            )

    def merged(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for owner, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cells = np.frombuffer(packed, np.uint32)
                held = counts.setdefault(owner, np.zeros((2, size), bool))
                again = cells[1:][cells[1:] == cells[:-1]]
                held[1][cells[held[0][cells]]] = True
                held[1][again] = True
                held[0][cells] = True
        for owner, (once, twice) in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([owner], pa.int32()), *(pa.array([np.packbits(x, bitorder="little").tobytes()], pa.binary()) for x in (once, twice))],
                names=["slice", "once", "twice"],
            )

    slices = (
        hashes.mapInArrow(touched, "slice int, cells binary")
        .repartition("slice")
        .mapInArrow(merged, "slice int, once binary, twice binary")
    )
    once, twice = (np.zeros(max(1, (1 << bits) // 8), np.uint8) for _ in range(2))
    step = max(1, size // 8)
    for row in slices.toLocalIterator():
        at = slice(row["slice"] * step, (row["slice"] + 1) * step)
        once[at] = np.frombuffer(row["once"], np.uint8)
        twice[at] = np.frombuffer(row["twice"], np.uint8)
    return RepeatFilter(bits, once, twice)
