"""Texts of large batches are worked on a few megabytes at a time."""

import tracemalloc

import numpy as np
import pyarrow as pa

from haulgeo.llm.quality import _count


def test_counting_grams_of_a_large_batch_takes_bounded_memory():
    # Made up for the test.
    texts = [b"all work and no play %d " % i * 400 for i in range(800)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(np.zeros(len(texts), bool))], names=["text", "second"])
    tracemalloc.start()
    counted = sum(sum(part.column("n").to_pylist()) for part in _count([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == sum(map(len, texts)) > 7_500_000
    assert peak < 180_000_000
