"""Exact copies against a plain grouping, on texts made up for the test."""

import hashlib
from collections import defaultdict

import pytest

from haulgeo.llm.exact_dedup import drop_exact_copies, label_exact_copies

ROWS = [(1, "a b", "x"), (2, "a b", "y"), (3, "", "x"), (4, None, None), (5, "A b", "x"), (6, "long " * 30000, "x"), (7, "long " * 30000, "y"), (8, "a  b", "x"), (None, "a b", "z"), (9, "only", None), (9, "only", None)]


@pytest.mark.parametrize("filter_bits", [8, 20])
def test_labels_match_a_plain_grouping(spark, filter_bits):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keep_id string")
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[text or ""].append(doc_id)
    got = label_exact_copies(docs, filter_bits).collect()
    assert len(got) == len(ROWS)
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows = [r for r in got if r["text_sha256"] == digest]
        keep = max(i for i in ids if i is not None)
        assert sorted(r["doc_id"] or 0 for r in rows) == sorted(i or 0 for i in ids)
        assert {(r["keep_id"], r["group_size"]) for r in rows} == {(keep, len(ids))}
        assert [r["doc_id"] for r in rows if r["kept"]] == [keep]


def test_dropping_keeps_all_columns_and_the_last_row_of_each_text(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keep_id string")
    kept = drop_exact_copies(docs, 16)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5, 7, 8, 9]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert label_exact_copies(docs).count() == 0
    assert drop_exact_copies(docs).count() == 0
