"""Versioned table store: atomic replace, drop markers, and deleting only its own versions."""

from __future__ import annotations

from haulgeo.runtime import scratch_path
from haulgeo.sources import store as store_module
from haulgeo.sources.store import TableExistsError, TableStore


def _versions(store, name):
    return store._versions(name)


def test_replace_drop_and_rewrite(spark):
    store = TableStore(spark, scratch_path(spark, "store"))
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    store.discard_superseded("t")
    assert len(_versions(store, "t")) == 1
    store.drop("t")
    assert not store.exists("t")
    assert store.write(spark.range(2), "t", mode="errorifexists").count() == 2
    try:
        store.write(spark.range(1), "t", mode="errorifexists")
        raise AssertionError("expected TableExistsError")
    except TableExistsError:
        pass
    assert store.write(spark.range(9), "t", mode="ignore").count() == 2


def test_versions_of_an_earlier_run_are_kept(spark):
    store = TableStore(spark, scratch_path(spark, "store"))
    store.write(spark.range(3), "t")
    # Forget what this process wrote, as a new run would.
    store_module._WRITTEN.clear()
    store.write(spark.range(4), "t")
    store.write(spark.range(5), "t")
    store.discard_superseded("t")
    assert store.read("t").count() == 5
    assert len(_versions(store, "t")) == 2
    store.drop("t")
    assert not store.exists("t")


def test_earlier_result_survives_a_later_write(spark):
    store = TableStore(spark, scratch_path(spark, "store"))
    earlier = store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert earlier.count() == 3 and store.read("t").count() == 5


def test_parts_commit_together_with_manifest(spark):
    store = TableStore(spark, scratch_path(spark, "store"))
    store.write_parts({"rows": spark.range(3), "extra": spark.range(1)}, "p", fingerprint="abc")
    assert store.read("p").count() == 3 and store.read("p", part="extra").count() == 1
    assert store.finished_with("p", "abc") and not store.finished_with("p", "other")
