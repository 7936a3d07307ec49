"""Shared state of one job run: where inputs live, where tables go, and reused intermediates."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from haulgeo.runtime import checkpoint_dir, cut_lineage, warehouse_dir
from haulgeo.sources.store import TableStore
from haulgeo.sources.tables import read_input, read_tab


class JobContext:
    """Inputs under ``source_dir``, outputs in a :class:`TableStore`.

    ``memo`` keeps an intermediate that several steps of the same run reuse (for example
    the fact table feeding both territory and region steps), so it is planned once.
    """

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.store = store or TableStore(spark, warehouse_dir(spark))
        self._memo: dict[str, Any] = {}

    def tab(self, name: str) -> DataFrame:
        return read_tab(self.spark, self.source_dir, name)

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.source_dir, name)

    def memo(self, key: str, build: Callable[[], Any]) -> Any:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def persisted(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Memoised and checkpointed: for intermediates read by several later stages.

        The intermediate is written to the shared checkpoint folder, which cuts its lineage,
        so later plans stay small and a lost executor rereads it instead of starting from the
        raw inputs.
        """
        checkpoint_dir(self.spark)
        return self.memo(key, lambda: cut_lineage(build()))
