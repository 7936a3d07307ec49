"""Versioned Parquet table store with atomic publish.

Each write goes to a new version folder ``<root>/<name>/v<seq>-<id>``. Spark's output
committer writes ``_SUCCESS`` only when the whole job has committed, and readers only
see the newest version that has it, so a replaced table is never visible half-written.
Dropping a table writes a ``dropped-<seq>`` marker that hides every older version.

A write leaves earlier versions in place, so a DataFrame returned before it can still be
read. ``discard_superseded`` deletes replaced versions, and only those that this process
wrote itself; versions left by earlier runs stay for the operator's own retention policy.

Each version carries a small manifest with a fingerprint of the inputs it was built
from, so a rebuild can skip tables that are already finished from the same inputs.
"""

from __future__ import annotations

import json
import os
import re
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from haulgeo.sources.fs import FileSystem

_VERSION = re.compile(r"^v(\d{16})-([0-9a-f]{8})$")
_DROPPED = re.compile(r"^dropped-(\d{16})$")

# Version folders written by this process; only these may be deleted when superseded.
_WRITTEN: set[str] = set()
_LOCK = threading.Lock()


class TableExistsError(RuntimeError):
    pass


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    # -- layout -------------------------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        return [d for d in self.fs.list_dirs(self._table_dir(name)) if _VERSION.match(d)]

    def _drop_seq(self, name: str) -> int:
        seqs = [int(m.group(1)) for f, _, _ in self.fs.list_files(self._table_dir(name)) if (m := _DROPPED.match(os.path.basename(f)))]
        return max(seqs, default=-1)

    def _next_seq(self, name: str) -> int:
        last = max([int(_VERSION.match(v).group(1)) for v in self._versions(name)] + [self._drop_seq(name)], default=-1)
        return max(time.time_ns() // 1000, last + 1)

    def _new_version(self, name: str) -> tuple[str, str]:
        version = f"v{self._next_seq(name):016d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._table_dir(name)}/{version}"
        with _LOCK:
            _WRITTEN.add(path)
        return version, path

    def discard_superseded(self, name: str, keep: int = 1) -> None:
        """Delete versions of ``name`` that this process wrote, except the newest ``keep``.

        DataFrames that read a deleted version fail afterwards.
        """
        for version in self._versions(name)[:-keep]:
            path = f"{self._table_dir(name)}/{version}"
            if path in _WRITTEN:
                self.fs.delete(path)
                with _LOCK:
                    _WRITTEN.discard(path)

    def current_path(self, name: str) -> str | None:
        floor = self._drop_seq(name)
        for version in reversed(self._versions(name)):
            if int(_VERSION.match(version).group(1)) <= floor:
                return None
            path = f"{self._table_dir(name)}/{version}"
            if self.fs.exists(f"{path}/_SUCCESS"):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    # -- reads and writes -----------------------------------------------------------------
    def read(self, name: str, part: str | None = None) -> DataFrame:
        """The published table; for a multi-part table its ``rows`` part unless ``part`` is given."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no published version under {self.root}")
        parts = self.fs.list_dirs(path)
        if part is None and "rows" in parts:
            part = "rows"
        if part is not None:
            if part not in parts:
                raise FileNotFoundError(f"table {name} has no part {part}")
            return self.spark.read.parquet(f"{path}/{part}")
        return self.spark.read.parquet(path)

    def has_part(self, name: str, part: str) -> bool:
        path = self.current_path(name)
        return path is not None and part in self.fs.list_dirs(path)

    def write_parts(self, parts: dict[str, DataFrame], name: str, fingerprint: str | None = None) -> DataFrame:
        """Replace table ``name`` by several datasets committed together.

        Each part is written under the new version folder; the version becomes visible
        only when its own ``_SUCCESS`` marker is written after every part has committed.
        Returns the ``rows`` part (or the first part).
        """
        version, path = self._new_version(name)
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{path}/{part}")
        self._record(path, version, fingerprint)
        self.fs.write_text(f"{path}/_SUCCESS", "")
        first = "rows" if "rows" in parts else next(iter(parts))
        return self.spark.read.parquet(f"{path}/{first}")

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", fingerprint: str | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return the published table.

        ``mode`` is ``overwrite`` (replace any earlier version), ``errorifexists`` (fail
        when a version exists) or ``ignore`` (keep an existing version untouched).
        """
        if mode not in ("overwrite", "errorifexists", "ignore"):
            raise ValueError(f"unknown mode {mode}")
        if self.exists(name):
            if mode == "errorifexists":
                raise TableExistsError(f"table {name} already exists under {self.root}")
            if mode == "ignore":
                return self.read(name)
        version, path = self._new_version(name)
        df.write.mode("errorifexists").parquet(path)
        self._record(path, version, fingerprint)
        return self.spark.read.parquet(path)

    def drop(self, name: str) -> None:
        """Make table ``name`` absent: a drop marker hides every existing version."""
        if not self._versions(name):
            return
        self.fs.write_text(f"{self._table_dir(name)}/dropped-{self._next_seq(name):016d}", "")

    # -- manifest -----------------------------------------------------------------------
    def _record(self, path: str, version: str, fingerprint: str | None) -> None:
        doc = {"version": version, "fingerprint": fingerprint, "written_at": time.time()}
        self.fs.write_text(f"{path}/_manifest.json", json.dumps(doc))

    def manifest(self, name: str) -> dict | None:
        """The manifest of the published version of ``name``, if any."""
        path = self.current_path(name)
        text = self.fs.read_text(f"{path}/_manifest.json") if path else None
        return json.loads(text) if text else None

    def finished_with(self, name: str, fingerprint: str) -> bool:
        """True when the published version of ``name`` was built from inputs with ``fingerprint``."""
        doc = self.manifest(name)
        return bool(doc) and doc.get("fingerprint") == fingerprint

    def input_fingerprint(self, paths: list[str]) -> str:
        """Names, sizes and modification times of all files of the inputs, partition folders included, as one string."""
        parts = []
        for path in sorted(paths):
            files = self.fs.list_tree(path)
            if not files:
                raise FileNotFoundError(f"no input files under {path}")
            parts += [f"{file_name}:{length}:{mtime}" for file_name, length, mtime in files]
        return json.dumps(parts)
