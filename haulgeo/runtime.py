"""Session-level helpers: shipping the package to Python workers and finding shared folders."""

from __future__ import annotations

import io
import os
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_LOCK = threading.Lock()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``).

    Iterative jobs cut lineage by writing intermediate tables to this folder.
    If the SparkContext already has a checkpoint folder it is used as is; otherwise the
    session setting is applied. Only when neither is set does the library fall back to a
    ``_checkpoints`` folder inside the session's table warehouse, which the cluster shares.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_dir(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for job-owned intermediate output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/haulgeo-{label}-{uuid.uuid4().hex[:12]}"


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table warehouse folder, where output tables are written."""
    return spark.conf.get("spark.sql.warehouse.dir")


def ship_package(spark: SparkSession) -> None:
    """Make ``haulgeo`` importable on Python workers (pandas UDFs refer to it by name).

    The package is zipped in memory, written once per application under the shared
    checkpoint folder and registered with ``addPyFile``, which distributes it to executors.
    """
    from haulgeo.sources.fs import FileSystem

    sc = spark.sparkContext
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(root, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        target = scratch_path(spark, "pyfiles") + "/haulgeo.zip"
        FileSystem(spark).write_bytes(target, buf.getvalue())
        sc.addPyFile(target)
        _SHIPPED.add(key)


def cut_lineage(df):
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Later plans stay small, and a lost executor costs a reread instead of a recomputation.
    Small results end up in few files, so loops over small tables run few tasks a round, and
    Spark knows each table's real size when it plans joins.
    """
    path = scratch_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df, *keys: str, per_core: int = 2):
    """Hash-partition ``df`` by ``keys`` into ``per_core`` times as many partitions as the cluster has cores.

    Used before compute-heavy Python stages (polygon preparation, overlay, Voronoi cells,
    corridor shortest paths) whose inputs are small in bytes: a small file is one split,
    and adaptive execution coalesces small shuffles into few partitions, either of which
    would leave the work to a handful of tasks. An explicit partition count is kept as is.
    """
    n = max(int(df.sparkSession.sparkContext.defaultParallelism), 1) * per_core
    return df.repartition(n, *keys)
