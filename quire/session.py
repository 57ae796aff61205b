"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def make_session(master: str = "local[*]", shuffle_partitions: int = 8,
                 app_name: str = "quire", extra: dict | None = None,
                 stream_state_on_disk: bool = False) -> SparkSession:
    """Build (or reuse) a session with AQE, UTC time and no web UI.

    ``stream_state_on_disk`` keeps streaming state in RocksDB: use it for
    streams over large inputs, whose state grows with the rows seen. It
    costs a store commit per state partition and micro-batch, so small
    local runs are faster without it."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("QUIRE_DRIVER_MEMORY", "8g"))
    )
    if stream_state_on_disk:
        # Stream state (one row per seen sheet row or node) grows with the
        # data: keep it in RocksDB on local disk rather than on the heap.
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. When
    it is unset and the session runs in local mode (one machine), a private
    temporary folder is registered instead; on a cluster an unset setting is
    an error rather than a silent fallback to machine-local disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="quire-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """A frame that several steps need, worked out once and read from the shared work folder."""
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def python_filesystem(path: str):
    """``(filesystem, path)`` for writing from Python code in tasks: a URI
    with a scheme goes through ``pyarrow.fs`` (HDFS, S3, GCS...), a plain or
    ``file:`` path is local."""
    from pyarrow import fs as pafs
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path
