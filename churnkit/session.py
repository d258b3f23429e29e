"""Spark session settings and the shared work folder of the jobs.

Jobs that persist results (KPI tables, models, streaming state) write below
the folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode
session without that setting gets a fresh private folder, which is what unit
tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(app_name: str = "churnkit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs assume.

    UTC session time zone (load timestamps are compared by UTC date), adaptive
    query execution with skew-join handling, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (request ids, per-day and per-hour counts) lives in
        # RocksDB with changelog checkpoints, so large state is not held on the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Root folder for persisted job output.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  In
    local mode with neither set, a new private folder is made and registered
    as the checkpoint folder; on a cluster that case is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.getCheckpointDir() and sc.applicationId not in _LOCAL_WORK_DIRS:
        # The context's own folder is new for every application; its parent is the one set.
        return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = sc.applicationId
    if key not in _LOCAL_WORK_DIRS:
        folder = tempfile.mkdtemp(prefix="churnkit-")
        sc.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
        _LOCAL_WORK_DIRS[key] = folder
    return _LOCAL_WORK_DIRS[key]


def dataset_tag(source_dir: str) -> str:
    """Short stable tag naming one source folder inside the work folder.

    A location with a scheme (``hdfs://``, ``s3a://``) is taken as it stands, so the tag does
    not depend on the directory a program starts in.
    """
    full = source_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", source_dir) else os.path.abspath(source_dir)
    full = full.rstrip("/")
    name = os.path.basename(full) or "source"
    digest = hashlib.sha1(full.encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def job_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder of one job's output for one source folder."""
    return "/".join([work_dir(spark), dataset_tag(source_dir), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; storage errors are raised, not taken for absence."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of a file or folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(target).getLength()
