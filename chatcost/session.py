"""Spark session settings the engine relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for timestamp_ntz arithmetic,
# adaptive execution to coalesce small shuffles and split skewed join
# partitions at run time, and no web UI.
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Split a hot key's join even where the grouping after it then needs a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    # No broadcast on estimated sizes: a join side is broadcast either after a
    # row count (broadcast_if_small) or by adaptive execution once the measured
    # shuffle output of that side is under the limit.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Stored tables are read as explicit lists of partition folders; list them
    # on the driver up to this many paths instead of launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Don't look up the caller's line for every column expression: it slows down the planning of small daily jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "chatcost", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the engine."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(ENGINE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for k, v in ENGINE_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            # Some settings are static once the session exists; they were
            # either given at start-up or keep Spark's default.
            pass


@contextmanager
def shuffles_for(spark: SparkSession, rows: int, rows_per_task: int) -> Iterator[None]:
    """Queries that run in this block shuffle into a partition for each so many rows, or into the session's number if that is more.

    So a task's share stays the same as tables grow. Adaptive execution still joins small partitions, up to 16 MB.
    """
    name, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {k: spark.conf.get(k) for k in (name, size)}
    spark.conf.set(name, str(max(int(before[name]), -(-rows // rows_per_task))))
    spark.conf.set(size, "16MB")
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts live under it, so that a
    lost executor never takes state with it. When the setting is unset and the
    session runs in local mode (tests, a laptop), a fresh folder is created and
    registered; on a cluster an unset setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
        root = tempfile.mkdtemp(prefix="chatcost-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder of its own for one run of a stateful job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/chatcost/{label}-{uuid.uuid4().hex[:12]}"


def raw_path(folder: str, table: str) -> str:
    """Path of one raw table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{table}.parquet")
