"""Session helpers: building a session and finding the shared work folder.

Jobs that save tables between steps (the weekly extract, the metrics
checkpoint, streaming state) write below the folder the cluster names in
``spark.checkpoint.dir``, which must be on storage every executor can reach.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Rows that one task of a shuffle groups or joins in memory.
ROWS_PER_TASK = 250_000

# Work folders made by the job under way; None outside of such jobs.
_work_dirs: ContextVar[list | None] = ContextVar("work_dirs", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "optiscore", driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC)."""
    return (SparkSession.builder.master(master).appName(app_name)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.driver.memory", driver_memory)
            .getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a temporary one for local sessions."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="optiscore-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path on any storage that Spark reads is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    made = _work_dirs.get()
    if made is not None:
        made.append((spark, path))
    return path


@contextmanager
def temporary_work_dirs():
    """Remove the work folders made in this block, or decorated function, at its end.

    For jobs whose results are written elsewhere by then: DataFrames that still
    read one of these folders cannot be used afterwards.
    """
    made: list = []
    token = _work_dirs.set(made)
    try:
        yield
    finally:
        _work_dirs.reset(token)
        for spark, path in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """How many partitions to shuffle ``rows`` rows into, so that a task's memory stays bounded.

    By itself Spark merges partitions by their compressed size, which narrow rows
    outgrow many times once they are grouped.  Small tables get fewer, up to one a core.
    """
    return 1 + max(rows // ROWS_PER_TASK, min(spark.sparkContext.defaultParallelism, rows // 10_000))


def materialize(df, name: str = "stage"):
    """Cut a long lineage: write df as Parquet below the shared checkpoint folder
    and read it back.

    The written table survives the loss of the executors that computed it, so
    a failed later stage never recomputes the upstream plan; later stages plan
    against a short, column-pruned scan with real size statistics (which is
    what lets adaptive execution pick broadcast joins for small results).  A
    single write job replaces ``checkpoint()``, which evaluates an unpersisted
    plan twice (once to count, once to save).
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
