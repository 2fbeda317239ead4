"""Shared working folders for written intermediate tables and stream progress.

Jobs that write tables of their own (round trips, merges, stream sinks and
their checkpoints) place them under the cluster's checkpoint folder, read from
the session: ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``.
That folder is shared storage on a cluster, so every executor sees the files
and they survive the loss of any one executor. Only when neither is set does
the job name one itself, under the session's warehouse folder.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import SparkSession

_SUBFOLDER = "reviewmart-work"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. When the session names none, one under
    the warehouse folder is set, since ``DataFrame.checkpoint`` needs it."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = f"{warehouse.rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{_SUBFOLDER}/{purpose}-{uuid.uuid4().hex}"


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that nothing refers to any more.

    It does so when the driver collects garbage, which a long job with a large
    heap may put off until disks are full. Call it after a checkpoint, when the
    tables before it are out of scope."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


#: Table folders that this process wrote, and so may remove.
_written_here: set[str] = set()


def record_written(path: str) -> str:
    _written_here.add(path)
    return path


def remove_written(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this process wrote it; whether it is gone."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path in _written_here and storage.exists(folder):
        storage.delete(folder, True)
    return not storage.exists(folder)
