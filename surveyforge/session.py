"""Session-level helpers: table loading, checkpoint location and tables written once.

Every job receives the caller's ``SparkSession`` and never relies on builder-time
settings, so these helpers read what they need from the live session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Folders that ``scratch_table`` has made, by the table that reads them.
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` (or the context's checkpoint directory) wins. Only a
    local-mode session without either gets a fresh temporary folder; on a cluster
    a machine-local folder would lose checkpoints with the executor, so the
    setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        configured = tempfile.mkdtemp(prefix="surveyforge-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    The input is cached while it is checkpointed: writing the checkpoint is a
    second job over the same rows, which would otherwise recompute them.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist(blocking=False)


def scratch_table(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet into the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, survives lost executors, takes less room and lets
    later steps read single columns. The folder belongs to the application's checkpoints. With ``split_by``, the last column of ``df``,
    steps that want one of its values read only the rows that have it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    (df.hint("rebalance", split_by).write.partitionBy(split_by) if split_by else df.write).parquet(path, compression="zstd")
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _scratch_folders[table] = path
    return table


def drop_scratch(*tables: DataFrame) -> None:
    """Delete the files of scratch tables once all that reads them has been written; other tables stay as they are."""
    for table in tables:
        path = _scratch_folders.pop(table, None)
        if path:
            jvm = table.sparkSession.sparkContext._jvm
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """Partition count for explicit repartitions: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def side_by_side(*jobs: Callable[[], Any]) -> list[Any]:
    """Results of independent steps that Spark may work on at the same time; the first error is raised."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(job) for job in jobs]]
