"""Warehouse state shared by the reports of one Spark application.

Building the normalised tables runs a few checkpointing jobs. Reports over the
same input folder reuse the checkpointed state instead of rebuilding it, the way
a team would query loaded tables rather than reload them per report. A changed
input file makes the next report build the state anew.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

_CACHE: dict[tuple, Any] = {}


def _key(kind: str, spark: SparkSession, tables_dir: str) -> tuple:
    return kind, spark.sparkContext.applicationId, tables_dir, _content(spark, tables_dir)


def _content(spark: SparkSession, tables_dir: str) -> int:
    """Changes with the names, sizes and times of the tables' files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0
    files, seen = fs.listFiles(path, True), []
    while files.hasNext():
        f = files.next()
        seen.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(seen)))


def memo(kind: str, spark: SparkSession, tables_dir: str, build: Callable[[], Any]) -> Any:
    """Return the state ``kind`` for ``tables_dir``, building it once per application."""
    key = _key(kind, spark, tables_dir)
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def peek(kind: str, spark: SparkSession, tables_dir: str) -> Any:
    """The state ``kind`` if it was already built for ``tables_dir``, else None."""
    return _CACHE.get(_key(kind, spark, tables_dir))


def clear() -> None:
    """Forget all built state (the checkpoint files stay with the application)."""
    _CACHE.clear()
