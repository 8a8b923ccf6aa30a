"""Surrogate keys and key constraints for Parquet tables, which have neither.

``assign_ids`` numbers rows 1, 2, ... in a total order without funnelling the
data through one task: rows are range-partitioned on the order, sorted within
each partition, written once so the partitioning is fixed, and each partition's
position is shifted by the sizes of the partitions before it (one count per
partition comes back to the driver).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from surveyforge.session import scratch_table, shuffle_partitions

_POS = "__pos"
_PART = "__part"
_FEW_ROWS = 20_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def assign_ids(df: DataFrame, order: Sequence[str | Column], id_col: str, start: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + the row's 1-based rank in ``order``.

    ``order`` must be a total order over ``df`` (a key) for the ids to be deterministic. The input
    is written once, as it is usually an aggregate over a large table. The result is safe to reuse
    across actions and survives lost executors. Few rows are numbered in one task, without further jobs.
    """
    seen = Observation()
    rows = scratch_table(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    if partitions is None and seen.get["rows"] <= _FEW_ROWS:
        return rows.withColumn(id_col, F.row_number().over(Window.orderBy(*order)) + F.lit(start).cast("long"))
    n = partitions or shuffle_partitions(df.sparkSession)
    return number_rows(rows.repartitionByRange(n, *order).sortWithinPartitions(*order), id_col, start)


def number_rows(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1, 2, ... in the order of ``df``'s partitions and rows, without a shuffle."""
    rows = scratch_table(df.withColumn(_POS, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_POS), _LOCAL_BITS)
    # One count per partition comes back to the driver: bounded by the partition count.
    offsets, running = [], start
    for p, c in sorted((r[0], r[1]) for r in rows.groupBy(part.alias(_PART)).count().collect()):
        offsets.append((p, running))
        running += c
    offsets_df = df.sparkSession.createDataFrame(offsets, f"{_PART} long, __offset long")
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return rows.join(F.broadcast(offsets_df), part == F.col(_PART)).withColumn(
        id_col, F.col("__offset") + local + F.lit(1)).drop(_POS, _PART, "__offset")


def max_value(df: DataFrame, col: str) -> int:
    """Largest value of an integer column, 0 for an empty table (one row to the driver)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def primary_key_violation_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``violations``: rows with a null key part or a repeated key.

    Aggregates per key first (map-side combined), so a hot key costs one row.
    """
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(any_null | (F.col("n") > 1), F.col("n"))), F.lit(0)).cast("long").alias("violations")
    )


def foreign_key_violation_count(child: DataFrame, parent: DataFrame, child_keys: Sequence[str],
                                parent_keys: Sequence[str] | None = None) -> DataFrame:
    """One row, ``violations``: child rows whose key has no parent row (null keys count too)."""
    parent_keys = list(parent_keys or child_keys)
    p = parent.select(*[F.col(pk).alias(f"__p{i}") for i, pk in enumerate(parent_keys)])
    cond = None
    for i, ck in enumerate(child_keys):
        c = F.col(ck) == F.col(f"__p{i}")
        cond = c if cond is None else (cond & c)
    orphans = child.select(*child_keys).join(p, cond, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations"))
