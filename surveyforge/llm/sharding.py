"""Stratified shards: every shard is a small picture of the whole mixture.

Rows are shuffled by a seeded hash and ranked within their source. A row's rank divided by the
size of its source says how far through the source it stands. Sorted by that fraction, the
sources interleave in proportion, so equal cuts of the order match the mixture.

No source is ranked in one task: rows fall into cells by hash (and later by fraction), each cell
is ranked on its own, and a running sum of the cells' counts gives the place of each cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyforge.session import scratch_table, shuffle_partitions


def assign_shards(rows: DataFrame, shards: int = 16, source: str = "source", seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place there, gapless from 0).

    Shard sizes differ by one row at most. The order depends on the seed and the rows' own
    values only, so the same rows get the same shards however they are stored; rows that are
    equal in every column are interchangeable. A null source is a source of its own. An empty
    table gives no rows. Pass the columns that identify a row rather than long texts, as all of
    them are sorted; own columns called ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    whole = F.struct(*kept)
    drawn = scratch_table(rows.select(whole.alias("row"), F.col(source).alias("source"),
                                      F.xxhash64(F.lit(seed), *kept).alias("draw")))
    cells = 64 * shuffle_partitions(rows.sparkSession)
    ranked = _placed(drawn, F.pmod("draw", F.lit(cells)), ["source"], ["draw", "row"])
    spread = ranked.select("row", "source", "draw", ((F.col("place") + 0.5) / F.col("total")).alias("through"))
    placed = _placed(spread, F.floor(F.col("through") * cells), [], ["through", "draw", "row"])
    return placed.withColumn("shard", F.expr(f"cast(place * {shards} div total as int)")).select(
        "row.*", "shard", F.expr(f"place - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def _placed(rows: DataFrame, cell: Column, within: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0, by cell and then ``order``) and ``total``, per value of ``within``."""
    rows = rows.withColumn("cell", cell)
    counts = rows.groupBy(*within, "cell").agg(F.count(F.lit(1)).alias("held"))
    group = Window.partitionBy(*within)
    before = F.sum("held").over(group.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(*[F.col(c).alias(f"at_{c}") for c in (*within, "cell")],
                           F.coalesce(before, F.lit(0)).alias("start"), F.sum("held").over(group).alias("total"))
    same = F.lit(True)
    for c in (*within, "cell"):
        same = same & F.col(c).eqNullSafe(F.col(f"at_{c}"))
    rank = F.row_number().over(Window.partitionBy(*within, "cell").orderBy(*order))
    return rows.withColumn("rank", rank).join(starts, same).withColumn("place", F.col("start") + F.col("rank") - 1)


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", shards: int = 16, source: str = "source") -> None:
    """Write whole rows to ``path``, a folder per shard. ``key`` must be unique."""
    placed = assign_shards(docs.select(key, source), shards, source).select(key, "shard", "slot")
    (docs.join(placed, key).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
