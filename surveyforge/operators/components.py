"""Connected components of an undirected graph given as edges.

Alternates two star steps until no edge changes. The large-star step hangs every larger
neighbour of a node on the node's smallest neighbour; the small-star step does the same for
the smaller ones. Long chains shrink by a constant factor each time, so the number of rounds
grows with the logarithm of the graph, not with its diameter. Each step is an aggregate with
map-side combining and a join on the node, which adaptive execution splits for a node with
very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from surveyforge.session import drop_scratch, scratch_table


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of an edge.

    Null ends are ignored; self-loops keep their node as a component of its own. An empty
    input gives an empty result.
    """
    ends = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    loops = ends.where("u = v").select("u", "v")
    links = ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links, before = _settled(links)
    while True:
        last = links
        links, after = _settled(_small_star(_large_star(last)))
        drop_scratch(last)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("u"), "v").union(loops)
    return links.union(roots).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def joined_components(components: DataFrame, edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``components`` (``node``, ``component``) after further ``edges``, of which only those between components are worked on."""
    for end in (src, dst):
        own = components.select(F.col("node").alias(end), F.col("component").alias("own"))
        edges = edges.join(own, end, "left").withColumn(end, F.coalesce("own", end)).drop("own")
    merged = scratch_table(connected_components(edges, src, dst))
    moved = components.join(merged.select(F.col("node").alias("component"), F.col("component").alias("into")), "component", "left")
    return moved.select("node", F.coalesce("into", "component").alias("component")).union(
        merged.join(components, "node", "left_anti"))


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The written edges and a checksum of them, taken while they are written."""
    seen = Observation()
    mark = F.xxhash64("u", "v")
    table = scratch_table(links.observe(
        seen, F.count(F.lit(1)).alias("n"), F.sum(mark.cast("decimal(20,0)")).alias("s"), F.bit_xor(mark).alias("x")))
    got = seen.get
    return table, (got["n"], got["s"], got["x"])


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u <> v").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
