"""Near-duplicate join on word shingles through parity sketches.

Two texts link when their sets of five-word shingles have a Jaccard similarity of at least
0.8. Such sets differ in few shingles, which bounds everything below:

1. Each set is cut by hash into blocks, and each block is the XOR of its shingle hashes. A
   shingle that only one text has changes one block at most, so the number of blocks that
   differ never exceeds the symmetric difference. By the pigeonhole principle two linked
   texts share one of their first ``difference + 1`` blocks in any common order. Texts are
   joined on these blocks within their size band (a power of two, with the next one near
   its edge). No linked pair is missed.
2. Candidates are filtered by a parity sketch of 1,024 bits per text, whose Hamming distance
   is a lower bound of the symmetric difference.
3. The rest are compared exactly on their whole texts.

Texts with equal shingle sets are one node from the start. Groups of copies are joined in rounds.
Each round compares a text with one other at most that shares a block with it. In the first round that is the
likeliest original; later it is a text of the largest component in the block, for texts that are not in it yet.
So a group of n copies costs n comparisons a round, not all pairs. After some rounds, the pairs across
components that the sketches still allow are compared, which makes the components exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyforge.llm.rows import packed
from surveyforge.llm.words import mix, shingle_sets
from surveyforge.operators.components import connected_components, joined_components
from surveyforge.session import drop_scratch, scratch_table, shuffle_partitions

SKETCH_LONGS = 16
#: Rounds in which each text is compared with one other before the remaining pairs are.
ROUNDS = 3
#: Entries that a task gathers before it writes them out by bucket.
BUFFER = 1 << 20


def shingle_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``mark`` (hash of the text), ``n`` (set size), ``node`` (fingerprint of the set) and ``sketch`` per row."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, node = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            sketch = np.zeros((len(batch), SKETCH_LONGS * 64), np.uint8)
            for i, shingles in enumerate(shingle_sets(batch.column(1))):
                n[i], node[i] = len(shingles), fingerprint(shingles)
                places = (shingles & np.uint64(SKETCH_LONGS * 64 - 1)).astype(np.int64)
                sketch[i] = np.bincount(places, minlength=SKETCH_LONGS * 64) & 1
            bits = np.packbits(sketch, axis=1).view(np.int64).ravel()
            ends = np.arange(0, len(bits) + 1, SKETCH_LONGS, dtype=np.int32)
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(n), pa.array(node), pa.ListArray.from_arrays(pa.array(ends), pa.array(bits))],
                ["doc", "mark", "n", "node", "sketch"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, F.xxhash64(text_col)).mapInArrow(profile, f"doc {kind}, mark long, n long, node long, sketch array<long>")


def fingerprint(shingles: np.ndarray) -> np.int64:
    """One 64-bit value for a set of hashes."""
    return mix(np.array([np.add.reduce(mix(shingles)) ^ np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted hash sets have a Jaccard similarity of ``percent`` or more."""
    both = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
    return bool(both) and 100 * both >= percent * (len(a) + len(b) - both)


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of one set: its first blocks, in its own size band and perhaps the next."""
    n, keys = len(shingles), []
    if not n:
        return np.zeros(0, np.uint64)
    most = n * (100 - percent) // percent  # the largest symmetric difference to any partner
    band = n.bit_length() - 1
    for level in (band, band + 1) if 100 * n >= percent << (band + 1) else (band,):
        blocks = np.uint64(max(64, (2 << level) // 3))
        place = ((shingles >> np.uint64(32)) * blocks) >> np.uint64(32)  # rises with the sorted hashes
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        held = np.diff(np.append(first, n)).astype(np.uint64)
        key = mix(np.bitwise_xor.reduceat(shingles, first) ^ mix(place[first] + np.uint64(level << 40)))
        # Fullest blocks first, as few unlike texts share those. Equal blocks are equally full.
        order = (np.uint64(255) - np.minimum(held, np.uint64(255)) << np.uint64(56)) | (key >> np.uint64(8))
        keys.append(key[np.argsort(order)[:most + 1]])
    return np.concatenate(keys)


def _shared_blocks(docs: DataFrame, text_col: str, percent: int) -> DataFrame:
    """``key``, ``hub`` and ``node`` for each node of a block that several nodes share."""
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    schema = "bucket int, keys binary, nodes binary, hubs binary"

    def packed(keys: np.ndarray, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        fresh = new | np.concatenate([[True], nodes[1:] != nodes[:-1]])
        keys, nodes, new = keys[fresh], nodes[fresh], new[fresh]
        # A key leaves this task once, with its smallest node; the others are tied to that here.
        hubs = nodes[np.flatnonzero(new)[np.cumsum(new) - 1]]
        rows = []
        for own, chosen in ((True, new), (False, ~new)):
            k, v, h = keys[chosen], nodes[chosen], hubs[chosen]
            bucket = (k % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            k, v, h, bucket = k[order], v[order], h[order], bucket[order]
            cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(k) else [0]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                rows.append((int(bucket[a]), k[a:b].tobytes(), v[a:b].tobytes(), b"" if own else h[a:b].tobytes()))
        yield pa.record_batch(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
            ["bucket", "keys", "nodes", "hubs"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, held = [], [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0)):
                keys.append(block_keys(shingles, percent))
                nodes.append(np.full(len(keys[-1]), fingerprint(shingles)))
                held += len(keys[-1])
                if held >= BUFFER:
                    yield from packed(np.concatenate(keys), np.concatenate(nodes))
                    keys, nodes, held = [], [], 0
        if held:
            yield from packed(np.concatenate(keys), np.concatenate(nodes))

    def shared(table: pa.Table) -> pa.Table:
        out = []
        keys, nodes = [], []
        for k, v, h in zip(*(table.column(c).to_pylist() for c in ("keys", "nodes", "hubs")), strict=True):
            if h:
                out.append([np.frombuffer(x, np.int64) for x in (k, h, v)])
            else:
                keys.append(np.frombuffer(k, np.int64))
                nodes.append(np.frombuffer(v, np.int64))
        if keys:
            keys, nodes = np.concatenate(keys), np.concatenate(nodes)
            order = np.lexsort((nodes, keys))
            keys, nodes = keys[order], nodes[order]
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            start = np.flatnonzero(new)[np.cumsum(new) - 1]
            several = (np.append(new[1:], True) & new) == 0
            out.append([keys[several], nodes[start][several], nodes[several]])
        out = [np.concatenate([x[i] for x in out]) if out else np.zeros(0, np.int64) for i in range(3)]
        return pa.table({"key": out[0], "hub": out[1], "node": out[2]})

    return (docs.select(text_col).mapInArrow(blocks, schema)
            .groupBy("bucket").applyInArrow(shared, "key long, hub long, node long"))


def _compared(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Those of the node pairs ``a``, ``b`` whose whole texts link."""
    text = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    need = pairs.join(nodes.select(F.col("node").alias("b"), F.col("doc").alias("doc_b")), "b")
    need = need.join(nodes.select(F.col("node").alias("a"), F.col("doc").alias("doc_a")), "a")
    need = need.join(text.select(F.col("doc").alias("doc_b"), F.col("text").alias("text_b")), "doc_b")
    need = need.join(text.select(F.col("doc").alias("doc_a"), F.col("text").alias("text_a")), "doc_a")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            keep = np.zeros(len(batch), bool)
            for i, right in enumerate(shingle_sets(batch.column(3))):
                if a[i] != last:
                    last, left = a[i], next(shingle_sets(batch.column(2).slice(i, 1)))
                # An id may stand for several texts; only the pair's own texts count.
                keep[i] = fingerprint(left) == a[i] and fingerprint(right) == b[i] and linked(left, right, percent)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return need.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per input row: the id, ``n_shingles``, ``component_id``, ``text_hash`` and ``component_key``.

    ``component_id`` is the smallest id reachable through links, the row's own included. Where an id
    has several texts, only ``component_key`` tells their components apart. A null
    or empty text, or one of white space only, has no shingles and links with nothing. Repeated
    rows and equal texts stay as rows of one component. A row with a null id takes part; its
    component has the smallest id that is not null. Other columns are ignored. An empty table
    gives no rows.
    """
    profiles = scratch_table(shingle_profiles(docs, id_col, text_col))
    nodes = scratch_table(profiles.where("n > 0").groupBy("node").agg(
        F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))
    shared = _shared_blocks(docs, text_col, percent)
    members = scratch_table(shared.select("key", F.explode(F.array("hub", "node")).alias("node")).distinct())

    def near(a: str, b: str) -> str:
        distance = f"aggregate(zip_with({a}.sketch, {b}.sketch, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
        return (f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) AND "
                f"{100 + percent} * {distance} <= {100 - percent} * ({a}.n + {b}.n)")

    def compared(pairs: DataFrame) -> DataFrame:
        """Linked pairs among the candidates ``a``, ``b`` of a round; each ``b`` is compared with the allowed ``a`` of the highest ``place``."""
        allowed = pairs.distinct().join(nodes.alias("x"), F.expr("a = x.node")).join(nodes.alias("y"), F.expr("b = y.node")).where(near("x", "y"))
        best = allowed.groupBy("b").agg(F.max(F.struct("place", "a"))["a"].alias("a")).select("a", "b")
        return scratch_table(_compared(best, nodes, docs, id_col, text_col, percent))

    def apart(blocks: DataFrame, joined: DataFrame) -> DataFrame:
        """``key``, ``node`` and ``component`` of the blocks whose texts are in several components."""
        labelled = blocks.select("key", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        several = labelled.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
        return scratch_table(labelled.join(several.select("key"), "key", "left_semi").select("key", "node", "component"))

    # Texts that share many blocks meet in a sixteenth of them as well. The text that shares most
    # blocks is the likeliest original of a group of copies, so it comes first in the first round.
    spread = members.groupBy("node").agg(F.count(F.lit(1)).alias("place"))
    some = scratch_table(members.where("key % 16 = 0").join(spread, "node"))
    first = some.groupBy("key").agg(F.max(F.struct("place", "node")).alias("first"))
    joined = scratch_table(connected_components(compared(some.join(first, "key").where("node <> first.node").select(
        F.col("first.node").alias("a"), F.col("node").alias("b"), F.col("first.place").alias("place"))), "a", "b"))

    # In each block that is still apart, texts outside its largest component meet one text of that.
    open_ = apart(members, joined)
    drop_scratch(members, some)
    for turn in range(1, ROUNDS):
        groups = open_.groupBy("key", "component").agg(
            F.count(F.lit(1)).alias("place"), F.max(F.struct(F.xxhash64("node", "key", F.lit(turn)), "node"))["node"].alias("node"))
        first = groups.groupBy("key").agg(F.max(F.struct("place", "component", "node")).alias("first"))
        found = compared(open_.join(first, "key").where("component <> first.component").select(
            F.col("first.node").alias("a"), F.col("node").alias("b"), F.col("first.place").alias("place")))
        if found.isEmpty():
            break
        joined = scratch_table(joined_components(joined, found, "a", "b"))
        last, open_ = open_, apart(open_, joined)
        drop_scratch(last)

    # Every pair across components that the sketches allow.
    left = scratch_table(open_.join(nodes, "node"))
    rest = (left.alias("x").join(left.alias("y"), F.expr(
        f"x.key = y.key AND x.node < y.node AND x.component <> y.component AND {near('x', 'y')}"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    more = scratch_table(_compared(rest, nodes, docs, id_col, text_col, percent))
    drop_scratch(open_, left, nodes)
    if not more.isEmpty():
        joined = joined_components(joined, more, "a", "b")

    own = profiles.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = own.where("n > 0").groupBy("component").agg(F.min("doc").alias("least"))
    return own.join(least, "component", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc")).alias("component_id"), F.col("mark").alias("text_hash"),
        F.col("component").alias("component_key"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: that with the smallest id.

    Rows without any word stay, each id once. All columns stay.
    """
    found = jaccard_components(docs, id_col, text_col, percent)
    first = found.where("n_shingles > 0").groupBy("component_key").agg(
        F.min(F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.col("text_hash").alias("mark"))).alias("kept"))
    kept = first.select("kept.id", "kept.mark").union(
        found.where("n_shingles = 0").select(id_col, "text_hash").distinct()).select(
        F.col("id").alias("kept_id"), F.col("mark").alias("kept_mark"))
    rows = packed(docs, F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_mark"))
    same = F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_mark") == F.col("kept_mark"))
    return rows.join(kept, same).dropDuplicates(["own_id", "own_mark"]).select("row.*")
