"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs after learned rotations, which turn the data until the
signs lose least. Codes are cut into substrings and each substring is indexed. If two codes
differ in at most ``radius`` bits, some substring differs in at most ``radius / substrings`` of
them, so probing the buckets near each substring of a query meets every code within the
radius. Those are ranked by their exact cosine.

The index is split into blocks of rows, and queries into blocks too, so a task holds one block
of each. Rotations and radius are fitted on a bounded sample of different vectors; every row is
indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyforge.llm.vectors import matrix, sample_directions, unit, usable
from surveyforge.session import scratch_table

CODE_BITS = 256
BYTE_BITS = np.array([bin(x).count("1") for x in range(256)])


def learn_rotations(sample: np.ndarray, bits: int, seed: int = 3) -> np.ndarray:
    """``dimensions x bits`` projections: rotations, each fitted to make its signs lose least."""
    random, parts, width = np.random.default_rng(seed), [], sample.shape[1]
    for _ in range(-(-bits // width)):
        turn = np.linalg.qr(random.standard_normal((width, width)))[0]
        for _ in range(15):
            u, _, v = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = u @ v
        parts.append(turn)
    return np.concatenate(parts, axis=1)[:, :bits]


def encode(directions: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(directions @ rotations > 0, axis=1)


def fit_radius(sample: np.ndarray, rotations: np.ndarray, k: int, recall: float) -> int:
    """Hamming radius that holds the share ``recall`` of the sample's true ``k`` nearest."""
    if len(sample) < 2:
        return rotations.shape[1]
    asked = sample[:500]
    near = asked @ sample.T
    near[np.arange(len(asked)), np.arange(len(asked))] = -2
    k = min(k, len(sample) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    codes = encode(sample, rotations)
    apart = BYTE_BITS[codes[:len(asked), None] ^ codes[best]].sum(axis=2)
    return int(np.quantile(apart, recall))


def within_radius(asked: np.ndarray, codes: np.ndarray, radius: int, least: int) -> np.ndarray:
    """Which ``codes`` lie within ``radius`` of each code asked for; at least ``least`` for each."""
    met = np.zeros((len(asked), len(codes)), bool)
    each = radius // codes.shape[1]
    for j in range(codes.shape[1]):  # one index per substring of eight bits
        order = np.argsort(codes[:, j], kind="stable")
        starts = np.searchsorted(codes[order, j], np.arange(257))
        for value in np.unique(asked[:, j]):
            probes = np.flatnonzero(BYTE_BITS[np.arange(256) ^ value] <= each)
            rows = np.concatenate([order[starts[p]:starts[p + 1]] for p in probes])
            met[np.ix_(asked[:, j] == value, rows)] = True
    left, right = asked.view(np.uint64), codes.view(np.uint64)
    apart = sum(np.bitwise_count(left[:, j, None] ^ right[None, :, j]).astype(np.int16) for j in range(left.shape[1]))
    found = met & (apart <= radius)
    for q in np.flatnonzero(found.sum(axis=1) < min(least, len(codes))):  # few so near: take the nearest codes
        found[q, np.argpartition(apart[q], min(least, len(codes)) - 1)[:least]] = True
    return found


def block_of(blocks: int) -> Column:
    """A row's block by ``id`` and ``node``, so that copies of a vector spread over all blocks."""
    return F.pmod(F.xxhash64("id", "node"), F.lit(blocks)).cast("int")


def nearest(vectors: DataFrame, every: int, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            sample_rows: int = 20_000, recall: float = 0.97, block_rows: int = 8192) -> DataFrame:
    """The ``k`` rows found nearest to each query row by cosine: ``query_id``, ``rank``, the id, ``score``.

    Queries are the rows whose id is divisible by ``every``. Rows with the query's own id are no candidates. Ties go to
    the smaller id. With fewer than ``k`` candidates all are returned. Rows whose vector is null,
    empty, zero or holds a null or non-finite component take no part, nor do null ids; vectors of
    different lengths are never compared. Rows that repeat id and vector count once. An empty
    table gives no rows.
    """
    rows = scratch_table(usable(vectors, id_col, vector_col).where("id IS NOT NULL").dropDuplicates(["id", "node"])
                         .withColumn("asks", F.col("id") % every == 0))
    counts = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    different = rows.groupBy("node").agg(F.min("id").alias("id")).orderBy("node").limit(sample_rows)
    sample = sample_directions(rows.join(F.broadcast(different), ["node", "id"]), sample_rows)
    models = {}
    rotations = learn_rotations(sample, CODE_BITS) if len(sample) else np.zeros((1, CODE_BITS))
    models[rotations.shape[0]] = (rotations, fit_radius(sample, rotations, k, recall))
    blocks, asking = (-(-n // block_rows) or 1 for n in counts)

    def search(table: pa.Table) -> pa.Table:
        width = len(table["vector"][0])
        turns, radius = models.get(width) or (np.random.default_rng(3).standard_normal((width, CODE_BITS)), CODE_BITS)
        ids, v, asks = table["id"].to_numpy(), matrix(table["vector"], width), table["asks"].to_numpy()
        v, node = unit(v), table["node"].to_numpy()
        codes = encode(v, turns)
        out = []
        mine, theirs = np.flatnonzero(asks), np.flatnonzero(~asks)
        for a in range(0, len(mine) if len(theirs) else 0, 512):
            own = mine[a:a + 512]
            q, c = np.nonzero(within_radius(codes[own], codes[theirs], radius, k + 1))
            q, c = own[q], theirs[c]
            other = ids[q] != ids[c]
            q, c = q[other], c[other]
            score = np.concatenate([np.einsum("ij,ij->i", v[q[i:i + 65536]], v[c[i:i + 65536]])
                                    for i in range(0, len(q), 65536)] or [np.zeros(0)])
            order = np.lexsort((ids[c], -score, q))
            q, c, score = q[order], c[order], score[order]
            first = np.searchsorted(q, q)
            best = np.arange(len(q)) - first < k
            out.append((ids[q[best]], node[q[best]], ids[c[best]], score[best]))
        cols = [np.concatenate([o[i] for o in out]) if out else np.zeros(0, t) for i, t in
                enumerate((np.int64, np.int64, np.int64, np.float64))]
        return pa.table(dict(zip(("query_id", "node", "id", "score"), cols, strict=True)))

    wide = F.size("vector").alias("width")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select("id", "node", "vector", wide, F.lit(True).alias("asks"), block_of(asking).alias("qb"), spread(blocks).alias("cb"))
    held = rows.select("id", "node", "vector", wide, F.lit(False).alias("asks"), block_of(blocks).alias("cb"), spread(asking).alias("qb"))
    found = asked.unionByName(held).groupBy("width", "qb", "cb").applyInArrow(
        search, "query_id long, node long, id long, score double")
    order = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")

