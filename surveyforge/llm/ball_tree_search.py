"""Ranked lexical search with exact integer scores, through ball trees of sparse document vectors.

1. Documents become sparse vectors over the terms that the queries use. The corpus counts that weights need
   (documents, all terms, documents per term) cover every document.
2. Each task arranges blocks of vectors in ball trees: documents are halved by distance until few are left. A
   node knows how far its documents reach beyond their centroid in each term. No document of a node can score
   more than the query's product with the centroid and these radii. (One radius for all terms bounds
   nothing here: in thousands of dimensions, all documents are about equally far from any centroid.)
3. Each query opens the most promising node first and stops when no bound reaches its worst hit so far. Hits
   carry over from block to block. Documents of opened leaves get their exact scores.
4. The best hits of all tasks are merged.

Bounds and scores are whole numbers below 2**53, which doubles hold exactly, so rounding cuts off no hit.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyforge.llm.license_scan import WORD_BYTES
from surveyforge.llm.words import slices, text_buffer, word_hashes
from surveyforge.session import scratch_table

#: Bytes of query text that are searched for at once.
QUERY_BYTES = 1 << 17
BLOCK_DOCS = 1 << 13
LEAF_DOCS = 64
#: Numbers in the bounds of a tree, which bounds its nodes where queries have very many terms.
BOUND_VALUES = 1 << 22


def term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the terms of successive texts, and each text's bounds among them."""
    for piece in slices(texts):
        raw, bounds = text_buffer(piece)
        words, _, _, rows = word_hashes(WORD_BYTES[raw], bounds)
        yield words, rows


def _vectors(docs: DataFrame, id_col: str, text_col: str, terms: np.ndarray) -> DataFrame:
    """``id``, number of terms ``n``, and the ``terms`` (places among the sorted ``terms``) with their ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words, rows in term_hashes(batch.column(1)):
                place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                known = np.flatnonzero(terms[place] == words)
                row = np.searchsorted(rows, known, "right") - 1
                keys, counts = np.unique(row * len(terms) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(len(rows)) * len(terms)), pa.int32())
                yield pa.record_batch(
                    [batch.column(0).slice(done, len(rows) - 1), pa.array(np.diff(rows)),
                     pa.ListArray.from_arrays(ends, pa.array(keys % len(terms), pa.int32())), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))],
                    ["id", "n", "terms", "counts"])
                done += len(rows) - 1

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, f"id {kind}, n long, terms array<int>, counts array<int>")


class BallTree:
    """A tree over sparse rows: ``terms`` and ``values`` one row after another, with ``bounds`` between rows; none is empty.

    ``reach`` holds each node's centroid plus its radius, per term.
    """

    def __init__(self, terms: np.ndarray, values: np.ndarray, bounds: np.ndarray, dimensions: int):
        self.rows = np.arange(len(bounds) - 1)
        self.nodes: list[tuple[int, int, int, int]] = []  # first row, end, children
        self._terms, self._values, self._bounds, self._dimensions = terms, values, bounds, dimensions
        self._squares = np.add.reduceat(values.astype(np.float64) ** 2, bounds[:-1])
        self._leaf = max(LEAF_DOCS, len(self.rows) * dimensions * 2 // BOUND_VALUES)
        self._grow(0, len(self.rows))
        at, self.bounds = self._entries(self.rows)
        self.terms, self.values = terms[at], values[at]
        self.reach = np.zeros((len(self.nodes), dimensions))
        for reach, (a, b, left, right) in zip(self.reach[::-1], self.nodes[::-1], strict=True):
            if left:
                np.maximum(self.reach[left], self.reach[right], out=reach)
            else:
                np.maximum.at(reach, self.terms[self.bounds[a]:self.bounds[b]], self.values[self.bounds[a]:self.bounds[b]])

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the entries of ``rows``, and the bounds between rows among them."""
        sizes = self._bounds[rows + 1] - self._bounds[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return np.repeat(self._bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1]), bounds

    def _grow(self, a: int, b: int) -> int:
        number = len(self.nodes)
        self.nodes.append((a, b, 0, 0))
        if b - a > self._leaf:
            rows = self.rows[a:b]
            at, bounds = self._entries(rows)
            terms, values = self._terms[at], self._values[at]
            products = lambda vector: np.add.reduceat(vector[terms] * values, bounds[:-1])
            # Halve along the line from the row farthest from the centroid to the one that is farthest from it.
            centroid = np.bincount(terms, values, self._dimensions) / (b - a)
            one = self._dense(rows[np.argmax(self._squares[rows] - 2 * products(centroid))])
            other = self._dense(rows[np.argmax(self._squares[rows] - 2 * products(one))])
            self.rows[a:b] = rows[np.argsort(products(one - other), kind="stable")]
            middle = (a + b) // 2
            self.nodes[number] = (a, b, self._grow(a, middle), self._grow(middle, b))
        return number

    def _dense(self, row: int) -> np.ndarray:
        a, b = self._bounds[row:row + 2]
        return np.bincount(self._terms[a:b], self._values[a:b], self._dimensions)

    def search(self, weights: np.ndarray, bounds: list[float], least: int, found: Callable[[np.ndarray, np.ndarray], int]) -> None:
        """Hand rows and scores of leaves to ``found``, best bound first, while a bound reaches ``least``, which it returns anew."""
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= least:
            a, b, left, right = self.nodes[heapq.heappop(waiting)[1]]
            if left:
                for child in (left, right):
                    heapq.heappush(waiting, (-bounds[child], child))
            else:
                lo, hi = self.bounds[a], self.bounds[b]
                scores = np.add.reduceat(weights[self.terms[lo:hi]] * self.values[lo:hi], self.bounds[a:b] - lo)
                least = found(self.rows[a:b], scores)


def _best(vectors: DataFrame, queries: np.ndarray, documents: int, terms: int, limit: int) -> DataFrame:
    """The ``limit`` best documents of each task for each of the ``queries`` (rows of term weights)."""
    wanted = queries.astype(np.float64).T

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= BLOCK_DOCS:
                improve(best, pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            improve(best, pa.Table.from_batches(held))
        found = [(q, i, -score) for q, hits in enumerate(best) for score, _, i in hits]
        if found:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int32(), id_type[0], pa.int64()), strict=True)],
                                  ["query", "id", "score"])

    id_type: list[pa.DataType] = []

    def improve(best: list[list[tuple]], table: pa.Table) -> None:
        id_type[:] = [table.schema.field("id").type]
        table = table.combine_chunks()
        n, held, counts = table["n"].to_numpy(), table["terms"].combine_chunks(), table["counts"].combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])
        length = 50 + 50 * n * documents // terms
        tf = counts.flatten().to_numpy().astype(np.int64)
        values = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(length, np.diff(bounds)))
        tree = BallTree(held.flatten().to_numpy(), values, bounds, queries.shape[1])
        most = (tree.reach @ wanted).T.tolist()
        for hits, weights, reach in zip(best, queries, most, strict=True):
            worst = -hits[-1][0] if len(hits) == limit else 1

            def found(rows: np.ndarray, scores: np.ndarray, hits: list[tuple] = hits) -> int:
                nonlocal worst
                good = np.flatnonzero(scores >= worst)
                if len(good):
                    ids = table["id"].take(pa.array(rows[good])).to_pylist()
                    hits += [(-score, i is None, i) for i, score in zip(ids, scores[good].tolist(), strict=True)]
                    hits.sort(key=lambda hit: hit[:2] if hit[1] else hit)
                    del hits[limit:]
                    worst = -hits[-1][0] if len(hits) == limit else 1
                return worst

            tree.search(weights, reach, worst, found)

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.where("size(terms) > 0").mapInArrow(search, f"query int, id {kind}, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, limit: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``limit`` documents with the highest scores for each query, as query id, ``query_hash``, ``rank``, id and ``score``.

    A document scores ``w * (10**9 * tf div (1000 * tf + 20 * m))`` for each different term of the query, where
    ``tf`` is the term's count in the document, ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` with ``df`` of all ``N``
    documents holding it, and ``m = 50 + 50 * n * N div L`` for a document of ``n`` terms in a corpus of ``L``. Terms are
    runs of letters and digits, with everything beyond ASCII as a letter.

    Documents with a score of 0 are left out. Equal scores rank by id, null ids last. Null and empty texts hold
    no term, neither as document nor as query. Rows that repeat a query's id and text are one query; an id with several texts has a
    ranking for each, told apart by ``query_hash``. Repeated documents rank one after the other. Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id_col).alias("qid"), F.col(query_text_col).alias("text")).where("text IS NOT NULL").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    kinds = f"query int, `{query_id_col}` {queries.schema[query_id_col].dataType.simpleString()}, query_hash long"
    found = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("qid", "text"), F.lit(parts)) == part).select("qid", F.xxhash64("text"), "text").collect()
        ranked = _ranked(docs, [r[2] for r in rows], limit, id_col, text_col)
        names = spark.createDataFrame([(i, r[0], r[1]) for i, r in enumerate(rows)], kinds)
        ranked = ranked.join(F.broadcast(names), "query").select(query_id_col, "query_hash", "rank", F.col("id").alias(id_col), "score")
        found = ranked if found is None else found.union(ranked)
    return found


def _ranked(docs: DataFrame, texts: list[str], limit: int, id_col: str, text_col: str) -> DataFrame:
    """``query`` (place in ``texts``), ``rank``, ``id`` and ``score``."""
    words = [np.unique(hashes[a:b]) for hashes, rows in term_hashes(pa.array(texts, pa.string())) for a, b in zip(rows[:-1], rows[1:], strict=True)]
    terms = np.unique(np.concatenate([*words, np.zeros(1, np.uint64)]))
    vectors = scratch_table(_vectors(docs, id_col, text_col, terms))
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(terms), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    queries = np.zeros((len(texts), len(terms)), np.int64)
    for row, own in zip(queries, words, strict=True):
        place = np.searchsorted(terms, own)
        row[place] = weights[place]
    best = _best(vectors, queries, total.documents, total.terms or 1, limit)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
