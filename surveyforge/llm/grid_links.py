"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has a codebook of its own; the pairs of codewords form a grid of cells, and
a vector lies in the cell of its nearest codewords. A vector visits cells in order of the summed
squared distances of its halves to their codewords, until the cells visited would hold a given
share of the neighbours at the similarity threshold. What it meets there is compared exactly.

Full cells are cut into chunks, and every pair of chunks is a task of its own, so a cell that
holds a third of all vectors is spread. Equal vectors are one node with a weight. Tasks return
counts and one edge per vector, never all linked pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyforge.llm.vectors import matrix, sample_directions, unit, usable
from surveyforge.operators.components import connected_components
from surveyforge.session import scratch_table

CHUNK = 2048


class Grid:
    """Codebooks of both vector halves and the number of cells that a vector visits."""

    def __init__(self, sample: np.ndarray, words: int, threshold: float, recall: float, seed: int = 5):
        random = np.random.default_rng(seed)
        self.cut = sample.shape[1] // 2
        self.books = [self._learn(half, words, random) for half in self._halves(sample)]
        # Neighbours exactly at the threshold, in random directions, are the hardest to meet.
        asked = sample[:1000]
        away = random.standard_normal(asked.shape)
        away -= np.einsum("ij,ij->i", away, asked)[:, None] * asked
        away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
        home = self.visited(threshold * asked + np.sqrt(1 - threshold**2) * away, 1)[:, 0]
        order = self.visited(asked, len(self.books[0]) * len(self.books[1]))
        place = np.argmax(order == home[:, None], axis=1)
        self.visits = int(np.quantile(place, recall, method="higher")) + 1

    def _halves(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return v[:, :self.cut], v[:, self.cut:]

    @staticmethod
    def _learn(half: np.ndarray, words: int, random: np.random.Generator) -> np.ndarray:
        book = half[random.choice(len(half), min(words, len(half)), replace=False)]
        for _ in range(12):
            near = np.argmax(half @ book.T - (book**2).sum(axis=1) / 2, axis=1)
            total = np.zeros_like(book)
            np.add.at(total, near, half)
            held = np.bincount(near, minlength=len(book))
            book = np.where(held[:, None] > 0, total / np.maximum(held, 1)[:, None], book)
        return book

    def visited(self, v: np.ndarray, cells: int) -> np.ndarray:
        """The nearest ``cells`` cells of each vector, nearest first."""
        far = [(book**2).sum(axis=1) - 2 * half @ book.T for half, book in zip(self._halves(v), self.books, strict=True)]
        # The n nearest cells lie among those whose places in the two sorted lists multiply to n at most.
        orders = [np.argsort(f, axis=1, kind="stable") for f in far]
        i, j = np.indices([len(b) for b in self.books])
        some = (i + 1) * (j + 1) <= cells
        i, j = i[some], j[some]
        a, b = orders[0][:, i], orders[1][:, j]
        total = np.take_along_axis(far[0], a, 1) + np.take_along_axis(far[1], b, 1)
        best = np.argsort(total, axis=1, kind="stable")[:, :cells]
        return np.take_along_axis(a * len(self.books[1]) + b, best, 1)


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                 sample_rows: int = 20_000, recall: float = 0.97) -> DataFrame:
    """One row per input row: the id, ``n_links``, ``component_id`` and ``kept``.

    Two rows link when the cosine of their vectors is ``threshold`` or more. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest id reachable through links, and
    ``kept`` marks the row that has it. Vectors that are null, empty or zero, or hold a null or
    non-finite component, link with nothing; so do vectors of different lengths. Rows that repeat
    an id stay rows of their own. An empty table gives no rows. The codebooks come from a sample
    of ``sample_rows``; all rows are compared.
    """
    rows = scratch_table(usable(vectors, id_col, vector_col))
    nodes = scratch_table(rows.groupBy("node").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("weight"), F.min("id").alias("least")))
    sample = sample_directions(nodes, sample_rows)
    words = int(min(256, max(1, np.sqrt(nodes.count() / 512))))
    width = sample.shape[1]
    grid = Grid(sample, words, threshold, recall) if width > 1 else None

    def cells(batches):
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            visits = [[-int(n)] for n in sizes]  # other lengths have one cell each
            own = np.flatnonzero(sizes == width)
            if grid and len(own):
                v = unit(matrix(batch.column(1).take(pa.array(own)), width))
                for i, cells in zip(own, grid.visited(v, grid.visits).tolist(), strict=True):
                    visits[i] = cells
            yield batch.append_column("visits", pa.array(visits, pa.list_(pa.int32())))

    placed = scratch_table(nodes.select("node", "vector", "weight").mapInArrow(
        cells, "node long, vector array<double>, weight long, visits array<int>"))
    home = F.col("visits")[0]
    # At most a row for each cell of the grid.
    sizes = placed.groupBy(home.alias("cell")).agg(F.count(F.lit(1)).alias("homes"))
    guests = placed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("guests"))
    sizes = F.broadcast(scratch_table(sizes.join(guests, "cell").select(
        "cell", F.ceil(F.col("homes") / CHUNK).cast("int").alias("hs"), F.ceil(F.col("guests") / CHUNK).cast("int").alias("gs"))))
    part = lambda n: F.expr(f"cast(pmod(node, {n}) as int)")
    spread = lambda n: F.explode(F.expr(f"sequence(0, {n} - 1)"))
    own = placed.withColumn("cell", home).join(sizes, "cell").select(
        "cell", part("hs").alias("h"), spread("gs").alias("g"), F.lit(True).alias("home"), "node", "vector", "weight", "visits")
    come = placed.withColumn("cell", F.explode("visits")).join(sizes, "cell").select(
        "cell", part("gs").alias("g"), spread("hs").alias("h"), F.lit(False).alias("home"), "node", "vector", "weight",
        F.slice("visits", 1, 1).alias("visits"))

    def compare(table: pa.Table) -> pa.Table:
        node, weight, is_home = (table[c].to_numpy() for c in ("node", "weight", "home"))
        v = unit(matrix(table["vector"], len(table["vector"][0])))
        h, g = np.flatnonzero(is_home), np.flatnonzero(~is_home)
        visits = table["visits"].to_pylist()
        near = (v[g] @ v[h].T >= threshold) & (node[g][:, None] != node[h][None, :])
        # A guest counts whom it meets. A home vector counts guests only if it does not visit them itself.
        from_ = np.array([visits[i][0] for i in g])
        back = np.stack([np.isin(from_, visits[i]) for i in h], axis=1) if len(h) and len(g) else near
        links = np.concatenate([near @ weight[h], (near & ~back).T @ weight[g]])
        label = np.concatenate([node[g], node[h]])
        a, b = np.nonzero(near)
        while True:
            new = label.copy()
            np.minimum.at(new, a, label[b + len(g)])
            np.minimum.at(new, b + len(g), new[a])
            if (new == label).all():
                break
            label = new
        told = links > 0
        told[:len(g)] |= near.any(axis=1)
        told[len(g):] |= near.any(axis=0)
        return pa.table({"node": np.concatenate([node[g], node[h]])[told], "links": links[told].astype(np.int64), "label": label[told]})

    met = scratch_table(own.unionByName(come).groupBy("cell", "h", "g").applyInArrow(compare, "node long, links long, label long"))
    joined = connected_components(met, "node", "label")
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    about = nodes.select("node", "weight", "least").join(links, "node", "left").join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    about = about.join(about.groupBy("component").agg(F.min("least").alias("component_id")), "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    # The hash is made again here, so rows without a direction stay in the result.
    every = vectors.select(F.col(id_col).alias("id"), F.xxhash64(F.col(vector_col).cast("array<double>")).alias("node"))
    component = F.coalesce("component_id", "id")
    return every.join(about, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))
