"""Periodic runs: stretches of a text in which a sequence of words repeats at once, three times or more.

For each power of two, every stretch of that many words gets a name that depends on its words only (a
dictionary of basic factors, each made from two of half the length). In a run of period ``q``, the names
of the first length that is not below ``q`` recur after exactly ``q`` words, so their successors form
arithmetic progressions. Neighbouring places with the same distance to their successor are one run,
which cannot be longer. Places whose name is unique in the text drop out at every longer length, so
ordinary texts are done after a few.

The texts of a batch are worked on together; nothing is kept between batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyforge.llm.words import mix, slices

LEAST_REPEATS = 3


def find_runs(names: np.ndarray, text: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First word, length and period of all runs of ``least`` words or more, period by period.

    ``names`` are the words of one text after another, equal where words are equal; ``text`` is the number of each
    word's text. Periods are the smallest that a run has.
    """
    names = mix(names.view(np.uint64) ^ mix(text.astype(np.uint64) + np.uint64(1)))  # no name is in two texts
    at, size, longest = np.arange(len(names)), 1, int(np.bincount(text).max()) if len(text) else 0
    while len(at) and size < 2 * longest // LEAST_REPEATS + 2:
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        follows = np.zeros(len(at), np.int64)
        follows[order[:-1][same]] = at[order[1:][same]] - at[order[:-1][same]]
        # Half the length and less belongs to the shorter names.
        near = np.flatnonzero((follows > size // 2) & (follows <= size))
        if len(near):
            first = np.flatnonzero(np.concatenate([[True], (np.diff(at[near]) != 1) | (np.diff(follows[near]) != 0)]))
            last = np.append(first[1:], len(near)) - 1
            start, period = at[near[first]], follows[near[first]]
            length = at[near[last]] - start + size + period
            whole = length >= np.maximum(least, LEAST_REPEATS * period)
            yield start[whole], length[whole], period[whole]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at, names = at[twice], names[twice]
        # Two recurring names that stand side by side make the name of twice their length.
        other = np.searchsorted(at, at + size)
        beside = np.flatnonzero(np.append(at, -1)[other] == at + size)
        at, names = at[beside], mix(names[beside] * np.uint64(0x9E3779B97F4A7C15) + names[other[beside]])
        size *= 2


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 24) -> DataFrame:
    """One row per input row: its id, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` holds ``start``, ``length`` and ``period`` in words, by start and period, of every run of ``min_words``
    words or more that repeats its period at least three times. No neighbouring word continues a run.
    ``collapsed`` is the text's words, joined by one space, without those that a run repeats: a run keeps
    its first period, unless another run drops words of it.

    Words are split at spaces, tabs and line breaks and compared as they are. A null or empty text has no words,
    no runs and an empty ``collapsed``. Ids may be null or repeat; other columns are ignored. An empty table gives no rows.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for piece in slices(batch.column(1)):
                texts = [(t or "").encode().split() for t in piece.to_pylist()]
                rows = np.cumsum([0, *map(len, texts)])
                names = np.concatenate([np.fromiter(map(hash, words), np.int64, len(words)) for words in texts])
                text = np.repeat(np.arange(len(texts)), np.diff(rows))
                found = [np.concatenate(parts) for parts in zip(*find_runs(names, text, min_words), strict=True)] or [np.zeros(0, np.int64)] * 3
                start, length, period = (part[np.lexsort((found[2], found[0]))] for part in found)
                # Each run drops what follows its first period.
                drops = np.zeros(len(names) + 1, np.int64)
                np.add.at(drops, start + period, 1)
                np.add.at(drops, start + length, -1)
                kept = np.cumsum(drops[:-1]) == 0
                collapsed = [
                    b" ".join(words if kept[a:b].all() else [w for w, k in zip(words, kept[a:b].tolist(), strict=True) if k]).decode()
                    for words, a, b in zip(texts, rows[:-1], rows[1:], strict=True)]
                owner = text[start]
                runs = pa.StructArray.from_arrays([pa.array(start - rows[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0).slice(done, len(piece)), pa.array(np.diff(rows)), pa.ListArray.from_arrays(pa.array(bounds), runs),
                     pa.array(collapsed, pa.string())], ["id", "n_words", "runs", "collapsed"])
                done += len(piece)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(collapse, schema).withColumnRenamed("id", id_col)


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the run with the most repeats, and checksums of all runs and of what is left, for each row of ``collapse_runs``."""
    # Repeats are compared as fractions, without rounding.
    most = F.expr("""aggregate(runs, cast(null as struct<start: long, length: long, period: long>),
        (best, r) -> if(best is null or r.length * best.period > best.length * r.period, r, best))""")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return found.withColumn("most", most).select(
        *[c for c in found.columns if c not in ("n_words", "runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
