"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is learnt from texts labelled toxic and one from the others. Both predict each byte of a
word from the five before it. A sequence that a class has seldom seen is smoothed through shorter
ones, and in the end through continuation counts that the classes share, so a rare but harmless
word is about as likely in both, while an unseen form of a toxic stem is not.

Per text, the log-likelihoods of both models are compared: on average per word, and in its most
toxic words, so that one insult in a long text still counts. A logistic curve, fitted on labelled
texts that the models have not seen, turns these figures into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyforge.llm.words import mix, slices, text_buffer, word_hashes

ORDER = 6
DISCOUNT = 0.75
#: Sequences of up to this many bytes are counted for both classes together.
SHARED = 2
PART_BITS = 6
FEATURES = 5

#: Marks the code of a whole word.
WORD = np.uint64(1 << 63)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[i for i in range(128) if not chr(i).isalpha()]] = 32


def sequences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows as codes: each letter with those before it in its word, and whole words.

    Yields the letters' codes, the words' codes, each word's first letter and each row's bounds among
    the words. Words are runs of letters and of bytes beyond ASCII.
    """
    for piece in slices(texts, 1 << 20):
        raw, bounds = text_buffer(piece)
        low = _LOWER[raw]
        words, start, end, rows = word_hashes(low, bounds)
        first = np.cumsum(end - start) - (end - start)
        deep = np.arange((end - start).sum()) - np.repeat(first, end - start)
        at = deep + np.repeat(start, end - start)
        low = low.astype(np.uint64)
        code = low[at]
        for k in range(1, ORDER):  # a space stands before a word, nothing before that
            code |= np.where(deep >= k, low[at - np.minimum(k, at)], np.where(deep == k - 1, np.uint64(32), np.uint64(0))) << np.uint64(8 * k)
        yield code, words | WORD, first, rows


class _Table:
    """Values by code and length: a hash table with at least two places for each code.

    A code whose place is taken goes to the next free one, so no two are mixed up.
    """

    def __init__(self, entries: list[tuple[np.ndarray, int, np.ndarray]]):
        keys = np.concatenate([self._key(code, n) for code, n, _ in entries])
        values = np.concatenate([value for _, _, value in entries])
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.key = np.zeros(1 << self.bits, np.uint64)  # no code has the key 0
        self.value = np.zeros(1 << self.bits, np.float32)
        place = self._home(keys)
        while len(keys):
            free = self.key[place] == 0
            self.key[place[free]] = keys[free]
            put = self.key[place] == keys
            self.value[place[put]] = values[put]
            keys, values, place = keys[~put], values[~put], self._next(place[~put])

    @staticmethod
    def _key(code: np.ndarray, n: int) -> np.ndarray:
        return mix(code + np.uint64(n << 56))

    def _home(self, key: np.ndarray) -> np.ndarray:
        return (key >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, place: np.ndarray) -> np.ndarray:
        return place + 1 & (1 << self.bits) - 1

    def get(self, code: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        key = self._key(code, n)
        place = self._home(key)
        held = self.key[place]
        known = held == key
        left = np.flatnonzero(~known & (held != 0))
        while len(left):
            place[left] = self._next(place[left])
            held = self.key[place[left]]
            same = held == key[left]
            known[left[same]] = True
            left = left[~same & (held != 0)]
        return self.value[place], known


def unpacked(codes: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Codes and their counts in both classes, which take as many bytes each as the largest needs."""
    found = np.frombuffer(codes, np.uint64)
    return found, np.frombuffer(counts, f"u{len(counts) // (2 * len(found))}").reshape(-1, 2).astype(np.int64)


def count_sequences(labelled: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """``codes`` and their counts in both classes, packed, over all labelled texts."""

    def packed(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part = (mix(codes) >> np.uint64(64 - PART_BITS)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        codes, counts, part = codes[order], counts[order], part[order]
        cuts = np.searchsorted(part, np.arange((1 << PART_BITS) + 1))
        rows = [(p, codes[a:b].tobytes(), counts[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                               ["part", "codes", "counts"])

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, inverse = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        counts = np.stack([np.bincount(inverse, np.concatenate([p[1][:, c] for p in parts]), len(codes)) for c in (0, 1)], axis=1)
        return codes, counts.astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            done = 0
            for code, words, first, rows in sequences(batch.column(0)):
                toxic = np.repeat(label[done:done + len(rows) - 1], np.diff(rows))
                toxic = np.concatenate([toxic, np.repeat(toxic, np.diff(np.append(first, len(code))))])
                done += len(rows) - 1
                held.append(merged([(np.concatenate([words, code]), np.stack([1 - toxic, toxic], axis=1))]))
                if sum(len(h[0]) for h in held) > 4_000_000:
                    held = [merged(held)]
                    if len(held[0][0]) > 2_000_000:
                        yield packed(*held.pop())
        if held:
            yield packed(*merged(held))

    def total(table: pa.Table) -> pa.Table:
        codes, counts = merged([unpacked(a, b) for a, b in zip(table["codes"].to_pylist(), table["counts"].to_pylist(), strict=True)])
        # A word seen once says nothing about either class.
        told = (codes < WORD) | (counts.sum(axis=1) > 1)
        codes, counts = codes[told], counts[told]
        small = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return pa.table({"codes": pa.array([codes.tobytes()] if len(codes) else [], pa.binary()),
                         "counts": pa.array([small.tobytes()] if len(codes) else [], pa.binary())})

    return (labelled.select(text_col, label_col).mapInArrow(count, "part int, codes binary, counts binary")
            .groupBy("part").applyInArrow(total, "codes binary, counts binary"))


class ClassModels:
    """The log-ratio of both classes' predictions for every known sequence and history."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        whole = codes >= WORD
        sequences, histories = [(codes[whole], 0, self._word_ratios(counts[whole].astype(float)))], []
        codes, counts = codes[~whole], counts[~whole]
        order = np.argsort(codes)
        levels = [(codes[order], counts[order].astype(float))]
        for n in range(ORDER - 1, 0, -1):  # below the longest, count the contexts that a sequence continues
            longer, held = levels[0]
            types, back = np.unique(longer & np.uint64((1 << 8 * n) - 1), return_inverse=True)
            levels.insert(0, (types, np.stack([np.bincount(back, held[:, c] > 0) for c in (0, 1)], axis=1)))
        lower, likely = np.zeros(1, np.uint64), np.full((1, 2), 1 / 256)
        for n, (types, held) in enumerate(levels, 1):
            if n <= SHARED:
                held = np.repeat(held.sum(axis=1, keepdims=True), 2, axis=1)
            below = likely[np.searchsorted(lower, types & np.uint64((1 << 8 * (n - 1)) - 1))]
            history, back = np.unique(types >> np.uint64(8), return_inverse=True)
            total = np.stack([np.bincount(back, held[:, c]) for c in (0, 1)], axis=1)
            kinds = np.stack([np.bincount(back, held[:, c] > 0) for c in (0, 1)], axis=1)
            # What a class leaves to the shorter history; all of it if it never saw this one.
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            lower, likely = types, np.maximum(held - DISCOUNT, 0) / np.maximum(total, 1)[back] + rest[back] * below
            if n > SHARED:
                sequences.append((types, n, np.log(likely[:, 1] / likely[:, 0])))
                histories.append((history, n, np.log(rest[:, 1] / rest[:, 0])))
        self.sequence, self.history = _Table(sequences), _Table(histories)

    @staticmethod
    def _word_ratios(counts: np.ndarray) -> np.ndarray:
        """Log-ratios of words by how often a class has them; what it leaves to others is shared evenly by all known words."""
        total = np.maximum(counts.sum(axis=0), 1)
        rest = DISCOUNT * np.maximum((counts > 0).sum(axis=0), 1) / total
        likely = np.maximum(counts - DISCOUNT, 0) / total + rest / max(len(counts), 1)
        return np.log(likely[:, 1] / likely[:, 0])

    def ratios(self, code: np.ndarray) -> np.ndarray:
        """Log-ratio of each byte, from the longest sequence known."""
        out, left = np.zeros(len(code), np.float32), np.arange(len(code))
        for n in range(ORDER, SHARED, -1):
            code = code & np.uint64((1 << 8 * n) - 1)
            value, known = self.sequence.get(code, n)
            out[left] += np.where(known, value, 0)
            left, code = left[~known], code[~known]
            value, known = self.history.get(code >> np.uint64(8), n)
            out[left] += np.where(known, value, 0)
        return out

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: mean log-ratio by letters, then the two highest of its words by letters and as wholes."""
        out = []
        for code, words, first, rows in sequences(texts):
            spelt = np.add.reduceat(self.ratios(code), first) if len(first) else np.zeros(0)
            value, known = self.sequence.get(words, 0)
            whole = np.where(known, value, 0)
            found = np.zeros((len(rows) - 1, FEATURES))
            for i, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
                if b > a:
                    found[i, 0] = spelt[a:b].mean()
                    for k, by_word in ((1, spelt), (3, whole)):
                        top = np.partition(by_word[a:b], -2)[-2:] if b - a > 1 else [0, by_word[a]]
                        found[i, k:k + 2] = top[1], max(top[0], 0)
            out.append(found)
        return np.concatenate(out) if out else np.zeros((0, FEATURES))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge; classes weigh as they occur."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", label_rows: int = 500_000, curve_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.5 on).

    ``learn`` is a condition on ``id_col`` that says whose labels may be used. If there are more than
    ``label_rows`` labels, an even sample of about that many is used, so that they can be sent to every
    task and no text moves. A fifth of those texts, about ``curve_rows`` at most, fit the curve; all
    others are counted. Null labels and ids
    without a text are ignored. A null or empty text scores like one without any toxic word.
    Without any label of either class, all texts score 0. Own columns called ``score`` or
    ``predicted`` are replaced, all others kept.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("labelled")).agg(
        F.max(F.col(label_col).cast("int")).alias("label"))
    rows = max(1, known.count())
    chance = lambda salt: F.pmod(F.xxhash64(F.lit(salt), "labelled"), F.lit(1 << 20)) / float(1 << 20)
    known = known.where(chance(1) < label_rows / rows).withColumn("fold", F.floor(chance(2) * 5))
    texts = docs.where(learn).select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"))
    known = texts.join(F.broadcast(known), "labelled")
    packed = count_sequences(known.where("fold > 0"), "text", "label").collect()  # grows with the different words of ``label_rows`` texts
    known_codes = [unpacked(r.codes, r.counts) for r in packed] or [(np.zeros(0, np.uint64), np.zeros((0, 2), np.int64))]
    codes, counts = (np.concatenate(c) for c in zip(*known_codes, strict=True))
    keep = [c for c in docs.columns if c not in ("score", "predicted")]
    if not (counts.sum(axis=0) > 0).all() if len(counts) else True:
        return docs.select(*keep, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    models = spark.sparkContext.broadcast(ClassModels(codes, counts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = models.value.features(batch.column(0))
            yield pa.record_batch([pa.array(list(found), pa.list_(pa.float64())), batch.column(1)], ["x", "y"])

    seen = known.where((F.col("fold") == 0) & (chance(3) < 5 * curve_rows / min(rows, label_rows))).select("text", "label")
    rows = seen.mapInArrow(describe, "x array<double>, y int").collect()
    weights = _fit_curve(np.array([r.x for r in rows]).reshape(-1, FEATURES), np.array([r.y for r in rows], float))

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(1 / (1 + np.exp(-np.clip(weights[0] + models.value.features(batch) @ weights[1:], -500, 500))))

    scored = F.arrow_udf(score, "double")
    return docs.select(*keep, scored(F.col(text_col)).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
