"""Passages that repeat across documents, exactly or with small changes.

1. Seeds: of every 20 neighbouring runs of five words, the run with the smallest hash. Any 24 words
   that two texts share hold a common seed.
2. Each seed is joined to its first occurrence in the corpus, the one with the smallest document
   id. That is one match per occurrence, however many documents share a passage.
3. The matches of a text with one earlier text are chained: a Fenwick tree finds, for each match,
   the best chain that ends before it in both texts, at a cost for the gaps between.
4. The first text with a seed may hold only a piece of a passage. So where seeds recur densely enough,
   every run of ``min_words`` words is joined to its own first occurrence, and runs that go on in both
   texts make one more chain. Every exact repeat thus meets a text that holds all of it.
5. Chains are aligned word by word with the earlier text and extended at both ends. What covers at
   least ``min_words`` words with enough of them equal is a repeated passage.

Where chains need the words of a text, the text comes first and its chains follow in the same sorted
partition, so each text is sent once, however many chains it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyforge.llm.rows import packed
from surveyforge.llm.words import SHINGLE, sequence_hashes, slices, text_buffer, word_hashes
from surveyforge.session import drop_scratch, scratch_table, shuffle_partitions

WINDOW = 20
GAP_COST = 0.05
#: Words beside a chain that an extension may cover. Exact repeats that go on for longer have a chain of their own.
MARGIN = 64
#: Chains of one text that a task works on; a text with more is sent to several tasks.
CHAINS_PER_TASK = 50_000


def chain(at: list[int], there: list[int]) -> list[list[int]]:
    """Best chains of matches that rise in both texts, as lists of match numbers.

    ``at`` must rise; every match is in one chain at most.
    """
    places = {p: i + 1 for i, p in enumerate(sorted(set(there)))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(places) + 1)
    score, back = [0.0] * len(at), [-1] * len(at)
    waiting: list[int] = []  # matches at the same place do not follow each other
    for i, (x, y) in enumerate(zip(at, there, strict=True)):
        if waiting and at[waiting[0]] < x:
            for j in waiting:
                entry, p = (score[j] + GAP_COST * (at[j] + there[j]), j), places[there[j]]
                while p < len(tree):
                    tree[p] = max(tree[p], entry)
                    p += p & -p
            waiting = []
        best, p = (-1e18, -1), places[y] - 1
        while p:
            best = max(best, tree[p])
            p -= p & -p
        gain = best[0] - GAP_COST * (x + y)
        if gain > 0:
            score[i], back[i] = gain + SHINGLE, best[1]
        else:
            score[i] = SHINGLE
        waiting.append(i)
    used, chains = [False] * len(at), []
    for i in sorted(range(len(at)), key=lambda i: -score[i]):
        found = []
        while i >= 0 and not used[i]:
            used[i] = True
            found.append(i)
            i = back[i]
        if found:
            chains.append(found[::-1])
    return chains


def align(own: np.ndarray, other: np.ndarray, at: np.ndarray, there: np.ndarray) -> tuple[int, int, int]:
    """First word, end and number of equal words of the passage of ``own`` around a chain of matches."""
    equal = np.zeros(len(own), bool)
    for x, y, nx, ny in zip(at, there, [*at[1:], None], [*there[1:], None], strict=True):
        if nx is None:
            continue
        n = min(nx - x, ny - y)
        same = own[x:x + n] == other[y:y + n]
        if nx - x != ny - y:  # words were added or dropped between: match from both sides
            run = int(np.argmin(same)) if not same.all() else n
            equal[x:x + run] = True
            tail = own[nx - n:nx] == other[ny - n:ny]
            equal[nx - n:nx] |= np.cumprod(tail[::-1])[::-1].astype(bool)
        else:
            equal[x:x + n] |= same

    def reach(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words up to where the matches outweigh the misses most."""
        n = min(len(a), len(b), MARGIN + SHINGLE)
        same = a[:n] == b[:n]
        total = np.cumsum(np.where(same, 1, -3))
        return same[:int(np.argmax(total)) + 1] if n and total.max() > 0 else same[:0]

    right = reach(own[at[-1]:], other[there[-1]:])
    left = reach(own[:at[0]][::-1], other[:there[0]][::-1])
    equal[at[-1]:at[-1] + len(right)] |= right
    equal[at[0] - len(left):at[0]] |= left[::-1]
    start, end = int(at[0]) - len(left), int(at[-1]) + len(right)
    return start, end, int(equal[start:end].sum())


def _seeds(docs: DataFrame) -> DataFrame:
    """``seed``, the text's ``node``, its document ``id`` and the seed's word number ``at``.

    One more row for each document has no ``seed``, but the text's number of words as ``at`` and of characters
    as ``chars``. A copy of a text that the same task has seen with a smaller id has only that row, as its seeds tell nothing new.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple] = {}
        for batch in batches:
            done, nodes, ids = 0, batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for piece in slices(batch.column(2)):
                raw, bounds = text_buffer(piece)
                words, _, _, rows = word_hashes(raw, bounds)
                runs = sequence_hashes(words, SHINGLE)
                # Bytes that begin a character.
                chars = np.diff(np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[bounds])
                row, at, seed = [], [], []
                for i, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
                    id_ = ids[done + i]
                    key = (id_ is None, id_)
                    first = seen.get(nodes[done + i])
                    if first is not None and first <= key:
                        continue
                    seen[nodes[done + i]] = key
                    own = runs[a:b - SHINGLE + 1] if b - a >= SHINGLE else runs[:0]
                    if not len(own):
                        continue
                    view = np.lib.stride_tricks.sliding_window_view(own, min(WINDOW, len(own)))
                    places = np.unique(np.argmin(view, axis=1) + np.arange(len(view)))
                    row.append(np.full(len(places), done + i))
                    at.append(places)
                    seed.append(own[places])
                every = np.arange(done, done + len(piece))
                taken = pa.array(np.concatenate([every, *row]))
                blank = pa.nulls(len(taken) - len(every), pa.int64())
                yield pa.record_batch(
                    [pa.concat_arrays([pa.nulls(len(every), pa.int64()), pa.array(np.concatenate([*seed, runs[:0]]).view(np.int64))]),
                     batch.column(0).take(taken), batch.column(1).take(taken), pa.array(np.concatenate([np.diff(rows), *at]), pa.int32()),
                     pa.concat_arrays([pa.array(chars, pa.int64()), blank])],
                    ["seed", "node", "id", "at", "chars"])
                done += len(piece)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("node", "id", "text").mapInArrow(pick, f"seed long, node long, id {kind}, at int, chars long")


def _shares(chains: DataFrame, key: str) -> DataFrame:
    """Number of tasks (``shares``) for each text with more chains than one task works on; there is a row for each ``CHAINS_PER_TASK`` chains at most."""
    held = chains.groupBy(key).count().where(F.col("count") > CHAINS_PER_TASK)
    return scratch_table(held.select(key, (1 + F.floor(F.col("count") / CHAINS_PER_TASK)).cast("int").alias("shares")))


def _beside_texts(chains: DataFrame, texts: DataFrame, key: str, other: str, shares: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work`` on batches of ``chains``, each with the bytes of the text that ``key`` names, in the order of ``key`` and ``other``.

    ``work`` gets a batch of chains of one text, the text's raw bytes, and the hashes, starts and ends of its words.
    Texts are shuffled once; those without chains are passed over where they arrive.
    """
    shares, columns = F.broadcast(shares), chains.columns
    split = chains.join(shares, key, "left").select(
        F.pmod(F.xxhash64(other), F.coalesce("shares", F.lit(1))).cast("int").alias("share"), F.lit(None).cast("string").alias("text"), *columns)
    blank = [F.col(key) if c == key else F.lit(None).cast(chains.schema[c].dataType).alias(c) for c in columns]
    sent = texts.withColumnRenamed("node", key).join(shares, key, "left").select(
        F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)).alias("share"), "text", *blank)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = read = None
        for batch in batches:
            own = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            cuts = sorted({0, *np.flatnonzero(own).tolist()})
            for a, b in zip(cuts, [*cuts[1:], len(batch)], strict=True) if len(batch) else ():
                if own[a]:
                    text, read = batch.column(1).slice(a, 1), None
                    a += 1
                if a < b:
                    if read is None:
                        raw, bounds = text_buffer(text)
                        read = (raw, *word_hashes(raw, bounds)[:3])
                    yield work(batch.slice(a, b - a).select(columns), *read)

    parts = shuffle_partitions(chains.sparkSession)
    return sent.unionByName(split).repartition(parts, key, "share").sortWithinPartitions(
        key, "share", F.col("text").isNull(), other).mapInArrow(each, schema)


def _chains(matches: DataFrame) -> DataFrame:
    """Chains of each text with each earlier text, from matches sorted by both and by place."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if left is None else [left, batch]).combine_chunks()
            node, ref = table["node"].to_numpy(), table["ref"].to_numpy()
            new = np.flatnonzero((node[1:] != node[:-1]) | (ref[1:] != ref[:-1])) + 1
            cuts = [0, *new.tolist()]
            yield from found(table, cuts)
            left = table.slice(cuts[-1]).to_batches()[0]
        if left is not None:
            yield from found(pa.Table.from_batches([left]), [0, left.num_rows])

    def found(table: pa.Table, cuts: list[int]) -> Iterator[pa.RecordBatch]:
        at, there = table["at"].to_pylist(), table["there"].to_pylist()
        rows, xs, ys = [], [], []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            for one in chain(at[a:b], there[a:b]):
                rows.append(a)
                xs.append([at[a + i] for i in one])
                ys.append([there[a + i] for i in one])
        picked = table.select(["node", "ref"]).take(pa.array(rows, pa.int64())).combine_chunks()
        yield pa.record_batch([picked["node"].combine_chunks(), picked["ref"].combine_chunks(),
                               pa.array(xs, pa.list_(pa.int32())), pa.array(ys, pa.list_(pa.int32()))], ["node", "ref", "at", "there"])

    return matches.mapInArrow(build, "node long, ref long, at array<int>, there array<int>")


def _runs(texts: DataFrame, size: int) -> DataFrame:
    """Every ``run`` of ``size`` words that another text may have as well: its text's ``node`` and ``id``, and its word ``at``.

    ``texts`` has the places of each text's ``seeds`` that recur. A repeated run has one in any ``WINDOW``
    neighbouring places.
    """
    inner = size - SHINGLE + 1 - WINDOW + 1

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for piece in slices(batch.column(2)):
                words, _, _, rows = word_hashes(*text_buffer(piece))
                seeds = batch.column(3).slice(done, len(piece))
                marks = np.zeros(len(words) + WINDOW + 1, np.int64)
                marks[np.repeat(rows[:-1], seeds.value_lengths().to_numpy()) + seeds.flatten().to_numpy() + 1] = 1
                marks = np.cumsum(marks)
                bare = np.concatenate([[0], np.cumsum(marks[WINDOW:-1] == marks[:-WINDOW - 1])])
                row = np.repeat(np.arange(len(piece)), np.diff(rows))
                at = np.flatnonzero(np.arange(len(words)) + size <= rows[1:][row])
                if inner > 0:
                    at = at[bare[at + inner] == bare[at]]
                taken = pa.array(done + row[at])
                done += len(piece)
                if len(at):
                    yield pa.record_batch([pa.array(sequence_hashes(words, size)[at].view(np.int64)), batch.column(0).take(taken),
                                           batch.column(1).take(taken), pa.array(at - rows[row[at]], pa.int32())],
                                          ["run", "node", "id", "at"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("node", "id", "text", "seeds").mapInArrow(pick, f"run long, node long, id {kind}, at int")


def _run_chains(matches: DataFrame, size: int) -> DataFrame:
    """Chains of the runs that follow each other in both texts, from matches sorted by both, by shift and by place."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the stretch that may go on in the next batch
        for batch in batches:
            node, ref, at, there = (c.to_numpy().astype(np.int64) for c in batch.columns)
            if not len(node):
                continue
            new = np.flatnonzero((np.diff(node) != 0) | (np.diff(ref) != 0) | (np.diff(at) != 1) | (np.diff(there) != 1)) + 1
            first, last = np.concatenate([[0], new]), np.concatenate([new, [len(node)]]) - 1
            found = np.stack([node[first], ref[first], at[first], there[first], at[last]], axis=1)
            if held is not None:
                if (held[0, :2] == found[0, :2]).all() and held[0, 4] + 1 == found[0, 2] and held[0, 2] - held[0, 3] == found[0, 2] - found[0, 3]:
                    found[0, 2:4] = held[0, 2:4]
                else:
                    found = np.concatenate([held, found])
            yield told(found[:-1])
            held = found[-1:]
        if held is not None:
            yield told(held)

    def told(found: np.ndarray) -> pa.RecordBatch:
        node, ref, at, there, last = found.T
        ends = last + size - SHINGLE
        bounds = pa.array(np.arange(0, 2 * len(found) + 1, 2), pa.int32())
        pairs = [pa.ListArray.from_arrays(bounds, pa.array(np.stack([a, a + ends - at], axis=1).ravel(), pa.int32())) for a in (at, there)]
        return pa.record_batch([pa.array(node), pa.array(ref), *pairs], ["node", "ref", "at", "there"])

    return matches.mapInArrow(build, "node long, ref long, at array<int>, there array<int>")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                      percent: int = 80) -> DataFrame:
    """One row for each passage of a document that an earlier document has as well.

    Returns ``doc`` (its id), ``node`` (hash of its text), ``first_doc`` (id of the earlier document),
    ``start`` and ``end`` (characters), ``words``. Passages have at least ``min_words`` words, of which
    ``percent`` or more are equal in both. Passages of one document may touch or overlap. A text equal to
    that of a smaller id is one passage as a whole. Repeats inside one document do not count. Null and
    empty texts have no passages; null ids come after all others; rows that repeat id and text are told
    once. Other columns are ignored; an empty table gives no rows.
    """
    parts = shuffle_partitions(docs.sparkSession)
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.xxhash64(text_col).alias("node"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    told = scratch_table(_seeds(texts))
    seeds = told.where("seed IS NOT NULL").drop("chars")

    def with_first(found: DataFrame, key: str) -> DataFrame:
        """Each place of a ``key`` that several texts have, with the first such place."""
        place = F.struct(F.col("id").isNull().alias("last"), "id", "node", "at")
        first = found.groupBy(key).agg(F.min(place).alias("first"), F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi")
        return found.join(first, key).select("node", F.col("first.node").alias("ref"), "at", F.col("first.at").alias("there"))

    shared = scratch_table(with_first(seeds, "seed").distinct())
    ids = scratch_table(told.where("seed IS NULL").select("node", "id", F.col("at").cast("long").alias("words"), "chars").distinct())
    drop_scratch(told)
    matches = shared.where("node <> ref").repartition(parts, "node").sortWithinPartitions("node", "ref", "at", "there")
    places = shared.groupBy("node").agg(F.collect_set("at").alias("seeds"))
    least_id = F.min(F.struct(F.col("id").isNull().alias("last"), "id"))["id"]
    whole = scratch_table(texts.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node")
                          .agg(F.first("text").alias("text"), least_id.alias("id")).join(places, "node"))
    every_run = scratch_table(_runs(whole, min_words))
    runs = (with_first(every_run, "run").where("node <> ref")
            .repartition(parts, "node").sortWithinPartitions("node", "ref", F.col("there") - F.col("at"), "at"))
    chains = scratch_table(_chains(matches).union(_run_chains(runs, min_words)))
    drop_scratch(shared, every_run)
    whole = whole.select("node", "text")

    # The words of the earlier text around each chain, then those of the text itself.

    def near(chains: pa.RecordBatch, raw: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        kept, moved = [], []
        for places in chains.column(3).to_pylist():
            lo = max(0, places[0] - MARGIN)
            kept.append(words[lo:places[-1] + MARGIN + SHINGLE].tobytes())
            moved.append([p - lo for p in places])
        return pa.record_batch([*chains.columns[:3], pa.array(moved, pa.list_(pa.int32())), pa.array(kept, pa.binary())],
                               ["node", "ref", "at", "there", "other"])

    def compare(chains: pa.RecordBatch, raw: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        found = set()
        for ref, at, there, other in zip(*(chains.column(c).to_pylist() for c in ("ref", "at", "there", "other")), strict=True):
            lo = max(0, at[0] - MARGIN - SHINGLE)
            a, b, same = align(words[lo:at[-1] + MARGIN + SHINGLE], np.frombuffer(other, np.uint64), np.array(at) - lo, np.array(there))
            if b - a >= min_words and 100 * same >= percent * (b - a):
                found.add((ref, a + lo, -b - lo))
        rows, last, reached = [], None, 0  # of passages with one earlier text, none lies inside another
        for ref, a, b in sorted(found):
            if ref != last or -b > reached:
                last, reached = ref, -b
                rows.append((ref, a, -b))
        refs, first, end = (np.array([r[i] for r in rows], np.int64) for i in range(3))
        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)]) if rows else np.zeros(1, np.int64)
        place = lambda byte: pa.array(chars[byte], pa.int64())
        return pa.record_batch(
            [pa.array(np.full(len(rows), chains.column(0)[0].as_py()), pa.int64()), pa.array(refs), place(starts[first] if rows else first),
             place(ends[end - 1] if rows else end), pa.array(end - first)], ["node", "ref", "start", "end", "words"])

    around = _beside_texts(chains, whole, "ref", "node", _shares(chains, "ref"), near, "node long, ref long, at array<int>, there array<int>, other binary")
    spans = _beside_texts(around, whole, "node", "ref", _shares(chains, "node"), compare, "node long, ref long, start long, end long, words long")
    least = ids.groupBy("node").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("rows"))
    owner = least.select(F.col("node").alias("ref"), F.col("least").alias("first_doc"))
    parts_of = spans.join(owner, "ref").join(least.select("node", F.col("least").alias("doc")), "node").select(
        "doc", "node", "first_doc", "start", "end", "words")
    copies = ids.join(least.where("rows > 1"), "node").where(F.expr(f"NOT id <=> least AND words >= {min_words}")).select(
        F.col("id").alias("doc"), "node", F.col("least").alias("first_doc"), F.lit(0).cast("long").alias("start"),
        F.col("chars").alias("end"), "words")
    return parts_of.union(copies)


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the ``passages`` cut out; a document of which nothing is left goes.

    All columns stay; only the text changes. Null and empty texts stay as they are.
    """
    spans = passages.groupBy(F.col("doc").alias("cut_doc"), F.col("node").alias("cut_node")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    cut = F.expr("""aggregate(spans, struct(cast('' as string) as kept, cast(0 as long) as done),
        (s, x) -> struct(concat(s.kept, substring(own_text, cast(s.done + 1 as int), cast(greatest(x.start - s.done, 0) as int))) as kept,
                         greatest(s.done, x.end) as done),
        s -> trim(concat(s.kept, substring(own_text, cast(s.done + 1 as int)))))""")
    rows = packed(docs, F.col(id_col).alias("own_id"), F.col(text_col).alias("own_text"))
    joined = rows.join(spans, F.col("own_id").eqNullSafe(F.col("cut_doc")) & (F.xxhash64("own_text") == F.col("cut_node")), "left")
    left = joined.withColumn("left", F.when(F.col("spans").isNull(), F.col("own_text")).otherwise(cut)).where("spans IS NULL OR left <> ''")
    return left.select(F.col("row").withField(f"`{text_col}`", F.col("left")).alias("row")).select("row.*")
