"""Near-duplicates, repeated passages, packing, toxicity, sharding and mixing on made-up rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm_rows import Writer
from surveyforge.llm import jaccard_join
from surveyforge.llm.jaccard_join import jaccard_components, without_near_duplicates
from surveyforge.llm.mixing import leaf_budgets, mix
from surveyforge.llm.packing import pack, word_tokenizer
from surveyforge.llm.passages import repeated_passages, without_passages
from surveyforge.llm.sharding import assign_shards
from surveyforge.llm.toxicity import ClassModels, count_sequences, sequences, toxicity_scores, unpacked
from surveyforge.session import checkpoint_root, drop_scratch, scratch_table

DOCS = "doc_id long, text string, source string, component long"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def rows():
    w = Writer()
    base = [w.text(n) for n in (3, 5, 9, 40, 150, 700)]
    texts = [None, "", " \t\n", *base, *base, base[3].upper(), "\n".join(base[4].split())]
    original = w.text(200)
    texts += [original, *(w.edited(original, n) for n in range(1, 12) for _ in range(3))]
    chain = w.text(300)
    for _ in range(8):  # each text links to the next, the ends do not link
        chain = w.edited(chain, 5)
        texts.append(chain)
    out = [(i, t, "ab"[i % 2], i) for i, t in enumerate(texts)]
    return [*out, out[5], (None, base[3], None, 0), (None, None, None, 0), (5, w.text(60), "a", 0)]


def test_components_match_comparing_all_pairs(spark, rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    docs = spark.createDataFrame(rows, DOCS)
    assert Counter(tuple(r)[:3] for r in jaccard_components(docs).collect()) == want
    left = without_near_duplicates(docs).collect()
    assert Counter(bool(shingles(r.text)) for r in left)[True] == len({g for g, s in zip(group, sets, strict=True) if s})


def test_groups_of_near_copies_need_few_comparisons(spark, monkeypatch):
    size, rows = 60, []
    for i in range(8 * size):  # made-up copies of eight texts, each with one other word
        words = [f"g{i // size}w{k}" for k in range(60)]
        words[7 * i % 60] = f"x{i}"
        rows.append((i, " ".join(words)))
    compared, inner = [], jaccard_join._compared

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return inner(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_compared", counted)
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id // size * size for r in found)
    assert sum(compared) < 2 * len(rows), compared


def test_passages_are_found_and_cut(spark):
    w = Writer(2)
    passage, changed, short = w.text(60), w.text(90), w.text(30)
    docs = [(1, f"{w.text(80)} {passage} {w.text(20)}"), (2, f"{w.text(10)}\n{passage}\né {w.text(40)}"), (3, f"{w.text(50)} {changed}"),
            (4, f"{w.edited(changed, 3)} {w.text(70)}"), (5, f"{short} {w.text(60)}"), (6, f"{w.text(60)} {short}"),
            (7, passage), (8, None), (9, ""), (10, w.text(200)), (11, f"{passage} {passage}")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = repeated_passages(table)
    spans = {(r.doc, r.first_doc): r for r in found.collect()}
    assert {d for d, _ in spans} == {2, 4, 7, 11}
    assert dict(docs)[2][spans[2, 1].start:spans[2, 1].end] == passage
    assert spans[4, 3].words >= 80
    left = {r.doc_id: r.text for r in without_passages(table, found).collect()}
    assert passage not in left[2] and 7 not in left
    assert all(left[d] == dict(docs)[d] for d in (1, 3, 5, 6, 8, 9, 10))


def test_passages_whose_pieces_stand_in_earlier_texts(spark):
    w = Writer(12)
    passages = [w.words(n) for n in (50, 55, 70, 130, 200)]
    docs, planted = [], {}
    for words in passages:  # every piece of 30 words is in a text before the first that holds them all
        docs += [f"{w.text(20)} {' '.join(words[a:a + 30])} {w.text(20)}" for a in range(0, len(words) - 9, 10)]
    for words in passages:
        docs += [f"{w.text(30)} {' '.join(words)} {w.text(30)}" for _ in range(2)]
        planted[len(docs) - 1] = (len(docs) - 2, " ".join(words))
    found = repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {(r.doc, r.first_doc, docs[r.doc][r.start:r.end]) for r in found} == {(d, *p) for d, p in planted.items()}


def test_passages_shuffle_each_text_once_per_comparison(spark):
    said = [f"w{i}" for i in range(90)]  # made-up words
    rows = [(1, " ".join(said)), (2, " ".join([*said[:70], "x", "y"])), (3, "a text without repeats")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2 and "LeftSemi" not in plan
    assert [(r.doc, r.first_doc, r.start, r.words) for r in found.collect()] == [(2, 1, 0, 70)]


@pytest.mark.parametrize("job", [repeated_passages, without_near_duplicates])
def test_large_scratch_tables_go_before_the_result_is_read(spark, job):
    w = Writer()
    shared = w.text(80)
    docs = spark.createDataFrame([(i, f"{w.text(60)} {shared} {w.text(60)}" if i % 2 else shared) for i in range(20)], "doc_id long, text string")
    folder = Path(urlparse(checkpoint_root(spark)).path)
    before = set(folder.glob("table-*"))
    found = job(docs)
    left = {c for table in set(folder.glob("table-*")) - before for c in spark.read.parquet(str(table)).columns}
    assert left and not left & {"seed", "run", "key"}
    assert found.count() > 0


def test_only_scratch_tables_are_dropped(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/own")
    own = spark.read.parquet(f"{scratch_dir}/own")
    drop_scratch(own, scratch_table(own))
    assert own.count() == 3


def test_packing_round_trip(spark):
    w = Writer(3)
    texts = ["", None, "Don't stop... 3.5% of ΣΑΣ, İstanbul! <|endoftext|>", "\x1c a b ,. ..", w.text(9000), *(w.text(n) for n in range(1, 900, 9))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    tokenizer = Tokenizer.from_file(word_tokenizer())
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack(docs, word_tokenizer()).collect():
        assert zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 and len(r.ids) == r.length
        pieces[r.doc_id].append((r.start, r.ids))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(pieces[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ends = [sum(n for _, n in x) for x in windows.values()]
    assert sorted(ends)[1:] == [4096] * (len(ends) - 1)
    assert all(a + n == b for x in windows.values() for (a, n), (b, _) in zip(sorted(x), sorted(x)[1:]))


def test_toxicity_of_unseen_texts(spark):
    w = Writer(4)
    common, bad = w.words(400), w.words(6)
    docs = []
    for i in range(900):
        words = w.random.choices(common, k=w.random.randrange(5, 120))
        if i % 5 == 0:
            words[w.random.randrange(len(words))] = w.random.choice(bad)
        docs.append((i, " ".join(words), i % 5 == 0))
    table = spark.createDataFrame([*docs, (None, None, False), (1000, "", False)], "doc_id long, text string, score boolean")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in docs] + [(3, None), (5000, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(table, labels, F.col("doc_id") < 700).collect()}
    unseen = [(got[i].predicted, int(t)) for i, _, t in docs if i >= 700]
    assert sum(p == t for p, t in unseen) >= 0.97 * len(unseen)
    assert got[None].predicted == got[1000].predicted == 0 and len(got) == 902
    assert {r.score for r in toxicity_scores(table, labels.limit(0), F.lit(True)).collect()} == {0.0}


def test_toxicity_counts_keep_rare_words_apart(spark):
    w = Writer(14)
    texts = [(" ".join(w.words(3000) * 2), i % 2) for i in range(40)]
    found = [unpacked(r.codes, r.counts) for r in count_sequences(spark.createDataFrame(texts, "text string, label int"), "text", "label").collect()]
    codes, counts = (np.concatenate(c) for c in zip(*found, strict=True))
    seen = [[np.concatenate(c) for c in zip(*((x[0], x[1]) for x in sequences(pa.array([t for t, y in texts if y == label]))), strict=True)] for label in (0, 1)]
    for label, kinds in enumerate(seen):
        own, often = np.unique(np.concatenate(kinds), return_counts=True)
        assert dict(zip(codes.tolist(), counts[:, label].tolist(), strict=True)).items() >= dict(zip(own.tolist(), often.tolist(), strict=True)).items()
    models = ClassModels(codes, counts)
    for label, (_, words) in enumerate(seen):
        value, known = models.sequence.get(words, 0)
        assert known.all() and ((value > 0) == label).all()


def test_shards_are_equal_and_mixed(spark):
    table = spark.createDataFrame([(i, None if i % 50 == 0 else "big" if i % 3 else "small", 1) for i in range(1003)], "doc_id long, source string, slot int")
    got = defaultdict(list)
    for r in assign_shards(table, 7).collect():
        got[r.shard].append((r.slot, r.source))
    sizes = [len(x) for x in got.values()]
    assert len(got) == 7 and max(sizes) - min(sizes) <= 1
    for x in got.values():
        assert sorted(s for s, _ in x) == list(range(len(x)))
        assert abs(sum(s == "small" for _, s in x) - 328 / 7) <= 2
    again = {(r.doc_id, r.shard, r.slot) for r in assign_shards(table.repartition(5), 7).collect()}
    assert again == {(r.doc_id, r.shard, r.slot) for r in assign_shards(table, 7).collect()}


def test_shortages_go_to_siblings_first(spark):
    sizes = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    assert leaf_budgets(sizes, {"d": {"a": 0.5, "b": 0.5}, "s": {"x": 0.5, "y": 0.5}}, 400, 2) == {("a", "x"): 20, ("a", "y"): 180, ("b", "z"): 200}
    assert leaf_budgets({("a", "x"): 10, ("b", "z"): 1000}, {"d": {"a": 0.5, "b": 0.5}, "s": {}}, 400, 2) == {("a", "x"): 20, ("b", "z"): 380}
    docs = spark.createDataFrame([(i, "w " * 9 + "w", "ab"[i % 4 > 0], 1) for i in range(2000)], "doc_id long, text string, source string, epoch int")
    got = Counter((r.source, r.epoch) for r in mix(docs, {"source": "source"}, {"source": {"a": 0.6, "b": 0.4}}).collect())
    assert got["a", 1] == got["a", 2] == 500 and abs(got["a", 3] - 200) <= 1 and abs(got["b", 1] - 800) <= 1 and len(got) == 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert not jaccard_components(docs).collect() and not without_near_duplicates(docs).collect()
    assert not without_passages(docs, repeated_passages(docs)).collect()
    assert not pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    assert not toxicity_scores(docs, labels, F.lit(True)).collect() and not assign_shards(docs).collect()
    assert not mix(docs, {"source": "source"}, {}).collect()
