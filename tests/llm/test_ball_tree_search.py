"""Ranked search against scores of every document for every query."""

import math
import random
import re
from collections import Counter

from surveyforge.llm import ball_tree_search
from surveyforge.llm.ball_tree_search import rank_documents

TERM = re.compile(r"[A-Za-z0-9\x80-\U0010ffff]+")


def terms(text):
    return ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, limit):
    counts = {i: Counter(terms(text)) for i, text in docs}
    documents, total = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    found = []
    for q, text in queries:
        scores = []
        for i, own in counts.items():
            m = 50 + 50 * sum(own.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                        for t in set(terms(text)) if own[t])
            scores += [(-score, i)] if score > 0 else []
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(found)


def test_ranking_equals_scores_of_all_pairs(spark, monkeypatch):
    dice = random.Random(4)
    words = [f"{a}{b}" for a in "aeiouAé" for b in "bcdfgh1"]
    text = lambda n: dice.choice([" ", ", ", "\n"]).join(dice.choices(words, weights=range(1, 50), k=n))
    docs = [(i, text(dice.randrange(60))) for i in range(3000)] + [(9000 + i, "ab ac ad") for i in range(80)]
    docs += [(9500, None), (9501, ""), (9502, "ab " * 50_000)]
    queries = [(i, text(dice.randrange(1, 12))) for i in range(40)] + [(50, "ab"), (51, None), (52, "..."), (53, "unseen")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(queries + queries[:3], "item_id long, text string")
    expected = plain_ranking(docs, queries, 50)
    found = rank_documents(table, asked)
    assert sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()) == expected
    # Queries in several parts, trees of several blocks.
    monkeypatch.setattr(ball_tree_search, "QUERY_BYTES", 400)
    found = rank_documents(table, asked)
    assert sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = some.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(none, asked).count() == 0
    assert rank_documents(some, asked.limit(0)).count() == 0
    assert rank_documents(some.selectExpr("cast(null as long) as doc_id", "text"), asked).count() == 1
