"""Periodic runs against a plain search over all periods."""

import hashlib
import random
from fractions import Fraction

from surveyforge.llm.periodic_runs import collapse_runs, run_digests


def plain_runs(words, least):
    found = []
    for q in range(1, len(words) // 3 + 1):
        a = 0
        while a < len(words) - q:
            b = a
            while b < len(words) - q and words[b] == words[b + q]:
                b += 1
            own = words[a:b + q]
            if len(own) >= max(least, 3 * q) and not any(own[p:] == own[:-p] for p in range(1, q)):
                found.append((a, len(own), q))
            a = max(b, a + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for a, length, q in runs for i in range(a + q, a + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_a_plain_search(spark):
    dice = random.Random(9)
    texts = [None, "", " \t\n", "été " * 30, "a b " * 30, "x y z " * 40_000]
    for _ in range(400):
        words = dice.choices("abc"[:dice.randrange(1, 4)], k=dice.randrange(40))
        for _ in range(dice.randrange(4)):
            root = dice.choices("abcde", k=dice.randrange(1, 9))
            words += root * dice.randrange(1, 8) + root[:dice.randrange(len(root))]
        texts.append("  ".join(words))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[3], 0), (3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    for least in (6, 24):
        found = collapse_runs(docs, min_words=least).collect()
        assert len(found) == len(rows)
        by_id = {r.doc_id: r for r in found}
        for i, text in enumerate(texts):
            words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
            runs = [(0, len(words), 3)] if len(words) > 1000 else plain_runs(words, least)
            assert [tuple(r) for r in by_id[i].runs] == runs
            assert (by_id[i].n_words, by_id[i].collapsed) == (len(words), collapsed(words, runs))


def test_digests(spark):
    text = "a b " * 12 + "c " * 30 + "d e " * 15
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, two = sorted(run_digests(collapse_runs(docs)).collect())
    runs = plain_runs(text.split(), 24)
    best = max(runs, key=lambda r: Fraction(r[1], r[2]))
    listed = "".join(f"{a},{length},{q}\n" for a, length, q in runs)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(one) == (1, 3, *best, 30_000, digest(listed), digest("a b c d e"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
