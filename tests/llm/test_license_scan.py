"""Licence places against a plain search, and notices with changed words."""

import random
import re

from llm_rows import Writer
from surveyforge.llm.license_scan import NAMES, NOTICES, license_places

WORD = re.compile(r"[a-z0-9\x80-\U0010ffff]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain_places(text):
    own = words(text)
    return sorted((i, i + len(p), label) for label, phrases in NAMES.items() for p in map(words, phrases)
                  for i in range(len(own)) if own[i:i + len(p)] == p)


def found(spark, rows):
    table = license_places(spark.createDataFrame(rows, "doc_id long, text string, places string"))
    return {(r.doc_id, r.text_hash): r for r in table.collect()}


def test_exact_phrases_equal_a_plain_search(spark):
    dice = random.Random(5)
    bits = ["under the MIT license", "Apache License, Version 2", "CC BY-NC", "cc", "by", "nc", "the", "mit", "été", "...", "License", "2\n"]
    rows = [(i, dice.choice([" ", "-", ", "]).join(dice.choices(bits, k=dice.randrange(12))), "x") for i in range(300)]
    rows += [(1000, None, None), (1001, "", "x"), (1002, " .,- ", "x"), (1003, "cc by nc " * 20_000, "x"), (None, "CC BY-NC", "x")]
    table = found(spark, rows + rows[:5])
    assert len(table) == len(rows)
    by_id = {k[0]: r for k, r in table.items()}
    for i, text, _ in rows:
        assert by_id[i].n_words == len(words(text))
        assert [(p.start, p.end, p.label) for p in by_id[i].places if p.exact] == plain_places(text)


def test_notices_are_found_with_changed_words_and_told_apart(spark):
    writer = Writer(3)
    rows, expected = [], {}
    for label, notices in NOTICES.items():
        for notice in notices:
            own = notice.split()
            if len(own) > 15:
                own[len(own) // 2] = "surely"
                own.insert(len(own) // 3, "indeed")
            expected[len(rows)] = label
            rows.append((len(rows), f"{writer.text(30)} {' '.join(own)} {writer.text(30)}", "x"))
    rows.append((len(rows), "the software is provided with a copy of this license and the terms of the license", "x"))
    for (i, _), row in found(spark, rows).items():
        assert {p.label for p in row.places if not p.exact} == ({expected[i]} if i in expected else set()), row


def test_empty_table(spark):
    assert license_places(spark.createDataFrame([], "doc_id long, text string")).count() == 0
