"""Crosstabs, scale figures, careless answering and review bursts against plain-Python versions. All rows are made up."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import groupby
from statistics import mean, pstdev

import pytest

from surveyforge.functions.text import LIKERT_SCALE
from surveyforge.plans import insights, responses

SCORE = {text: i for i, text in enumerate(LIKERT_SCALE, 1)}
CATEGORIES = {"F1": "Fun", "F2": "Fun", "F3": "Fun", "E1": "Ease", "AGE": "RespondentData", "SIZE": "RespondentData", "M": "Emotions", "X": None}


@pytest.fixture(scope="module")
def answers():
    rng, rows = random.Random(5), []
    for person in range(60):
        survey = "A" if person < 40 else "B"
        for question in CATEGORIES:
            if question == "F3" and survey == "B" or rng.random() < 0.15:
                continue
            texts = LIKERT_SCALE[3:] if question[0] in "FE" else ("young", "old", "Old")
            rows.append((person, survey, question, "?" if rng.random() < 0.03 else rng.choice(texts)))
    rows += [(100, "A", q, LIKERT_SCALE[4]) for q in ("F1", "F2", "F3", "E1")] + [(101, "C", q, LIKERT_SCALE[0]) for q in ("F1", "F2", "F3")]
    return rows


def table(spark, rows):
    at = datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(f"R{e}", at, s, "T", e, q, a, CATEGORIES[q]) for e, s, q, a in rows],
        "respondentid string, timestamp timestamp_ntz, survey string, content string, experienceid long, question string, answer string, category string")


def correlation(xs, ys):
    if len(xs) < 2 or len(set(xs)) == 1 or len(set(ys)) == 1:
        return None
    a, b = mean(xs), mean(ys)
    return mean((x - a) * (y - b) for x, y in zip(xs, ys, strict=True)) / pstdev(xs) / pstdev(ys)


def close(value):
    return value if value is None else pytest.approx(value, abs=1e-9)


def test_crosstabs(spark, answers):
    by_person = {}
    for e, s, q, a in answers:
        by_person.setdefault((e, s), {})[q] = a
    want = {}
    for survey in "ABC":
        people = [p for (_, s), p in by_person.items() if s == survey]
        for q in [q for q, c in CATEGORIES.items() if c not in (None, "RespondentData")]:
            for attribute in ("AGE", "SIZE"):
                base = [(p[q], p[attribute]) for p in people if q in p and attribute in p]
                for answer in {b[0] for b in base}:
                    for value in {b[1] for b in base}:
                        n, size = base.count((answer, value)), sum(b[1] == value for b in base)
                        gave, rest, p = sum(b[0] == answer for b in base), len(base) - size, None
                        if rest and gave < len(base):
                            pooled = gave / len(base)
                            z = (n / size - (gave - n) / rest) / math.sqrt(pooled * (1 - pooled) * (1 / size + 1 / rest))
                            p = math.erfc(abs(z) / math.sqrt(2))
                        want[survey, q, answer, attribute, value] = (n, size, close(n / size), close(p))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in responses.crosstabs(table(spark, answers)).collect()}
    assert got == want
    assert not responses.crosstabs(table(spark, [])).collect()


def scores_of(answers):
    found = {}
    for e, s, q, a in answers:
        if q[0] in "FE" and a in SCORE:
            found.setdefault((e, s), {})[q] = SCORE[a]
    return found


def test_scale_reliability(spark, answers):
    want = {}
    for survey in "ABC":
        people = [p for (_, s), p in scores_of(answers).items() if s == survey]
        scale = sorted({q for p in people for q in p if q[0] == "F"})
        whole = [[p[q] for q in scale] for p in people if all(q in p for q in scale)]
        totals, k, alpha = [sum(w) for w in whole], len(scale), None
        if len(whole) > 1 and pstdev(totals):
            alpha = k / (k - 1) * (1 - sum(pstdev(c) ** 2 for c in zip(*whole, strict=True)) / pstdev(totals) ** 2)
        for i, q in enumerate(scale):
            rest = correlation([w[i] for w in whole], [sum(w) - w[i] for w in whole])
            want[survey, "Fun", q] = (len(whole), close(alpha), close(rest))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in responses.scale_reliability(table(spark, answers)).collect()} == want


def test_careless_responses(spark, answers):
    order, people = ["E1", "F3", "M", "F1", "F2"], scores_of(answers)
    means = {(s, q): mean(p[q] for (_, t), p in people.items() if t == s and q in p) for (_, s), held in people.items() for q in held}
    want = {}
    for (e, s), p in people.items():
        row = [p[q] for q in order if q in p]
        if len(row) >= 3:
            typical = correlation(row, [means[s, q] for q in order if q in p])
            want[e, s] = (len(row), max(len(list(g)) for _, g in groupby(row)), close(pstdev(row)), close(typical))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in responses.careless_responses(table(spark, answers), order).collect()}
    assert got == want and got[100, "A"][1:3] == (4, 0.0)


def test_negative_bursts(spark):
    rng, start, rows = random.Random(2), date(2024, 1, 1), []
    for title in (1, 2, 3):
        for day in range(0, 120, title):
            for _ in range(rng.choice([0, 1, 1, 2]) + (6 if day % 41 < 2 else 0)):
                rows.append((title, datetime(2024, 1, 1, 5) + timedelta(days=day), rng.random() < 0.3 if day % 41 > 1 else False))
    rows += [(1, None, False), (4, datetime(2024, 1, 1), None)]
    bad, days = {}, {}
    for title, at, up in rows:
        if at:
            day = (at.date() - start).days
            days.setdefault(title, []).append(day)
            bad[title, day] = bad.get((title, day), 0) + (up is False)
    want = []
    for title, held in days.items():
        last = None
        for day in range(min(held) + 28, max(held) + 1):
            before, n = [bad.get((title, d), 0) for d in range(day - 28, day)], bad.get((title, day), 0)
            if n >= 3 and n > mean(before) + 3 * pstdev(before):
                if last == day - 1:
                    want[-1][2:4] = [start + timedelta(days=day), want[-1][3] + n]
                else:
                    want.append([title, start + timedelta(days=day), start + timedelta(days=day), n, close(sum(before) / 28)])
                last = day
    got = insights.negative_bursts(spark.createDataFrame(rows, "id long, created timestamp_ntz, voted_up boolean")).collect()
    assert len(want) > 3 and sorted(tuple(r) for r in got) == sorted(map(tuple, want), key=lambda w: w[:2])
