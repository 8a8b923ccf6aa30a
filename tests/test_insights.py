"""The comparing reports against plain-Python versions and worked-out cases. All rows are made up for the tests."""

import math
from datetime import datetime
from itertools import product
from statistics import mean, median

import numpy as np
import pytest

from surveyforge.plans import insights

DAY1, DAY2, DAY3 = (datetime(2024, 3, d) for d in (1, 8, 15))


def test_titles_compare_like_all_pairs_of_scores(spark):
    scores = {1: [1.0, 2.5, 2.5, 4.0, 7.0], 2: [2.5, 3.0, 7.0, 7.0], 3: [5.0]}
    rows = [("Fun", t, s) for t, held in scores.items() for s in held]
    rows += [("Fun", 1, None), ("Ease", 1, 3.0), ("Looks", 1, 4.0), ("Looks", 2, 4.0), ("Sound", 3, 1.0)]
    means = spark.createDataFrame(rows, "category string, contentid long, mean_score double")
    got = {r.category: r for r in insights.compare_titles(means, 1, 2).collect()}
    assert set(got) == {"Fun", "Ease", "Looks"}
    a, b = scores[1], scores[2]
    u = sum((x > y) + (x == y) / 2 for x, y in product(a, b))
    n = len(a) + len(b)
    ties = sum(k ** 3 - k for k in ((a + b).count(v) for v in set(a + b)))
    z = (u - len(a) * len(b) / 2) / math.sqrt(len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1))))
    fun = got["Fun"]
    assert (fun.n_a, fun.n_b, fun.median_a, fun.median_b, fun.u_a) == (5, 4, median(a), median(b), u)
    assert (fun.mean_a, fun.mean_b, fun.p_value) == pytest.approx((mean(a), mean(b), math.erfc(abs(z) / math.sqrt(2))))
    assert tuple(got["Ease"])[3:] == (1, 0, 3.0, None, 3.0, None, None, None)
    assert (got["Looks"].u_a, got["Looks"].p_value) == (0.5, None)
    swapped = {r.category: r.p_value for r in insights.compare_titles(means, 2, 1).collect()}
    assert swapped["Fun"] == fun.p_value
    assert insights.compare_titles(means, None, None).count() == 0


def test_language_shares_move_between_runs(spark):
    rows = [(1, DAY1, "a", "english", "f1", 1), (1, DAY1, "b", None, "f1", 2), (1, DAY1, "b", "german", "f0", 9),
            (1, DAY2, "a", "english", "f2", 3), (2, DAY2, "a", "french", "f3", 4), (1, DAY3, "c", "german", "f4", 5)]
    reviews = spark.createDataFrame(
        rows, "id long, insertion_date timestamp_ntz, recommendationid string, language string, source_path string, steam_reviews_id long")
    assert {tuple(r) for r in insights.language_drift(reviews).collect()} == {
        (1, DAY1, "english", 1, 0.5, None), (1, DAY1, None, 1, 0.5, None),
        (1, DAY2, "english", 1, 1.0, 0.5), (1, DAY2, None, 0, 0.0, -0.5),
        (1, DAY3, "english", 0, 0.0, -1.0), (1, DAY3, "german", 1, 1.0, 1.0), (2, DAY2, "french", 1, 1.0, None)}


def test_complaint_words(spark):
    rows = [(1, "Crash, CRASH again", False), (1, "a crash", False), (1, "Great again", True), (1, "No crash", True), (1, "fun", True),
            (1, None, False), (1, "crash", None), (2, "crash", False)]
    got = insights.complaint_words(spark.createDataFrame(rows, "id long, review string, voted_up boolean"), top=2).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, "crash", 2, 1.0, pytest.approx(1 / 3)), (1, 2, "a", 1, 0.5, 0.0)]


def test_summary_at_response_never_looks_ahead(spark):
    asked = spark.createDataFrame(
        [(1, 10, datetime(2024, 2, 1)), (2, 10, DAY1), (3, 10, datetime(2024, 3, 9, 23)), (4, 11, DAY3)],
        "experienceid long, contentid long, timestamp timestamp_ntz")
    titles = spark.createDataFrame([(10, "Alpha"), (11, "Beta")], "contentid long, content string")
    critics = spark.createDataFrame(
        [(10, "Alpha", DAY1, "f1", "80", "Fair"), (10, "Alpha", DAY1, "f2", "81", None), (10, "Alpha", DAY2, "f3", "90", "Strong"),
         (11, "beta", DAY1, "f4", "50", "Weak")],
        "id long, name string, insertion_date timestamp_ntz, source_path string, medianscore string, tier string")
    got = {r.experienceid: tuple(r)[3:] for r in insights.summary_at_response(asked, titles, critics).collect()}
    assert got == {1: (None,) * 4, 2: ("81", None, DAY1, 0), 3: ("90", "Strong", DAY2, 1), 4: (None,) * 4}


def test_title_keys(spark):
    titles = ["Café  Noir ", "café noir", "Cafe Noir", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in titles], "t string").select(insights.title_key("t")).collect()]
    assert got == ["café noir", "café noir", "cafe noir", None]


def test_rated_together(spark):
    rows = [("r1", 1, 4.0), ("r1", 1, 6.0), ("r1", 2, 5.0), ("r2", 1, 7.0), ("r2", 2, 1.0), ("r2", 3, None), ("r3", 3, 2.0)]
    got = insights.rated_together(spark.createDataFrame(rows, "respondentid string, contentid long, enjoyment double")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 2, 1, 0, 1.5)]


def test_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(1, 8, (60, 2)).astype(float)
    y = 2 + 0.5 * x[:, 0] - 0.25 * x[:, 1] + rng.normal(0, 0.3, 60)
    rows = [(*map(float, r), float(t)) for r, t in zip(x, y, strict=True)]
    df = spark.createDataFrame([*rows, (None, 1.0, 1.0)], "a double, b double, y double")
    full = np.column_stack([np.ones(60), x])
    best, (error,), *_ = np.linalg.lstsq(full, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(full.T @ full)) * error / 57)
    got = [tuple(r) for r in insights.least_squares(df, "y", ["a", "b"]).collect()]
    assert got == [(n, pytest.approx(c), pytest.approx(e), 60) for n, c, e in zip(["intercept", "a", "b"], best, errors, strict=True)]
    twin = insights.least_squares(df.selectExpr("a", "2 * a - 1 AS b", "y"), "y", ["a", "b"]).collect()
    assert [tuple(r)[1:] for r in twin] == [(None, None, 60)] * 3
    assert insights.least_squares(df.where("false"), "y", ["a", "b"]).count() == 0
    one = insights.least_squares(df.limit(3), "y", []).collect()
    assert one[0].coefficient == pytest.approx(mean(float(v) for v in y[:3]))


def test_raked_weights_match_the_overall_mix(spark):
    counts = {("A", "young", "north"): 6, ("A", "young", "south"): 1, ("A", "old", "north"): 2, ("A", "old", "south"): 3,
              ("B", "young", "north"): 2, ("B", "old", "north"): 5}
    people = [(*cell, i) for cell, n in counts.items() for i in range(n)]
    df = spark.createDataFrame(people, "survey string, age_group string, region string, person int")
    got = insights.raked_weights(df).collect()
    assert len(got) == len(people)
    for survey in "AB":
        own = [r for r in got if r.survey == survey]
        assert sum(r.weight for r in own) == pytest.approx(len(own))
        young = sum(r.weight for r in own if r.age_group == "young") / len(own)
        assert young == pytest.approx(9 / 19, abs=1e-6)
    assert sum(r.weight for r in got if r.survey == "A" and r.region == "north") / 12 == pytest.approx(15 / 19)
