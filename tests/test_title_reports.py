"""Reports over titles and reviews, worked out again in plain Python from the profiles, reviews and marts."""

from collections import defaultdict
from statistics import fmean

import pytest
from helpers import assert_same_rows, data_dir

from surveyforge.queries import marts as qm
from surveyforge.queries import reviews as q


@pytest.fixture(scope="module")
def tables():
    return data_dir("odd")


def grouped(rows, key):
    found = defaultdict(list)
    for row in rows:
        found[key(row)].append(row)
    return found.items()


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def mean(values):
    values = [v for v in values if v is not None]
    return fmean(values) if values else None


def test_reports_on_player_reviews(spark, tables):
    reviews = q.distinct_store_reviews(spark, tables).collect()
    assert reviews
    liked = lambda rows: sum(bool(r.voted_up) for r in rows)
    assert_same_rows(q.store_review_daily_volume(spark, tables), ["id", "day", "reviews", "recommended"], [
        (*k, len(rows), liked(rows)) for k, rows in grouped(reviews, lambda r: (r.id, r.created and r.created.date()))])
    assert_same_rows(q.recommend_rate_by_language(spark, tables), ["language", "reviews", "rate"], [
        (k, len(rows), liked(rows) / len(rows)) for k, rows in grouped(reviews, lambda r: r.language)])
    assert_same_rows(q.review_length_by_title(spark, tables), ["id", "reviews", "mean_chars", "max_chars"], [
        (k, len(rows), fmean(len(r.review) for r in rows), max(len(r.review) for r in rows))
        for k, rows in grouped([r for r in reviews if r.review is not None], lambda r: r.id)])


def test_reports_on_profiles(spark, tables):
    critic, store = q.latest_critic_profile(spark, tables).collect(), q.latest_store_profile(spark, tables).collect()
    assert_same_rows(q.critic_score_by_tier(spark, tables), ["tier", "titles", "mean_median"], [
        (k, len(rows), mean(number(r.medianscore) for r in rows)) for k, rows in grouped(critic, lambda r: r.tier)])
    genres = [(source, g) for source, rows in (("critic", critic), ("store", store)) for r in rows for g in {*(r.genres or [])} - {None}]
    assert_same_rows(q.genre_title_counts(spark, tables), ["source", "genre", "titles"], [(*k, len(rows)) for k, rows in grouped(genres, lambda g: g)])


def test_title_scorecard_takes_the_profile_with_the_same_name(spark, tables):
    fact = qm.fact_table(spark, tables)
    rows = fact.select("content_id", qm.mart_column(fact, "enjoyment")).collect()
    names = {r.contentid: r.content for r in q.survey_state(spark, tables).content.collect()}
    profiles = {(r.content_id, r.name): r for r in q.dim_content(spark, tables).collect()}
    expected = []
    for title, own in grouped(rows, lambda r: r.content_id):
        p = profiles.get((title, names[title]))
        expected.append((title, names[title], len(own), mean(r[1] for r in own), number(p and p.medianscore), p and p.opencritic_tier,
                         number(p and p.percentrecommended)))
    assert any(r[5] for r in expected)
    card = qm.title_scorecard(spark, tables)
    assert_same_rows(card, card.columns, expected)
