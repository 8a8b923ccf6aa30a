"""Uploads, documents and labels at the edges of what the loads accept. All rows are made up."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F
from test_small_cases import BASE, MAPPING, RUN1, content, mapping, wide

from surveyforge.functions.text import parse_response_time
from surveyforge.plans import marts, reviews
from surveyforge.plans.survey_load import load_state


def test_response_time_needs_a_valid_second_and_nothing_after_it(spark):
    texts = ["2024-05-01T10:00:59Z", "2024-05-01T10:00:60Z", "2024-05-01T10:00:00Z\n", "2024-5-1T1:0:0Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_response_time(F.col("t")).alias("t")).collect()
    assert [r.t for r in rows] == [datetime(2024, 5, 1, 10, 0, 59), None, None, datetime(2024, 5, 1, 1)]


def test_category_named_like_a_key_column(spark):
    rows = [("QAGREEMENT_1", "Survey", "I had fun"), *MAPPING[1:5], ("QSEGMENT", "RespondentData", "Id"), *MAPPING[6:]]
    ms = marts.map_state(load_state(wide(spark, BASE), content(spark)), mapping(spark, rows))
    names = {(r.family, r.label): r.column_name for r in marts.mart_column_names(ms).collect()}
    assert names["score", "Survey"] == "survey_2" and names["respondent", "Id"] == "id_2"
    assert {n for (family, _), n in names.items() if family != "respondent"} < set(marts.fact_experience(ms).columns)
    assert "id_2" in marts.dim_respondents(ms).columns


def documents(spark, bodies):
    files = [(f"p/{i}.json", RUN1, b) for i, b in enumerate(bodies)]
    return reviews.build_histories(spark.createDataFrame(files, "path string, run_ts timestamp_ntz, body string"))


def test_numbers_keep_the_text_they_are_written_in(spark):
    body = ('{"id": 7, "name": "a \\" 1.50", "oc_info": {"medianScore": 87.50, "numReviews": 1e2, "tier": "x -3"},'
            ' "oc_reviews": [{"score": 87.50, "snippet": "8.0"}]}')
    found = documents(spark, [body])
    info = found.critic_info.first()
    assert (info.id, info.name, info.medianscore, info.numreviews, info.tier) == (7, 'a " 1.50', "87.50", "1e2", "x -3")
    review = found.critic_reviews.first()
    assert (review.score, review.snippet) == ("87.50", "8.0")


def test_null_store_entry_and_long_review_list(spark):
    many = [{"recommendationid": str(i)} for i in range(70_000)]
    found = documents(spark, [
        json.dumps({"id": 1, "name": "a", "steam_info": {"5": None}}),
        json.dumps({"id": 2, "name": "b", "steam_info": {}, "steam_reviews": {"reviews": many}}),
    ])
    assert [(r.id, r.short_description) for r in found.store_info.collect()] == [(1, None)]
    assert found.store_reviews.select("steam_reviews_id").distinct().count() == 70_000
