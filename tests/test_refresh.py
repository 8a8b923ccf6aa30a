"""The warehouse refreshed batch by batch. All rows are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F
from test_small_cases import  RUN2, content
from surveyforge.plans.survey_load import rows_met

LATER = [
    ("R1", "2024-05-01T10:00:00Z", "Alpha", "Wave 1", "Disagree", None, None, None, None, None, None, "late", RUN2),
    ("R1", "2024-05-09T10:00:00Z", "Gamma", "Wave 2", "Agree", None, None, None, None, "Core", None, None, RUN2),
]


def review_file(spark, path, run, score):
    body = json.dumps({"id": 1, "name": "Alpha", "oc_info": {"medianScore": score}, "steam_info": {"7": {"data": {}}}})
    return spark.createDataFrame([(path, run, run, body)], "path string, run_ts timestamp_ntz, landed_at timestamp_ntz, body string")


def test_stored_tables_are_not_shuffled_for_an_upload(spark, scratch_dir):
    """The keys of the upload are sent to the stored rows."""
    stored = scratch_dir + "/stored"
    spark.range(100_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).write.parquet(stored)
    plan = rows_met(spark.read.parquet(stored), spark.range(5), ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
