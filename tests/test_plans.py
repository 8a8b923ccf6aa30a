"""Plan and determinism checks: no Python in the hot path, no pair-building joins, stable results."""

import pytest

from helpers import data_dir
from surveyforge import state
from surveyforge.plans.survey_load import load_state, load_survey_rows
from surveyforge.queries import marts as qm
from surveyforge.queries import reviews as qr
from surveyforge.queries import survey as qs

PLANNED = [
    qs.load_survey, qs.survey_upload_gate, qs.unseen_experiences, qs.warehouse_key_audit,
    qm.fact_experience, qm.dim_respondents, qm.top_titles_by_category, qm.segment_enjoyment,
    qr.store_reviews_history, qr.distinct_store_reviews, qr.dim_content, qr.refresh_worklist,
    qr.stale_title_counts, qr.critic_score_changes, qr.genre_enjoyment,
]
FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("query", PLANNED, ids=[q.__name__ for q in PLANNED])
def test_plan_has_no_python_or_pair_joins(spark, query):
    df = query(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{query.__name__} plans {word}"


def test_results_do_not_depend_on_partition_count(spark):
    tables = data_dir("sf0.001")
    wide = spark.read.parquet(f"{tables}/survey_export.parquet")
    content = spark.read.parquet(f"{tables}/content.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            st = load_state(wide, content)
            results.append(sorted(tuple(r) for r in load_survey_rows(st).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        state.clear()
    assert results[0] == results[1]
