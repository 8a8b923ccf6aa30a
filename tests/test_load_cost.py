"""What the survey load leaves behind and passes around. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from test_small_cases import BASE, RUN2, content, mapping, wide

from surveyforge import state
from surveyforge.plans import survey_load
from surveyforge.plans.corrections import merge_titles
from surveyforge.plans.survey_load import load_state, unseen_by_upload, upload_gate
from surveyforge.queries import marts as qm
from surveyforge.session import scratch_table


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_load_holds_no_answers_in_memory(spark):
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    loaded = load_state(wide(spark, BASE), content(spark))
    assert loaded.answers.count() > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held


def test_uploads_are_compared_by_response_not_by_answer(spark):
    found = unseen_by_upload(load_state(wide(spark, BASE), content(spark)))
    assert "Generate" not in plan(found)
    assert sum(r.new_experiences for r in found.collect()) == 3


@pytest.mark.parametrize("later", [[], [(*r[:4], "Disagree", *r[5:-1], RUN2) for r in BASE]])
def test_responses_are_combined_whole_not_by_question(spark, monkeypatch, later):
    plans = []
    monkeypatch.setattr(survey_load, "scratch_table", lambda df: plans.append(plan(df)) or scratch_table(df))
    loaded = load_state(wide(spark, BASE + later), content(spark))
    assert plans and all(p.count("min(") < 3 for p in plans)
    assert loaded.given.count() == 3


def test_only_questions_with_several_answers_are_conflicts(spark):
    said = [("Agree", None), ("Disagree", "Agree"), ("Agree", None)]
    lines = [("R9", "2024-05-03T08:00:00Z", "Gamma", "Wave 1", *a, *[None] * 6, RUN2) for a in said]
    gate = {r.run_ts: r for r in upload_gate(wide(spark, BASE + lines)).collect()}[RUN2]
    assert (gate.lines, gate.bad_times, gate.conflicts, gate.accepted) == (3, 0, 1, False)


def test_respondent_sketches_grow_with_their_title(spark, scratch_dir):
    wide(spark, BASE).write.parquet(f"{scratch_dir}/survey_export.parquet")
    content(spark).write.parquet(f"{scratch_dir}/content.parquet")
    found = qm.approx_distinct_respondents(spark, scratch_dir)
    assert "hll_sketch_agg" in plan(found) and "approx_count_distinct" not in plan(found)
    exact = state.peek("survey", spark, scratch_dir).experiences.selectExpr("contentid", "respondentid").distinct().groupBy("contentid").count()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, exact.collect()))


def test_one_value_of_a_split_table_is_read_alone(spark):
    table = scratch_table(spark.range(60).withColumn("month", F.expr("date_add(DATE '2024-01-01', int(id % 3))")), "month")
    one = table.where("month = DATE '2024-01-02'")
    assert sorted(r.id for r in one.collect()) == list(range(1, 60, 3))
    assert "PartitionFilters: [isnotnull(month" in one._jdf.queryExecution().executedPlan().toString()


def test_flags_are_counted_without_a_row_per_flag_and_experience(spark, scratch_dir):
    wide(spark, BASE).write.parquet(f"{scratch_dir}/survey_export.parquet")
    content(spark).write.parquet(f"{scratch_dir}/content.parquet")
    mapping(spark).write.parquet(f"{scratch_dir}/question_mapping.parquet")
    rates = qm.flag_rates_per_title(spark, scratch_dir)
    assert "Expand" not in plan(rates)
    assert sorted((r.flag, r.answered, r.selected) for r in rates.collect()) == [
        ("fast_paced_bool", 1, 0), ("fast_paced_bool", 2, 2), ("tense_bool", 2, 1)]


def test_merged_titles_combine_whole_responses(spark):
    again = [("R1", BASE[0][1], "ALPHA", *BASE[0][3:])]
    merged, counts = merge_titles(load_state(wide(spark, BASE + again), content(spark)))
    assert sorted(r.merged for r in counts.collect()) == [1, 1, 2]
    assert merged.given.count() == 3
