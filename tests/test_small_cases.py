"""Small hand-built inputs with worked-out results, including odd rows.

All rows here are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from surveyforge.functions.labels import array_literal, extract_labels
from surveyforge.functions.text import column_names, likert_score, parse_response_time, selected_flag, slug
from surveyforge.plans import marts
from surveyforge.plans.survey_load import load_state

WIDE_COLS = ["RespondentID", "Timestamp", "Content", "Survey", "QAGREEMENT_1", "QAGREEMENT_2", "QEXPERIENCE_1",
             "QATTR_1", "QEMO_1", "QSEGMENT", "QSTATUS", "QEXTRA", "run_ts"]
RUN1 = datetime(2024, 5, 6)
RUN2 = datetime(2024, 5, 13)


def wide(spark, rows):
    schema = ", ".join(f"{c} string" for c in WIDE_COLS[:-1]) + ", run_ts timestamp_ntz"
    return spark.createDataFrame(rows, schema)


BASE = [
    ("R1", "2024-05-01T10:00:00Z", "Alpha", "Wave 1", "Agree", "Strongly agree", "Disagree", "Fast-paced",
     "NO TO: Tense", "Casual", "done", "x", RUN1),
    ("R2", "2024-05-01T11:30:00Z", "Beta", "Wave 1", "Strongly disagree", "", "Not sure", "NO TO: Fast-paced",
     None, "Core", "done", None, RUN1),
    ("R3", "2024-05-02T09:15:00Z", "Alpha", "Wave 1", "agree", "Somewhat agree", "Neither agree nor disagree",
     "no to: Fast-paced", "Tense", None, "done", None, RUN1),
]
MAPPING = [
    ("QAGREEMENT_1", "Enjoyment", "I had fun"),
    ("QAGREEMENT_2", "Enjoyment", "I would play again"),
    ("QEXPERIENCE_1", "Ease of Use", "Controls were clear"),
    ("QATTR_1", "Attributes", "Fast-paced"),
    ("QEMO_1", "Emotions", "Tense"),
    ("QSEGMENT", "RespondentData", "Market Segment"),
    ("QSTATUS", "SurveyData", "Status"),
]


def mapping(spark, rows=MAPPING, run=RUN1):
    return spark.createDataFrame([(run, *r) for r in rows], "run_ts timestamp_ntz, Question string, "
                                                            "Category string, Description string")


def content(spark, rows=()):
    return spark.createDataFrame(list(rows), "contentid bigint, content string")


def test_fact_and_dimension_for_three_responses(spark):
    st = load_state(wide(spark, BASE), content(spark))
    assert st.answers.count() == 19
    assert st.questions.count() == 8
    ms = marts.map_state(st, mapping(spark))
    fact = marts.fact_experience(ms)
    assert fact.columns == ["survey", "content_id", "timestamp", "experienceid", "ease_of_use", "enjoyment",
                            "experienceid_2", "fast_paced_bool", "tense_bool"]
    got = {r.experienceid: r for r in fact.collect()}
    assert (got[1].content_id, got[1].ease_of_use, got[1].enjoyment, got[1].fast_paced_bool, got[1].tense_bool) \
        == (1, 2.0, 6.5, 1, 0)
    assert (got[2].content_id, got[2].ease_of_use, got[2].enjoyment, got[2].fast_paced_bool, got[2].tense_bool) \
        == (2, None, 1.0, 0, None)
    assert (got[3].ease_of_use, got[3].enjoyment, got[3].fast_paced_bool, got[3].tense_bool) == (4.0, 5.0, 1, 1)
    dim = marts.dim_respondents(ms)
    assert sorted(tuple(r) for r in dim.collect()) == [(1, "Casual"), (2, "Core")]


def test_replay_with_changed_answer_changes_nothing(spark):
    replay = [r[:4] + ("Disagree",) + r[5:-1] + (RUN2,) for r in BASE]
    st1 = load_state(wide(spark, BASE), content(spark))
    st2 = load_state(wide(spark, BASE + replay), content(spark))
    cols = ["experienceid", "questionid", "answer"]
    assert sorted(st1.answers.select(cols).collect()) == sorted(st2.answers.select(cols).collect())


def test_conflicting_answers_reject_the_upload(spark):
    twice = [("R9", "2024-05-03T08:00:00Z", "Gamma", "Wave 1", "Agree", None, None, None, None, None, None, None,
              RUN2),
             ("R9", "2024-05-3T8:0:0Z", "Gamma", "Wave 1", "Disagree", None, None, None, None, None, None, None,
              RUN2)]
    st = load_state(wide(spark, BASE + twice), content(spark))
    gate = {r.run_ts: r for r in st.gate.collect()}
    assert gate[RUN2].conflicts == 1 and not gate[RUN2].accepted
    assert st.experiences.where(F.col("respondentid") == "R9").count() == 0


def test_unreadable_time_rejects_and_null_identity_drops(spark):
    bad = [("R8", "bad", "Gamma", "Wave 1", "Agree", None, None, None, None, None, None, None, RUN2)]
    no_title = [("R7", "2024-05-03T08:00:00Z", None, "Wave 1", "Agree", None, None, None, None, None, None, None,
                 RUN1)]
    st = load_state(wide(spark, BASE + no_title + bad), content(spark))
    gate = {r.run_ts: r for r in st.gate.collect()}
    assert gate[RUN2].bad_times == 1 and not gate[RUN2].accepted
    assert gate[RUN1].accepted
    assert st.experiences.count() == 3


def test_same_respondent_other_title_is_a_new_experience_with_own_answers(spark):
    extra = [("R1", "2024-05-01T10:00:00Z", "Beta", "Wave 1", "Disagree", None, None, None, None, None, None, None,
              RUN1)]
    st = load_state(wide(spark, BASE + extra), content(spark))
    assert st.experiences.count() == 4
    per_exp = st.answers.groupBy("experienceid").count().collect()
    assert sorted(r["count"] for r in per_exp) == [1, 5, 6, 8]


def test_two_surveys_sharing_a_question_name_get_separate_ids(spark):
    other = [("R5", "2024-05-04T08:00:00Z", "Alpha", "Wave 2", "Agree", None, None, None, None, None, None, None,
              RUN1)]
    st = load_state(wide(spark, BASE + other), content(spark))
    q = st.questions.where(F.col("question") == "QAGREEMENT_1").collect()
    assert len(q) == 2 and len({r.questionid for r in q}) == 2
    a = st.answers.where(F.col("respondentid") == "R5").collect()
    assert {r.questionid for r in a} == {r.questionid for r in q if r.survey == "Wave 2"}


def test_known_titles_keep_ids_and_new_ones_follow(spark):
    extra = [("R6", "2024-05-04T08:00:00Z", "Aardvark", "Wave 1", "Agree", None, None, None, None, None, None, None,
              RUN1)]
    st = load_state(wide(spark, BASE + extra), content(spark, [(1, "Alpha"), (2, "Beta")]))
    assert sorted(tuple(r) for r in st.content.collect()) == [(1, "Alpha"), (2, "Beta"), (3, "Aardvark")]


def test_tokens_and_verbatim_text(spark):
    rows = [("R4", "2024-05-04T08:00:00Z", "Alpha", "Wave 1", "N/A", "007", None, None, None, "nan", None, " x ",
             RUN1)]
    st = load_state(wide(spark, rows), content(spark))
    answers = {r.question: r.answer for r in st.answers.collect()}
    assert answers == {"QAGREEMENT_2": "007", "QEXTRA": " x "}


def test_mapping_with_repeated_question_is_rejected_and_empty_description_is_null(spark):
    st = load_state(wide(spark, BASE), content(spark))
    first = mapping(spark, [("QSEGMENT", "RespondentData", "")], RUN1)
    second = mapping(spark, [("QSEGMENT", "RespondentData", "Seg"), ("QSEGMENT", "RespondentData", "Seg2")], RUN2)
    ms = marts.map_state(st, first.unionByName(second))
    desc = {r.question: r.questiondescription for r in ms.questions.collect()}
    assert desc["QSEGMENT"] is None
    dim = marts.dim_respondents(ms)
    assert dim.columns == ["id", "qsegment"]


def test_shared_description_takes_higher_question_id(spark):
    rows = [("R1", "2024-05-01T10:00:00Z", "Alpha", "Wave 1", None, None, None, "Fast-paced", "NO TO: Calm",
             None, None, None, RUN1)]
    st = load_state(wide(spark, rows), content(spark))
    m = mapping(spark, [("QATTR_1", "Attributes", "Relaxing"), ("QEMO_1", "Emotions", "Relaxing")])
    fact = marts.fact_experience(marts.map_state(st, m)).collect()
    # QEMO_1 sorts after QATTR_1, so it has the higher id and its "NO TO" answer wins.
    assert fact[0].relaxing_bool == 0


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("Agree",), ("agree",), ("Agree ",), ("Strongly disagree",), ("NO TO: Tense",), ("no to: Tense",), (None,)],
        "a string")
    got = df.select(likert_score(F.col("a")), selected_flag(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(6, 1), (None, 1), (None, 1), (1, 1), (None, 0), (None, 1), (None, 1)]
    times = spark.createDataFrame([("2024-1-5T3:4:5Z",), ("2024-02-30T00:00:00Z",), ("2024-13-40T99:00:00Z",),
                                   ("2024-01-05T00:00:00Z ",), (None,)], "t string")
    parsed = [r[0] for r in times.select(parse_response_time(F.col("t"))).collect()]
    assert parsed == [datetime(2024, 1, 5, 3, 4, 5), None, None, None, None]


def test_column_names():
    assert slug("What's your age?") == "what_s_your_age"
    assert slug("Émotion") == "emotion"
    assert slug("Income > 1,000") == "income_1_000"
    assert slug("!!!") == "col"
    assert column_names(["A b", "A-b"]) == ["a_b", "a_b_2"]
    assert column_names(["Fast-paced"], "_bool") == ["fast_paced_bool"]


def test_label_lists_and_brace_literals(spark):
    df = spark.createDataFrame(
        [([{"name": "A", "description": "a"}, {"id": "2", "description": "b"}],), ([{"name": "Acme, Inc."}],),
         ([],), (None,)],
        "items array<map<string,string>>")
    labels = [r[0] for r in df.select(extract_labels(F.col("items"))).collect()]
    assert labels == [["a", "b"], ["Acme, Inc."], [], None]
    lit = spark.createDataFrame([(["Quill & Quasar, Ltd.", "RPG"],), (["say \"hi\"", None, "null", ""],), ([],),
                                 (None,)], "a array<string>")
    got = [r[0] for r in lit.select(array_literal(F.col("a"))).collect()]
    assert got == ['{"Quill & Quasar, Ltd.",RPG}', '{"say \\"hi\\"",NULL,"null",""}', "{}", None]
