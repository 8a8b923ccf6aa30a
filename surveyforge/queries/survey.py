"""Survey loading reports: the normalised tables, upload checks and load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyforge import state
from surveyforge.functions.text import NULL_TOKENS, null_if_token, parse_response_time
from surveyforge.operators.keys import foreign_key_violation_count, primary_key_violation_count
from surveyforge.plans import marts
from surveyforge.plans.mapping import mapping_upload_check as _mapping_upload_check
from surveyforge.plans.mapping import question_categories as _question_categories
from surveyforge.plans.quality import scale_conformance
from surveyforge.plans.survey_load import (
    LOAD_CTES_SQL,
    NULL_TOKENS_SQL,
    IDENTITY,
    UPLOAD,
    SurveyState,
    ignored_corrections_rows,
    late_lag_by_upload,
    load_state,
    load_survey_rows,
    long_staging_rows,
    question_columns,
    unseen_by_upload,
    upload_gate,
)
from surveyforge.session import read_table


def survey_state(spark: SparkSession, tables_dir: str) -> SurveyState:
    """The five normalised tables after loading every accepted upload of ``tables_dir``."""
    return state.memo(
        "survey", spark, tables_dir,
        lambda: load_state(read_table(spark, tables_dir, "survey_export"), read_table(spark, tables_dir, "content")),
    )


def mapped_state(spark: SparkSession, tables_dir: str) -> marts.MappedState:
    """Stored answers with the question mapping uploads applied."""
    return state.memo(
        "mapped", spark, tables_dir,
        lambda: marts.map_state(survey_state(spark, tables_dir), read_table(spark, tables_dir, "question_mapping")),
    )


def load_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored answer with its experience and question ids (first-given answers only)."""
    return load_survey_rows(survey_state(spark, tables_dir))


def survey_upload_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: line count, unreadable times, conflicting answers and whether it may load."""
    loaded = state.peek("survey", spark, tables_dir)
    if loaded is not None:
        return loaded.gate
    return upload_gate(read_table(spark, tables_dir, "survey_export"))


def survey_long_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted uploads unpivoted to one row per line and answered question, source text kept."""
    return long_staging_rows(survey_state(spark, tables_dir))


def merge_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title table: known titles keep their ids, new exact texts get the next ids."""
    return survey_state(spark, tables_dir).content


def merge_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey table: each survey name of an accepted upload gets an id on first sight, in name order."""
    return survey_state(spark, tables_dir).surveys


def merge_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey-question table: one id per answered (survey, question column), description empty until mapped."""
    return survey_state(spark, tables_dir).questions


def merge_experiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experience table: one id per (respondent, response time, survey, title), inserted on first sight."""
    return survey_state(spark, tables_dir).experiences.select(
        "experienceid", "respondentid", "timestamp", "survey", "contentid"
    )


def unseen_experiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted upload: experiences and answers it holds, and how many are new or changed."""
    return unseen_by_upload(survey_state(spark, tables_dir))


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers that later uploads tried to change, beside the stored first answer."""
    return ignored_corrections_rows(survey_state(spark, tables_dir))


def late_response_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted upload: new experiences, how many arrived late, and the largest lag in days."""
    return late_lag_by_upload(survey_state(spark, tables_dir))


def unparseable_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose response time cannot be read (they make their upload fail), copied verbatim."""
    wide = read_table(spark, tables_dir, "survey_export")
    text = null_if_token(F.col("Timestamp"))
    bad = wide.where(text.isNotNull() & parse_response_time(text).isNull())
    return bad.select(F.col(UPLOAD).cast("timestamp_ntz").alias(UPLOAD), *IDENTITY)


def export_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: lines, distinct lines (nulls equal) and exact repeats."""
    wide = read_table(spark, tables_dir, "survey_export")
    # One shuffle: count each distinct line (grouping treats nulls as equal), then roll up per upload.
    per_line = wide.groupBy(*wide.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_upload = per_line.groupBy(UPLOAD).agg(
        F.sum("copies").cast("long").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_upload.select(
        F.col(UPLOAD).cast("timestamp_ntz").alias(UPLOAD), "lines", "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated"),
    )


def null_token_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question column and null-like token: how many lines hold it."""
    wide = read_table(spark, tables_dir, "survey_export")
    qcols = [c for c in wide.columns[wide.columns.index("Survey") + 1:] if c != UPLOAD]
    long = wide.unpivot([], qcols, "question", "token").where(F.col("token").isin(list(NULL_TOKENS)))
    return long.groupBy("question", "token").agg(F.count(F.lit(1)).alias("lines"))


def survey_answer_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agreement-style column: rows, missing answers and answers off the seven-point scale."""
    wide = read_table(spark, tables_dir, "survey_export")
    cols = [c for c in question_columns(wide) if c.startswith(("QAGREEMENT", "QHISTORICAL", "QEXPERIENCE"))]
    return scale_conformance(wide, cols)


def answers_per_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram: how many experiences carry n stored answers."""
    st = survey_state(spark, tables_dir)
    per_exp = st.answers.groupBy("experienceid").agg(F.count(F.lit(1)).alias("n"))
    return per_exp.groupBy("n").agg(F.count(F.lit(1)).alias("experiences"))


def multi_title_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents who rated two or more titles."""
    exps = survey_state(spark, tables_dir).experiences
    out = exps.groupBy("respondentid").agg(
        F.count_distinct("contentid").alias("titles"),
        F.count(F.lit(1)).alias("experiences"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return out.where(F.col("titles") >= 2)


def survey_response_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiences and distinct respondents per survey, title and response day."""
    exps = survey_state(spark, tables_dir).experiences
    return exps.groupBy("survey", "contentid", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("experiences"), F.count_distinct("respondentid").alias("respondents")
    )


def question_answer_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each exact answer text was given to each survey question."""
    answers = survey_state(spark, tables_dir).answers
    return answers.groupBy("survey", "question", "answer").agg(F.count(F.lit(1)).alias("answers"))


def question_completion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey question: answers, the survey's experiences, and the share that answered."""
    st = survey_state(spark, tables_dir)
    answered = st.answers.groupBy("survey", "question").agg(F.count(F.lit(1)).alias("answered"))
    per_survey = st.experiences.groupBy("survey").agg(F.count(F.lit(1)).alias("experiences"))
    out = st.questions.select("survey", "question").join(answered, ["survey", "question"], "left")
    out = out.join(per_survey, "survey", "left")
    return out.select(
        "survey", "question",
        F.coalesce(F.col("answered"), F.lit(0)).cast("long").alias("answered"),
        F.coalesce(F.col("experiences"), F.lit(0)).cast("long").alias("experiences"),
        F.try_divide(F.coalesce(F.col("answered"), F.lit(0)), F.col("experiences")).cast("double").alias("rate"),
    )


def warehouse_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary and foreign key violations of the five loaded tables (all zero for a correct load)."""
    st = survey_state(spark, tables_dir)
    answers = st.answers.select("questionid", "experienceid")
    checks = [
        ("pk:content", primary_key_violation_count(st.content, ["contentid"])),
        ("pk:survey", primary_key_violation_count(st.surveys, ["surveyid"])),
        ("pk:experience", primary_key_violation_count(st.experiences, ["experienceid"])),
        ("pk:surveyquestions", primary_key_violation_count(st.questions, ["questionid"])),
        ("pk:surveyanswers", primary_key_violation_count(answers, ["questionid", "experienceid"])),
        ("fk:answers-experience", foreign_key_violation_count(answers, st.experiences, ["experienceid"])),
        ("fk:answers-questions", foreign_key_violation_count(answers, st.questions, ["questionid"])),
        ("fk:experience-content", foreign_key_violation_count(st.experiences, st.content, ["contentid"])),
        ("fk:questions-survey", foreign_key_violation_count(st.questions, st.surveys, ["survey"])),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), "violations")
        out = row if out is None else out.unionByName(row)
    return out


def answer_likert_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored answer scored 1..7 on the agreement scale, null when off the scale."""
    return marts.answer_likert_scores(survey_state(spark, tables_dir))


def mapping_upload_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapping upload: lines, repeated questions, empty descriptions, null categories, verdict."""
    return _mapping_upload_check(read_table(spark, tables_dir, "question_mapping"))


def question_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question-to-category table rebuilt from the latest accepted mapping upload."""
    return _question_categories(read_table(spark, tables_dir, "question_mapping"))


def apply_question_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded survey questions with descriptions from the mapping uploads."""
    return mapped_state(spark, tables_dir).questions


def description_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions shared by several questions of one survey (one mart column), with the winning question."""
    return marts.description_collisions(mapped_state(spark, tables_dir))



# Reference SQL (DuckDB) for these reports over the raw tables, used by the tests.
_W = "WITH " + LOAD_CTES_SQL
_CELLS = """,
cells AS (
  SELECT DISTINCT s.run_ts, s.respondentid, s.timestamp, s.survey, c.contentid, s.question, s.answer
  FROM stage s JOIN content_all c USING (content)
)
"""
SURVEY_UPLOAD_GATE_SQL = _W + "SELECT run_ts, lines, bad_times, conflicts, accepted FROM gate"
SURVEY_LONG_STAGING_SQL = _W + """
SELECT DISTINCT run_ts, respondentid AS RespondentID, ts_text AS Timestamp, content AS Content, survey AS Survey,
       question AS variable, answer AS value FROM stage"""
MERGE_CONTENT_SQL = _W + "SELECT contentid, content FROM content_all"
MERGE_SURVEYS_SQL = _W + "SELECT surveyid, survey FROM surveys_all"
MERGE_QUESTIONS_SQL = _W + "SELECT survey, questionid, question, questiondescription FROM questions_all"
MERGE_EXPERIENCES_SQL = _W + "SELECT experienceid, respondentid, timestamp, survey, contentid FROM experiences_all"
UNSEEN_EXPERIENCES_SQL = _W + _CELLS + """
SELECT x.run_ts,
       count(DISTINCT (x.respondentid, x.timestamp, x.survey, x.contentid)) AS experiences,
       count(DISTINCT (x.respondentid, x.timestamp, x.survey, x.contentid)) FILTER (WHERE e.first_run = x.run_ts)
         AS new_experiences,
       count(*) AS answers,
       count(*) FILTER (WHERE a.first_run = x.run_ts) AS new_answers,
       count(*) FILTER (WHERE a.first_run < x.run_ts AND a.answer <> x.answer) AS changed_answers
FROM cells x
JOIN answers_all a USING (respondentid, timestamp, survey, contentid, question)
JOIN experiences_all e USING (respondentid, timestamp, survey, contentid)
GROUP BY x.run_ts"""
IGNORED_CORRECTIONS_SQL = _W + _CELLS + """
SELECT x.run_ts, x.respondentid, x.timestamp, x.survey, x.contentid, x.question,
       a.answer AS stored_answer, x.answer AS later_answer
FROM cells x JOIN answers_all a USING (respondentid, timestamp, survey, contentid, question)
WHERE a.first_run < x.run_ts AND a.answer <> x.answer"""
LATE_RESPONSE_LAG_SQL = _W + """,
runs AS (SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS prev FROM gate WHERE accepted)
SELECT r.run_ts, count(*) AS new_experiences,
       count(*) FILTER (WHERE r.prev IS NOT NULL AND e.timestamp < r.prev) AS late,
       max(epoch_us(r.run_ts) - epoch_us(e.timestamp)) / 86400000000.0 AS max_lag_days
FROM experiences_all e JOIN runs r ON r.run_ts = e.first_run GROUP BY r.run_ts"""
UNPARSEABLE_RESPONSE_TIMES_SQL = _W + """
SELECT e.run_ts, e.RespondentID, e.Timestamp, e.Content, e.Survey FROM survey_export e
WHERE e.Timestamp IS NOT NULL AND e.Timestamp NOT IN (""" + NULL_TOKENS_SQL + """)
  AND NOT coalesce(regexp_full_match(e.Timestamp, '\\d{4}-\\d{1,2}-\\d{1,2}T\\d{1,2}:\\d{1,2}:\\d{1,2}Z')
                   AND try_strptime(e.Timestamp, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false)"""
EXPORT_DUPLICATE_LINES_SQL = """
WITH d AS (SELECT run_ts, count(*) AS n FROM (SELECT DISTINCT * FROM survey_export) GROUP BY run_ts)
SELECT s.run_ts, count(*) AS lines, d.n AS distinct_lines, count(*) - d.n AS repeated
FROM survey_export s JOIN d USING (run_ts) GROUP BY s.run_ts, d.n"""
NULL_TOKEN_ANSWERS_SQL = """
SELECT question, token, count(*) AS lines FROM (
  UNPIVOT survey_export ON COLUMNS(* EXCLUDE (RespondentID, Timestamp, Content, Survey, run_ts))
  INTO NAME question VALUE token)
WHERE token IN (""" + NULL_TOKENS_SQL + """) GROUP BY question, token"""
ANSWERS_PER_EXPERIENCE_SQL = _W + """
SELECT n, count(*) AS experiences FROM (SELECT experienceid, count(*) AS n FROM answers_all GROUP BY experienceid)
GROUP BY n"""
MULTI_TITLE_RESPONDENTS_SQL = _W + """
SELECT respondentid, count(DISTINCT contentid) AS titles, count(*) AS experiences,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM experiences_all GROUP BY respondentid HAVING count(DISTINCT contentid) >= 2"""
SURVEY_RESPONSE_COUNTS_SQL = _W + """
SELECT survey, contentid, CAST(timestamp AS DATE) AS day, count(*) AS experiences,
       count(DISTINCT respondentid) AS respondents
FROM experiences_all GROUP BY ALL"""
QUESTION_ANSWER_DISTRIBUTION_SQL = _W + """
SELECT survey, question, answer, count(*) AS answers FROM answers_all GROUP BY ALL"""
QUESTION_COMPLETION_RATE_SQL = _W + """
SELECT q.survey, q.question, coalesce(a.n, 0) AS answered, coalesce(e.n, 0) AS experiences,
       coalesce(a.n, 0) / e.n AS rate
FROM questions_all q
LEFT JOIN (SELECT survey, question, count(*) AS n FROM answers_all GROUP BY ALL) a USING (survey, question)
LEFT JOIN (SELECT survey, count(*) AS n FROM experiences_all GROUP BY ALL) e USING (survey)"""
ANSWER_LIKERT_SCORES_SQL = _W + """
SELECT experienceid, questionid, answer,
       CASE answer WHEN 'Strongly disagree' THEN 1 WHEN 'Disagree' THEN 2 WHEN 'Somewhat disagree' THEN 3
         WHEN 'Neither agree nor disagree' THEN 4 WHEN 'Somewhat agree' THEN 5 WHEN 'Agree' THEN 6
         WHEN 'Strongly agree' THEN 7 END AS score
FROM answers_all"""
SURVEY_ANSWER_CONFORMANCE_SQL = """
WITH cells AS (
  SELECT column_name, CASE WHEN raw = '<<missing>>' OR raw IN (""" + NULL_TOKENS_SQL + """) THEN NULL ELSE raw END AS v
  FROM (UNPIVOT (SELECT coalesce(COLUMNS('^(QAGREEMENT|QHISTORICAL|QEXPERIENCE)'), '<<missing>>') FROM survey_export)
        ON COLUMNS(*) INTO NAME column_name VALUE raw)
)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v NOT IN ('Strongly disagree', 'Disagree', 'Somewhat disagree',
         'Neither agree nor disagree', 'Somewhat agree', 'Agree', 'Strongly agree')) AS unexpected,
       100.0 * count(*) FILTER (WHERE v IS NULL) / count(*) AS missing_percent,
       count(*) FILTER (WHERE v NOT IN ('Strongly disagree', 'Disagree', 'Somewhat disagree',
         'Neither agree nor disagree', 'Somewhat agree', 'Agree', 'Strongly agree')) = 0 AS success
FROM cells GROUP BY column_name"""
MAPPING_UPLOAD_CHECK_SQL = """
SELECT m.run_ts, count(*) AS lines,
       (SELECT count(*) FROM (SELECT Question FROM question_mapping x WHERE x.run_ts = m.run_ts
                              GROUP BY Question HAVING count(*) > 1)) AS repeated_questions,
       count(*) FILTER (WHERE Description IS NULL OR Description = '') AS empty_descriptions,
       count(*) FILTER (WHERE Category IS NULL) AS null_categories,
       (SELECT count(*) FROM (SELECT Question FROM question_mapping x WHERE x.run_ts = m.run_ts
                              GROUP BY Question HAVING count(*) > 1)) = 0 AS accepted
FROM question_mapping m GROUP BY m.run_ts"""
QUESTION_CATEGORIES_SQL = """
WITH acc AS (SELECT * FROM question_mapping WHERE run_ts NOT IN
               (SELECT run_ts FROM question_mapping GROUP BY run_ts, Question HAVING count(*) > 1))
SELECT Category, Question FROM acc WHERE run_ts = (SELECT max(run_ts) FROM acc)"""
