"""Star-schema marts and the survey reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyforge import state
from surveyforge.plans import marts
from surveyforge.plans.quality import labelled_validation_report as _labelled_report
from surveyforge.plans.survey_load import LOAD_CTES_SQL
from surveyforge.queries.survey import mapped_state, survey_state
from surveyforge.session import read_table, scratch_table

def mart_column(df: DataFrame, name: str, dtype: str = "double"):
    """A data-dependent mart column, or an all-null one when no answer produced that label."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype).alias(name)


# Titles need this many scored experiences in a category to be ranked in it.
MIN_RANKED_EXPERIENCES = 30
TOP_TITLES = 10


def fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table, written once per application for the reports that read it, each only some of its columns."""
    return state.memo(
        "fact", spark, tables_dir, lambda: scratch_table(marts.fact_experience(mapped_state(spark, tables_dir)))
    )


def respondent_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The respondent dimension, written once per application for the reports that join it."""
    return state.memo(
        "dim_respondents", spark, tables_dir,
        lambda: scratch_table(marts.dim_respondents(mapped_state(spark, tables_dir))),
    )


def fact_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per experience: mean Likert score per scored category and a 0/1 flag per attribute or emotion."""
    return marts.fact_experience(mapped_state(spark, tables_dir))


def dim_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per experience with respondent-data answers, one text column per description."""
    return marts.dim_respondents(mapped_state(spark, tables_dir))


def mart_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that become mart columns and the column name each gets."""
    return marts.mart_column_names(mapped_state(spark, tables_dir))


def category_means_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each experience's mean Likert score per scored category, one row per experience and category."""
    return marts.category_means_long(mapped_state(spark, tables_dir)).select(
        "experienceid", "category", "mean_score", "scored"
    )


def answer_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute and emotion answers marked selected (1) or declined (0)."""
    return marts.answer_flags(mapped_state(spark, tables_dir))


def ordered_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped answers in report order: experience, category, description, question id."""
    return marts.ordered_answers(mapped_state(spark, tables_dir))


def title_category_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title and scored category: experiences with a mean, and the mean of their means."""
    long = marts.category_means_long(mapped_state(spark, tables_dir)).where(F.col("mean_score").isNotNull())
    return long.groupBy("contentid", "category").agg(
        F.count(F.lit(1)).alias("experiences"), F.avg("mean_score").cast("double").alias("mean_score")
    )


def top_titles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-scored titles per scored category among titles with enough scored experiences."""
    scores = title_category_scores(spark, tables_dir).where(F.col("experiences") >= MIN_RANKED_EXPERIENCES)
    w = Window.partitionBy("category").orderBy(F.col("mean_score").desc(), F.col("contentid").asc())
    # row_number with a constant limit is planned as a per-partition group limit before the shuffle.
    ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_TITLES)
    titles = survey_state(spark, tables_dir).content
    return ranked.join(titles, "contentid").select(
        "category", F.col("rank").cast("int"), "contentid", "content", "mean_score", "experiences"
    )


def segment_enjoyment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enjoyment per title and market segment (fact rows without a respondent row form the null segment)."""
    fact = fact_table(spark, tables_dir)
    fact = fact.select("experienceid", "content_id", mart_column(fact, "enjoyment")).where(
        F.col("enjoyment").isNotNull())
    dim = respondent_dimension(spark, tables_dir)
    dim = dim.select(F.col("id").alias("experienceid"), mart_column(dim, "market_segment", "string"))
    joined = fact.select("experienceid", F.col("content_id").alias("contentid"), "enjoyment").join(
        dim, "experienceid", "left"
    )
    return joined.groupBy("contentid", "market_segment").agg(
        F.count(F.lit(1)).alias("experiences"), F.avg("enjoyment").cast("double").alias("mean_enjoyment")
    )


def age_group_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enjoyment and ease of use across respondent age groups."""
    fact = fact_table(spark, tables_dir)
    fact = fact.select("experienceid", mart_column(fact, "enjoyment"), mart_column(fact, "ease_of_use"))
    dim = respondent_dimension(spark, tables_dir)
    dim = dim.select(F.col("id").alias("experienceid"), mart_column(dim, "age_group", "string"))
    joined = fact.join(dim, "experienceid")
    return joined.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("experiences"),
        F.avg("enjoyment").cast("double").alias("mean_enjoyment"),
        F.avg("ease_of_use").cast("double").alias("mean_ease_of_use"),
    )


def flag_rates_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title and flag column: respondents who answered and the share who selected it."""
    fact = fact_table(spark, tables_dir)
    flags = [c for c in fact.columns if c.endswith("_bool")]
    if not flags:
        return spark.createDataFrame([], "content_id BIGINT, flag STRING, answered BIGINT, selected BIGINT, rate DOUBLE")
    # All flags of a title are counted in one row, which then becomes a row per flag: experiences are not multiplied.
    counts = fact.groupBy("content_id").agg(F.array(*[
        F.struct(F.lit(c).alias("flag"), F.count(c).alias("answered"), F.sum(c).cast("long").alias("selected")) for c in flags
    ]).alias("counts"))
    out = counts.select("content_id", F.inline("counts")).where(F.col("answered") > 0)
    return out.withColumn("rate", (F.col("selected") / F.col("answered")).cast("double"))


def weekly_enjoyment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average enjoyment per title and response week (weeks start on Monday)."""
    fact = fact_table(spark, tables_dir)
    fact = fact.select("content_id", "timestamp", mart_column(fact, "enjoyment")).where(
        F.col("enjoyment").isNotNull())
    week = F.date_sub(F.to_date("timestamp"), (F.dayofweek("timestamp") + F.lit(5)) % F.lit(7))
    return fact.groupBy("content_id", week.alias("week")).agg(
        F.count(F.lit(1)).alias("experiences"), F.avg("enjoyment").cast("double").alias("mean_enjoyment")
    )


def approx_enjoyment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of enjoyment per title from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded-size summary per group and merges the
    partial summaries, so a hot title costs no more memory than any other. An
    accuracy of 10,000 bounds the rank error at 1/10,000 of the group size.
    """
    fact = fact_table(spark, tables_dir)
    fact = fact.select("content_id", mart_column(fact, "enjoyment")).where(F.col("enjoyment").isNotNull())
    return fact.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("enjoyment", 0.5, 10_000).cast("double").alias("p50"),
        F.percentile_approx("enjoyment", 0.9, 10_000).cast("double").alias("p90"),
    )


def approx_distinct_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct respondents per title estimated with HyperLogLog sketches (relative error about 1%).

    A sketch grows with what it has seen, so a title with few respondents takes few bytes, however many titles there are.
    """
    exps = survey_state(spark, tables_dir).experiences
    return exps.groupBy("contentid").agg(F.hll_sketch_estimate(F.hll_sketch_agg("respondentid", 14)).alias("respondents_est"))


def labelled_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrity and value checks of the labelled survey file, one row per rule and column."""
    return _labelled_report(read_table(spark, tables_dir, "labelled_export"))


# Reference SQL (DuckDB) for the marts over the raw tables, used by the tests. The
# pivot columns are data-dependent, so these statements spell out the labels that
# the bundled question mapping produces.
_MAPPED_CTES = LOAD_CTES_SQL + """,
macc AS (SELECT * FROM question_mapping WHERE run_ts NOT IN
           (SELECT run_ts FROM question_mapping GROUP BY run_ts, Question HAVING count(*) > 1)),
qinfo AS (SELECT Question AS question, arg_max({'c': Category, 'd': Description}, run_ts) AS m
          FROM macc GROUP BY Question),
qdesc AS (SELECT q.survey, q.questionid, q.question,
                 CASE WHEN i.question IS NOT NULL THEN nullif(i.m.d, '') ELSE q.questiondescription END
                   AS questiondescription
          FROM questions_all q LEFT JOIN qinfo i ON i.question = q.question),
qmapped AS (SELECT d.questionid, d.questiondescription, i.m.c AS category,
                   coalesce(d.questiondescription, d.question) AS label
            FROM qdesc d JOIN qinfo i ON i.question = d.question),
enriched AS (
  SELECT a.experienceid, a.questionid, a.contentid, a.answer, m.category, m.label, m.questiondescription,
         CASE a.answer WHEN 'Strongly disagree' THEN 1 WHEN 'Disagree' THEN 2 WHEN 'Somewhat disagree' THEN 3
           WHEN 'Neither agree nor disagree' THEN 4 WHEN 'Somewhat agree' THEN 5 WHEN 'Agree' THEN 6
           WHEN 'Strongly agree' THEN 7 END AS score,
         CASE WHEN contains(a.answer, 'NO TO') THEN 0 ELSE 1 END AS flag
  FROM answers_all a JOIN qmapped m ON m.questionid = a.questionid
),
scored AS (SELECT * FROM enriched
           WHERE category NOT IN ('RespondentData', 'SurveyData', 'Attributes', 'Emotions')),
flags AS (SELECT * FROM enriched WHERE category IN ('Attributes', 'Emotions')),
fact AS (
  SELECT e.survey, e.contentid AS content_id, e.timestamp, e.experienceid,
    (SELECT avg(score) FROM scored s WHERE s.experienceid = e.experienceid AND category = 'Ease of Use') AS ease_of_use,
    (SELECT avg(score) FROM scored s WHERE s.experienceid = e.experienceid AND category = 'Enjoyment') AS enjoyment,
    (SELECT avg(score) FROM scored s WHERE s.experienceid = e.experienceid AND category = 'Franchise Affinity')
      AS franchise_affinity,
    (SELECT avg(score) FROM scored s WHERE s.experienceid = e.experienceid AND category = 'Performance')
      AS performance,
    (SELECT avg(score) FROM scored s WHERE s.experienceid = e.experienceid AND category = 'Replayability')
      AS replayability,
    (SELECT avg(score) FROM scored s WHERE s.experienceid = e.experienceid AND category = 'Value') AS value,
    (SELECT max(experienceid) FROM flags f WHERE f.experienceid = e.experienceid) AS experienceid_2,
    (SELECT arg_max(flag, questionid) FROM flags f WHERE f.experienceid = e.experienceid AND label = 'Challenging')
      AS challenging_bool,
    (SELECT arg_max(flag, questionid) FROM flags f WHERE f.experienceid = e.experienceid AND label = 'Fast-paced')
      AS fast_paced_bool,
    (SELECT arg_max(flag, questionid) FROM flags f WHERE f.experienceid = e.experienceid AND label = 'Joyful')
      AS joyful_bool,
    (SELECT arg_max(flag, questionid) FROM flags f WHERE f.experienceid = e.experienceid AND label = 'Relaxing')
      AS relaxing_bool,
    (SELECT arg_max(flag, questionid) FROM flags f WHERE f.experienceid = e.experienceid AND label = 'Story-rich')
      AS story_rich_bool,
    (SELECT arg_max(flag, questionid) FROM flags f WHERE f.experienceid = e.experienceid AND label = 'Tense')
      AS tense_bool
  FROM experiences_all e
),
resp AS (SELECT * FROM enriched WHERE category = 'RespondentData'),
dim AS (
  SELECT experienceid AS id,
         arg_max(answer, questionid) FILTER (WHERE label = 'Age Group') AS age_group,
         arg_max(answer, questionid) FILTER (WHERE label = 'Device Type') AS device_type,
         arg_max(answer, questionid) FILTER (WHERE label = 'Market Segment') AS market_segment,
         arg_max(answer, questionid) FILTER (WHERE label = 'Region') AS region
  FROM resp GROUP BY experienceid
),
means AS (
  SELECT experienceid, contentid, category, avg(score) AS mean_score, count(score) AS scored
  FROM scored WHERE category IS NOT NULL GROUP BY experienceid, contentid, category
),
title_scores AS (
  SELECT contentid, category, count(*) AS experiences, avg(mean_score) AS mean_score
  FROM means WHERE mean_score IS NOT NULL GROUP BY contentid, category
)
"""
_M = "WITH " + _MAPPED_CTES
FACT_EXPERIENCE_SQL = _M + "SELECT * FROM fact"
DIM_RESPONDENTS_SQL = _M + "SELECT * FROM dim"
CATEGORY_MEANS_LONG_SQL = _M + "SELECT experienceid, category, mean_score, scored FROM means"
ANSWER_FLAGS_SQL = _M + "SELECT experienceid, questionid, answer, flag FROM flags"
ORDERED_ANSWERS_SQL = _M + """
SELECT experienceid, category, questiondescription, questionid, answer FROM enriched
ORDER BY experienceid, category NULLS LAST, questiondescription NULLS LAST, questionid"""
TITLE_CATEGORY_SCORES_SQL = _M + "SELECT contentid, category, experiences, mean_score FROM title_scores"
TOP_TITLES_BY_CATEGORY_SQL = _M + """
SELECT category, rank, contentid, content, mean_score, experiences FROM (
  SELECT t.*, row_number() OVER (PARTITION BY category ORDER BY mean_score DESC, contentid) AS rank
  FROM title_scores t WHERE experiences >= 30) r
JOIN content_all USING (contentid) WHERE rank <= 10"""
APPLY_QUESTION_MAPPING_SQL = _M + "SELECT survey, questionid, question, questiondescription FROM qdesc"
DESCRIPTION_COLLISIONS_SQL = _M + """
SELECT survey, questiondescription, list_sort(list(question)) AS questions, arg_max(question, questionid) AS winner
FROM qdesc WHERE questiondescription IS NOT NULL GROUP BY survey, questiondescription HAVING count(*) > 1"""
SEGMENT_ENJOYMENT_SQL = _M + """
SELECT f.content_id AS contentid, d.market_segment, count(*) AS experiences, avg(f.enjoyment) AS mean_enjoyment
FROM fact f LEFT JOIN dim d ON d.id = f.experienceid WHERE f.enjoyment IS NOT NULL GROUP BY ALL"""
AGE_GROUP_SCORES_SQL = _M + """
SELECT d.age_group, count(*) AS experiences, avg(f.enjoyment) AS mean_enjoyment,
       avg(f.ease_of_use) AS mean_ease_of_use
FROM fact f JOIN dim d ON d.id = f.experienceid GROUP BY ALL"""
FLAG_RATES_PER_TITLE_SQL = _M + """
SELECT content_id, flag, count(*) AS answered, sum(value) AS selected, sum(value) / count(*) AS rate
FROM (UNPIVOT (SELECT content_id, COLUMNS('_bool$') FROM fact) ON COLUMNS('_bool$') INTO NAME flag VALUE value)
GROUP BY ALL"""
WEEKLY_ENJOYMENT_TREND_SQL = _M + """
SELECT content_id, CAST(date_trunc('week', timestamp) AS DATE) AS week, count(*) AS experiences,
       avg(enjoyment) AS mean_enjoyment
FROM fact WHERE enjoyment IS NOT NULL GROUP BY ALL"""
LABELLED_VALIDATION_REPORT_SQL = """
WITH n AS (SELECT count(*) AS rows FROM labelled_export),
cells AS (
  SELECT column_name, CASE WHEN raw = '<<missing>>' THEN NULL ELSE raw END AS v
  FROM (UNPIVOT (SELECT coalesce(COLUMNS('^(QAGREEMENT|QHISTORICAL|QEXPERIENCE)'), '<<missing>>')
                 FROM labelled_export) ON COLUMNS(*) INTO NAME column_name VALUE raw)
),
checks AS (
  SELECT 'integrity' AS suite, 'not_null' AS rule, 'uuid' AS column_name,
         count(*) FILTER (WHERE uuid IS NULL) AS unexpected, count(*) FILTER (WHERE uuid IS NULL) AS nulls
  FROM labelled_export
  UNION ALL SELECT 'integrity', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL),
         count(*) FILTER (WHERE date IS NULL) FROM labelled_export
  UNION ALL SELECT 'integrity', 'not_null', 'QPASSWORD', count(*) FILTER (WHERE QPASSWORD IS NULL),
         count(*) FILTER (WHERE QPASSWORD IS NULL) FROM labelled_export
  UNION ALL SELECT 'integrity', 'unique', 'uuid',
         (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM labelled_export WHERE uuid IS NOT NULL
                                          GROUP BY uuid HAVING count(*) > 1)),
         count(*) FILTER (WHERE uuid IS NULL) FROM labelled_export
  UNION ALL SELECT 'values', 'in_set', column_name,
         count(*) FILTER (WHERE v NOT IN ('Strongly disagree', 'Disagree', 'Somewhat disagree',
           'Neither agree nor disagree', 'Somewhat agree', 'Agree', 'Strongly agree')),
         count(*) FILTER (WHERE v IS NULL)
  FROM cells GROUP BY column_name
)
SELECT suite, rule, column_name, unexpected = 0 AS success, unexpected, 100.0 * nulls / n.rows AS missing_percent
FROM checks, n"""


def mapping_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered survey questions that no accepted mapping upload names, so no mart shows them.

    One row per (survey, question) without a mapping, with its stored answers and
    the experiences that gave them; mapping these questions brings them into the marts.
    """
    ms = mapped_state(spark, tables_dir)
    unmapped = ms.survey.questions.select("survey", "questionid", "question").join(
        ms.labelled.select("questionid"), "questionid", "left_anti")
    counts = ms.survey.answers.groupBy("questionid").agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("experienceid").alias("experiences"))
    return unmapped.join(counts, "questionid").select(
        "survey", "question", "answers", "experiences")


def title_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per surveyed title: survey experiences and mean enjoyment beside its latest critic profile.

    Titles without a profile keep null critic columns, so the scorecard also
    shows which surveyed titles still need review data.
    """
    from surveyforge.queries import reviews as qr

    fact = fact_table(spark, tables_dir)
    per_title = fact.select("content_id", mart_column(fact, "enjoyment")).groupBy("content_id").agg(
        F.count(F.lit(1)).alias("experiences"), F.avg("enjoyment").cast("double").alias("mean_enjoyment"))
    titles = survey_state(spark, tables_dir).content.select(F.col("contentid").alias("content_id"), "content")
    # A profile belongs to a title if both id and name are the same.
    profiles = qr.dim_content(spark, tables_dir).withColumnRenamed("name", "content")
    out = per_title.join(titles, "content_id", "left").join(profiles, ["content_id", "content"], "left")
    return out.select(
        "content_id", "content", "experiences", "mean_enjoyment",
        F.col("medianscore").try_cast("double").alias("critic_median"),
        F.col("opencritic_tier").alias("critic_tier"),
        F.col("percentrecommended").try_cast("double").alias("critic_percent_recommended"),
    )


MAPPING_COVERAGE_SQL = _M + """
SELECT q.survey, q.question, count(*) AS answers, count(DISTINCT a.experienceid) AS experiences
FROM questions_all q JOIN answers_all a USING (questionid)
WHERE q.questionid NOT IN (SELECT questionid FROM qmapped)
GROUP BY q.survey, q.question"""
