"""Reports that compare titles, surveys and reviews."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyforge.functions.text import NULL_TOKENS
from surveyforge.plans import corrections, insights, marts, responses
from surveyforge.plans.survey_load import UPLOAD, question_columns
from surveyforge.queries.marts import fact_table, mart_column, respondent_dimension
from surveyforge.queries.reviews import distinct_store_reviews, histories
from surveyforge.queries.survey import mapped_state, survey_state
from surveyforge.session import checkpoint_root, read_table, scratch_table


def survey_title_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category scores of the two titles with most experiences, with a significance test per category."""
    per_title = survey_state(spark, tables_dir).experiences.groupBy("contentid").count()
    most = [r["contentid"] for r in per_title.orderBy(F.desc("count"), "contentid").limit(2).collect()]
    a, b = (most + [None, None])[:2]
    return insights.compare_titles(marts.category_means_long(mapped_state(spark, tables_dir)), a, b)


def review_language_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each title's share of player reviews per language moves from one fetch run to the next."""
    return insights.language_drift(histories(spark, tables_dir).store_reviews)


def complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words per title that most set its negative reviews apart from its positive ones."""
    return insights.complaint_words(distinct_store_reviews(spark, tables_dir))


def critic_score_at_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each experience's enjoyment beside the critic summary that was current when the respondent answered."""
    state = survey_state(spark, tables_dir)
    fact = fact_table(spark, tables_dir)
    found = insights.summary_at_response(
        state.experiences.select("experienceid", "contentid", "timestamp"), state.content, histories(spark, tables_dir).critic_info)
    return found.join(fact.select("experienceid", mart_column(fact, "enjoyment")), "experienceid", "left").select(
        "experienceid", "contentid", "timestamp", "enjoyment", "medianscore", "tier", "summary_date", "days_since")


def title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles stored several times in different case, spacing or Unicode form, and the id to merge them into."""
    state = survey_state(spark, tables_dir)
    rated = state.experiences.groupBy("contentid").agg(F.count(F.lit(1)).alias("experiences"))
    return corrections.variant_titles(state.content).join(rated, "contentid", "left").select(
        "contentid", "content", "canonical_id", "canonical_content", F.coalesce("experiences", F.lit(0).cast("long")).alias("experiences"))


def titles_rated_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of titles rated by the same respondents, and which of the two they enjoyed more."""
    fact = fact_table(spark, tables_dir)
    people = survey_state(spark, tables_dir).experiences.select("experienceid", "respondentid", "contentid")
    return insights.rated_together(people.join(fact.select("experienceid", mart_column(fact, "enjoyment")), "experienceid"))


def enjoyment_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each scored category, attribute and emotion goes with enjoyment when the others are held equal."""
    fact = fact_table(spark, tables_dir)
    scores = fact.columns[fact.columns.index("experienceid") + 1:fact.columns.index("experienceid_2")]
    flags = fact.columns[fact.columns.index("experienceid_2") + 1:]
    return insights.least_squares(
        fact.select(*scores, *flags, *([] if "enjoyment" in scores else [mart_column(fact, "enjoyment")])),
        "enjoyment", [c for c in scores if c != "enjoyment"] + flags)


def respondent_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A weight per response that gives every survey the same mix of ages and regions."""
    answers = survey_state(spark, tables_dir).answers.where(F.col("question").isin("QAGE", "QREGION"))
    people = answers.groupBy("experienceid", "survey").agg(
        F.max(F.when(F.col("question") == "QAGE", F.col("answer"))).alias("age_group"),
        F.max(F.when(F.col("question") == "QREGION", F.col("answer"))).alias("region")).dropna(subset=["age_group", "region"])
    return insights.raked_weights(people).select("experienceid", "survey", "age_group", "region", "weight")


def survey_crosstabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mapped question crossed with every respondent attribute, and which groups answer differently."""
    return responses.crosstabs(mapped_state(spark, tables_dir).answers)


def scale_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the questions behind each category score measure the same thing, and which one does not fit."""
    return responses.scale_reliability(mapped_state(spark, tables_dir).answers)


def careless_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signs of careless answering of every response with enough scores."""
    columns = question_columns(read_table(spark, tables_dir, "survey_export"))
    return responses.careless_responses(mapped_state(spark, tables_dir).answers, columns)


def negative_review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a title drew unusually many negative player reviews."""
    return insights.negative_bursts(distinct_store_reviews(spark, tables_dir))


def merge_title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiences after titles in several spellings are merged, with their answers and enjoyment."""
    state, merged = corrections.merge_titles(survey_state(spark, tables_dir))
    fact = marts.fact_experience(marts.map_state(state, read_table(spark, tables_dir, "question_mapping")))
    stored = state.answers.groupBy("experienceid").agg(F.count(F.lit(1)).alias("answers"))
    return merged.join(stored, "experienceid", "left").join(fact.select("experienceid", mart_column(fact, "enjoyment")), "experienceid", "left").select(
        "experienceid", "contentid", "merged", F.coalesce("answers", F.lit(0).cast("long")).alias("answers"), "enjoyment")


def erase_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the respondents of the earliest upload from uploads, tables and marts, and account for what went."""
    uploads, state = read_table(spark, tables_dir, "survey_export"), survey_state(spark, tables_dir)
    first = uploads.agg(F.min(UPLOAD).alias(UPLOAD))
    withdrawn = uploads.join(first, UPLOAD, "left_semi").select(F.col("RespondentID").alias("respondentid")).where(
        ~F.col("respondentid").isin(list(NULL_TOKENS)))
    tables = {"experience": state.experiences, "surveyanswers": state.answers.select("answer", "experienceid", "questionid"),
              "fact_experience": fact_table(spark, tables_dir), "dim_respondents": respondent_dimension(spark, tables_dir)}
    return corrections.erase_respondents(uploads, tables, withdrawn, f"{checkpoint_root(spark)}/erased-{uuid.uuid4().hex}")


def recover_rejected_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers that rejected uploads give after all, without the lines and answers that caused the rejection."""
    found = corrections.recover_uploads(read_table(spark, tables_dir, "survey_export"), survey_state(spark, tables_dir))
    scratch_table(found.quarantine)
    return found.added.answers.select(
        F.col("first_run").cast("timestamp_ntz").alias("run_ts"), "experienceid", "questionid", "respondentid", "timestamp", "survey", "contentid",
        "question", "answer")
