"""Star-schema marts over the stored answers: fact_experience and dim_respondents.

Both marts pivot labels into columns. The labels are discovered from the data
(a short, bounded list: categories and descriptions), named with
:func:`surveyforge.functions.text.column_names`, and then every cell is a
conditional aggregate in ONE ``groupBy`` per experience. Grouping on the
experience's natural key reuses the partitioning of the loaded answers, so the
pivot adds no shuffle. Where two questions share a description the answer of
the higher question id wins (``max_by``), independent of row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyforge.functions.text import column_names, likert_score, selected_flag
from surveyforge.plans.mapping import (
    FLAG_CATEGORIES,
    RESERVED_CATEGORIES,
    RESPONDENT_CATEGORY,
    apply_question_mapping,
    labelled_questions,
)
from surveyforge.plans.survey_load import EXPERIENCE_TEXT_KEY, SurveyState
from surveyforge.session import reliable_checkpoint

FACT_KEYS = ("survey", "content_id", "timestamp", "experienceid", "experienceid_2")


@dataclass
class MappedState:
    """Stored answers joined to the applied question mapping."""

    survey: SurveyState
    questions: DataFrame  # survey, questionid, question, questiondescription (after the mapping)
    labelled: DataFrame   # mapped questions: survey, questionid, question, questiondescription, category, label
    answers: DataFrame    # stored answers + category and label (null for unmapped questions)


def map_state(state: SurveyState, mapping: DataFrame) -> MappedState:
    """Apply the mapping uploads to the loaded questions and label every stored answer (null if unmapped)."""
    labelled = reliable_checkpoint(labelled_questions(state.questions, mapping))
    questions = apply_question_mapping(state.questions, mapping)
    lookup = labelled.select("questionid", "category", "label", "questiondescription", F.lit(True).alias("mapped"))
    answers = state.answers.join(lookup, "questionid", "left")
    return MappedState(state, questions, labelled, answers)


def _is_scored(category):
    return category.isNotNull() & ~category.isin(list(RESERVED_CATEGORIES))


def answered_labels(ms: MappedState) -> dict[str, list[str]]:
    """Labels with at least one stored answer, per family, in binary order.

    A question exists only because some accepted upload answered it, so every
    loaded question has a stored answer: the labels come from the (small) mapped
    question table, in one job, without scanning the answers.
    """
    return labels_by_family(ms.labelled)


def labels_by_family(labelled: DataFrame) -> dict[str, list[str]]:
    """Labels of mapped questions (``category``, ``label``) per family of mart columns, in binary order."""
    pairs = labelled.where(F.col("category").isNotNull()).select("category", "label").distinct()
    rows = pairs.collect()  # the labels are the marts' schema
    resp = sorted({r.label for r in rows if r.category == RESPONDENT_CATEGORY})
    score = sorted({r.category for r in rows if r.category not in RESERVED_CATEGORIES})
    flag = sorted({r.label for r in rows if r.category in FLAG_CATEGORIES})
    return {"respondent": resp, "score": score, "flag": flag}


def label_names(labels: dict[str, list[str]]) -> dict[str, list[str]]:
    """The column name of each label, free of the marts' key columns and of each other."""
    score = column_names(labels["score"], taken=FACT_KEYS)
    return {
        "respondent": column_names(labels["respondent"], taken=("id",)),
        "score": score,
        "flag": column_names(labels["flag"], "_bool", taken=(*FACT_KEYS, *score)),
    }


def mart_column_names(ms: MappedState) -> DataFrame:
    """Family, label, 1-based ordinal and the column name each label gets."""
    labels = answered_labels(ms)
    rows = [(family, label, i, name) for family, names in label_names(labels).items()
            for i, (label, name) in enumerate(zip(labels[family], names, strict=True), 1)]
    spark = ms.answers.sparkSession
    return spark.createDataFrame(rows, "family string, label string, ordinal int, column_name string")


def fact_experience(ms: MappedState) -> DataFrame:
    """One row per experience: mean Likert score per scored category, 0/1 flag per attribute or emotion."""
    labels = answered_labels(ms)
    names = label_names(labels)
    score_names, flag_names = names["score"], names["flag"]
    category, label = F.col("category"), F.col("label")
    score = likert_score(F.col("answer"))
    is_flag = category.isin(list(FLAG_CATEGORIES))
    aggs = [F.avg(F.when(category == c, score)).cast("double").alias(n) for c, n in zip(labels["score"], score_names)]
    aggs.append(F.max(F.when(is_flag, F.col("experienceid"))).alias("experienceid_2"))
    for lab, name in zip(labels["flag"], flag_names):
        hit = is_flag & (label == lab)
        aggs.append(F.max_by(F.when(hit, selected_flag(F.col("answer"))), F.when(hit, F.col("questionid")))
                    .cast("int").alias(name))
    grouped = ms.answers.groupBy(*EXPERIENCE_TEXT_KEY, "experienceid", "contentid").agg(*aggs)
    return grouped.select(
        "survey", F.col("contentid").alias("content_id"), "timestamp", "experienceid",
        *score_names, "experienceid_2", *flag_names,
    )


def dim_respondents(ms: MappedState) -> DataFrame:
    """One row per experience with a respondent-data answer; one text column per description."""
    every = answered_labels(ms)
    labels, names = every["respondent"], label_names(every)["respondent"]
    resp = ms.answers.where(F.col("category") == RESPONDENT_CATEGORY)
    aggs = []
    for lab, name in zip(labels, names):
        hit = F.col("label") == lab
        aggs.append(F.max_by(F.when(hit, F.col("answer")), F.when(hit, F.col("questionid"))).alias(name))
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("__rows")]
    grouped = resp.groupBy(*EXPERIENCE_TEXT_KEY, "experienceid").agg(*aggs)
    return grouped.select(F.col("experienceid").alias("id"), *names)


def category_means_long(ms: MappedState) -> DataFrame:
    """Each experience's mean Likert score per scored category it answered, in long form."""
    scored = ms.answers.where(_is_scored(F.col("category"))).withColumn("score", likert_score(F.col("answer")))
    out = scored.groupBy(*EXPERIENCE_TEXT_KEY, "experienceid", "contentid", "category").agg(
        F.avg("score").cast("double").alias("mean_score"), F.count("score").alias("scored")
    )
    return out


def answer_likert_scores(state: SurveyState) -> DataFrame:
    """Every stored answer with its 1..7 agreement score (null when off the scale)."""
    return state.answers.select("experienceid", "questionid", "answer", likert_score(F.col("answer")).alias("score"))


def answer_flags(ms: MappedState) -> DataFrame:
    """Attribute and emotion answers as selected (1) or declined (0)."""
    flagged = ms.answers.where(F.col("category").isin(list(FLAG_CATEGORIES)))
    return flagged.select("experienceid", "questionid", "answer", selected_flag(F.col("answer")).alias("flag"))


def ordered_answers(ms: MappedState) -> DataFrame:
    """Mapped answers sorted by experience, category, description (nulls last, as in SQL databases), question id."""
    mapped = ms.answers.where(F.col("mapped"))
    return mapped.select("experienceid", "category", "questiondescription", "questionid", "answer").orderBy(
        F.col("experienceid").asc(), F.col("category").asc_nulls_last(),
        F.col("questiondescription").asc_nulls_last(), F.col("questionid").asc(),
    )


def description_collisions(ms: MappedState) -> DataFrame:
    """Descriptions held by two or more questions of one survey, with the winning question."""
    described = ms.questions.where(F.col("questiondescription").isNotNull())
    out = described.groupBy("survey", "questiondescription").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("question")).alias("questions"),
        F.max_by("question", "questionid").alias("winner"),
    )
    return out.where(F.col("n") > 1).drop("n")
