"""Question mapping uploads: checks, descriptions and categories.

A mapping upload is the group of ``question_mapping`` rows sharing a ``run_ts``.
An upload that lists a question twice is rejected whole. Accepted uploads apply
in ``run_ts`` order and overwrite the description of every loaded question with
a listed name (in every survey), even with null; an empty description is null.
Applying them in order leaves each question with the values of the latest
accepted upload that lists its name, which is what these functions compute.
The mapping is small (one row per question name and upload), so Spark joins it by
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


UPLOAD = "run_ts"
RESERVED_CATEGORIES = ("RespondentData", "SurveyData", "Attributes", "Emotions")
RESPONDENT_CATEGORY = "RespondentData"
FLAG_CATEGORIES = ("Attributes", "Emotions")


def mapping_upload_check(mapping: DataFrame) -> DataFrame:
    """One row per mapping upload with its line count, repeats, gaps and verdict."""
    per_question = mapping.groupBy(UPLOAD, "Question").agg(F.count(F.lit(1)).alias("n"))
    repeats = per_question.groupBy(UPLOAD).agg(F.count_if(F.col("n") > 1).alias("repeated_questions"))
    counts = mapping.groupBy(UPLOAD).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("Description").isNull() | (F.col("Description") == "")).alias("empty_descriptions"),
        F.count_if(F.col("Category").isNull()).alias("null_categories"),
    )
    out = counts.join(repeats, UPLOAD).select(
        F.col(UPLOAD).cast("timestamp_ntz").alias(UPLOAD),
        F.col("lines").cast("long"),
        F.col("repeated_questions").cast("long"),
        F.col("empty_descriptions").cast("long"),
        F.col("null_categories").cast("long"),
    )
    return out.withColumn("accepted", F.col("repeated_questions") == 0)


def accepted_mapping(mapping: DataFrame) -> DataFrame:
    """Rows of accepted mapping uploads only."""
    accepted = mapping_upload_check(mapping).where("accepted").select(UPLOAD)
    return mapping.join(F.broadcast(accepted), UPLOAD, "left_semi")


def question_info(mapping: DataFrame) -> DataFrame:
    """Per question name: category and description from the latest accepted upload listing it.

    Columns: question, category, mapped_description.
    """
    latest = accepted_mapping(mapping).groupBy("Question").agg(
        F.max_by(F.struct("Category", "Description"), UPLOAD).alias("m")
    )
    return latest.select(
        F.col("Question").alias("question"),
        F.col("m.Category").alias("category"),
        F.nullif(F.col("m.Description"), F.lit("")).alias("mapped_description"),
    )


def apply_question_mapping(questions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Update-only merge of descriptions: a matched question takes the mapped text, even null."""
    info = question_info(mapping).select("question", "mapped_description",
                                                            F.lit(True).alias("matched"))
    merged = questions.join(info, "question", "left")
    return merged.select(
        "survey",
        "questionid",
        "question",
        F.when(F.col("matched"), F.col("mapped_description"))
        .otherwise(F.col("questiondescription"))
        .alias("questiondescription"),
    )


def question_categories(mapping: DataFrame) -> DataFrame:
    """The category table rebuilt from the latest accepted upload: Category, Question."""
    accepted = accepted_mapping(mapping)
    latest = accepted.agg(F.max(UPLOAD).alias("latest"))
    return accepted.join(F.broadcast(latest), F.col(UPLOAD) == F.col("latest")).select("Category", "Question")


def labelled_questions(questions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Mapped questions with description, category and the label used for mart columns.

    Only questions whose name some accepted upload lists are kept ("mapped").
    The label is the description, or the question name when it has none.
    Columns: survey, questionid, question, questiondescription, category, label.
    """
    described = apply_question_mapping(questions, mapping)
    info = question_info(mapping).select("question", "category")
    out = described.join(info, "question")
    return out.select(
        "survey", "questionid", "question", "questiondescription", "category",
        F.coalesce(F.col("questiondescription"), F.col("question")).alias("label"),
    )
