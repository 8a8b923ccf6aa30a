"""Corrections of a loaded survey warehouse: merged titles, erased respondents, recovered uploads.

Each takes the loaded tables and returns corrected ones. A correction also covers what arrives later: uploads go through
``under_canonical_titles`` or ``without_respondents`` before they are loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyforge.functions.text import NULL_TOKENS
from surveyforge.plans.insights import title_key
from surveyforge.plans.survey_load import (
    EXPERIENCE_KEY,
    IDENTITY,
    UPLOAD,
    StoredSurvey,
    SurveyState,
    answer_rows,
    clean_lines,
    complete_lines,
    merge_uploads,
    question_columns,
)
from surveyforge.session import scratch_table


def variant_titles(content: DataFrame) -> DataFrame:
    """Titles stored in several spellings: ``contentid``, ``content``, ``canonical_id`` and ``canonical_content``."""
    titles = content.withColumn("key", title_key("content"))
    groups = titles.groupBy("key").agg(F.min(F.struct("contentid", "content")).alias("c"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return titles.join(groups, "key").select(
        "contentid", "content", F.col("c.contentid").alias("canonical_id"), F.col("c.content").alias("canonical_content"))


def merge_titles(state: SurveyState) -> tuple[SurveyState, DataFrame]:
    """The tables with one title for all its spellings, and for each experience how many it stands for (``merged``).

    Experiences that then coincide become the one with the smallest id, which also decides where several
    answered the same question. Rows of other titles stay as they are and are not shuffled. Merging again changes nothing.
    """
    variants = scratch_table(variant_titles(state.content))
    canonical = variants.select("contentid", "canonical_id", "canonical_content")

    def moved(rows: DataFrame) -> DataFrame:
        return rows.join(canonical, "contentid").withColumns(
            {"contentid": F.col("canonical_id"), "content": F.col("canonical_content")}).select(*rows.columns)

    def others(rows: DataFrame) -> DataFrame:
        return rows.join(canonical, "contentid", "left_anti").select(*rows.columns)

    # Whole responses are combined, so the answers of one cross the network as one row.
    mine = ["experienceid", *EXPERIENCE_KEY, "content", "first_run", "answers", "answer_runs"]
    first = lambda i: F.when(F.get("answers", F.lit(i)).isNotNull(), F.struct(
        "experienceid", F.get("answers", F.lit(i)).alias("answer"), F.get("answer_runs", F.lit(i)).alias("run")))
    cells = F.array(*[F.min(first(i)) for i in range(len(state.asked))])
    joined = scratch_table(moved(state.given.select(*mine)).groupBy(*EXPERIENCE_KEY, "content").agg(
        F.min(F.struct("experienceid", "first_run")).alias("e"), cells.alias("cells"), F.count(F.lit(1)).alias("merged")))
    joined = joined.select("e.*", *EXPERIENCE_KEY, "content", F.col("cells.answer").alias("answers"), F.col("cells.run").alias("answer_runs"), "merged")
    given = others(state.given.select(*mine)).withColumn("merged", F.lit(1).cast("long")).unionByName(joined)
    content = state.content.join(variants.where("contentid <> canonical_id").select("contentid"), "contentid", "left_anti")
    return replace(
        state, content=content.select(*state.content.columns), experiences=given.select(*state.experiences.columns), given=given.drop("merged"),
        answers=answer_rows(given, state.asked, state.questions)), given.select("experienceid", "contentid", "merged")


def under_canonical_titles(wide: DataFrame, content: DataFrame) -> DataFrame:
    """Uploads with each title spelt as in ``content``, so that other spellings of a merged title come under it."""
    stored = content.groupBy(title_key("content").alias("key")).agg(F.min_by("content", "contentid").alias("stored"))
    spelt = wide.select(F.col("Content").alias("spelt")).distinct().withColumn("key", title_key("spelt")).join(stored, "key")
    known = scratch_table(spelt.join(content, F.col("spelt") == F.col("content"), "left_anti").select("spelt", "stored"))
    return wide.join(known, F.col("Content") == F.col("spelt"), "left").withColumn(
        "Content", F.coalesce("stored", "Content")).select(*wide.columns)


def respondent_hash(respondent: str) -> Column:
    """SHA-256 of a respondent's id, which stands for it where the id itself must not be kept."""
    return F.sha2(F.col(respondent).cast("binary"), 256)


def without_respondents(rows: DataFrame, erased: DataFrame, respondent: str = "RespondentID") -> DataFrame:
    """``rows`` without those of ``erased`` respondents (``respondent_hash``). Rows without a respondent stay."""
    return rows.join(erased.select("respondent_hash"), respondent_hash(respondent) == F.col("respondent_hash"), "left_anti")


def erase_respondents(uploads: DataFrame, tables: dict[str, DataFrame], respondents: DataFrame, target: str) -> DataFrame:
    """Write uploads and tables without the ``respondents`` (``respondentid``) below ``target``, and count what went.

    ``tables`` holds ``experience``, ``surveyanswers``, ``fact_experience`` and ``dim_respondents``. All other rows and all ids stay.
    ``target`` also gets ``erased_respondents``, the ids' hashes: with them, ``without_respondents`` keeps an old upload that is
    loaded again from bringing anybody back. The caller deletes the old folders.
    """
    erased = scratch_table(respondents.where("respondentid IS NOT NULL").distinct().withColumn("respondent_hash", respondent_hash("respondentid")))
    gone = scratch_table(tables["experience"].join(erased, "respondentid").select("experienceid", "respondent_hash"))

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("respondent_hash").agg(F.count(F.lit(1)).alias(name))

    own = {"experience": "experienceid", "surveyanswers": "experienceid", "fact_experience": "experienceid", "dim_respondents": "id"}
    for name, key in own.items():
        tables[name].join(gone.select(F.col("experienceid").alias("gone")), F.col(key) == F.col("gone"), "left_anti").write.parquet(f"{target}/{name}")
    without_respondents(uploads, erased).write.parquet(f"{target}/survey_export")
    erased.select("respondent_hash").write.parquet(f"{target}/erased_respondents")

    counts = [
        count(uploads.select(respondent_hash("RespondentID").alias("respondent_hash")).join(
            erased.select("respondent_hash"), "respondent_hash"), "upload_lines"),
        count(gone, "experiences"),
        count(tables["surveyanswers"].join(gone, "experienceid"), "answers"),
        count(tables["dim_respondents"].join(gone, F.col("id") == gone["experienceid"]), "dimension_rows")]
    account = erased.select("respondent_hash")
    for found in counts:
        account = account.join(found, "respondent_hash", "left")
    return account.fillna(0)


@dataclass
class Recovery:
    """What rejected uploads add to the tables, and what of them is left out."""

    added: SurveyState
    quarantine: DataFrame  # run_ts, respondentid, timestamp_text, survey, content, question (null: whole line), reason


def recover_uploads(wide: DataFrame, state: SurveyState, tokens: Sequence[str] = NULL_TOKENS) -> Recovery:
    """Load the rejected uploads of ``wide`` without the lines and answers that caused the rejection.

    Left out are lines whose time is unreadable, and all answers of a response to a question that
    it answers in several ways in one upload. Stored answers never change. Loading again adds nothing.
    """
    rejected = wide.join(state.gate.where("NOT accepted").select(UPLOAD), UPLOAD, "left_semi").select(*wide.columns)
    lines = clean_lines(rejected, tokens)
    bad_time = F.col("Timestamp").isNotNull() & F.col("response_time").isNull()
    questions = question_columns(wide)
    names = [f"`{q}`" for q in questions]
    key = [UPLOAD, "RespondentID", "response_time", "Survey", "Content"]
    readable = complete_lines(lines).where(~bad_time)
    least, most = ([f(q).alias(f"{x}{i}") for i, q in enumerate(names)] for f, x in ((F.min, "a"), (F.max, "b")))
    responses = scratch_table(readable.groupBy(*key).agg(F.min("Timestamp").alias("Timestamp"), *least, *most))
    clean = responses.select(UPLOAD, *IDENTITY, *[F.when(F.col(f"a{i}") == F.col(f"b{i}"), F.col(f"a{i}")).alias(q) for i, q in enumerate(questions)])
    added = merge_uploads(clean, StoredSurvey(state.content, state.surveys, state.questions, state.experiences, state.answers), tokens)

    told = lambda rows, question, reason: rows.select(
        UPLOAD, F.col("RespondentID").alias("respondentid"), F.col("Timestamp").alias("timestamp_text"), F.col("Survey").alias("survey"),
        F.col("Content").alias("content"), question.alias("question"), F.lit(reason).alias("reason"))
    unclear = F.explode(F.filter(F.array(*[F.when(F.col(f"a{i}") < F.col(f"b{i}"), F.lit(q)) for i, q in enumerate(questions)]), lambda q: q.isNotNull()))
    conflicts = responses.withColumn("unclear", unclear)
    return Recovery(added, told(lines.where(bad_time), F.lit(None).cast("string"), "unreadable time").unionByName(
        told(conflicts, F.col("unclear"), "several answers")))
