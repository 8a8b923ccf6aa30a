"""How respondents answered: crosstabs by group, reliability of the scales, and careless answering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyforge.functions.text import likert_score
from surveyforge.plans.insights import two_sided
from surveyforge.plans.mapping import RESERVED_CATEGORIES, RESPONDENT_CATEGORY
from surveyforge.plans.survey_load import EXPERIENCE_TEXT_KEY
from surveyforge.session import scratch_table

EXPERIENCE = (*EXPERIENCE_TEXT_KEY, "experienceid")
#: Responses with fewer scores say too little about how they were given.
MIN_SCORES = 3


def scored_answers(answers: DataFrame) -> DataFrame:
    """Answers on the agreement scale to questions of scored categories, with their ``score``."""
    scored = F.col("category").isNotNull() & ~F.col("category").isin(list(RESERVED_CATEGORIES))
    return answers.where(scored).withColumn("score", likert_score(F.col("answer")).cast("long")).where("score IS NOT NULL")


def crosstabs(answers: DataFrame) -> DataFrame:
    """Every categorised question crossed with every respondent attribute of its survey.

    ``share`` is the part of the group that gave the answer. ``p_value`` compares it with the others who answered
    both questions (two-sided z-test, pooled variance); it is null if there are no others or all gave this answer.

    The answers of a response are crossed where they lie together, and only counts are shuffled after that.
    """
    attribute = F.col("category") == RESPONDENT_CATEGORY
    cell = F.struct("question", "answer")
    people = answers.where("category IS NOT NULL").groupBy(*EXPERIENCE).agg(
        F.collect_list(F.when(attribute, cell)).alias("groups"), F.collect_list(F.when(~attribute, cell)).alias("given"))
    pairs = people.select("survey", F.explode("groups").alias("g"), "given").select("survey", "g", F.explode("given").alias("a"))
    counts = scratch_table(pairs.groupBy(
        "survey", F.col("a.question").alias("question"), F.col("a.answer").alias("answer"),
        F.col("g.question").alias("attribute"), F.col("g.answer").alias("attribute_value")).agg(F.count(F.lit(1)).alias("answers")))
    pair = ["survey", "question", "attribute"]
    texts = counts.groupBy(*pair, "answer").agg(F.sum("answers").alias("gave"))
    groups = counts.groupBy(*pair, "attribute_value").agg(F.sum("answers").alias("group_size"))
    base = groups.groupBy(*pair).agg(F.sum("group_size").alias("base"))
    every = texts.join(groups, pair).join(base, pair).join(counts, [*pair, "answer", "attribute_value"], "left").fillna(0, ["answers"])
    rest = F.col("base") - F.col("group_size")
    share, pooled = F.col("answers") / F.col("group_size"), F.col("gave") / F.col("base")
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("group_size") + F.try_divide(F.lit(1.0), rest)))
    z = F.when((rest > 0) & (F.col("gave") < F.col("base")),
               F.try_divide(share - F.try_divide(F.col("gave") - F.col("answers"), rest), spread))
    return every.select("survey", "question", "answer", "attribute", "attribute_value", "answers", "group_size",
                        share.alias("share"), two_sided(z).alias("p_value"))


def _spread(n: Column, total: Column, squares: Column) -> Column:
    """``n`` squared times the variance, exact for whole numbers."""
    exact = lambda c: c.cast("decimal(19,0)")
    return exact(n) * exact(squares) - exact(total) * exact(total)


def scale_reliability(answers: DataFrame) -> DataFrame:
    """Cronbach's alpha of each survey's scales, and how well each question goes with the rest of its scale.

    A scale is what a survey asks of one scored category, if that is more than one question. Only responses with a
    score for each of them count. Figures that would divide by a variance of 0 are null.
    """
    scored = scored_answers(answers)
    asked = scored.groupBy("survey", "category", "question").agg(F.count(F.lit(1)).alias("n"))
    scales = scratch_table(asked.groupBy("survey", "category").agg(F.collect_list("question").alias("questions")).where("size(questions) > 1"))
    whole = scored.groupBy(*EXPERIENCE, "category").agg(
        F.sum("score").alias("total"), F.collect_list(F.struct("question", "score")).alias("items")).join(
        scales, ["survey", "category"]).where("size(items) = size(questions)")
    items = whole.select("survey", "category", "total", F.inline("items")).withColumn("rest", F.col("total") - F.col("score"))
    x, rest, total = F.col("score"), F.col("rest"), F.col("total")
    sums = items.groupBy("survey", "category", "question").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.sum(rest).alias("r"), F.sum(rest * rest).alias("rr"),
        F.sum(x * rest).alias("xr"), F.sum(total).alias("t"), F.sum(total * total).alias("tt"))
    n = F.col("n")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    own, others = _spread(n, F.col("x"), F.col("xx")), _spread(n, F.col("r"), F.col("rr"))
    both = (exact("n") * exact("xr") - exact("x") * exact("r")).cast("double")
    found = scratch_table(sums.select(
        "survey", "category", "question", "n", own.cast("double").alias("own"), _spread(n, F.col("t"), F.col("tt")).cast("double").alias("whole"),
        F.when((own > 0) & (others > 0), both / F.sqrt(own.cast("double")) / F.sqrt(others.cast("double"))).alias("rest_correlation")))
    k = F.count(F.lit(1))
    alpha = found.groupBy("survey", "category").agg(
        F.when(F.max("whole") > 0, k / (k - F.lit(1.0)) * (1 - F.try_divide(F.sum("own"), F.max("whole")))).alias("alpha"))
    return scales.select("survey", "category", F.explode("questions").alias("question")).join(
        found, ["survey", "category", "question"], "left").join(alpha, ["survey", "category"], "left").select(
        "survey", "category", "question", F.coalesce("n", F.lit(0).cast("long")).alias("experiences"), "alpha", "rest_correlation")


def careless_responses(answers: DataFrame, questions: Sequence[str]) -> DataFrame:
    """Signs of careless answering of each response with three scores or more.

    ``longest_run`` is the longest run of equal scores in the order of ``questions``, ``spread`` their standard
    deviation, and ``typicality`` their correlation with the mean scores of the same questions in the survey.
    """
    scored = scored_answers(answers)
    means = scratch_table(scored.groupBy("survey", "question").agg(F.avg("score").alias("mean")))
    place = F.array_position(F.array(*[F.lit(q) for q in questions]), F.col("question")).alias("place")
    each = scored.join(means, ["survey", "question"]).groupBy(*EXPERIENCE).agg(
        F.count(F.lit(1)).alias("scores"), F.sort_array(F.collect_list(F.struct(place, "score"))).alias("row"),
        F.sum("score").alias("x"), F.sum(F.col("score") * F.col("score")).alias("xx"),
        F.when((F.min("score") < F.max("score")) & (F.min("mean") < F.max("mean")), F.try_divide(
            F.covar_pop("score", "mean"), F.stddev_pop("score") * F.stddev_pop("mean"))).alias("typicality"))
    run = F.expr("""aggregate(row, struct(0L AS last, 0L AS run, 0L AS best),
        (s, r) -> struct(r.score AS last, if(r.score = s.last, s.run + 1, 1L) AS run,
                         greatest(s.best, if(r.score = s.last, s.run + 1, 1L)) AS best), s -> s.best)""")
    spread = F.sqrt((F.col("scores") * F.col("xx") - F.col("x") * F.col("x")).cast("double")) / F.col("scores")
    return each.where(F.col("scores") >= MIN_SCORES).select(
        "experienceid", "survey", "scores", run.alias("longest_run"), spread.alias("spread"), "typicality")
