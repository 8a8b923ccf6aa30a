"""Statistics over the marts: score comparisons, drivers of enjoyment, survey weights, words of complaints."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAKING_ROUNDS = 100
NO_WEIGHT = 1e-9
# Unicode white space, without the separators U+001C to U+001F that Python adds to it.
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")


@F.pandas_udf(T.DoubleType())
def two_sided(z: pd.Series) -> pd.Series:
    """Two-sided p-value of standard normal scores."""
    return z.map(lambda v: None if pd.isna(v) else math.erfc(abs(v) / math.sqrt(2)))


@F.pandas_udf(T.StringType())
def title_key(title: pd.Series) -> pd.Series:
    """Titles without differences of case, white space and Unicode composition."""
    return title.map(lambda t: None if t is None else _SPACES.sub(" ", unicodedata.normalize("NFC", t).lower()).strip(" "))


def compare_titles(means: DataFrame, a: int | None, b: int | None) -> DataFrame:
    """Scores of titles ``a`` and ``b`` per category, with a two-sided Mann-Whitney test.

    ``means`` has one row per experience and category. Scores are counted per distinct value
    first. There are few of those, so ranking them is cheap however often a title is rated.
    """
    a, b = (F.lit(x).cast("long") for x in (a, b))
    title = F.col("contentid")
    counts = means.where(F.col("mean_score").isNotNull() & (title.eqNullSafe(a) | title.eqNullSafe(b))).groupBy(
        "category", F.col("mean_score").alias("score")).agg(F.count_if(title == a).alias("a"), F.count_if(title == b).alias("b"))
    below = Window.partitionBy("category").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    both = (F.col("a") + F.col("b")).cast("double")
    wins = F.col("a") * (F.coalesce(F.sum("b").over(below), F.lit(0)) + F.col("b") / 2)
    stats = counts.withColumn("wins", wins).groupBy("category").agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"),
        *[F.try_divide(F.sum(F.col("score") * F.col(x)), F.sum(x)).alias(f"mean_{x}") for x in "ab"],
        *[F.percentile("score", 0.5, F.col(x)).alias(f"median_{x}") for x in "ab"],
        F.sum("wins").alias("u"), F.sum(both * both * both - both).alias("ties"), F.count(F.lit(1)).alias("values"))
    n = (F.col("n_a") + F.col("n_b")).cast("double")
    pairs = F.col("n_a").cast("double") * F.col("n_b")
    spread = F.sqrt(pairs / 12 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1))))
    z = F.when((pairs > 0) & (F.col("values") > 1), F.try_divide(F.col("u") - pairs / 2, spread))
    return stats.select(
        "category", a.alias("contentid_a"), b.alias("contentid_b"), "n_a", "n_b", "mean_a", "mean_b", "median_a", "median_b",
        F.when(pairs > 0, F.col("u")).alias("u_a"), two_sided(z).alias("p_value"))


def language_drift(store_reviews: DataFrame) -> DataFrame:
    """Share of each language among a title's reviews per fetch run, and its change since the title's last run.

    A language that vanished has one more row, with share 0, in the run after.
    """
    last = F.max_by(F.struct("language"), F.struct("source_path", "steam_reviews_id"))["language"]
    once = store_reviews.groupBy("id", F.col("insertion_date").alias("run_ts"), "recommendationid").agg(last.alias("language"))
    counts = once.groupBy("id", "run_ts", "language").agg(F.count(F.lit(1)).alias("reviews"))
    runs = counts.groupBy("id", "run_ts").agg(F.sum("reviews").alias("total"))
    order = Window.partitionBy("id").orderBy("run_ts")
    runs = runs.withColumn("next_run", F.lead("run_ts").over(order)).withColumn("first", F.lag("run_ts").over(order).isNull())
    now = counts.join(runs, ["id", "run_ts"]).withColumn("share", F.col("reviews") / F.col("total"))
    zero, none = F.lit(0.0), F.lit(0).cast("long")
    parts = now.select("id", "language", F.inline(F.array(
        F.struct("run_ts", "reviews", "share", zero.alias("before"), "first"),
        F.struct(F.col("next_run").alias("run_ts"), none.alias("reviews"), zero.alias("share"), F.col("share").alias("before"),
                 F.lit(False).alias("first"))))).where("run_ts IS NOT NULL")
    out = parts.groupBy("id", "run_ts", "language").agg(
        F.sum("reviews").alias("reviews"), F.sum("share").alias("share"), F.sum("before").alias("before"), F.bool_or("first").alias("first"))
    return out.select("id", "run_ts", "language", "reviews", "share",
                      F.when(~F.col("first"), F.col("share") - F.col("before")).alias("share_change"))


def complaint_words(reviews: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words per title that negative reviews hold more often than positive ones."""
    r = reviews.where("review IS NOT NULL AND voted_up IS NOT NULL")
    kinds = r.groupBy("id").agg(F.count_if(~F.col("voted_up")).alias("cons"), F.count_if("voted_up").alias("pros"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("review"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    held = r.select("id", "voted_up", F.explode(words).alias("word")).groupBy("id", "word").agg(
        F.count_if(~F.col("voted_up")).alias("con"), F.count_if("voted_up").alias("pro"))
    # Both shares over their common denominator, so that they compare without rounding.
    lead = F.expr("CAST(con AS DECIMAL(19)) * pros - CAST(pro AS DECIMAL(19)) * cons")
    scored = held.join(kinds.where("cons > 0 AND pros > 0"), "id").withColumn("lead", lead).where("lead > 0")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("lead"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "id", "rank", "word", F.col("con").alias("con_reviews"),
        (F.col("con") / F.col("cons")).alias("con_share"), (F.col("pro") / F.col("pros")).alias("pro_share"))


def summary_at_response(experiences: DataFrame, titles: DataFrame, critic_info: DataFrame) -> DataFrame:
    """Each experience with its title's newest critic summary of that time; later ones never count."""
    kept = critic_info.groupBy("id", "name", "insertion_date").agg(
        F.max_by(F.struct("medianscore", "tier"), "source_path").alias("s"))
    until = F.lead("insertion_date").over(Window.partitionBy("id", "name").orderBy("insertion_date"))
    spans = kept.withColumn("until", until).join(titles, F.expr("id = contentid AND name = content")).select(
        F.col("id").alias("title"), "s.medianscore", "s.tier", F.col("insertion_date").alias("summary_date"), "until")
    current = F.expr("contentid = title AND timestamp >= summary_date AND (until IS NULL OR timestamp < until)")
    return experiences.join(spans, current, "left").select(
        *experiences.columns, "medianscore", "tier", "summary_date",
        F.timestamp_diff("DAY", "summary_date", "timestamp").cast("int").alias("days_since"))


def rated_together(scores: DataFrame) -> DataFrame:
    """Pairs of titles that the same respondents rated, from ``respondentid``, ``contentid`` and ``enjoyment``.

    A respondent's rating of a title is the mean of their scores for it.
    """
    # Rounded, so that equal means stay equal whatever order their scores were added in.
    ratings = scores.where("enjoyment IS NOT NULL").groupBy("respondentid", "contentid").agg(F.round(F.avg("enjoyment"), 9).alias("rating"))
    raters = ratings.groupBy("contentid").agg(F.count(F.lit(1)).alias("n"))
    everyone = ratings.agg(F.count_distinct("respondentid").alias("everyone"))
    pairs = ratings.alias("a").join(ratings.alias("b"), F.expr("a.respondentid = b.respondentid AND a.contentid < b.contentid"))
    counts = pairs.groupBy(F.col("a.contentid").alias("contentid_a"), F.col("b.contentid").alias("contentid_b")).agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(F.expr("a.rating > b.rating")).alias("prefer_a"), F.count_if(F.expr("a.rating < b.rating")).alias("prefer_b"))
    for side in "ab":
        counts = counts.join(raters.select(F.col("contentid").alias(f"contentid_{side}"), F.col("n").alias(f"n_{side}")), f"contentid_{side}")
    lift = F.col("respondents").cast("double") * F.col("everyone") / (F.col("n_a").cast("double") * F.col("n_b"))
    return counts.join(F.broadcast(everyone)).select(  # one row
        "contentid_a", "contentid_b", "respondents", "prefer_a", "prefer_b", lift.alias("lift"))


def least_squares(rows: DataFrame, target: str, predictors: list[str]) -> DataFrame:
    """Coefficients and standard errors of a linear model with an intercept, over the rows without a null.

    Every task adds up the products of its columns; only their sums reach the driver, as many as
    there are pairs of columns. Without a single best fit the results are null.
    """
    columns = [*predictors, target]
    size = len(columns) + 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch.to_numpy(float)])
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total.ravel()})

    schema = "predictor STRING, coefficient DOUBLE, std_error DOUBLE, experiences BIGINT"
    used = rows.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(columns)]).dropna()
    sums = np.zeros(size * size)
    for cell, value in used.mapInPandas(products, "cell INT, value DOUBLE").groupBy("cell").agg(F.sum("value")).collect():
        sums[cell] = value
    sums = sums.reshape(size, size)
    n, k = round(sums[0, 0]), size - 1
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    # Centred and scaled predictors: whether one follows from the others does not depend on their units.
    mean = sums[0, 1:] / n
    centred = sums[1:, 1:] - n * np.outer(mean, mean)
    scale = np.sqrt(np.clip(np.diag(centred), 0, None))[:-1]
    found = [(None, None)] * k
    if n >= k and np.all(scale ** 2 > 1e-10 * np.diag(sums)[1:-1]):
        likeness = centred[:-1, :-1] / np.outer(scale, scale)
        if k == 1 or np.linalg.eigvalsh(likeness)[0] > 1e-10:
            inverse = np.linalg.inv(likeness) / np.outer(scale, scale) if k > 1 else np.zeros((0, 0))
            slopes = inverse @ centred[:-1, -1]
            error = max(0.0, centred[-1, -1] - slopes @ centred[:-1, -1])
            spread = np.concatenate([[1 / n + mean[:-1] @ inverse @ mean[:-1]], np.diag(inverse)])
            errors = np.sqrt(spread * error / (n - k)).tolist() if n > k else [None] * k
            found = list(zip([float(mean[-1] - slopes @ mean[:-1]), *slopes.tolist()], errors, strict=True))
    return rows.sparkSession.createDataFrame(
        [(name, *values, n) for name, values in zip(["intercept", *predictors], found, strict=True)], schema)


def raked_weights(people: DataFrame) -> DataFrame:
    """``people`` (``survey``, ``age_group``, ``region``, ...) with a ``weight`` that gives each survey the overall mix.

    Weights are the same for all people of a survey, age group and region, so only the counts of
    these groups are weighted.
    """
    cells = people.groupBy("survey", "age_group", "region").agg(F.count(F.lit(1)).alias("people"))
    for group in ("age_group", "region"):
        cells = cells.join(people.groupBy(group).agg(F.count(F.lit(1)).alias(f"{group}_target")), group)

    def rake(part: pd.DataFrame) -> pd.DataFrame:
        people, weight = part["people"].to_numpy(float), np.ones(len(part))
        sides = []
        for group in ("age_group", "region"):
            code, _ = pd.factorize(part[group])
            target = np.zeros(code.max() + 1)
            target[code] = part[f"{group}_target"]
            sides.append((code, target / target.sum()))
        for _ in range(RAKING_ROUNDS):
            for code, target in sides:
                held = np.bincount(code, weight * people)
                weight = weight * (target * held.sum() / held)[code]
        weight = weight * people.sum() / (weight @ people)
        return part[["survey", "age_group", "region"]].assign(weight=np.where(weight < NO_WEIGHT, 0.0, weight))

    weights = cells.groupBy("survey").applyInPandas(rake, "survey STRING, age_group STRING, region STRING, weight DOUBLE")
    return people.join(weights, ["survey", "age_group", "region"])


def negative_bursts(reviews: DataFrame, days: int = 28, least: int = 3) -> DataFrame:
    """Runs of days on which a title drew unusually many negative reviews.

    ``reviews`` has ``id``, ``created`` and ``voted_up``. A day counts with at least ``least`` negative reviews, and more than
    the mean plus three standard deviations of the ``days`` before it. Titles are watched once they have that many days behind
    them. Sums over whole numbers keep the comparison exact.
    """
    daily = reviews.where("created IS NOT NULL").groupBy("id", F.to_date("created").alias("day")).agg(F.count_if(~F.col("voted_up")).alias("bad"))
    number = F.unix_date("day")
    title = Window.partitionBy("id")
    before = title.orderBy(number).rangeBetween(-days, -1)
    seen = daily.select("id", "day", "bad", number.alias("number"), F.min(number).over(title).alias("first"),
                        F.coalesce(F.sum("bad").over(before), F.lit(0)).alias("total"),
                        F.coalesce(F.sum(F.col("bad") * F.col("bad")).over(before), F.lit(0)).alias("squares"))
    above = days * F.col("bad") - F.col("total")
    burst = seen.where((F.col("number") >= F.col("first") + days) & (F.col("bad") >= least) & (above > 0)
                       & (above * above > 9 * (days * F.col("squares") - F.col("total") * F.col("total"))))
    run = F.col("number") - F.row_number().over(title.orderBy("number"))
    return burst.withColumn("run", run).groupBy("id", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("bad").alias("negative_reviews"),
        (F.min_by("total", "day") / days).alias("usual_per_day")).drop("run")
