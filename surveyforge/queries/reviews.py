"""Review histories, title profiles, freshness and review reports."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyforge import state
from surveyforge.functions.labels import array_literal
from surveyforge.operators.components import connected_components
from surveyforge.plans import freshness, reviews
from surveyforge.queries.marts import fact_table, mart_column
from surveyforge.plans.survey_load import LOAD_CTES_SQL
from surveyforge.queries.survey import survey_state
from surveyforge.session import checkpoint_root, read_table
from surveyforge.sources.sinks import export_worklist, write_flat_csv
from surveyforge.sources.landing import run_files

# The time at which the freshness reports measure staleness.
AS_OF = datetime(2024, 6, 30, 0, 0, 0)
# The fetch run read by the single-run scan.
SCAN_RUN = datetime(2024, 3, 6, 0, 0, 0)
# Reviews written before this time train the recommendation classifier; later ones are scored.
TRAIN_BEFORE = datetime(2024, 5, 1, 0, 0, 0)


def histories(spark: SparkSession, tables_dir: str) -> reviews.ReviewHistories:
    """The four review histories of every fetched file in ``tables_dir``'s landing listing."""
    return state.memo(
        "reviews", spark, tables_dir,
        lambda: reviews.build_histories(read_table(spark, tables_dir, "review_files")),
    )


def _feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    h = histories(spark, tables_dir)
    return {name: h.feed(name) for name in reviews.FEEDS}


def critic_info_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critic summary of every fetched file, one row per file."""
    return histories(spark, tables_dir).critic_info.drop("source_path")


def critic_reviews_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every critic review element of every fetched file."""
    return histories(spark, tables_dir).critic_reviews.drop("source_path")


def store_info_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storefront listing of every fetched file (first store entry only)."""
    return histories(spark, tables_dir).store_info.drop("source_path")


def store_reviews_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player review of every fetched file, one row per review per file."""
    return histories(spark, tables_dir).store_reviews.drop("source_path", "recommendationid")


def latest_critic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest critic summary per title (latest run, ties to the greatest file path)."""
    return reviews.latest_critic_profile(histories(spark, tables_dir))


def latest_store_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest storefront listing per title (latest run, ties to the greatest file path)."""
    return reviews.latest_store_profile(histories(spark, tables_dir))


def dim_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title dimension: latest critic and storefront profiles of titles both providers know."""
    return reviews.dim_content(histories(spark, tables_dir))


def distinct_store_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player reviews collapsed across fetch runs, newest state kept."""
    return reviews.distinct_store_reviews(histories(spark, tables_dir))


def critic_vs_player_reception(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profiled title's critic median beside its players' recommendation share."""
    dim = dim_content(spark, tables_dir).select("content_id", "name", "medianscore")
    per_title = distinct_store_reviews(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("player_reviews"),
        (F.count_if(F.col("voted_up")) / F.count(F.lit(1))).cast("double").alias("recommend_rate"),
    )
    out = dim.join(per_title, dim["content_id"] == per_title["id"], "left")
    return out.select(
        "content_id", "name", F.col("medianscore").try_cast("double").alias("medianscore"),
        F.coalesce(F.col("player_reviews"), F.lit(0)).cast("long").alias("player_reviews"),
        "recommend_rate",
    )


def store_review_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct player reviews per title and day written."""
    r = distinct_store_reviews(spark, tables_dir)
    return r.groupBy("id", F.to_date("created").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("voted_up")).alias("recommended")
    )


def recommend_rate_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of recommending player reviews per review language, each review counted once."""
    r = distinct_store_reviews(spark, tables_dir)
    return r.groupBy("language").agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.count_if(F.col("voted_up")) / F.count(F.lit(1))).cast("double").alias("rate"),
    )


def critic_score_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and mean critic median score per critic tier, over each title's latest summary."""
    p = latest_critic_profile(spark, tables_dir)
    return p.groupBy("tier").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg(F.col("medianscore").try_cast("double")).cast("double").alias("mean_median"),
    )


def genre_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per genre label, separately for the critic site's and the storefront's lists."""
    def per_source(profile: DataFrame, source: str) -> DataFrame:
        g = profile.select("id", "name", F.explode(F.array_distinct("genres")).alias("genre"))
        g = g.where(F.col("genre").isNotNull())
        return g.groupBy("genre").agg(F.count(F.lit(1)).alias("titles")).select(
            F.lit(source).alias("source"), "genre", "titles"
        )

    return per_source(latest_critic_profile(spark, tables_dir), "critic").unionByName(
        per_source(latest_store_profile(spark, tables_dir), "store")
    )


def review_length_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and longest length (in characters) of each title's distinct player reviews."""
    r = distinct_store_reviews(spark, tables_dir).where(F.col("review").isNotNull())
    n = F.char_length("review")
    return r.groupBy("id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(n).cast("double").alias("mean_chars"),
        F.max(n).cast("long").alias("max_chars"),
    )


def critic_score_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs in which a title's critic median score or tier differs from the previous run's summary."""
    info = histories(spark, tables_dir).critic_info
    per_run = info.groupBy("id", "name", "insertion_date").agg(
        F.max_by(F.struct("medianscore", "tier"), "source_path").alias("s")
    )
    # One row per title and run: each window partition is one title's run history.
    w = Window.partitionBy("id", "name").orderBy("insertion_date")
    lagged = per_run.select(
        "id", "name", "insertion_date",
        F.lag("s").over(w).alias("prev"), F.row_number().over(w).alias("n"), "s",
    )
    changed = (~F.col("prev.medianscore").eqNullSafe(F.col("s.medianscore"))) | (
        ~F.col("prev.tier").eqNullSafe(F.col("s.tier"))
    )
    return lagged.where((F.col("n") > 1) & changed).select(
        "id", "name", "insertion_date",
        F.col("prev.medianscore").alias("previous_medianscore"), F.col("s.medianscore").alias("medianscore"),
        F.col("prev.tier").alias("previous_tier"), F.col("s.tier").alias("tier"),
    )


def approx_review_vote_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 99th percentile of helpful votes per language from mergeable quantile sketches."""
    r = distinct_store_reviews(spark, tables_dir)
    return r.groupBy("language").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("votes_up", 0.5, 10_000).cast("long").alias("p50"),
        F.percentile_approx("votes_up", 0.99, 10_000).cast("long").alias("p99"),
    )


def review_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: files, titles, files that landed over a day late, titles fetched twice."""
    docs = histories(spark, tables_dir).docs.select("run_ts", "landed_at", F.col("doc.id").alias("id"))
    late = F.col("landed_at") > F.col("run_ts") + F.expr("INTERVAL 1 DAY")
    per_title = docs.groupBy("run_ts", "id").agg(F.count(F.lit(1)).alias("files"), F.count_if(late).alias("late"))
    return per_title.groupBy("run_ts").agg(
        F.sum("files").cast("long").alias("files"),
        F.count(F.lit(1)).alias("titles"),
        F.sum("late").cast("long").alias("late"),
        F.count_if(F.col("files") >= 2).alias("repeated_titles"),
    )


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document files of the landing listing, folder markers left out."""
    files = read_table(spark, tables_dir, "review_files")
    return files.where(~F.col("path").endswith("/")).select(
        "path", F.col("run_ts").cast("timestamp_ntz").alias("run_ts"),
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )


def run_batch_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of one fetch run only (the run filter is pushed into the scan)."""
    return run_files(read_table(spark, tables_dir, "review_files"), SCAN_RUN).select("path", "body")


def orphan_review_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review files naming a title (id and name together) that the warehouse does not know."""
    docs = histories(spark, tables_dir).docs.select("path", F.col("doc.id").alias("id"), F.col("doc.name").alias("name"))
    titles = survey_state(spark, tables_dir).content
    cond = (docs["id"] == titles["contentid"]) & (docs["name"] == titles["content"])
    return docs.join(titles, cond, "left_anti")


def company_title_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles grouped transitively through shared companies (latest critic summary)."""
    titles = latest_critic_profile(spark, tables_dir).select(F.struct("id", "name").alias("node"), "companies")
    members = titles.select("node", F.explode("companies").alias("company")).where("company IS NOT NULL")
    first = members.groupBy("company").agg(F.min("node").alias("first"))
    labels = connected_components(members.join(first, "company"), "node", "first")
    # A component is known by its smallest title (id and name): two titles may share an id.
    whole = titles.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = whole.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return whole.join(sizes, "component").select(
        F.col("node.id").alias("id"), F.col("node.name").alias("name"), F.col("component.id").alias("component"), "size")


def critic_info_flat_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critic history written to a flat CSV sink (lists as brace literals) and read back."""
    info = critic_info_history(spark, tables_dir)
    flat = info.withColumn("companies", array_literal(F.col("companies"))).withColumn(
        "genres", array_literal(F.col("genres"))
    )
    path = os.path.join(checkpoint_root(spark), f"critic-info-flat-{uuid.uuid4().hex}")
    back = write_flat_csv(flat, path)
    return back.select("id", "name", "companies", "genres", "insertion_date")


def feed_last_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load time and row count of each title in each review feed."""
    return freshness.feed_last_load(_feeds(spark, tables_dir))


def refresh_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose review data must be fetched again at the report time."""
    titles = survey_state(spark, tables_dir).content
    return freshness.refresh_worklist(titles, _feeds(spark, tables_dir), AS_OF)


def worklist_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that were due at each past fetch run, and whether the run fetched them."""
    loaded, h = survey_state(spark, tables_dir), histories(spark, tables_dir)
    known = read_table(spark, tables_dir, "content").select("content", F.lit(True).alias("known"))
    first = loaded.experiences.groupBy("content").agg(F.min("first_run").alias("first_run"))
    titles = loaded.content.join(known, "content", "left").join(first, "content", "left").select(
        "contentid", "content", F.when(F.col("known").isNull(), F.col("first_run")).alias("since"))
    fetches = h.docs.select(F.col("run_ts").alias("as_of"), "doc.id", "doc.name")
    return freshness.worklist_replay(titles, freshness.feed_landings(_feeds(spark, tables_dir), h.docs), fetches)


def title_age_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known title and feed: last load and its signed age in whole days at the report time."""
    titles = survey_state(spark, tables_dir).content
    return freshness.title_age_days(titles, _feeds(spark, tables_dir), AS_OF)


def stale_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review feed: how many known titles are stale, fresh or never loaded at the report time."""
    titles = survey_state(spark, tables_dir).content
    return freshness.stale_title_counts(titles, _feeds(spark, tables_dir), AS_OF)


def worklist_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh worklist handed over as JSON-lines files, read back from the hand-over folder."""
    folder = os.path.join(checkpoint_root(spark), f"worklist-{uuid.uuid4().hex}")
    return export_worklist(refresh_worklist(spark, tables_dir), folder, AS_OF)


def unprofiled_surveyed_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surveyed titles without a title profile yet, with their number of fact rows."""
    fact = fact_table(spark, tables_dir).groupBy("content_id").agg(F.count(F.lit(1)).alias("experiences"))
    profiled = dim_content(spark, tables_dir).select("content_id")
    missing = fact.join(profiled, "content_id", "left_anti")
    titles = survey_state(spark, tables_dir).content
    return missing.join(titles, missing["content_id"] == titles["contentid"]).select(
        "content_id", "content", "experiences"
    )


def genre_enjoyment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average enjoyment per storefront genre, over fact rows of titles with a profile."""
    genres = dim_content(spark, tables_dir).select(
        "content_id", F.explode(F.array_distinct("steam_genres")).alias("genre")
    ).where(F.col("genre").isNotNull()).distinct()
    fact = fact_table(spark, tables_dir)
    fact = fact.select("content_id", mart_column(fact, "enjoyment")).where(F.col("enjoyment").isNotNull())
    joined = fact.join(genres, "content_id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("experiences"), F.count_distinct("content_id").alias("titles"),
        F.avg("enjoyment").cast("double").alias("mean_enjoyment"),
    )


# Reference SQL (DuckDB) over the raw tables for the reports that need no JSON flattening
# beyond the document's id and name; used by the tests.
LANDING_MANIFEST_SQL = "SELECT path, run_ts, landed_at FROM review_files WHERE path NOT LIKE '%/'"
RUN_BATCH_SCAN_SQL = """
SELECT path, body FROM review_files WHERE run_ts = TIMESTAMP '2024-03-06 00:00:00' AND body IS NOT NULL"""
REVIEW_RUN_SUMMARY_SQL = """
WITH f AS (SELECT run_ts, landed_at, CAST(json_extract(body, '$.id') AS BIGINT) AS id
           FROM review_files WHERE body IS NOT NULL),
per AS (SELECT run_ts, id, count(*) AS n,
               count(*) FILTER (WHERE landed_at > run_ts + INTERVAL 1 DAY) AS late
        FROM f GROUP BY run_ts, id)
SELECT run_ts, sum(n) AS files, count(*) AS titles, sum(late) AS late,
       count(*) FILTER (WHERE n >= 2) AS repeated_titles
FROM per GROUP BY run_ts"""
ORPHAN_REVIEW_TITLES_SQL = "WITH " + LOAD_CTES_SQL + """,
docs AS (SELECT path, CAST(json_extract(body, '$.id') AS BIGINT) AS id, json_extract_string(body, '$.name') AS name
         FROM review_files WHERE body IS NOT NULL)
SELECT d.path, d.id, d.name FROM docs d
WHERE NOT EXISTS (SELECT 1 FROM content_all c WHERE c.contentid = d.id AND c.content = d.name)"""

WORKLIST_REPLAY_SQL = "WITH " + LOAD_CTES_SQL + """,
docs AS (SELECT run_ts, landed_at, CAST(json_extract(body, '$.id') AS BIGINT) AS id, json_extract_string(body, '$.name') AS name,
                CAST(body AS JSON) AS b
         FROM review_files WHERE body IS NOT NULL),
feeds AS (
  SELECT 'critic summary' AS feed, * FROM docs WHERE json_type(b, '$.oc_info') = 'OBJECT'
  UNION ALL SELECT 'critic reviews', * FROM docs WHERE json_type(b, '$.oc_reviews') = 'OBJECT' OR json_array_length(b, '$.oc_reviews') > 0
  UNION ALL SELECT 'store listing', * FROM docs WHERE len(json_keys(b, '$.steam_info')) > 0
  UNION ALL SELECT 'store reviews', * FROM docs WHERE json_array_length(b, '$.steam_reviews.reviews') > 0),
titles AS (
  SELECT contentid, content, first_run FROM content_all LEFT JOIN new_titles USING (content)),
held AS (
  SELECT r.as_of, t.contentid, t.content, f.feed, max(f.run_ts) AS last_load
  FROM (SELECT DISTINCT run_ts AS as_of FROM docs) r
  JOIN titles t ON t.first_run IS NULL OR t.first_run <= r.as_of
  LEFT JOIN feeds f ON f.id = t.contentid AND f.name = t.content AND f.landed_at <= r.as_of
  GROUP BY r.as_of, t.contentid, t.content, f.feed)
SELECT h.as_of, h.contentid, h.content, max(h.last_load) AS last_load,
       EXISTS (SELECT 1 FROM docs d WHERE d.run_ts = h.as_of AND d.id = h.contentid AND d.name = h.content) AS fetched
FROM held h GROUP BY h.as_of, h.contentid, h.content
HAVING max(h.last_load) IS NULL OR min(h.last_load) <= h.as_of - INTERVAL 264 HOUR"""
