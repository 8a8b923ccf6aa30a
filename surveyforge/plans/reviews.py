"""Fetched review documents to four append-only histories and the title profiles.

Each review file holds one JSON document per title and fetch run. Parsing is a
narrow ``from_json`` over the landing rows with an explicit schema (only the
fields the histories keep), so it needs no shuffle; the four histories are
projections and ``posexplode``s of the same parsed row.

Row ids: files are numbered where they lie, from one count per partition, and an
element's id is its file's number and its position there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyforge.functions.labels import extract_labels, first_entry
from surveyforge.functions.text import epoch_seconds_to_utc
from surveyforge.operators.keys import number_rows

_LABELS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("oc_info", T.StructType([
        T.StructField("percentRecommended", T.StringType()),
        T.StructField("numReviews", T.StringType()),
        T.StructField("medianScore", T.StringType()),
        T.StructField("topCriticScore", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("Companies", _LABELS),
        T.StructField("Genres", _LABELS),
    ])),
    # A list of reviews or a single review object: kept as text and parsed as a list below.
    T.StructField("oc_reviews", T.StringType()),
    T.StructField("steam_info", T.MapType(T.StringType(), T.StructType([
        T.StructField("data", T.StructType([
            T.StructField("short_description", T.StringType()),
            T.StructField("categories", _LABELS),
            T.StructField("genres", _LABELS),
        ])),
    ]))),
    T.StructField("steam_reviews", T.StructType([
        T.StructField("reviews", T.ArrayType(T.StructType([
            T.StructField(f, T.StringType()) for f in (
                "recommendationid", "language", "review", "voted_up", "votes_up", "votes_funny",
                "timestamp_created", "timestamp_updated",
            )
        ]))),
    ])),
])
CRITIC_REVIEW_SCHEMA = "array<struct<score:string, language:string, publishedDate:string, snippet:string, " \
                       "externalUrl:string>>"
# A JSON number outside of texts, with all that stands before it since the last one.
_NUMBER = (r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)')
FEEDS = ("opencritic_info", "opencritic_reviews", "steam_info", "steam_reviews")
# Row ids are the file's number and the element's place in it; an array holds fewer elements than this.
_POS_BITS = 32


def documents(files: DataFrame) -> DataFrame:
    """Parse the non-null bodies of a landing listing (path, run_ts, body, ...).

    Columns: path, run_ts, landed_at, doc (parsed struct). Malformed JSON, or a
    document without id or name, fails the job. Numbers keep the text they are
    written in (87.50 stays 87.50): they are quoted before the JSON is parsed.
    """
    as_text = T.StructType([T.StructField("id", T.StringType()), *DOCUMENT_SCHEMA.fields[1:]])
    body = F.regexp_replace("body", F.lit(_NUMBER), F.lit('$1"$2"'))
    parsed = files.where(F.col("body").isNotNull()).select(
        "path",
        F.col("run_ts").cast("timestamp_ntz").alias("run_ts"),
        *(["landed_at"] if "landed_at" in files.columns else []),
        F.from_json(body, as_text, {"mode": "FAILFAST"}).alias("doc"),
    ).withColumn("doc", F.when(F.col("doc").isNotNull(), F.struct(
        F.col("doc.id").try_cast("long").alias("id"), *[F.col(f"doc.{f.name}") for f in DOCUMENT_SCHEMA.fields[1:]])))
    bad = F.col("doc").isNull() | F.col("doc.id").isNull() | F.col("doc.name").isNull()
    checked = F.when(bad, F.raise_error(F.concat(F.lit("unusable review document: "), F.col("path"))))
    return parsed.withColumn("doc", F.coalesce(checked.cast(DOCUMENT_SCHEMA), F.col("doc")))


def number_files(docs: DataFrame, start: int = 0) -> DataFrame:
    """Write the parsed documents once, each with its number ``file_no`` after ``start``."""
    return number_rows(docs, "file_no", start)


def _element_id(pos: Column) -> Column:
    return F.shiftleft(F.col("file_no"), _POS_BITS) + pos


def critic_info(docs: DataFrame) -> DataFrame:
    """One row per document with a critic summary."""
    d = docs.where(F.col("doc.oc_info").isNotNull())
    info = F.col("doc.oc_info")
    return d.select(
        F.shiftleft(F.col("file_no"), _POS_BITS).alias("opencritic_info_id"),
        F.col("doc.id").alias("id"), F.col("doc.name").alias("name"),
        info["percentRecommended"].alias("percentrecommended"),
        info["numReviews"].alias("numreviews"),
        info["medianScore"].alias("medianscore"),
        info["topCriticScore"].alias("topcriticscore"),
        info["tier"].alias("tier"),
        info["description"].alias("description"),
        extract_labels(info["Companies"]).alias("companies"),
        extract_labels(info["Genres"]).alias("genres"),
        F.col("run_ts").alias("insertion_date"),
        F.col("path").alias("source_path"),
    )


def critic_reviews(docs: DataFrame) -> DataFrame:
    """One row per critic review element; a single review object counts as a one-element list."""
    reviews = F.from_json(F.col("doc.oc_reviews"), CRITIC_REVIEW_SCHEMA)
    d = docs.select("file_no", "run_ts", "path", "doc.id", "doc.name", F.posexplode(reviews).alias("pos", "r"))
    return d.select(
        _element_id(F.col("pos")).alias("opencritic_reviews_id"),
        "id", "name",
        F.col("r.score").alias("score"),
        F.col("r.language").alias("language"),
        F.col("r.publishedDate").alias("publisheddate"),
        F.col("r.snippet").alias("snippet"),
        F.col("r.externalUrl").alias("externalurl"),
        F.col("run_ts").alias("insertion_date"),
        F.col("path").alias("source_path"),
    )


def store_info(docs: DataFrame) -> DataFrame:
    """One row per document whose storefront map has an entry, even a null one; only the first key counts."""
    entry = first_entry(F.col("doc.steam_info"))
    d = docs.where(F.size("doc.steam_info") > 0).select("file_no", "run_ts", "path", "doc.id", "doc.name", entry.alias("e"))
    return d.select(
        F.shiftleft(F.col("file_no"), _POS_BITS).alias("steam_info_id"),
        "id", "name",
        F.col("e.data.short_description").alias("short_description"),
        extract_labels(F.col("e.data.categories")).alias("categories"),
        extract_labels(F.col("e.data.genres")).alias("genres"),
        F.col("run_ts").alias("insertion_date"),
        F.col("path").alias("source_path"),
    )


def store_reviews(docs: DataFrame, keep_recommendation_id: bool = False) -> DataFrame:
    """One row per player review per document."""
    d = docs.select(
        "file_no", "run_ts", "path", "doc.id", "doc.name",
        F.posexplode(F.col("doc.steam_reviews.reviews")).alias("pos", "r"),
    )
    cols = [
        _element_id(F.col("pos")).alias("steam_reviews_id"),
        "id", "name",
        *[F.col(f"r.{f}").alias(f) for f in (
            "language", "review", "voted_up", "votes_up", "votes_funny", "timestamp_created", "timestamp_updated"
        )],
        F.col("run_ts").alias("insertion_date"),
        F.col("path").alias("source_path"),
    ]
    if keep_recommendation_id:
        cols.append(F.col("r.recommendationid").alias("recommendationid"))
    return d.select(*cols)


@dataclass
class ReviewHistories:
    """The four histories with their source path (for tie-breaks), plus the parsed documents."""

    docs: DataFrame
    critic_info: DataFrame
    critic_reviews: DataFrame
    store_info: DataFrame
    store_reviews: DataFrame

    def feed(self, name: str) -> DataFrame:
        return {
            "opencritic_info": self.critic_info,
            "opencritic_reviews": self.critic_reviews,
            "steam_info": self.store_info,
            "steam_reviews": self.store_reviews,
        }[name]


def build_histories(files: DataFrame, start: int = 0) -> ReviewHistories:
    """Flatten every fetched document into the four histories; ``start`` documents are in them already."""
    docs = number_files(documents(files), start)
    return ReviewHistories(
        docs, critic_info(docs), critic_reviews(docs), store_info(docs), store_reviews(docs, True)
    )


def latest_per_title(history: DataFrame, cols: list[str]) -> DataFrame:
    """Newest row per (id, name): greatest insertion_date, ties to the greatest source path.

    An aggregate (``max_by`` over a struct) rather than a window, so each task
    pre-reduces its rows before the shuffle and a title fetched in every run
    costs one row per task.
    """
    order = F.struct("insertion_date", "source_path")
    latest = history.groupBy("id", "name").agg(F.max_by(F.struct(*cols), order).alias("r"))
    return latest.select("id", "name", *[F.col(f"r.{c}").alias(c) for c in cols])


CRITIC_PROFILE_COLS = ["percentrecommended", "numreviews", "medianscore", "topcriticscore", "tier", "description",
                       "companies", "genres", "insertion_date"]
STORE_PROFILE_COLS = ["short_description", "categories", "genres", "insertion_date"]


def latest_critic_profile(h: ReviewHistories) -> DataFrame:
    """Newest critic summary per (id, name)."""
    return latest_per_title(h.critic_info, CRITIC_PROFILE_COLS)


def latest_store_profile(h: ReviewHistories) -> DataFrame:
    """Newest storefront listing per (id, name)."""
    return latest_per_title(h.store_info, STORE_PROFILE_COLS)


def dim_content(h: ReviewHistories) -> DataFrame:
    """Latest critic and storefront profile of each title both providers know."""
    return title_dimension(latest_critic_profile(h), latest_store_profile(h))


def title_dimension(critic: DataFrame, store: DataFrame) -> DataFrame:
    """Titles that have a profile of each kind, as one row."""
    joined = store.join(critic.withColumnRenamed("genres", "oc_genres"), ["id", "name"])
    return joined.select(
        F.col("id").alias("content_id"), "name", "short_description", "categories",
        F.col("genres").alias("steam_genres"), "numreviews", "medianscore",
        F.col("tier").alias("opencritic_tier"), "percentrecommended", "topcriticscore", "companies", "oc_genres",
    )


def distinct_store_reviews(h: ReviewHistories) -> DataFrame:
    """One row per (title id, recommendation id) with its newest state and the runs that held it."""
    r = h.store_reviews
    latest = F.max_by(
        F.struct("language", "review", "voted_up", "votes_up", "votes_funny", "timestamp_created"),
        F.struct("insertion_date", "source_path"),
    )
    agg = r.groupBy("id", "recommendationid").agg(
        latest.alias("s"),
        F.min("insertion_date").alias("first_run"),
        F.max("insertion_date").alias("last_run"),
        # The set of runs holding one review is bounded by the number of fetch runs.
        F.size(F.collect_set("insertion_date")).cast("long").alias("runs"),
    )
    return agg.select(
        "id", "recommendationid",
        F.col("s.language").alias("language"),
        F.col("s.review").alias("review"),
        F.col("s.voted_up").try_cast("boolean").alias("voted_up"),
        F.col("s.votes_up").try_cast("long").alias("votes_up"),
        F.col("s.votes_funny").try_cast("long").alias("votes_funny"),
        epoch_seconds_to_utc(F.col("s.timestamp_created")).alias("created"),
        "first_run", "last_run", "runs",
    )
