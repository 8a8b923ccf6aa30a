"""Structured Streaming ingestion of landing folders.

* Survey uploads: each upload is a folder of files, and a file in ``ready`` that
  names the folder is written last. Every micro-batch merges the uploads that
  became ready into the on-disk warehouse in run order through
  :class:`surveyforge.plans.warehouse.SurveyWarehouse`, which commits an upload's
  five tables together and skips uploads already committed (so a replayed
  micro-batch changes nothing).
* Review files: every micro-batch flattens its documents into the four
  histories, written to the ``batch=<id>`` partition of each history; a replayed
  batch overwrites its own partition instead of duplicating rows.
* Review counts per title: a stateful aggregation keyed by (title, review) keeps
  each review's latest state in the query's checkpointed state store; changed
  states are logged per micro-batch and the per-title counts read the latest
  state of every review, so late files correct earlier counts.

All queries run with ``trigger(availableNow=True)``: each run processes the files
that are new since the last run (tracked in the checkpoint) and then stops; a
run with no new files writes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyforge.functions.text import ntz_literal
from surveyforge.plans import reviews
from surveyforge.plans.warehouse import SurveyWarehouse
from surveyforge.session import side_by_side
from surveyforge.sources.sinks import path_exists

REVIEW_LISTING_SCHEMA = "path STRING, run_ts TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ, body STRING"
HISTORY_NAMES = ("opencritic_info", "opencritic_reviews", "steam_info", "steam_reviews")


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_survey_uploads(spark: SparkSession, landing: str, schema: T.StructType, root: str, checkpoint: str,
                          known_content: DataFrame) -> SurveyWarehouse:
    """Load the uploads under ``landing`` that became ready into the warehouse at ``root``.

    An upload is a folder of Parquet files. It is read as a whole once ``landing/ready`` has a text
    file that holds the folder's name.
    """
    wh = SurveyWarehouse(spark, root)
    wh.initialise(known_content)
    uploads = spark.readStream.text(os.path.join(landing, "ready"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = []
        for (name,) in batch.distinct().collect():  # a row per upload
            upload = spark.read.schema(schema).parquet(os.path.join(landing, name))
            found += [(run, name, upload) for (run,) in upload.select("run_ts").distinct().collect()]
        for run, _, upload in sorted(found, key=lambda x: x[:2]):
            wh.load_upload(upload.where(F.col("run_ts") == ntz_literal(run)), run)

    _run(uploads, checkpoint, handle)
    return wh


def _history_frames(docs: DataFrame) -> dict[str, DataFrame]:
    return {
        "opencritic_info": reviews.critic_info(docs),
        "opencritic_reviews": reviews.critic_reviews(docs),
        "steam_info": reviews.store_info(docs),
        "steam_reviews": reviews.store_reviews(docs, True),
    }


def _next_file_no(spark: SparkSession, root: str, batch_id: int) -> int:
    """First file number of a batch: after every file of the earlier batches (stable on replay)."""
    path = os.path.join(root, "files")
    if not path_exists(spark, path):
        return 0
    files = spark.read.schema("path STRING, file_no BIGINT, batch BIGINT").parquet(path)
    top = files.where(F.col("batch") < batch_id).agg(F.max("file_no")).first()[0]
    return int(top) if top is not None else 0


def stream_review_files(spark: SparkSession, landing: str, root: str, checkpoint: str) -> None:
    """Flatten new review listing files under ``landing`` into the four histories under ``root``."""
    listing = spark.readStream.schema(REVIEW_LISTING_SCHEMA).parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = reviews.documents(batch)
        numbered = reviews.number_files(docs, start=_next_file_no(spark, root, batch_id))
        files = numbered.select("path", "file_no")

        def write(name: str, rows: DataFrame) -> None:
            (rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(os.path.join(root, name)))

        # The parsed documents are written already: each table reads the fields that it needs.
        side_by_side(*[lambda name=name, rows=rows: write(name, rows) for name, rows in _history_frames(numbered).items()])
        write("files", files)

    _run(listing, checkpoint, handle)


def read_history(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One review history written by :func:`stream_review_files` (without its batch column)."""
    return spark.read.parquet(os.path.join(root, name)).drop("batch")


def stream_title_review_counts(spark: SparkSession, landing: str, root: str, checkpoint: str) -> None:
    """Keep every review's latest state per title in streaming state, logging changes per micro-batch."""
    listing = spark.readStream.schema(REVIEW_LISTING_SCHEMA).parquet(landing)
    docs = reviews.documents(listing)
    # Files without reviews still count for the title's last landing time (null review id).
    rows = docs.select(
        "path", "run_ts", "landed_at", F.col("doc.id").alias("id"),
        F.explode_outer("doc.steam_reviews.reviews").alias("r"),
    )
    state = rows.groupBy("id", F.col("r.recommendationid").alias("recommendationid")).agg(
        F.max_by(F.col("r.voted_up"), F.struct("run_ts", "path")).alias("voted_up"),
        F.max(F.struct("run_ts", "path")).alias("version"),
        F.max("landed_at").alias("landed_at"),
    )
    log = os.path.join(root, "review_state_log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log))

    query = (state.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def title_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per title: distinct reviews, those whose latest state recommends it, and the last landing time."""
    log = spark.read.parquet(os.path.join(root, "review_state_log"))
    latest = log.groupBy("id", "recommendationid").agg(
        F.max_by(F.struct("voted_up", "landed_at"), "batch").alias("s")
    )
    return latest.groupBy("id").agg(
        F.count("recommendationid").alias("reviews"),
        F.count_if(F.col("recommendationid").isNotNull() & (F.col("s.voted_up") == F.lit("true"))).alias("recommended"),
        F.max("s.landed_at").alias("last_landed"),
    ).where(F.col("reviews") > 0)
