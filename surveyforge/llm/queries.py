"""Corpus jobs over a folder of tables. Each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyforge.llm.ball_tree_search import rank_documents
from surveyforge.llm.grid_links import vector_links
from surveyforge.llm.hash_search import nearest
from surveyforge.llm.jaccard_join import jaccard_components
from surveyforge.llm.license_scan import license_places
from surveyforge.llm.mixing import mix, token_estimate
from surveyforge.llm.packing import pack, word_tokenizer
from surveyforge.llm.page_text import extract_text
from surveyforge.llm.passages import repeated_passages
from surveyforge.llm.sharding import assign_shards
from surveyforge.llm.toxicity import toxicity_scores
from surveyforge.llm.warc import read_archive, write_archive
from surveyforge.session import checkpoint_root, read_table

#: The broad crawl and the chosen sources, their languages, and the sources themselves.
SOURCE_TREE = {"domain": "if(source = 'src0', 'crawl', 'chosen')", "lang": "lang", "source": "source"}
#: Target shares of tokens. Languages and sources that are not named keep their own proportions.
SOURCE_WEIGHTS = {"domain": {"crawl": 0.35, "chosen": 0.65}, "lang": {"en": 0.6}}


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near-duplicate texts of every document."""
    return jaccard_components(read_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, with equal row counts and the same mixture of sources."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then list what the archive holds."""
    path = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, tables_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    records = read_archive(spark, path, payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
    # A revisit's length is that of the response with its digest.
    sizes = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("size"))
    return records.join(sizes, "payload_digest", "left").select(
        "page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest(read_table(spark, tables_dir, "embeddings"), every=50)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9 or more."""
    return vector_links(read_table(spark, tables_dir, "embeddings"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, chosen by a checksum of the id, stays unseen."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    return toxicity_scores(docs, labels, ~held_out).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 4,096 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), word_tokenizer(), with_ids=False)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(read_table(spark, tables_dir, "documents")).select(
        F.col("doc").alias("doc_id"), F.col("first_doc").alias("first_doc_id"), "start", "end", "words")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to the target mixture, a row for each time that one is used."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs, SOURCE_TREE, SOURCE_WEIGHTS).select(
        "doc_id", F.expr(SOURCE_TREE["domain"]).alias("domain"), "lang", "source", "epoch", token_estimate().alias("tokens"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or grants, and where it names them."""
    found = license_places(read_table(spark, tables_dir, "documents"))
    named = F.filter("places", lambda p: p.exact)
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda p: p.start)).cast("long").alias("first_word"),
        F.array_max(F.transform(named, lambda p: p.start)).cast("long").alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.coverage)), F.lit(0.0)).alias("score"))


def rank_benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that fit each benchmark item's words best."""
    ranked = rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return ranked.select("item_id", "rank", "doc_id", "score")
