"""Prepares a document corpus for training, stage by stage.

Toxic documents go, one document stays of each group of near-duplicates, passages that an earlier
document has are cut, sources are drawn to the target mixture, and what is left is packed into
sequences. Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyforge.llm.jaccard_join import without_near_duplicates
from surveyforge.llm.mixing import mix
from surveyforge.llm.packing import pack, word_tokenizer
from surveyforge.llm.passages import repeated_passages, without_passages
from surveyforge.llm.queries import SOURCE_TREE, SOURCE_WEIGHTS
from surveyforge.llm.toxicity import toxicity_scores
from surveyforge.session import drop_scratch, read_table, scratch_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5; the labels of a fifth of the ids stay unseen, for evaluation."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    scored = toxicity_scores(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    return scored.where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    return without_passages(docs, repeated_passages(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn to the target shares; one that is used twice is there twice."""
    return mix(docs, SOURCE_TREE, SOURCE_WEIGHTS).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document's pieces in sequences of 4,096."""
    return pack(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents of ``tables_dir`` after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        last, docs = docs, scratch_table(stage(spark, docs, tables_dir))
        drop_scratch(last)
    return docs
