"""Readers for the landing area: survey CSV uploads and fetched review documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyforge.functions.text import ntz_literal


# CSV options shared by readers and writers: quoted with '"', inner quotes doubled, text kept exactly.
CSV_TEXT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
# Reading: an unquoted empty field is null and a quoted one ("") is empty text. The
# reader reports nulls as this value, which no text field can hold.
_READ_NULL = "\u0000"


def csv_scan(spark: SparkSession, path: str, sep: str = ",", schema: str | T.StructType | None = None) -> DataFrame:
    """Read a UTF-8 CSV with a header, every column as text (no type inference, no null tokens)."""
    reader = spark.read.options(**CSV_TEXT, sep=sep, multiLine="true", nullValue=_READ_NULL)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write text columns as CSV with a header; null is an empty field, empty text is ``""``."""
    df.write.mode("error").options(**CSV_TEXT, sep=sep).csv(path)


def normalise_uploads(spark: SparkSession, source: str, target: str, source_sep: str = ";",
                      folder_key: str = "upload") -> DataFrame:
    """Rewrite raw uploads (``source_sep``-separated) as comma-separated files, one per upload folder.

    ``source`` holds one folder per upload, ``<folder_key>=<name>``; ``target``
    gets the same folders, each with one comma-separated file. Every value stays
    text, byte for byte (quotes, separators, newlines, padding); null stays null
    and repeated lines stay repeated. Returns the written files read back, with
    the folder name as a column.
    """
    raw = csv_scan(spark, source, source_sep)
    # One task per upload folder, so each folder gets exactly one file.
    out = raw.repartition(folder_key)
    out.write.mode("error").options(**CSV_TEXT, sep=",").partitionBy(folder_key).csv(target)
    return csv_scan(spark, target, ",")


def run_folder(run: datetime) -> str:
    """Name of a run in its folder ``run=<name>`` (no colons): 20240108T000000, with microseconds if there are any."""
    return run.strftime("%Y%m%dT%H%M%S.%f").removesuffix(".000000")


def read_documents(spark: SparkSession, folder: str, run: datetime | None = None, stream: bool = False) -> DataFrame:
    """Documents that lie as one file each in ``folder/run=<run>/``: ``path`` (below ``folder``), ``run_ts``, ``landed_at`` and ``body``.

    With ``run``, only that run's folder is read. With ``stream``, the result is a stream of files as they land.
    """
    reader = (spark.readStream if stream else spark.read).format("text").option("wholetext", True)
    files = reader.schema("value STRING, run STRING").load(folder)
    if run is not None:
        files = files.where(F.col("run") == run_folder(run))
    run_time = F.coalesce(F.try_to_timestamp("run", F.lit("yyyyMMdd'T'HHmmss")), F.try_to_timestamp("run", F.lit("yyyyMMdd'T'HHmmss.SSSSSS")))
    return files.select(
        F.regexp_extract("_metadata.file_path", "(run=[^/]*/.*)$", 1).alias("path"), run_time.cast("timestamp_ntz").alias("run_ts"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"), F.col("value").alias("body"))


def list_files(spark: SparkSession, prefix: str) -> DataFrame:
    """``path``, ``size`` and ``landed_at`` of every file under ``prefix``, however deep, without reading any; folders are no files."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(prefix)
    return listing.select("path", F.col("length").alias("size"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_at")).where(
        ~F.col("path").endswith("/"))


def run_files(listing: DataFrame, run: datetime) -> DataFrame:
    """Rows of one fetch run with a body; the run filter is pushed into the Parquet scan."""
    return listing.where((F.col("run_ts") == ntz_literal(run)) & F.col("body").isNotNull())
