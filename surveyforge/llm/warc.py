"""Web archives: pages to WARC files and back, both split over many tasks.

Writing goes through Spark's text writer, whose line separator is the end of a record, so the
archive may lie in any store that Spark reaches. A payload of 100 bytes or more that was
already archived becomes a ``revisit`` record that refers to the first one.

Reading cuts a file at each ``WARC/1.0`` line. Such a line may also stand inside a payload, so
each cut is only a candidate: its header's length field names the offset of its successor. A
record is real when the chain of successors from the start of the file reaches it. Each block of
a file shortens its chains to their way out of the block; pointer jumping then links the blocks,
in a number of rounds that grows with the logarithm of the blocks of a file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyforge.session import scratch_table

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SHORT = 100


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per row of ``pages`` to the new folder ``path``.

    A null page is an empty payload. Of equal payloads of at least 100 bytes the row with the
    smallest id is the response and the others revisit it; rows that repeat both id and payload
    are all responses. An empty table gives an empty folder. Line breaks in a URL become spaces.
    """
    body = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    seen = scratch_table(pages.where(F.octet_length("html") >= SHORT).select("id", "digest"))
    first = seen.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = scratch_table(seen.join(first, "digest").where("NOT id <=> first").select(
        F.col("id").alias("again"), F.col("digest").alias("same"), "first").distinct())
    rows = pages.join(again, F.expr("id <=> again AND digest = same"), "left")
    head = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(F.col("first").isNull(), "response").otherwise("revisit"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("id"), F.lit(">")), F.lit("")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">")), F.lit("")),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " "),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha256:"), F.col("digest"))
    block = F.when(F.col("first").isNull(), F.concat(F.lit(HTTP), F.col("html"))).otherwise(HTTP[:-2] + "\r\n")
    rows.select(F.concat(head, F.lit("\r\nContent-Length: "), F.octet_length(block), F.lit(END), block)).write.text(path, lineSep=END)


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archive files under ``path``.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``payload_bytes``, ``payload_digest`` and, if ``payload``, the ``payload`` as bytes. A revisit
    has no payload of its own; its digest is the one in its header and its length is null.
    Without ``payload`` only the records that hold the magic line inside are kept whole meanwhile.
    """
    cut = spark.read.text(path, lineSep=MAGIC).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), "value")
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d{1,18})(?:\r\n|$)", 1).try_cast("long")
    cut = (cut.withColumn("head", head).withColumn("size", F.octet_length("value").cast("long"))
           .withColumn("reach", F.octet_length("head") + F.lit(4) + length + 4))
    plain = F.coalesce(F.col("reach") == F.col("size"), F.lit(False))
    body = F.expr("substring(cast(value as binary), octet_length(head) + 5, size - octet_length(head) - 8)")
    inner = _payload(body)
    cut = scratch_table(cut.select(
        "file", "block", "seq", "head", "size", "reach", plain.alias("plain"),
        F.when(plain, F.octet_length(inner).cast("long")).alias("bytes"), F.when(plain, F.sha2(inner, 256)).alias("sha"),
        F.when(~plain | F.lit(payload), F.col("value")).alias("value")))

    real = _reachable(_candidates(cut))
    # Pieces up to the next real record belong to this one: its payload held the magic line.
    order = Window.partitionBy("file").orderBy("offset")
    owned = real.withColumn("owner", F.last(F.when(F.col("real"), F.col("offset")), ignorenulls=True).over(order))
    exact = ["file", "block", "seq"]
    broken = scratch_table(owned.join(real.where("real AND NOT plain").select(
        "file", F.col("offset").alias("owner")), ["file", "owner"]).select(*exact, "owner", "offset"))
    rows = cut.join(real.where("real AND plain").select(*exact, "offset"), exact).select(
        "file", "offset", "head", "bytes", "sha", body.alias("body"))
    joined = broken.join(cut, exact).groupBy("file", "owner").agg(
        F.sort_array(F.collect_list(F.struct("offset", "value")))["value"].alias("parts"))
    whole = joined.withColumn("value", F.array_join("parts", MAGIC)).withColumn("head", head).withColumn(
        "size", F.octet_length("value"))
    rows = rows.union(whole.select("file", F.col("owner").alias("offset"), "head", F.octet_length(_payload(body)).cast("long"),
                                   F.sha2(_payload(body), 256), body))
    field = lambda name, value: F.nullif(F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *{value}", 1), F.lit(""))
    kind = field("WARC-Type", r"([^\r\n]*)")
    own = kind != "revisit"
    out = [F.col("file"), F.col("offset"), kind.alias("record_type"), field("WARC-Record-ID", "<([^>]*)>").alias("record_id"),
           field("WARC-Refers-To", "<([^>]*)>").alias("refers_to"), field("WARC-Target-URI", r"([^\r\n]*)").alias("url"),
           F.when(own, F.col("bytes")).alias("payload_bytes"),
           F.when(own, F.col("sha")).otherwise(field("WARC-Payload-Digest", "sha256:([0-9a-f]*)")).alias("payload_digest")]
    return rows.select(*out, *([F.when(own, _payload(F.col("body"))).alias("payload")] if payload else []))


def _payload(block):
    """What follows the HTTP header of a record's block."""
    return F.substring(block, len(HTTP) + 1, 2**31 - 1)


def _candidates(cut: DataFrame) -> DataFrame:
    """The cuts with their ``offset`` in the file and the offset ``to`` of their successor."""
    slim = cut.select("file", "block", "seq", "size", "reach", "plain")
    blocks = slim.groupBy("file", "block").agg(F.sum(F.col("size") + len(MAGIC)).alias("held"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("file", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("start") + F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(inside), F.lit(0)) - len(MAGIC)
    placed = slim.join(starts, ["file", "block"]).withColumn("offset", at)
    return scratch_table(placed.where("offset >= 0").select(
        "file", "block", "seq", "plain", "offset", (F.col("offset") + len(MAGIC) + F.col("reach")).alias("to")))


def _reachable(cuts: DataFrame) -> DataFrame:
    """``cuts`` with ``real``: whether the chain from the start of the file reaches them."""

    def ways_out(table: pa.Table) -> pa.Table:
        offset, to = table["offset"].to_numpy(), table["to"].to_pandas().fillna(-1).to_numpy(np.int64)
        order = np.argsort(offset)
        out, at = {}, offset[order]
        for o, t in zip(at[::-1].tolist(), to[order][::-1].tolist(), strict=True):
            out[o] = out.get(t, t)
        return pa.table({"file": table["file"].take(pa.array(order)), "offset": at, "to": [out[o] for o in at.tolist()]})

    jumps = scratch_table(cuts.groupBy("file", "block").applyInArrow(ways_out, "file string, offset long, to long"))
    # Only the start of a file and the ways out of a block can be where a block is entered.
    doors = jumps.select("file", F.col("to").alias("offset")).union(jumps.where("offset = 0").select("file", "offset")).distinct()
    jumps = scratch_table(jumps.join(doors, ["file", "offset"], "left_semi"))
    found, before = scratch_table(jumps.where("offset = 0").select("file", "offset")), 0
    while (now := found.count()) > before:
        step = found.join(jumps, ["file", "offset"]).select("file", F.col("to").alias("offset"))
        found = scratch_table(found.union(step.join(jumps.select("file", "offset"), ["file", "offset"])).distinct())
        far = jumps.select("file", F.col("offset").alias("to"), F.col("to").alias("far"))
        jumps = scratch_table(jumps.join(far, ["file", "to"], "left").select(
            "file", "offset", F.coalesce("far", "to").alias("to")))
        before = now

    def marked(table: pa.Table) -> pa.Table:
        offset, to = table["offset"].to_numpy(), table["to"].to_pandas().fillna(-1).to_numpy(np.int64)
        next_ = dict(zip(offset.tolist(), to.tolist(), strict=True))
        real = set()
        for at in table.filter(table["door"])["offset"].to_pylist():
            while at in next_ and at not in real:
                real.add(at)
                at = next_[at]
        return table.drop_columns(["to", "door"]).append_column("real", pa.array([o in real for o in offset.tolist()], pa.bool_()))

    entered = cuts.join(found.withColumn("door", F.lit(True)), ["file", "offset"], "left").select(
        "file", "block", "seq", "plain", "offset", "to", F.coalesce("door", F.lit(False)).alias("door"))
    return scratch_table(entered.groupBy("file", "block").applyInArrow(
        marked, "file string, block long, seq long, plain boolean, offset long, real boolean"))
