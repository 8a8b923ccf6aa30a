"""An on-disk warehouse that loads survey uploads one at a time, resumably.

Layout under ``root``::

    content/ survey/ experience/ surveyquestions/ surveyanswers/   Parquet, partitioned by load_run
    quarantine/                                                    lines of rejected uploads
    _loaded/<load_run>                                             commit marker of each upload,
                                                                   holding the tables' largest ids

An upload is merged against the committed state: it inserts only unseen keys,
new ids continuing from each table's maximum in binary order of the key, exactly
like the closed form in :mod:`surveyforge.plans.survey_load`. Its rows for all
five tables are written into a partition of each table that belongs to this attempt,
and the commit marker, which names it, is written last. Readers only see partitions
that a marker names, so an upload's five tables appear
together or not at all; a restart skips committed uploads and redoes the rest.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from surveyforge.functions.text import NULL_TOKENS, ntz_literal
from surveyforge.operators.keys import max_value
from surveyforge.plans.quality import validation_gate
from surveyforge.plans.survey_load import EXPERIENCE_KEY, StoredSurvey, merge_uploads
from surveyforge.session import side_by_side
from surveyforge.sources.landing import csv_scan, run_folder
from surveyforge.sources.sinks import path_exists, read_text_file, write_text_file

SCHEMAS = {
    "content": "contentid BIGINT, content STRING",
    "survey": "surveyid BIGINT, survey STRING",
    "experience": "experienceid BIGINT, respondentid STRING, timestamp TIMESTAMP_NTZ, survey STRING, contentid BIGINT",
    "surveyquestions": "survey STRING, questionid BIGINT, question STRING, questiondescription STRING",
    "surveyanswers": "answer STRING, experienceid BIGINT, questionid BIGINT",
}
INITIAL_RUN = "initial"
# Id column of each table whose largest value the commit marker records.
ID_COLUMNS = {"content": "contentid", "survey": "surveyid", "surveyquestions": "questionid",
              "experience": "experienceid"}


class SurveyWarehouse:
    """The five normalised tables on disk, loaded upload by upload."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # -- state -------------------------------------------------------------
    def _marker(self, label: str) -> str:
        return os.path.join(self.root, "_loaded", label)

    def is_loaded(self, label: str) -> bool:
        return path_exists(self.spark, self._marker(label))

    def committed(self) -> list[str]:
        folder = os.path.join(self.root, "_loaded")
        if not path_exists(self.spark, folder):
            return []
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(folder)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(p))

    def max_ids(self) -> dict[str, int]:
        """Largest id of each table over all committed uploads, read from their commit markers.

        Each marker records the maxima after its upload, so no table is scanned for its
        maximum; taking the maximum over all markers also covers an upload that arrived
        after a newer one.
        """
        top = {name: 0 for name in ID_COLUMNS}
        for label in self.committed():
            recorded = json.loads(read_text_file(self.spark, self._marker(label)) or "{}")
            for name in top:
                top[name] = max(top[name], int(recorded.get(name, 0)))
        return top

    def _commit(self, label: str, part: str, max_ids: dict[str, int]) -> None:
        write_text_file(self.spark, self._marker(label), json.dumps(max_ids | {"part": part}))

    def _parts(self) -> list[str]:
        """The partition that holds each committed upload's rows."""
        return [json.loads(read_text_file(self.spark, self._marker(label)))["part"] for label in self.committed()]

    def table(self, name: str) -> DataFrame:
        """Committed rows of one table (partitions without a commit marker are ignored)."""
        path = os.path.join(self.root, name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS[name])
        done = self._parts()
        df = self.spark.read.schema(SCHEMAS[name] + ", load_run STRING").parquet(path)
        return df.where(F.col("load_run").isin(done)).drop("load_run")

    def initialise(self, known_content: DataFrame) -> None:
        """Create the five tables (once): titles seeded with the already-known ones, the rest empty."""
        if self.is_loaded(INITIAL_RUN):
            return
        seed = known_content.select(F.col("contentid").cast("long"), "content")
        self._write("content", seed, INITIAL_RUN)
        for name in ("survey", "experience", "surveyquestions", "surveyanswers"):
            self._write(name, self.spark.createDataFrame([], SCHEMAS[name]), INITIAL_RUN)
        maxima = {name: 0 for name in ID_COLUMNS}
        maxima["content"] = max_value(seed, "contentid")
        self._commit(INITIAL_RUN, INITIAL_RUN, maxima)

    def _write(self, name: str, df: DataFrame, label: str, id_col: str | None = None) -> int | None:
        """Write ``df`` as a partition of the table; returns the largest ``id_col``, if one is named and there are rows."""
        seen = Observation()
        out = df.withColumn("load_run", F.lit(label)).observe(seen, F.max(id_col or F.lit(None).cast("long")).alias("last"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_run").parquet(os.path.join(self.root, name)))
        return seen.get["last"]

    # -- loading -----------------------------------------------------------
    def load_upload(self, upload: DataFrame, run_ts: datetime, tokens=NULL_TOKENS) -> bool:
        """Merge one upload; returns False when the gate rejects it (its lines are quarantined)."""
        label = run_folder(run_ts)
        if self.is_loaded(label):
            return True
        top = self.max_ids()
        stored = {name: self.table(name) for name in SCHEMAS}
        added = merge_uploads(upload, StoredSurvey(
            stored["content"], stored["survey"], stored["surveyquestions"], stored["experience"], stored["surveyanswers"],
            {key: top[name] for name, key in ID_COLUMNS.items()}), tokens)
        if not added.gate.where("NOT accepted").isEmpty():
            self._write("quarantine", upload, label)
            return False

        # Each attempt has a partition of its own, so rows of one that failed never come back.
        part = f"{label}-{uuid.uuid4().hex}"
        new_rows = {
            "content": added.content, "survey": added.surveys, "surveyquestions": added.questions,
            "experience": added.experiences.select("experienceid", *EXPERIENCE_KEY),
            "surveyanswers": added.answers.select("answer", "experienceid", "questionid")}
        largest = side_by_side(*[lambda name=name, df=df: self._write(name, df, part, ID_COLUMNS.get(name)) for name, df in new_rows.items()])
        # Maxima of the new rows only (they all lie above the previous maxima).
        maxima = {name: max(top[name], last or 0) for name, last in zip(new_rows, largest, strict=True) if name in top}
        self._commit(label, part, maxima)
        return True

    def load_uploads(self, uploads: Iterable[tuple[datetime, DataFrame]]) -> list[tuple[datetime, bool]]:
        """Load uploads in the given (run time) order, skipping those already committed."""
        return [(run_ts, self.load_upload(df, run_ts)) for run_ts, df in uploads]

    def stored_answers(self) -> DataFrame:
        """Answers with ids and experience keys, as in ``load_survey``."""
        exps = self.table("experience")
        qs = self.table("surveyquestions").select("questionid", "question")
        a = self.table("surveyanswers")
        return a.join(exps, "experienceid").join(qs, "questionid").select(
            "experienceid", "questionid", "respondentid", "timestamp", "survey", "contentid", "question", "answer"
        )


def upload_folders(spark: SparkSession, landing: str) -> list[tuple[datetime, str]]:
    """Upload folders ``run=<yyyymmddThhmmss>`` under ``landing``, oldest first."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(landing)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run="):
            out.append((datetime.strptime(name[4:], "%Y%m%dT%H%M%S.%f" if "." in name else "%Y%m%dT%H%M%S"),
                        os.path.join(landing, name)))
    return sorted(out)


def load_landing(spark: SparkSession, landing: str, root: str, known_content: DataFrame,
                 sep: str = ",", validate=None) -> list[tuple[datetime, bool]]:
    """Load every upload folder under ``landing`` (CSV with a header) into the warehouse at ``root``.

    Each upload's folder is read on its own, in run order; committed uploads are
    skipped, so a restart resumes at the first upload not yet loaded. ``validate``
    (optional) maps an upload to a validation report; a failed rule stops the
    load before that upload writes anything.
    """
    wh = SurveyWarehouse(spark, root)
    wh.initialise(known_content)
    done = []
    for run_ts, folder in upload_folders(spark, landing):
        if wh.is_loaded(run_folder(run_ts)):
            done.append((run_ts, True))
            continue
        upload = csv_scan(spark, folder, sep).withColumn("run_ts", ntz_literal(run_ts))
        if validate is not None:
            validation_gate(validate(upload))
        done.append((run_ts, wh.load_upload(upload, run_ts)))
    return done


def declare_catalog(spark: SparkSession, root: str, database: str = "structured") -> list[str]:
    """Expose the committed warehouse tables to SQL as views ``<database>.<table>`` (temporary views).

    Returns the view names. Views read only committed uploads, like
    :meth:`SurveyWarehouse.table`.
    """
    wh = SurveyWarehouse(spark, root)
    names = []
    for name in SCHEMAS:
        view = f"{database}_{name}"
        wh.table(name).createOrReplaceTempView(view)
        names.append(view)
    return names
