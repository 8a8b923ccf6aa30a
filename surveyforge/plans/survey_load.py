"""Wide survey uploads to the five normalised tables.

Uploads load one after another: each accepted upload inserts the titles,
surveys, questions, experiences and answers it has that the warehouse lacks,
new rows taking ids from the table's current maximum plus their rank in the
upload. Because every insert only adds unseen keys, the state after all
uploads has a closed form that Spark computes in one plan:

* a key's row comes from the first accepted upload holding it
  (``min(run_ts)``, and ``min_by(answer, run_ts)`` for answers);
* its id is its rank by (first upload, key order) plus the starting maximum,
  which equals "maximum so far plus rank within the upload".

The load works on whole responses: one row per upload and experience, with the answers as an
array in the order of the question columns. An upload's responses are checked, compared with
earlier ones and numbered in that form, so the identity values cross the network once per response
rather than once per answer. Answers become rows only at the end, hash-partitioned on the
experience's id, so whatever groups them by experience adds no shuffle. Titles, surveys and
questions are small lookup sides, which Spark broadcasts by their size.

Where rows are stored already, an upload's keys are sent to the stored rows to pick those
that it meets again. The stored tables are never shuffled for an upload of ordinary size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyforge.functions.text import NULL_TOKENS, ntz_literal, null_if_token, parse_response_time
from surveyforge.operators.keys import assign_ids, max_value
from surveyforge.session import scratch_table, shuffle_partitions, side_by_side

IDENTITY = ("RespondentID", "Timestamp", "Content", "Survey")
UPLOAD = "run_ts"
# Natural key of an experience while titles are still text.
EXPERIENCE_TEXT_KEY = ("respondentid", "timestamp", "survey", "content")
EXPERIENCE_KEY = ("respondentid", "timestamp", "survey", "contentid")


def question_columns(wide: DataFrame) -> list[str]:
    """Every column except the four identity columns and the upload time is a question."""
    return [c for c in wide.columns if c not in IDENTITY and c != UPLOAD]


def clean_lines(wide: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Apply the null tokens to every text column and parse the response time."""
    cols = [F.col(UPLOAD)]
    cols += [null_if_token(F.col(c), tokens).alias(c) for c in wide.columns if c != UPLOAD]
    lines = wide.select(*cols)
    return lines.withColumn("response_time", parse_response_time(F.col("Timestamp")))


def complete_lines(lines: DataFrame) -> DataFrame:
    """Lines with all four identity values (a null identity drops the whole line)."""
    for c in IDENTITY:
        lines = lines.where(F.col(c).isNotNull())
    return lines


def unpivot_answers(lines: DataFrame, questions: Sequence[str]) -> DataFrame:
    """One row per complete line and question column with a non-null answer.

    Columns: run_ts, respondentid, timestamp (parsed), survey, content, timestamp_text, question, answer.
    The unpivot is an ``explode`` of (question, answer) pairs rather than an
    ``unpivot`` (Expand): a generator keeps the lines' hash partitioning, so a
    partitioning of the lines on the experience key carries over to the long rows.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in questions
    ])).alias("cell")
    long = complete_lines(lines).select(
        UPLOAD,
        F.col("RespondentID").alias("respondentid"),
        F.col("response_time").alias("timestamp"),
        F.col("Survey").alias("survey"),
        F.col("Content").alias("content"),
        F.col("Timestamp").alias("timestamp_text"),
        cells,
    )
    return long.select(
        UPLOAD, "respondentid", "timestamp", "survey", "content", "timestamp_text", "cell.question", "cell.answer"
    ).where(F.col("answer").isNotNull())


def upload_responses(wide: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """One row per upload and experience: its number of ``lines``, ``bad_times`` among them, ``answers`` and ``conflicts``.

    ``answers`` has an entry per question column, null if there is none. ``conflicts`` counts the questions with
    different answers in one upload. Incomplete lines are counted too, but give neither. Repeated lines are combined
    before the shuffle, so a line copied millions of times does not become one large task.

    The lines of a response are nearly always equal, which its least and greatest line tell. Only where they differ
    are its questions looked at one by one. Both kinds are written here.
    """
    questions = question_columns(wide)
    key = [UPLOAD, *EXPERIENCE_TEXT_KEY, "bad_time"]

    def lines_of(wide: DataFrame) -> DataFrame:
        raw = F.array(*[F.col(q) for q in questions]).cast("array<string>")
        lines = wide.select(UPLOAD, *[null_if_token(F.col(c), tokens).alias(c) for c in IDENTITY], raw.alias("raw"))
        lines = lines.withColumn("response_time", parse_response_time(F.col("Timestamp")))
        complete = F.lit(True)
        for c in IDENTITY:
            complete = complete & F.col(c).isNotNull()
        return lines.select(
            UPLOAD, F.col("RespondentID").alias("respondentid"), F.col("response_time").alias("timestamp"),
            F.col("Survey").alias("survey"), F.col("Content").alias("content"),
            (F.col("Timestamp").isNotNull() & F.col("response_time").isNull()).alias("bad_time"),
            F.when(complete, F.transform("raw", lambda a: null_if_token(a, tokens))).alias("answers"))

    def told(found: DataFrame, conflicts: Column) -> DataFrame:
        return found.select(UPLOAD, *EXPERIENCE_TEXT_KEY, "lines", F.when(F.col("bad_time"), F.col("lines")).otherwise(0).alias("bad_times"),
                            "answers", conflicts.alias("conflicts"))

    count = F.count(F.lit(1)).alias("lines")
    whole = scratch_table(lines_of(wide).groupBy(*key).agg(count, F.min("answers").alias("answers"), F.max("answers").alias("most")))
    differ = F.col("answers").isNotNull() & (F.col("answers") < F.col("most"))
    equal = told(whole.where(~differ), F.lit(0))
    uploads = [r[0] for r in whole.where(differ).select(F.col(UPLOAD).cast("timestamp_ntz")).distinct().collect()]  # a row per upload at most
    if not uploads:
        return equal
    several = whole.where(differ).select(*[F.col(c).alias(f"own_{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in key]
    lines = lines_of(wide.where(F.col(UPLOAD).cast("timestamp_ntz").isin([ntz_literal(u) for u in uploads]))).join(several, same, "left_semi")
    each = lambda f: F.array(*[f(F.get("answers", F.lit(i))) for i in range(len(questions))]).cast("array<string>")
    found = lines.groupBy(*key).agg(count, each(F.min).alias("answers"), each(F.max).alias("most"))
    unequal = F.size(F.filter(F.arrays_zip("answers", "most"), lambda a: a["answers"] < a["most"]))
    return equal.unionByName(scratch_table(told(found, unequal)))


def gate_from(responses: DataFrame) -> DataFrame:
    """Per upload: lines, unreadable times, conflicting answers, and whether it may load."""
    gate = responses.groupBy(UPLOAD).agg(*[F.sum(c).cast("long").alias(c) for c in ("lines", "bad_times", "conflicts")])
    return gate.withColumn(UPLOAD, F.col(UPLOAD).cast("timestamp_ntz")).withColumn(
        "accepted", (F.col("bad_times") == 0) & (F.col("conflicts") == 0))


def upload_gate(wide: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """The gate on its own: one row per upload."""
    return gate_from(upload_responses(wide, tokens))


def stage_long(wide: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Every upload's answers as rows with their source text, partitioned by experience.

    Exact repeated lines are collapsed first: the de-duplication combines map-side, so even a line copied
    millions of times reaches the experience partitioning as a handful of rows instead of one huge task.
    """
    lines = complete_lines(clean_lines(wide, tokens)).dropDuplicates()
    n = shuffle_partitions(wide.sparkSession)
    return unpivot_answers(lines.repartition(n, "RespondentID", "response_time", "Survey", "Content"), question_columns(wide))


def keep_uploads(df: DataFrame, gate: DataFrame) -> DataFrame:
    """Rows of accepted uploads only."""
    return df.join(gate.where("accepted").select(UPLOAD), UPLOAD, "left_semi")


@dataclass
class SurveyState:
    """The normalised warehouse after loading every accepted upload."""

    gate: DataFrame         # run_ts, lines, bad_times, conflicts, accepted
    uploads: DataFrame      # the lines of all uploads, null tokens not yet applied
    content: DataFrame      # contentid, content
    surveys: DataFrame      # surveyid, survey
    questions: DataFrame    # survey, questionid, question, questiondescription
    experiences: DataFrame  # experienceid, respondentid, timestamp, survey, contentid, content, first_run
    answers: DataFrame      # experienceid, questionid, respondentid, timestamp, survey, contentid, content,
                            # question, answer, first_run
    responses: DataFrame | None = None  # per accepted upload and experience: run_ts, experience text key, answers
    given: DataFrame | None = None  # per experience of these uploads: its columns, answers and answer_runs (first upload of each)
    asked: Sequence[str] = ()       # the questions that these arrays follow
    tokens: Sequence[str] = NULL_TOKENS

    @property
    def staged(self) -> DataFrame:
        """Long rows of accepted uploads: run_ts, experience text key, timestamp_text, question, answer."""
        return keep_uploads(stage_long(self.uploads, self.tokens), self.gate)


@dataclass
class StoredSurvey:
    """Rows that a merge builds on; a table that is None is empty. ``largest`` has the greatest id of each id column, if known."""

    content: DataFrame                  # contentid, content
    surveys: DataFrame | None = None    # surveyid, survey
    questions: DataFrame | None = None  # survey, questionid, question
    experiences: DataFrame | None = None  # experienceid, respondentid, timestamp, survey, contentid
    answers: DataFrame | None = None    # experienceid, questionid
    largest: Mapping[str, int] = field(default_factory=dict)

    def last_id(self, table: DataFrame | None, id_col: str) -> int:
        """Greatest id so far, 0 if there is none."""
        return self.largest.get(id_col) or (0 if table is None else max_value(table, id_col))


def _unseen(rows: DataFrame, stored: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    return rows if stored is None else rows.join(stored.select(*keys), list(keys), "left_anti")


def rows_met(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows with a key of ``batch``, which is written first: Spark then knows that it is small and sends it to the stored rows."""
    return stored.join(scratch_table(batch.select(*keys).distinct()), list(keys), "left_semi")


def answer_rows(given: DataFrame, questions: Sequence[str], ids: DataFrame) -> DataFrame:
    """The answers of each experience as rows, partitioned by its id; ``ids`` has the ``questionid`` of each question of a survey."""
    names = F.array(*[F.lit(q) for q in questions]).cast("array<string>")
    cells = given.repartition(shuffle_partitions(given.sparkSession), "experienceid").select(
        "experienceid", *EXPERIENCE_KEY, "content",
        F.explode(F.arrays_zip(names.alias("question"), F.col("answers").alias("answer"), F.col("answer_runs").alias("first_run"))).alias("cell"))
    rows = cells.select("experienceid", *EXPERIENCE_KEY, "content", "cell.*").where("answer IS NOT NULL")
    return rows.join(ids.select("survey", "question", "questionid"), ["survey", "question"]).select(
        "experienceid", "questionid", "respondentid", "timestamp", "survey", "contentid", "content", "question", "answer", "first_run")


def first_answers(responses: DataFrame, questions: int) -> DataFrame:
    """One row per experience: the first upload that holds it, the first answer to each question, and that answer's upload.

    Later changes of an answer are ignored. An experience has one response in an upload, so no more are gathered than there are uploads.
    """
    seen = F.sort_array(F.collect_list(F.struct(F.col(UPLOAD).alias("run"), "answers")))
    held = responses.groupBy(*EXPERIENCE_TEXT_KEY).agg(seen.alias("seen")).withColumn("first", F.get("seen", F.lit(0)))
    alone = F.transform("first.answers", lambda a: F.when(a.isNotNull(), F.struct(F.col("first.run").alias("run"), a.alias("answer"))))
    answered = lambda i: F.get(F.filter("seen", lambda s: F.get(s["answers"], F.lit(i)).isNotNull()), F.lit(0))
    several = F.array(*[F.when(answered(i).isNotNull(), F.struct(answered(i)["run"].alias("run"), F.get(answered(i)["answers"], F.lit(i)).alias("answer")))
                        for i in range(questions)])
    first = held.select(*EXPERIENCE_TEXT_KEY, F.col("first.run").alias("first_run"), F.when(F.size("seen") == 1, alone).otherwise(several).alias("cells"))
    return scratch_table(first.select(*EXPERIENCE_TEXT_KEY, "first_run", F.col("cells.answer").alias("answers"), F.col("cells.run").alias("answer_runs")))


def merge_uploads(wide: DataFrame, stored: StoredSurvey, tokens: Sequence[str] = NULL_TOKENS) -> SurveyState:
    """The rows that the uploads of ``wide``, loaded in ``run_ts`` order, add to the stored tables."""
    asked = question_columns(wide)
    every = upload_responses(wide, tokens)
    gate = gate_from(every)
    verdicts = gate.collect()  # one row per upload
    gate = wide.sparkSession.createDataFrame(verdicts, gate.schema)
    accepted = [ntz_literal(v[UPLOAD]) for v in verdicts if v["accepted"]]
    responses = every.where(F.col(UPLOAD).cast("timestamp_ntz").isin(accepted) & F.exists("answers", lambda a: a.isNotNull())).select(
        UPLOAD, *EXPERIENCE_TEXT_KEY, "answers")
    first = first_answers(responses, len(asked)) if len(accepted) > 1 else responses.select(
        *EXPERIENCE_TEXT_KEY, F.col(UPLOAD).alias("first_run"), "answers",
        F.transform("answers", lambda a: F.when(a.isNotNull(), F.col(UPLOAD))).alias("answer_runs"))

    # Titles: known ones keep their ids; unseen texts are numbered after the largest known id.
    known = stored.content.select(F.col("contentid").cast("long"), "content")

    def numbered(rows: DataFrame, stored_rows: DataFrame | None, keys: list[str], id_col: str) -> DataFrame:
        return assign_ids(_unseen(rows, stored_rows, keys), ["first_run", *keys], id_col, start=stored.last_id(stored_rows, id_col))

    def seen(key: str) -> DataFrame:
        return first.groupBy(key).agg(F.min("first_run").alias("first_run"))

    # One row per survey and question column, whatever the number of responses.
    questions = first.groupBy("survey").agg(F.array(*[F.struct(
        F.lit(q).alias("question"), F.min(F.get("answer_runs", F.lit(i))).alias("first_run")) for i, q in enumerate(asked)]).alias("q"))
    questions = questions.select("survey", F.inline("q")).where("first_run IS NOT NULL")
    new_titles, surveys, questions = side_by_side(
        lambda: numbered(seen("content"), known, ["content"], "contentid").select("contentid", "content"),
        lambda: numbered(seen("survey"), stored.surveys, ["survey"], "surveyid").select("surveyid", "survey"),
        lambda rows=questions: numbered(rows, stored.questions, ["survey", "question"], "questionid").select(
            "survey", "questionid", "question", F.lit(None).cast("string").alias("questiondescription")))

    columns = ["experienceid", *EXPERIENCE_KEY, "content", "first_run"]
    first = first.join(known.unionByName(new_titles), "content")
    met = None
    if stored.experiences is not None:
        met = scratch_table(rows_met(stored.experiences.select("experienceid", *EXPERIENCE_KEY), first, EXPERIENCE_KEY))
    given = assign_ids(_unseen(first, met, EXPERIENCE_KEY), ["first_run", *EXPERIENCE_KEY],
                       "experienceid", start=stored.last_id(stored.experiences, "experienceid"))
    experiences = given.select(*columns)

    ids = questions.select("survey", "question", "questionid")
    if stored.questions is not None:
        ids = ids.unionByName(stored.questions.select("survey", "question", "questionid"))
    answers = answer_rows(given, asked, ids)
    if met is not None:
        again = first.join(met, list(EXPERIENCE_KEY))
        late = answer_rows(again, asked, ids)
        if stored.answers is not None:  # only experiences met again can have answers already
            late = _unseen(late, stored.answers.join(met.select("experienceid"), "experienceid", "left_semi"), ["experienceid", "questionid"])
        answers = answers.unionByName(late)
    return SurveyState(gate, wide, new_titles, surveys, questions, experiences, answers, responses, given, asked, tokens)


def load_state(wide: DataFrame, known_content: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> SurveyState:
    """Closed-form result of loading all uploads of ``wide`` in ``run_ts`` order."""
    added = merge_uploads(wide, StoredSurvey(known_content), tokens)
    known = known_content.select(F.col("contentid").cast("long"), "content")
    return replace(added, content=known.unionByName(added.content))


def load_survey_rows(state: SurveyState) -> DataFrame:
    """Stored answers with their ids and experience key (the ``load_survey`` result)."""
    return state.answers.select(
        "experienceid", "questionid", "respondentid", "timestamp", "survey", "contentid", "question", "answer"
    )


def long_staging_rows(state: SurveyState) -> DataFrame:
    """Distinct long rows of accepted uploads with the source text of every value."""
    # The parsed time rides along so the distinct reuses the experience partitioning.
    rows = state.staged.select(
        UPLOAD, "respondentid", "timestamp", "survey", "content", "timestamp_text", "question", "answer"
    ).distinct()
    return rows.select(
        F.col(UPLOAD).cast("timestamp_ntz").alias(UPLOAD),
        F.col("respondentid").alias("RespondentID"),
        F.col("timestamp_text").alias("Timestamp"),
        F.col("content").alias("Content"),
        F.col("survey").alias("Survey"),
        F.col("question").alias("variable"),
        F.col("answer").alias("value"),
    )


def _beside_stored(state: SurveyState) -> DataFrame:
    """The responses of each accepted upload with ``cells``: question, answer, and the stored answer with its first upload."""
    stored = state.given.select(*EXPERIENCE_TEXT_KEY, "contentid", "first_run", F.col("answers").alias("stored"), "answer_runs")
    names = F.array(*[F.lit(q) for q in state.asked]).cast("array<string>")
    cells = F.arrays_zip(names.alias("question"), F.col("answers").alias("answer"), F.col("stored").alias("stored"), F.col("answer_runs").alias("since"))
    return state.responses.join(stored, list(EXPERIENCE_TEXT_KEY)).withColumn("cells", F.filter(cells, lambda c: c["answer"].isNotNull()))


def _changed(cell: Column) -> Column:
    return (F.col(UPLOAD) > cell["since"]) & (cell["answer"] != cell["stored"])


def unseen_by_upload(state: SurveyState) -> DataFrame:
    """Per accepted upload: its experiences and answers, and how many are new or changed."""
    count = lambda cells: F.sum(F.size(cells)).cast("long")
    return _beside_stored(state).groupBy(UPLOAD).agg(
        F.count(F.lit(1)).alias("experiences"),
        F.count_if(F.col(UPLOAD) == F.col("first_run")).alias("new_experiences"),
        count(F.col("cells")).alias("answers"),
        count(F.filter("cells", lambda c: c["since"] == F.col(UPLOAD))).alias("new_answers"),
        count(F.filter("cells", _changed)).alias("changed_answers"),
    ).withColumn(UPLOAD, F.col(UPLOAD).cast("timestamp_ntz"))


def ignored_corrections_rows(state: SurveyState) -> DataFrame:
    """Answers of later uploads that differ from the stored (first) answer."""
    rows = _beside_stored(state).withColumn("cell", F.explode(F.filter("cells", _changed)))
    return rows.select(
        F.col(UPLOAD).cast("timestamp_ntz").alias(UPLOAD), "respondentid", "timestamp", "survey", "contentid",
        "cell.question", F.col("cell.stored").alias("stored_answer"), F.col("cell.answer").alias("later_answer"),
    )


def late_lag_by_upload(state: SurveyState) -> DataFrame:
    """Per accepted upload with new experiences: how many arrived late and the largest lag in days."""
    runs = state.gate.where("accepted").select(UPLOAD)
    # One row per accepted upload: a single-partition window over this is bounded by the upload count.
    prev = runs.select(UPLOAD, F.lag(UPLOAD).over(Window.orderBy(UPLOAD)).alias("prev_run"))
    exps = state.experiences.select(F.col("first_run").alias(UPLOAD), "timestamp")
    exps = exps.join(F.broadcast(prev), UPLOAD)
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col(UPLOAD).cast("timestamp_ntz"))
    return exps.groupBy(UPLOAD).agg(
        F.count(F.lit(1)).alias("new_experiences"),
        F.count_if(F.col("prev_run").isNotNull() & (F.col("timestamp") < F.col("prev_run"))).alias("late"),
        F.max(lag_micros / F.lit(86_400_000_000.0)).alias("max_lag_days"),
    ).select(F.col(UPLOAD).cast("timestamp_ntz").alias(UPLOAD), "new_experiences", "late", "max_lag_days")


# Reference SQL (DuckDB dialect) stating the load's result over the raw tables
# survey_export and content; tests compare the Spark plan with it. The CTEs are
# shared by the reference SQL of the marts and reports built on the load.
NULL_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_TIME_SQL = (
    "CASE WHEN regexp_full_match(Timestamp, '\\d{4}-\\d{1,2}-\\d{1,2}T\\d{1,2}:\\d{1,2}:\\d{1,2}Z') "
    "THEN try_strptime(Timestamp, '%Y-%m-%dT%H:%M:%SZ') END"
)
LOAD_CTES_SQL = f"""
lines AS (
  SELECT * REPLACE (
    CASE WHEN RespondentID IN ({NULL_TOKENS_SQL}) THEN NULL ELSE RespondentID END AS RespondentID,
    CASE WHEN Timestamp IN ({NULL_TOKENS_SQL}) THEN NULL ELSE Timestamp END AS Timestamp,
    CASE WHEN Content IN ({NULL_TOKENS_SQL}) THEN NULL ELSE Content END AS Content,
    CASE WHEN Survey IN ({NULL_TOKENS_SQL}) THEN NULL ELSE Survey END AS Survey)
  FROM survey_export
),
parsed AS (SELECT *, {_TIME_SQL} AS response_time FROM lines),
long_all AS (
  SELECT run_ts, RespondentID AS respondentid, response_time AS timestamp, Survey AS survey,
         Content AS content, Timestamp AS ts_text, question, answer
  FROM (
    UNPIVOT (SELECT * FROM parsed
             WHERE RespondentID IS NOT NULL AND Timestamp IS NOT NULL AND Content IS NOT NULL AND Survey IS NOT NULL)
    ON COLUMNS(* EXCLUDE (RespondentID, Timestamp, Content, Survey, run_ts, response_time))
    INTO NAME question VALUE answer)
  WHERE answer NOT IN ({NULL_TOKENS_SQL})
),
gate AS (
  SELECT g.run_ts, g.lines, g.bad_times, coalesce(c.conflicts, 0) AS conflicts,
         g.bad_times = 0 AND coalesce(c.conflicts, 0) = 0 AS accepted
  FROM (SELECT run_ts, count(*) AS lines,
               count(*) FILTER (WHERE Timestamp IS NOT NULL AND response_time IS NULL) AS bad_times
        FROM parsed GROUP BY run_ts) g
  LEFT JOIN (SELECT run_ts, count(*) AS conflicts FROM (
               SELECT run_ts FROM long_all
               GROUP BY run_ts, respondentid, timestamp, survey, content, question
               HAVING count(DISTINCT answer) > 1) GROUP BY run_ts) c USING (run_ts)
),
stage AS (SELECT * FROM long_all WHERE run_ts IN (SELECT run_ts FROM gate WHERE accepted)),
new_titles AS (
  SELECT content, min(run_ts) AS first_run FROM stage
  WHERE content NOT IN (SELECT content FROM content) GROUP BY content
),
content_all AS (
  SELECT contentid, content FROM content
  UNION ALL
  SELECT (SELECT coalesce(max(contentid), 0) FROM content) + row_number() OVER (ORDER BY first_run, content),
         content FROM new_titles
),
surveys_all AS (
  SELECT row_number() OVER (ORDER BY min(run_ts), survey) AS surveyid, survey FROM stage GROUP BY survey
),
questions_all AS (
  SELECT survey, row_number() OVER (ORDER BY min(run_ts), survey, question) AS questionid, question,
         CAST(NULL AS VARCHAR) AS questiondescription
  FROM stage GROUP BY survey, question
),
stored AS (
  SELECT s.respondentid, s.timestamp, s.survey, c.contentid, s.question,
         arg_min(s.answer, s.run_ts) AS answer, min(s.run_ts) AS first_run
  FROM stage s JOIN content_all c USING (content)
  GROUP BY s.respondentid, s.timestamp, s.survey, c.contentid, s.question
),
experiences_all AS (
  SELECT row_number() OVER (ORDER BY min(first_run), respondentid, timestamp, survey, contentid) AS experienceid,
         respondentid, timestamp, survey, contentid, min(first_run) AS first_run
  FROM stored GROUP BY respondentid, timestamp, survey, contentid
),
answers_all AS (
  SELECT e.experienceid, q.questionid, s.respondentid, s.timestamp, s.survey, s.contentid, s.question, s.answer,
         s.first_run
  FROM stored s
  JOIN experiences_all e USING (respondentid, timestamp, survey, contentid)
  JOIN questions_all q USING (survey, question)
)
"""

LOAD_SURVEY_SQL = (
    "WITH " + LOAD_CTES_SQL
    + "SELECT experienceid, questionid, respondentid, timestamp, survey, contentid, question, answer FROM answers_all"
)
