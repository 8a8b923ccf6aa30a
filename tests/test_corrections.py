"""Merged titles, erased respondents and recovered uploads on made-up survey lines."""

from datetime import datetime
from hashlib import sha256

from surveyforge.plans import corrections
from surveyforge.plans.survey_load import StoredSurvey, load_state, merge_uploads

RUNS = [datetime(2024, 5, 6), datetime(2024, 5, 13), datetime(2024, 5, 20)]
AT = "2024-05-01T10:00:00Z"


def uploads(spark, rows):
    return spark.createDataFrame(rows, "RespondentID string, Timestamp string, Content string, Survey string, Q1 string, `Q 2` string, run_ts timestamp_ntz")


def titles(spark, *rows):
    return spark.createDataFrame(list(rows), "contentid long, content string")


def stored(state):
    return StoredSurvey(state.content, state.surveys, state.questions, state.experiences, state.answers)


def test_titles_in_several_spellings_become_one(spark):
    state = load_state(uploads(spark, [
        ("R1", AT, "Alpha  Two", "S", "a", None, RUNS[0]), ("R1", AT, "ALPHA two", "S", "b", "c", RUNS[1]),
        ("R2", AT, "ALPHA two", "S", "d", None, RUNS[1]), ("R2", AT, "Beta", "S", "e", None, RUNS[1])]), titles(spark))
    ids = {r.content: r.contentid for r in state.content.collect()}
    merged, counts = corrections.merge_titles(state)
    first = ids["Alpha  Two"]
    assert {r.content: r.contentid for r in merged.content.collect()} == {"Alpha  Two": first, "Beta": ids["Beta"]}
    assert sorted((r.contentid, r.merged) for r in counts.collect()) == sorted([(first, 2), (first, 1), (ids["Beta"], 1)])
    held = sorted((r.respondentid, r.contentid, r.content, r.question, r.answer) for r in merged.answers.collect())
    assert held == sorted([("R1", first, "Alpha  Two", "Q1", "a"), ("R1", first, "Alpha  Two", "Q 2", "c"),
                           ("R2", first, "Alpha  Two", "Q1", "d"), ("R2", ids["Beta"], "Beta", "Q1", "e")])
    again, counts = corrections.merge_titles(merged)
    assert sorted(again.answers.collect()) == sorted(merged.answers.collect())
    assert {r.merged for r in counts.collect()} == {1}

    later = uploads(spark, [("R3", AT, "alpha TWO ", "S", "x", None, RUNS[2]), ("R3", AT, None, "S", "x", None, RUNS[2]),
                            ("R3", AT, "Gamma", "S", "x", None, RUNS[2])])
    later = corrections.under_canonical_titles(later, merged.content)
    added = merge_uploads(later, stored(merged))
    assert [r.content for r in added.content.collect()] == ["Gamma"]
    assert sorted(r.content for r in added.experiences.collect()) == ["Alpha  Two", "Gamma"]


def test_erased_respondents_leave_no_row(spark, scratch_dir):
    lines = uploads(spark, [("R1", AT, "A", "S", "a", "b", RUNS[0])] * 2 + [
        ("R2", AT, "A", "S", "a", None, RUNS[0]), (None, AT, "A", "S", "a", None, RUNS[0]), ("R1", "?", "A", "S", "a", None, RUNS[1])])
    state = load_state(lines, titles(spark))
    marts = state.experiences.select("experienceid")
    tables = {"experience": state.experiences, "surveyanswers": state.answers, "fact_experience": marts,
              "dim_respondents": marts.withColumnRenamed("experienceid", "id")}
    gone = spark.createDataFrame([("R1",), ("R1",), ("R9",), (None,)], "respondentid string")
    account = {r.respondent_hash: tuple(r)[1:] for r in corrections.erase_respondents(lines, tables, gone, scratch_dir + "/kept").collect()}
    assert account == {sha256(b"R1").hexdigest(): (3, 1, 2, 1), sha256(b"R9").hexdigest(): (0, 0, 0, 0)}
    left = {name: spark.read.parquet(f"{scratch_dir}/kept/{name}") for name in (*tables, "survey_export", "erased_respondents")}
    assert {r.respondentid for r in left["experience"].collect()} == {"R2"}
    assert [left[name].count() for name in ("surveyanswers", "fact_experience", "dim_respondents")] == [1, 1, 1]
    assert sorted(str(r.RespondentID) for r in left["survey_export"].collect()) == ["None", "R2"]
    replay = corrections.without_respondents(lines, left["erased_respondents"])
    assert {r.RespondentID for r in replay.collect()} == {"R2", None}


def test_rejected_uploads_give_what_is_clear(spark):
    lines = uploads(spark, [
        ("R1", AT, "A", "S", "later", None, RUNS[2]),
        ("R1", AT, "A", "S", "first", "new", RUNS[0]), ("R2", "yesterday", "B", "S", "x", "x", RUNS[0]),
        ("R3", AT, "A", "S", "x", "same", RUNS[0]), ("R3", AT, "A", "S", "y", "same", RUNS[0]), ("R3", AT, "A", "S", None, None, RUNS[0]),
        ("R4", AT, "C", "S", "x", None, RUNS[1]), ("R4", AT, "C", "S", "y", None, RUNS[1])])
    state = load_state(lines, titles(spark, (7, "A")))
    assert state.answers.count() == 1
    found = corrections.recover_uploads(lines, state)
    assert sorted((r.respondentid, r.contentid, r.question, r.answer, r.first_run, r.experienceid) for r in found.added.answers.collect()) == [
        ("R1", 7, "Q 2", "new", RUNS[0], 1), ("R3", 7, "Q 2", "same", RUNS[0], 2)]
    assert not found.added.content.collect()
    assert sorted((r.respondentid, str(r.question), r.reason) for r in found.quarantine.collect()) == [
        ("R2", "None", "unreadable time"), ("R3", "Q1", "several answers"), ("R4", "Q1", "several answers")]
    after = StoredSurvey(state.content, state.surveys, *[getattr(state, t).unionByName(getattr(found.added, t)) for t in ("questions", "experiences", "answers")])
    state.content, state.questions, state.experiences, state.answers = after.content, after.questions, after.experiences, after.answers
    assert not corrections.recover_uploads(lines, state).added.answers.collect()
