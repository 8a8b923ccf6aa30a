"""Columns of the caller's table stay as they are, whatever their names. The texts are made up."""

from llm_rows import Writer

from surveyforge.llm.jaccard_join import without_near_duplicates
from surveyforge.llm.mixing import mix
from surveyforge.llm.passages import repeated_passages, without_passages


def documents(spark, texts, names):
    return spark.createDataFrame([(i, t, *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)], ["doc_id", "text", *names])


def test_mixing_keeps_own_columns(spark):
    names = ["mark", "end", "whole", "times", "level_0", "tokens", "row", "source"]
    docs = documents(spark, ["a b c", "d e f", None, ""], names)
    got = mix(docs, {"source": "source"}, {}, epochs=1).collect()
    assert {tuple(r)[:-1] for r in got} >= {tuple(r) for r in docs.where("text <> ''").collect()}
    assert got[0].epoch == 1 and set(got[0].asDict()) == {*docs.columns, "epoch"}


def test_filters_keep_own_columns(spark):
    writer = Writer(4)
    shared = writer.text(80)
    texts = [shared + " " + writer.text(20), writer.text(90), writer.text(30) + " " + shared, None, ""]
    docs = documents(spark, texts, ["spans", "kept", "left", "own_text", "kept_id", "own_mark", "row"])
    cut = {r.doc_id: r for r in without_passages(docs, repeated_passages(docs)).collect()}
    assert {i: r.text for i, r in cut.items()} == {**dict(enumerate(texts)), 2: texts[2][:299]}
    assert all(tuple(cut[r.doc_id])[2:] == tuple(r)[2:] for r in docs.collect())
    twice = docs.union(docs.selectExpr("doc_id + 10", *docs.columns[1:]))
    kept = sorted(without_near_duplicates(twice).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in kept if r.text] == [0, 1, 2]
    assert all(r in set(twice.collect()) for r in kept)
