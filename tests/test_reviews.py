"""Review histories and profiles against a plain-Python reference of the same rules."""

from datetime import datetime, timedelta

import pytest

import review_reference as ref
from helpers import assert_same_rows, data_dir
from surveyforge.queries import reviews as q
from surveyforge.queries import survey as qs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    tables = data_dir(request.param)
    return tables, ref.histories(tables)


def _drop_id(df):
    return df.drop(df.columns[0])


def test_critic_info_history(spark, case):
    tables, (info, _, _, _) = case
    df = q.critic_info_history(spark, tables)
    assert df.select(df.columns[0]).distinct().count() == df.count()
    assert_same_rows(_drop_id(df), df.columns[1:], [r[:-1] for r in info])


def test_critic_reviews_history(spark, case):
    tables, (_, reviews, _, _) = case
    df = q.critic_reviews_history(spark, tables)
    assert df.select(df.columns[0]).distinct().count() == df.count()
    assert_same_rows(_drop_id(df), df.columns[1:], [r[:-1] for r in reviews])


def test_store_info_history(spark, case):
    tables, (_, _, store, _) = case
    df = q.store_info_history(spark, tables)
    assert_same_rows(_drop_id(df), df.columns[1:], [r[:-1] for r in store])


def test_store_reviews_history(spark, case):
    tables, (_, _, _, players) = case
    df = q.store_reviews_history(spark, tables)
    assert df.select(df.columns[0]).distinct().count() == df.count()
    assert_same_rows(_drop_id(df), df.columns[1:], [r[:-2] for r in players])


def test_latest_profiles_and_dim_content(spark, case):
    tables, (info, _, store, _) = case
    critic = ref.latest(info)
    shop = ref.latest(store)
    assert_same_rows(q.latest_critic_profile(spark, tables), ["id", "name", *q.reviews.CRITIC_PROFILE_COLS], [r[:-1] for r in critic])
    assert_same_rows(q.latest_store_profile(spark, tables), ["id", "name", *q.reviews.STORE_PROFILE_COLS],
                     [r[:-1] for r in shop])
    c = {r[:2]: r for r in critic}
    expected = []
    for s in shop:
        if s[:2] in c:
            k = c[s[:2]]
            expected.append((s[0], s[1], s[2], s[3], s[4], k[3], k[4], k[6], k[2], k[5], k[8], k[9]))
    assert_same_rows(q.dim_content(spark, tables), q.dim_content(spark, tables).columns, expected)


def test_distinct_store_reviews(spark, case):
    tables, (_, _, _, players) = case
    df = q.distinct_store_reviews(spark, tables)
    assert_same_rows(df, df.columns, ref.distinct_reviews(players))


def test_refresh_worklist_rules(spark, case):
    tables, (info, reviews, store, players) = case
    as_of = q.AS_OF
    titles = {(r.contentid, r.content) for r in qs.merge_content(spark, tables).collect()}
    last = {}
    for feed, rows in (("i", info), ("r", reviews), ("s", store), ("p", [p[:-1] for p in players])):
        for r in rows:
            k = (feed, r[0], r[1])
            last[k] = max(last.get(k, r[-2]), r[-2])
    expected = []
    for cid, content in titles:
        loads = [last.get((f, cid, content)) for f in "irsp"]
        present = [x for x in loads if x is not None]
        if not present or any(as_of - x >= timedelta(days=11) for x in present):
            expected.append((cid, content))
    assert_same_rows(q.refresh_worklist(spark, tables), ["contentid", "content"], expected)
    export = q.worklist_export(spark, tables)
    assert_same_rows(export, ["id", "name", "run_time"], [(a, b, "2024-06-30T00:00:00") for a, b in expected])


def test_age_days_sign_and_truncation(spark):
    from pyspark.sql import functions as F

    from surveyforge.functions.text import age_days, ntz_literal

    as_of = datetime(2024, 5, 20)
    rows = [(datetime(2024, 5, 10),), (datetime(2024, 5, 9, 0, 0, 1),), (datetime(2024, 5, 9),), (datetime(2024, 3, 1),)]
    df = spark.createDataFrame([(r[0].isoformat(sep=" "),) for r in rows], "t string")
    got = [r[0] for r in df.select(age_days(F.col("t").cast("timestamp_ntz"), ntz_literal(as_of))).collect()]
    assert got == [-10, -10, -11, -80]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["landing_manifest", "run_batch_scan", "review_run_summary", "orphan_review_titles"])
def test_reports_match_reference_sql(spark, folder, name):
    from helpers import duckdb_rows

    tables = data_dir(folder)
    cols, rows = duckdb_rows(tables, getattr(q, name.upper() + "_SQL"))
    assert_same_rows(getattr(q, name)(spark, tables), cols, rows)
