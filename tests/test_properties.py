"""Checks against brute-force versions and stated error bounds."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import review_reference as ref
from helpers import data_dir
from surveyforge.operators.keys import assign_ids
from surveyforge.plans.survey_load import UPLOAD, load_state, load_survey_rows
from surveyforge.plans.warehouse import SurveyWarehouse
from surveyforge.sources.landing import run_folder
from surveyforge.queries import marts as qm
from surveyforge.queries import reviews as qr
from surveyforge.queries import survey as qs


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= math.floor((q - 0.01) * n) and above >= math.floor((1 - q - 0.01) * n)


def test_enjoyment_quantiles_within_rank_error(spark, tables):
    fact = qm.fact_experience(spark, tables).where(F.col("enjoyment").isNotNull())
    values = defaultdict(list)
    for r in fact.select("content_id", "enjoyment").collect():
        values[r.content_id].append(r.enjoyment)
    rows = qm.approx_enjoyment_quantiles(spark, tables).collect()
    assert {r.content_id for r in rows} == set(values)
    for r in rows:
        assert r.n == len(values[r.content_id])
        assert _rank_ok(values[r.content_id], r.p50, 0.5)
        assert _rank_ok(values[r.content_id], r.p90, 0.9)


def test_vote_quantiles_within_rank_error(spark, tables):
    votes = defaultdict(list)
    for r in qr.distinct_store_reviews(spark, tables).select("language", "votes_up").collect():
        votes[r.language].append(r.votes_up)
    for r in qr.approx_review_vote_quantiles(spark, tables).collect():
        vals = [v for v in votes[r.language] if v is not None]
        assert r.n == len(votes[r.language])
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p99, 0.99)


def test_distinct_respondents_within_error(spark, tables):
    exact = defaultdict(set)
    for r in qs.merge_experiences(spark, tables).select("contentid", "respondentid").collect():
        exact[r.contentid].add(r.respondentid)
    rows = qm.approx_distinct_respondents(spark, tables).collect()
    assert {r.contentid for r in rows} == set(exact)
    for r in rows:
        n = len(exact[r.contentid])
        assert abs(r.respondents_est - n) <= max(2, 0.05 * n)


def test_company_components_match_union_find(spark, tables):
    profile = qr.latest_critic_profile(spark, tables).select("id", "name", "companies").collect()
    parent = {(r.id, r.name): (r.id, r.name) for r in profile}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in profile:
        for c in r.companies or []:
            if c is None:
                continue
            if c in owner:
                parent[find((r.id, r.name))] = find(owner[c])
            else:
                owner[c] = (r.id, r.name)
    groups = defaultdict(list)
    for k in parent:
        groups[find(k)].append(k)
    expected = {k: (min(m[0] for m in members), len(members)) for members in groups.values() for k in members}
    got = {(r.id, r.name): (r.component, r.size) for r in qr.company_title_components(spark, tables).collect()}
    assert got == expected


def test_critic_score_changes_match_python(spark, tables):
    info, _, _, _ = ref.histories(tables)
    kept = {}
    for r in info:
        k = (r[0], r[1], r[-2])
        if k not in kept or r[-1] > kept[k][-1]:
            kept[k] = r
    by_title = defaultdict(list)
    for (i, n, d), r in kept.items():
        by_title[(i, n)].append((d, r[4], r[6]))
    expected = set()
    for (i, n), rows in by_title.items():
        rows.sort()
        for prev, cur in zip(rows, rows[1:]):
            if prev[1] != cur[1] or prev[2] != cur[2]:
                expected.add((i, n, cur[0], prev[1], cur[1], prev[2], cur[2]))
    got = {tuple(r) for r in qr.critic_score_changes(spark, tables).collect()}
    assert got == expected


def _parse_brace(text):
    """Read a brace literal: quoted labels with backslash escapes, unquoted NULL as null."""
    if text is None:
        return None
    inner, out, i = text[1:-1], [], 0
    if inner == "":
        return []
    while i <= len(inner):
        if i < len(inner) and inner[i] == '"':
            i, buf = i + 1, []
            while inner[i] != '"':
                if inner[i] == "\\":
                    i += 1
                buf.append(inner[i])
                i += 1
            out.append("".join(buf))
            i += 2
        else:
            j = inner.find(",", i)
            j = len(inner) if j < 0 else j
            token = inner[i:j]
            out.append(None if token.upper() == "NULL" else token)
            i = j + 1
    return out


def test_flat_export_reads_back_as_lists(spark, tables):
    flat = {(r.id, r.name, r.insertion_date, r.companies, r.genres)
            for r in qr.critic_info_flat_export(spark, tables).collect()}
    hist = qr.critic_info_history(spark, tables).collect()
    expected = {(r.id, r.name, r.insertion_date, tuple(r.companies) if r.companies is not None else None,
                 tuple(r.genres) if r.genres is not None else None) for r in hist}
    got = {(i, n, d, None if c is None else tuple(_parse_brace(c)), None if g is None else tuple(_parse_brace(g)))
           for i, n, d, c, g in flat}
    assert got == expected


def test_assign_ids_ranks_across_partitions(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    few = assign_ids(df, ["g", "k"], "rid").collect()
    many = assign_ids(df.repartition(7), ["g", "k"], "rid", start=10, partitions=5).collect()
    expected = {(g, k): i + 1 for i, (g, k) in enumerate(sorted((r.g, r.k) for r in df.collect()))}
    assert {(r.g, r.k): r.rid for r in few} == expected
    assert {(r.g, r.k): r.rid for r in many} == {k: v + 10 for k, v in expected.items()}


def test_incremental_loader_matches_closed_form_and_resumes(spark, scratch_dir):
    tables = data_dir("sf0.001")
    wide = spark.read.parquet(os.path.join(tables, "survey_export.parquet"))
    runs = sorted(r[0] for r in wide.select(UPLOAD).distinct().collect())[:5]
    wide = wide.where(F.col(UPLOAD) <= F.lit(runs[-1].isoformat(sep=" ")).cast("timestamp_ntz"))
    wh = SurveyWarehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.initialise(spark.read.parquet(os.path.join(tables, "content.parquet")))
    for run in runs[:3]:
        wh.load_upload(wide.where(F.col(UPLOAD) == F.lit(run.isoformat(sep=" ")).cast("timestamp_ntz")), run)
    # A fresh handle on the same folder resumes: loaded uploads are skipped, the rest are merged.
    again = SurveyWarehouse(spark, os.path.join(scratch_dir, "wh"))
    for run in runs:
        again.load_upload(wide.where(F.col(UPLOAD) == F.lit(run.isoformat(sep=" ")).cast("timestamp_ntz")), run)
    assert set(again.committed()) >= {run_folder(r) for r in runs[:3]}
    got = sorted(tuple(r) for r in again.stored_answers().collect())
    closed = load_state(wide, spark.read.parquet(os.path.join(tables, "content.parquet")))
    expected = sorted(tuple(r) for r in load_survey_rows(closed).collect())
    assert got == expected


def test_csv_landing_loads_like_the_closed_form(spark, scratch_dir):
    from surveyforge.plans.warehouse import load_landing
    from surveyforge.sources.landing import write_csv

    tables = data_dir("sf0.001")
    wide = spark.read.parquet(os.path.join(tables, "survey_export.parquet"))
    runs = sorted(r[0] for r in wide.select(UPLOAD).distinct().collect())[:3]
    landing = os.path.join(scratch_dir, "landing")
    for run in runs:
        upload = wide.where(F.col(UPLOAD) == F.lit(run.isoformat(sep=" ")).cast("timestamp_ntz")).drop(UPLOAD)
        write_csv(upload.coalesce(1), os.path.join(landing, "run=" + run_folder(run)))
    content = spark.read.parquet(os.path.join(tables, "content.parquet"))
    done = load_landing(spark, landing, os.path.join(scratch_dir, "wh"), content)
    assert [ok for _, ok in done] == [True] * len(runs)
    got = sorted(tuple(r) for r in SurveyWarehouse(spark, os.path.join(scratch_dir, "wh")).stored_answers().collect())
    subset = wide.where(F.col(UPLOAD) <= F.lit(runs[-1].isoformat(sep=" ")).cast("timestamp_ntz"))
    expected = sorted(tuple(r) for r in load_survey_rows(load_state(subset, content)).collect())
    assert got == expected
