"""Plain-Python reference for the review histories, used to check the Spark plans row by row.

Documents are parsed with ``json`` keeping every number's source text, so the
comparison also checks that Spark keeps JSON scalars as their text.
"""

import json
from datetime import datetime, timedelta

import duckdb


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def _load(s):
    return json.loads(s, parse_float=str, parse_int=str)


def _labels(items):
    if items is None:
        return None
    if all(isinstance(e, dict) and "name" in e for e in items):
        return tuple(_text(e["name"]) for e in items)
    return tuple(_text(e.get("description")) if isinstance(e, dict) else None for e in items)


def files(tables_dir):
    con = duckdb.connect()
    return con.execute(
        f"SELECT path, run_ts, landed_at, body FROM read_parquet('{tables_dir}/review_files.parquet') "
        "WHERE body IS NOT NULL"
    ).fetchall()


def histories(tables_dir):
    info, reviews, store, players = [], [], [], []
    for path, run_ts, _landed, body in files(tables_dir):
        d = _load(body)
        did, name = int(d["id"]), d["name"]
        oc = d.get("oc_info")
        if isinstance(oc, dict):
            info.append((did, name, *[_text(oc.get(k)) for k in (
                "percentRecommended", "numReviews", "medianScore", "topCriticScore", "tier", "description")],
                _labels(oc.get("Companies")), _labels(oc.get("Genres")), run_ts, path))
        ocr = d.get("oc_reviews")
        elems = [ocr] if isinstance(ocr, dict) else (ocr or [])
        for e in elems:
            reviews.append((did, name, *[_text(e.get(k)) for k in (
                "score", "language", "publishedDate", "snippet", "externalUrl")], run_ts, path))
        si = d.get("steam_info")
        if isinstance(si, dict) and si:
            data = (next(iter(si.values())) or {}).get("data") or {}
            store.append((did, name, _text(data.get("short_description")), _labels(data.get("categories")),
                          _labels(data.get("genres")), run_ts, path))
        for r in ((d.get("steam_reviews") or {}).get("reviews") or []):
            players.append((did, name, *[_text(r.get(k)) for k in (
                "language", "review", "voted_up", "votes_up", "votes_funny", "timestamp_created",
                "timestamp_updated")], run_ts, path, _text(r.get("recommendationid"))))
    return info, reviews, store, players


def latest(rows, key_len=2, date_idx=-2, path_idx=-1):
    best = {}
    for r in rows:
        k = r[:key_len]
        if k not in best or (r[date_idx], r[path_idx]) > (best[k][date_idx], best[k][path_idx]):
            best[k] = r
    return list(best.values())


def distinct_reviews(players):
    by_key = {}
    for r in players:
        by_key.setdefault((r[0], r[-1]), []).append(r)
    out = []
    for (did, rid), rs in by_key.items():
        top = max(rs, key=lambda r: (r[9], r[10]))
        runs = {r[9] for r in rs}
        created = datetime(1970, 1, 1) + timedelta(seconds=int(top[7])) if top[7] is not None else None
        vu = {"true": True, "false": False}.get(top[4])
        out.append((did, rid, top[2], top[3], vu, None if top[5] is None else int(top[5]),
                    None if top[6] is None else int(top[6]), created, min(runs), max(runs), len(runs)))
    return out
