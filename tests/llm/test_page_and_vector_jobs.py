"""Web archives, page texts and embeddings on made-up rows."""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np

from surveyforge.llm.grid_links import vector_links
from surveyforge.llm.hash_search import block_of, nearest
from surveyforge.llm.page_text import extract_text, main_text
from surveyforge.llm.warc import read_archive, write_archive


def test_archive_round_trip_with_records_inside_payloads(spark):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:2>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    long = "x" * 200
    pages = [(1, "http://a/\nb", inner * 300), (2, None, long), (3, "u", long), (4, "u", "é"), (5, "u", None), (6, "u", "é"), (7, "u", "WARC/1.0\r\n")]
    path = os.path.join(tempfile.mkdtemp(prefix="surveyforge-run-"), "archive")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        got = {r.record_id: r for r in read_archive(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert set(got) == {f"urn:page:{p[0]}" for p in pages}
    for i, _, html in pages:
        r, payload = got[f"urn:page:{i}"], (html or "").encode()
        assert r.payload_digest == hashlib.sha256(payload).hexdigest()
        if i == 3:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:2", None)
        else:
            assert (r.record_type, bytes(r.payload), r.payload_bytes) == ("response", payload, len(payload))


def test_page_texts(spark):
    marked = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav>menu</nav><div class='cookie-notice'>ok?</div>"
              "<article><h1>A &amp; B</h1><p>one\n two<br>three<p>four <b>five</b></article><div id=comments><p>nice</p></div><footer>f</footer>")
    plain = "<body><div class=top-menu>m{0}</div><div><div><p>first {0}</p><p>second {0}</p></div></div><form>name</form></body>"
    pages = [(1, "http://a.example/1", marked), (2, "http://b.example/1", plain.format(1)), (3, "http://b.example/2", plain.format(2)),
             (4, None, None), (5, "http://a.example/2", ""), (6, "http://c.example", "<p>alone")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\n\none two three\n\nfour five", 2: "first 1\n\nsecond 1", 3: "first 2\n\nsecond 2", 4: "", 5: "", 6: "alone"}
    assert not extract_text(spark.createDataFrame([], "url string, html string")).collect()


def test_text_after_marked_inline_elements_and_in_headings_stays():
    page = """<body><nav>Menu</nav><article class="post category-social"><h2 id="related-work">Related work</h2>
        <p>One <a class="share" href="#"><b>Share</b></a>two <span id="comment-3">x<span>y</span>z</span>three<p>Four <a class="share">Share
        <p>Five<img class="social"> six</article><article class="comment">Reply</article></body>"""
    assert main_text(page, []).split("\n\n") == ["Related work", "One two three", "Four", "Five six"]


def test_a_listed_word_in_a_name_does_not_drop_a_topic():
    page = """<body><article><section id="search-algorithms"><p>One</section><div class="related-work">Two</div><p>If <math><mi>x</mi><mo>=</mo>
        <mn>1</mn></math> holds<div class="ad-slot-2">Buy</div><ol class="comment-list"><li>Nice</ol><div title="hidden class">Three</div></article>"""
    assert main_text(page, []).split("\n\n") == ["One", "Two", "If x= 1 holds", "Three"]


def test_forms_and_headers():
    around = "<body><form id=form1 action=x><header><h1>Site</h1></header><div><h2>Title</h2><p>Text {0}</p></div><div class=footer>f</div></form></body>"
    assert main_text(around.format("long enough"), []) == "Title\n\nText long enough"
    assert main_text("<nav>Home</nav><form><label>Name</label></form>", []) == ""
    assert main_text("<main><header><h1>Title</h1></header><p>Text<form><p>Your mail</form></main>", []) == "Title\n\nText"


def test_deeply_nested_page(spark):
    depth = 10_000
    page = "".join(f"<div>{i} " for i in range(depth)) + "<nav>menu</nav>end" + "</div>" * depth
    row, = extract_text(spark.createDataFrame([("u", page)], "url string, html string")).collect()
    assert row.text.split("\n\n") == [*map(str, range(depth)), "end"]


def test_text_of_the_site_goes_where_no_article_is_marked(spark):
    page = "<body><div><a>Home</a></div><ul><li>News<li>About us</ul><h1>Title {0}</h1><div><p>Some text on {0}</p>{1}</div><div>All rights</div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(f"topic number {i}", "<p>More</p>" * (i % 3))) for i in range(40)]
    rows += [(100 + i, f"http://b.example/{i}", f"<p>The same long text in both versions</p><p>Version {i}</p>") for i in range(2)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(40)
    got = {r.page_id: r.text.split("\n\n") for r in extract_text(table).collect()}
    assert all(got[i] == [f"Title topic number {i}", f"Some text on topic number {i}", *["More"] * (i % 3)] for i in range(40))
    assert [got[100 + i] for i in range(2)] == [["The same long text in both versions", f"Version {i}"] for i in range(2)]


def test_own_columns_of_pages_stay(spark):
    names = ["place", "fixed", "site", "host", "row", "part", "text"]
    table = spark.createDataFrame([("u", "<p>a", *names)], ["url", "html", *names])
    got, = extract_text(table).collect()
    assert tuple(got) == ("u", "<p>a", *names[:-1], "a")


def vectors():
    random = np.random.default_rng(7)
    far = random.standard_normal((900, 24))
    near = far[0] + 0.25 * random.standard_normal((300, 24))
    v = np.concatenate([far, near, far[:40]])
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [nan] + [1.0] * 23, [inf] + [1.0] * 23]
    return v / np.linalg.norm(v, axis=1)[:, None], rows + [(5000 + 50 * i, x) for i, x in enumerate(odd)]


def test_vector_links_match_comparing_all(spark):
    v, rows = vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    near = v @ v.T >= 0.9
    got = {r.vec_id: r for r in vector_links(table).collect()}
    assert len(got) == len(rows)
    assert sum(r.n_links for r in got.values()) >= 0.99 * (near.sum() - len(v))
    assert all(got[i].n_links <= near[i].sum() - 1 for i in range(len(v)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in rows[len(v):])
    assert not vector_links(table.limit(0)).collect()


def test_nearest_vectors(spark):
    v, rows = vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): r for r in nearest(table, every=50).collect()}
    queries, hits = range(0, len(v), 50), 0
    for q in queries:
        scores = v @ v[q]
        scores[q] = -2
        best = np.lexsort((np.arange(len(v)), -scores))[:5]
        found = [got[q, k] for k in range(1, 6)]
        hits += len(set(best.tolist()) & {r.vec_id for r in found})
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in found)
    assert hits >= 0.9 * 5 * len(queries) and len(got) == 5 * len(queries)
    assert len(nearest(table.where("vec_id in (0, 1, 2)"), every=50).collect()) == 2
    assert not nearest(table.limit(0), every=50).collect()


def test_copies_of_a_vector_spread_over_all_blocks(spark):
    rows = spark.range(4000).selectExpr("id", "if(id % 3 = 0, 7, xxhash64(id)) AS node")
    sizes = [r["count"] for r in rows.groupBy(block_of(8)).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 600
