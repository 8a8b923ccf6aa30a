"""Main text of web pages through wrappers inferred per site.

A wrapper is a regular expression without alternatives over the elements of a site's pages. It
begins as one page and is aligned with the next: siblings that only one side has become optional,
runs of like siblings become repeated groups, and texts that differ become slots. Each task folds
the pages it reads into one wrapper per site, and those are aligned in turn, some at a time.

Where a site marks its articles, its wrapper tells which marked element holds them, and that
element's text is the main text. Where it marks none, text that is the same on every page belongs to the site, and
text in slots, optional and repeated parts to the page. Menus, forms and other parts that are marked as such never count.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyforge.llm.rows import packed
from surveyforge.session import scratch_table

#: Elements whose content is never text of the page.
HIDDEN = "script|style|template|noscript|textarea|select|svg|iframe|object|title|button|canvas|annotation|video|audio"
#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q s samp small span "
    "strike strong sub sup time tt u var wbr input math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup "
    "mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr param".split())
#: Elements, roles and class or id words that mark what is not part of an article.
ASIDE_TAGS = frozenset("nav footer aside head dialog menu".split())
ASIDE_ROLES = frozenset("navigation contentinfo complementary search banner dialog alert form menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer form login masthead menu nav navbar navigation newsletter notice notices pagination popup promo recommended related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe widget".split())
#: Words that may stand beside those in a name. With any other word, the name tells a topic.
PART_WORDS = frozenset(
    "area articles bar block body bottom box btn button buttons container content header icons inner item items left link links list "
    "main outer page panel post posts right row section site slot text top unit wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_WORDS = frozenset("article post story entry".split())
#: Labels of elements that hold text rather than controls.
PROSE = frozenset("p td article+ main+".split()) | HEADINGS
#: Elements whose header is that of a part, not of the page.
SECTIONS = frozenset("article main section".split())
#: Wrappers describe the outermost elements, this many deep. Text further inside belongs to the last of them.
DEPTH = 64
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|</?[a-z!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


def names_aside(name: str) -> bool:
    """Whether a class or id marks what is no part of an article: ``comment-list`` does, ``search-algorithms`` does not."""
    words = set(re.findall("[a-z]+", name))
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PART_WORDS


@lru_cache(maxsize=4096)
def label(tag: str, attributes: str, in_section: bool = False) -> str:
    """The element's name, with ``-`` if it is marked as no part of an article, ``+`` if as an article.

    Classes and ids of headings tell their topic.
    """
    off, on = tag in ASIDE_TAGS or tag == "header" and not in_section, tag in ("article", "main")
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        words = value.split()
        if name == "hidden":
            off = True
        elif name == "role":
            off, on = off or not ASIDE_ROLES.isdisjoint(words), on or "main" in words or "article" in words
        elif name == "itemprop":
            on = on or "articlebody" in words
        elif name in ("class", "id") and tag not in ("html", "body"):
            words = [w.replace("form", "") for w in words] if tag == "form" else words
            on = on or len(words) == 1 and words[0] in ARTICLE_WORDS
            off = off or tag not in HEADINGS and (any(map(names_aside, words)) or not in_section and value in ("header", "site-header"))
    return tag + ("-" if off else "+" if on else "")


class Element(NamedTuple):
    """An open element, with what holds for the text in it."""

    tag: str
    path: tuple[str, ...]  # labels from the root, at most DEPTH
    aside: bool
    article: bool
    section: bool
    form: int  # number of the form around it, 0 for none


class Block(NamedTuple):
    path: tuple[str, ...]
    aside: bool
    article: bool
    form: int
    text: str


def blocks(html: str) -> list[Block]:
    """The page's blocks of text. A form is a part of it like others if it holds most of the text, as where one spans the whole page."""
    found = list(_blocks(html))
    sizes = Counter()
    for b in found:
        sizes[b.form] += 0 if b.aside else len(b.text)
    frames = {form for form, n in sizes.items() if form and 2 * n > sizes.total()
              and any(b.form == form and not PROSE.isdisjoint(b.path) for b in found)}
    return [b if not b.form or b.form in frames else b._replace(aside=True, path=tuple("form-" if p == "form" else p for p in b.path)) for b in found]


def _blocks(html: str) -> Iterator[Block]:
    stack = [Element("", (), False, False, False, 0)]
    open_: Counter[str] = Counter()
    text: list[str] = []
    held: list[tuple[int, list[str]]] = []  # text before each open inline element that is marked, and the element's depth
    at = forms = 0

    def enter(tag: str, attributes: str) -> None:
        around = stack[-1]
        mark = label(tag, attributes, around.section)
        open_[tag] += 1
        stack.append(Element(
            tag, (*around.path, mark) if len(around.path) < DEPTH else around.path, around.aside or mark[-1] == "-",
            around.article or mark[-1] == "+", around.section or tag in SECTIONS or mark[-1] == "+",
            forms if tag == "form" and not around.form else around.form))

    def block() -> Iterator[Block]:
        whole = " ".join(unescape("".join(text)).split())
        text.clear()
        if whole:
            e = stack[-1]
            yield Block(e.path, e.aside, e.article, e.form, whole)

    def leave(depth: int) -> Iterator[Block]:
        """Close elements until ``depth`` are open. Text before a marked inline element goes on after it."""
        yield from block()
        while len(stack) > depth:
            open_[stack.pop().tag] -= 1
            if held and held[-1][0] == len(stack):
                text.extend(held.pop()[1])
                if len(stack) > depth:
                    yield from block()

    def opened(tag: str) -> int:
        """Depth of the innermost open element of that name, or 0."""
        return next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag) if open_[tag] else 0

    for m in TOKEN.finditer(html):
        text.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            text.append(" " if tag == "br" else "")
            if tag in VOID:
                continue
            inside = opened(tag) if held else 0
            if m[2]:
                if inside:
                    yield from leave(inside)
            elif m[4] and label(tag, m[4], stack[-1].section)[-1] == "-":
                held.append((len(stack), text.copy()))
                text.clear()
                enter(tag, m[4])
            elif inside:  # so that its end does not count for the marked one around it
                enter(tag, m[4])
            continue
        if m[2]:
            if depth := opened(tag):
                yield from leave(depth)
            continue
        yield from block()
        if tag in VOID:
            continue
        depth = len(stack) - 1
        while depth > 1 and stack[depth].tag in INLINE:
            depth -= 1
        last = stack[depth].tag
        if last == "p" or last == tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            yield from leave(depth)
        forms += tag == "form"
        enter(tag, m[4])
    text.append(html[at:])
    yield from leave(1)


# A wrapper node: [label, quantifier, checksums of its texts or None for a slot, characters of text, children].

def page_wrapper(html: str) -> list:
    """The wrapper of a single page."""
    root = ["", "1", [], 0, []]
    open_: list[tuple[str, list]] = [("", root)]
    for path, *_, text in blocks(html):
        depth = 0
        while depth < min(len(path), len(open_) - 1) and open_[depth + 1][0] == path[depth]:
            depth += 1
        if depth == len(path) and depth:  # the same kind of element again
            depth -= 1
        del open_[depth + 1:]
        for part in path[depth:]:
            node = [part, "1", [], 0, []]
            open_[-1][1][4].append(node)
            open_.append((part, node))
        open_[-1][1][2].append(crc32(text.encode("utf-8", "surrogatepass")))
        open_[-1][1][3] += len(text)
    return _folded(root)


def _folded(node: list) -> list:
    """``node`` with runs of like children, or of like groups of children, as one repeated group."""
    children = [_folded(c) for c in node[4]]
    for width in (1, 2, 3):
        i, out = 0, []
        while i < len(children):
            group, i = children[i:i + width], i + width
            again = False
            while len(group) == width and [c[0] for c in children[i:i + width]] == [c[0] for c in group]:
                group, i, again = [aligned(a, b, False) for a, b in zip(group, children[i:i + width], strict=True)], i + width, True
            if again:
                group = [[c[0], "+" if c[1] in "1+" else "*", *c[2:]] for c in group]
            elif width > 1:
                group, i = group[:1], i - width + 1
            out += group
        children = out
    return [*node[:4], children]


def aligned(a: list, b: list, pages: bool = True) -> list:
    """The wrapper of both sides, which are different ``pages`` or like parts of one."""
    quantifier = a[1] if a[1] == b[1] else "*" if {a[1], b[1]} & {"*", "?"} and {a[1], b[1]} & {"*", "+"} else "+" if "+" in a[1] + b[1] else "?"
    out, optional = [], {"1": "?", "+": "*"}
    left, right = [c[0] for c in a[4]], [c[0] for c in b[4]]
    same = [("equal", 0, len(left), 0, len(right))]
    for kind, i, j, k, m in same if left == right else SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [aligned(x, y, pages) for x, y in zip(a[4][i:j], b[4][k:m], strict=True)]
        else:
            out += [[c[0], optional.get(c[1], c[1]), *c[2:]] for c in a[4][i:j] + b[4][k:m]]
    text = (a[2] if a[2] == b[2] else None) if pages else None if None in (a[2], b[2]) else a[2] + b[2]
    return [a[0], quantifier, text, a[3] + b[3], out]


def article_place(wrapper: list) -> list[str]:
    """Labels from the root to the marked element that holds the site's articles; empty if none is marked."""

    def sizes(node: list) -> tuple[int, int]:
        """Characters that change from page to page, and all."""
        if node[0][-1:] == "-":
            return 0, 0
        inner = [sizes(c) for c in node[4]]
        return (node[3] if node[2] is None else 0) + sum(i[0] for i in inner), node[3] + sum(i[1] for i in inner)

    def marked(node: list, path: list[str]) -> Iterator[tuple[tuple[int, int], list[str]]]:
        for child in node[4]:
            if child[0][-1:] == "+":
                yield sizes(child), [*path, child[0]]
            elif child[0][-1:] != "-":
                yield from marked(child, [*path, child[0]])

    return max(marked(wrapper, []), default=((0, 0), []))[1]


def site_texts(wrapper: list) -> list[int]:
    """Checksums of the texts that are the same on every page. None if most text is: such pages are versions of one another."""
    fixed: list[int] = []
    sizes = [0, 0]  # characters that change, and that do not

    def visit(node: list, always: bool) -> None:
        if node[0][-1:] == "-":
            return
        always = always and node[1] in "1+"
        same = always and node[2] is not None
        sizes[same] += node[3]
        if same:
            fixed.extend(node[2])
        for child in node[4]:
            visit(child, always)

    visit(wrapper, True)
    return fixed if sizes[0] > sizes[1] else []


def main_text(html: str, place: list[str], fixed: list[int] = ()) -> str:
    """The blocks in the article's place; if the page has none there, those in any marked article, or all but the site's ``fixed`` texts."""
    every, place = [b for b in blocks(html) if not b.aside], tuple(place)
    inside = [b.text for b in every if place and b.path[:len(place)] == place] or [b.text for b in every if b.article]
    fixed = set(fixed)
    return "\n\n".join(inside or [b.text for b in every if not fixed or crc32(b.text.encode("utf-8", "surrogatepass")) not in fixed])


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text: blocks in page order with an empty line between.

    White space inside a block is one space, and character references are decoded. A null or empty
    page, or one without an article, has an empty text. Pages without a host in their URL count as one
    site. Repeated rows stay. All other columns stay; an own column called ``text`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sites: dict[str, list] = {}
        for batch in batches:
            for site, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if html:
                    page = page_wrapper(html)
                    sites[site] = _folded(aligned(sites[site], page)) if site in sites else page
            if len(sites) > 10_000:
                yield told(sites)
                sites = {}
        yield told(sites)

    def told(sites: dict[str, list]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(sites), pa.string()), pa.array([json.dumps(w) for w in sites.values()], pa.string())],
                               ["site", "wrapper"])

    def join(table: pa.Table) -> pa.Table:
        whole = None
        for text in table["wrapper"].to_pylist():
            whole = _folded(aligned(whole, json.loads(text))) if whole else json.loads(text)
        return pa.table({"site": table["site"][:1], "part": table["part"][:1], "wrapper": pa.array([json.dumps(whole)], pa.string())})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = [json.loads(w) for w in batch["wrapper"].to_pylist()]
            places = [article_place(w) for w in wrappers]
            fixed = [[] if p else site_texts(w) for p, w in zip(places, wrappers, strict=True)]
            yield pa.record_batch([batch["site"], pa.array(places, pa.list_(pa.string())), pa.array(fixed, pa.list_(pa.int64()))], ["site", "place", "fixed"])

    wrappers = scratch_table(pages.select(host.alias("site"), html_col).mapInArrow(infer, "site string, wrapper string").withColumn(
        "part", F.spark_partition_id()))
    parts = (wrappers.agg(F.max("part")).first()[0] or 0) + 1
    joined = False
    while not joined:  # a site that every task has met is joined in steps, about 32 wrappers at a time
        parts = -(-parts // 32)
        wrappers = wrappers.withColumn("part", F.col("part") % parts).groupBy("site", "part").applyInArrow(join, "site string, part int, wrapper string")
        joined = parts == 1
    sites = scratch_table(wrappers.mapInArrow(describe, "site string, place array<string>, fixed array<long>"))

    def texts(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array([main_text(h or "", p or [], f or []) for h, p, f in zip(*(c.to_pylist() for c in columns), strict=True)], pa.string())

    read = F.arrow_udf(texts, "string")
    found = packed(pages, host.alias("host"), F.col(html_col).alias("html")).join(sites, F.col("host") == F.col("site"), "left")
    return found.select(F.col("row").withField("text", read("html", "place", "fixed")).alias("row")).select("row.*")
