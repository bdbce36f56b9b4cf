"""Page texts, near-duplicate embeddings and resolved revisits, on rows made for the test."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from adoptlens.llm import similar_vectors
from adoptlens.llm.main_text import Page, main_text
from adoptlens.llm.revisits import canonical_url, resolve_revisits
from adoptlens.llm.similar_vectors import near_duplicate_vectors
from adoptlens.llm.staging import staged
from pyspark.sql import functions as F

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a="<p>no</p>";</script></head>
<body><header><h1>Site name</h1></header><nav><ul><li><a href=/>Home, sweet, home</a></li></ul></nav>
<div class="cookie-notice">We use cookies, of course, on this site, as you know.</div>
<div id="content"><article><h1>A &amp; B</h1><p>First   paragraph, with <b>bold</b> text,
and <a href=x>a link</a>, too.<p>Second<br>one &eacute;.</p><ul><li>item 1<li>item 2</ul>
<aside>Related, things, here.</aside><form>Name <input></form></article>
<div class="comments"><p>Great, great, great, great, great, great article, thanks, bye.</p></div></div>
<footer>&copy; 2020, all, rights</footer></body></html>"""


def test_article_without_its_surroundings():
    assert Page(PAGE).text() == ("A & B\nFirst paragraph, with bold text, and a link, too.\nSecond one é.\nitem 1\nitem 2")


def test_best_container_and_its_siblings_without_article():
    section = "<section><p>Text {}, with some words, and commas, to count.</p><p>Short.</p></section>"
    links = "<div>" + "<a href=x>one, two, three, four, five, six</a> " * 9 + "</div>"
    html = f"<body><div>{links}<div>{section.format(1)}{section.format(2)}</div></div></body>"
    assert Page(html).text() == "\n".join(f"Text {i}, with some words, and commas, to count.\nShort." for i in (1, 2))


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar">{}</div>', '<div class="sidebar">{}<div class="related"><p>More, to, read.</p></div></div>',
    "<form action=x>{}</form>", '<div id="page-content" class="widget">{}<div id="comments"><p>Nice, thanks.</p></div></div>'])
@pytest.mark.parametrize("tag, name", [("article", "legal"), ("div", "legal-history")])
def test_names_do_not_lose_the_article(page, tag, name):
    article = (f'<{tag}><h2 id="search">Search</h2><p>Text of the article, with words, and commas, to count.</p>'
               f'<section id="related-work"><p class="{name}">Others, too, wrote about this, long ago.</p></section>'
               f'<div class="ad"><p>Buy, now.</p></div></{tag}>')
    assert Page(page.format(article)).text() == ("Search\nText of the article, with words, and commas, to count.\n"
                                                 "Others, too, wrote about this, long ago.")


@pytest.mark.parametrize("html, text", [("", ""), ("only text", "only text"), ("<p>cut off <b", "cut off"),
                                        ("<div>" * 3000 + "deep", "deep"), ("<script>x</script>", "")])
def test_odd_pages(html, text):
    assert Page(html).text() == text


def test_page_table(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, PAGE, "y"), (2, None, PAGE, "y")],
                                  "page_id long, url string, html string, text string")
    got = main_text(pages).orderBy("page_id").collect()
    assert [(r.page_id, r.n_chars) for r in got] == [(1, 0), (2, len(got[1].text)), (2, len(got[1].text))]
    assert main_text(pages.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(150, 24))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.1, 0.2, 0.25)])
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 50, 0)]).astype(np.float32)
    labels = [int(k) for k in np.arange(len(vectors)) % 150 % 3]
    labels[600:] = [0] * 50
    rows = [(int(1000 - i), v.tolist(), label, "own") for i, (v, label) in enumerate(zip(vectors, labels))]
    bad = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0], []]
    rows += [(5000 + i, v, 0, "own") for i, v in enumerate(bad)] + [(6000, vectors[0].tolist(), None, "own")]
    got = near_duplicate_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int, class_id string")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    found = {r.vec_id: r for r in got}
    assert len(got) == len(rows)
    links = sum(found[1000 - i].n_links for i in range(len(vectors)))
    assert 0.97 * (near.sum() - len(near)) <= links <= near.sum() - len(near)
    assert all(found[1000 - i].n_links <= near[i].sum() - 1 for i in range(len(vectors)))
    assert found[1000].n_links >= 50 and found[1000].component_id <= 400
    for key, row in found.items():
        if key >= 5000:
            assert (row.n_links, row.component_id, row.kept) == (0, key, True)


def test_links_count_at_both_ends_and_for_every_length(spark):
    rng = np.random.default_rng(6)
    rows = []
    for pair in range(3000):  # each vector has one neighbour at most
        first = rng.normal(size=32 if pair % 3 else 24)
        second = first + rng.normal(size=len(first)) * np.linalg.norm(first) * 0.36 / len(first) ** 0.5
        rows += [(2 * pair, first.tolist(), 0), (2 * pair + 1, second.tolist(), 0)]
    near = {i // 2 for (i, a, _), (_, b, _) in zip(rows[::2], rows[1::2])
            if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    # So few cells are searched that many links are found from one side only, or not at all.
    links = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, cosine=0.93, recall=0.3).collect()}
    found = {pair for pair in range(3000) if links[2 * pair][0]}
    assert found <= near and 0.3 * len(near) < len(found) < len(near)
    assert {pair % 3 == 0 for pair in found} == {True, False}
    for pair in range(3000):
        expected = [(1, 2 * pair)] * 2 if pair in found else [(0, 2 * pair), (0, 2 * pair + 1)]
        assert [links[2 * pair], links[2 * pair + 1]] == expected


def test_single_precision_is_kept_and_links_as_double_precision_does(spark, monkeypatch):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, 8))
    vectors = np.concatenate([centres, centres + rng.normal(size=centres.shape) * 0.2]).astype(np.float32)
    rows = [(i, v.tolist(), i % 40 % 2) for i, v in enumerate(vectors)]
    rows += [rows[0], (100, [0.0, *[1.0] * 7], 0), (101, [-0.0, *[1.0] * 7], 0), (102, None, 0), (103, [None] * 8, 0),
             (104, [float("nan")] * 8, 0), (None, vectors[1].tolist(), 1), (105, vectors[1].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    kinds = set()

    def watched(frame, name):
        kinds.update(kind for column, kind in frame.dtypes if column == "embedding")
        return staged(frame, name)

    monkeypatch.setattr(similar_vectors, "staged", watched)
    got = []
    for kind in ("array<float>", "array<double>"):
        kinds.clear()
        found = near_duplicate_vectors(table.withColumn("embedding", F.col("embedding").cast(kind))).collect()
        assert kinds == {kind} and len(found) == len(rows)
        got.append(sorted(map(str, found)))
    assert got[0] == got[1] and any("n_links=2" in row for row in got[0])


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(empty).count() == 0


@pytest.mark.parametrize("one, other", [
    ("http://www.Site.com:80/a/?b=2&a=1#top", "https://site.com/a?a=1&b=2&utm_source=mail"), ("site.com/", "HTTP://SITE.com")])
def test_addresses_of_one_resource(spark, one, other):
    a, b = (spark.createDataFrame([(u,)], "u string").select(canonical_url(F.col("u"))).first()[0] for u in (one, other))
    assert a == b and a


def test_revisits_against_a_plain_search(spark):
    rng = np.random.default_rng(8)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        url = "http://hot.example/" if i % 3 else f"http://site{int(rng.integers(30))}.example/p"
        full = bool(rng.random() < 0.4)
        headers = [{"ETag": str(rng.integers(3)), "X-Own": str(i), "Content-Length": str(i)},
                   {"Last-Modified": str(rng.integers(2))}, None][int(rng.integers(3))]
        rows.append((i, url if i % 50 else None, start + dt.timedelta(minutes=int(rng.integers(900))),
                     "response" if full else "revisit", 200 if full and i % 7 else 304, headers, f"body {i}" if full else None, i))
    rows.append((9999, "http://hot.example/", None, "revisit", 304, {}, None, 0))
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, type string, status int, "
                                          "headers map<string,string>, payload string, source_id int")
    got = {r.record_id: r for r in resolve_revisits(records).collect()}
    sources = defaultdict(list)
    for r in rows:
        if r[3] == "response" and r[4] == 200 and r[1]:
            sources[r[1]].append((r[2], r[0], r[5] or {}, r[6]))
    assert len(got) == sum(r[3] == "revisit" for r in rows)
    for key, url, at, kind, _, headers, *_ in rows:
        if kind != "revisit":
            continue
        headers = headers or {}
        found = max((s for s in sources[url] if at and s[0] < at), key=lambda s: s[:2], default=None)
        outcome, row = "missing", got[key]
        if found:
            both = [(headers[n], found[2][n]) for n in ("ETag", "Last-Modified") if n in headers and n in found[2]]
            outcome = "unchecked" if not both else "resolved" if both[0][0] == both[0][1] else "changed"
            assert row.source_id == found[1]
        assert row.outcome == outcome
        if outcome == "resolved":
            merged = {n.lower(): v for n, v in (found[2] | {n: v for n, v in headers.items() if n != "Content-Length"}).items()}
            assert (row.payload, row.headers, row.status) == (found[3], merged, 200)
    assert resolve_revisits(records.limit(0)).count() == 0
