"""Page and embedding operators on small rows made up here, odd ones included, and against brute force."""

from __future__ import annotations

from itertools import product
from time import perf_counter

import numpy as np
import pytest

from innkeep.llm import embedding_dedup, html_extraction, queries, url_filter
from innkeep.llm.graph import components

#: Made-up pages of one host, with what surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body class="ad-free">
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="main"><h1>{title}</h1><p>One &amp;amp; <b>bo</b>ld<br>line<p>{text}<script>x="</p><p>no"</script>
<form>Sign up <input></form><section id="comments"><p>First!</p></section></div>
<aside>See also</aside><footer>&copy; us</footer></body></html>"""


def test_article_text(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(title=f"T{i}", text=f"tail {i} " * 9), "x") for i in range(6)]
    rows += [(10, "http://b.example/", None, "x"), (11, None, "", "x"), (12, "no url", "just < text & more", "x"),
             (12, "no url", "just < text & more", "x"), (13, "http://c.example", "<article>a<p>b</article>c<!-- d", "x")]
    found = html_extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, TEXT string"))
    assert [c.lower() for c in found.columns].count("text") == 1
    text = {r.page_id: r.text for r in found.collect()}
    for i in range(6):
        assert text[i] == f"T{i}\nOne &amp; bold line\n" + " ".join([f"tail {i}"] * 9)
    assert text[10] == text[11] == "" and text[12] == "just < text & more" and text[13] == "a\nb"
    assert html_extraction.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def texts_of(spark, bodies: list[str]) -> list[str]:
    """The main texts of pages of one host."""
    rows = [(i, f"http://a.example/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    found = html_extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_whole_text_with_and_without_an_article_element(spark):
    long = "word " * 40 + "end"
    plain = [f"<div class=top>Our site</div><div id=content><h1>Title {i}</h1><div class=entry>{i} {long}</div></div><div>Bye {i}</div>" for i in range(5)]
    card = f"<article><p>{long}</p><article>Card</article></article>"
    assert texts_of(spark, [*plain, card]) == [*(f"Title {i}\n{i} {long}\nBye {i}" for i in range(5)), f"{long}\nCard"]


def test_names_alone_drop_no_article(spark):
    inside = '<div class="sidebar">Links</div><article>Text of the page</article>'
    bodies = [f'<div class="layout with-sidebar">{inside}</div>', f"<form>{inside}</form>", '<div class="no-sidebar"><p>All of the text</p></div>']
    assert texts_of(spark, bodies) == ["Text of the page", "Text of the page", "All of the text"]


def test_numbered_containers_share_a_template(spark):
    bodies = [f'<div id="post-{i}"><div class=top>Our site</div><p>Text {i}</p></div>' for i in range(30)]
    assert texts_of(spark, bodies) == [f"Text {i}" for i in range(30)]
    rows = [(i, 7, f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    found = html_extraction.templates(spark.createDataFrame(rows, "page long, host long, html string")).collect()
    # One class: the page itself, html, body, two containers and the text of one, however many pages there are.
    assert [[len(tokens) for tokens in r.template] for r in found] == [[6]]


def test_template_classes_nest(spark):
    """Text that comes and goes with an element is the template's, also on some pages and inside an article."""
    notice = "<div class=x1>Sale ends soon</div>"
    offer = "<div class=y>Read our offers</div>"
    bodies = [f"{notice if i % 2 else ''}<article><h1>Same title</h1><p>Text {i}</p>{offer}</article>" for i in range(12)]
    assert texts_of(spark, bodies) == [f"Same title\nText {i}" for i in range(12)]
    bodies = [f"{notice if i % 2 else ''}<div class=z><p>Text {i}</p>{offer}<p>{'Rare line' if i < 3 else i}</p></div>" for i in range(12)]
    assert texts_of(spark, bodies) == [f"Text {i}\n{'Rare line' if i < 3 else i}" for i in range(12)]


def test_an_article_keeps_parts_with_misleading_names():
    body = "<h1>Title</h1><div class='search-results'><p>All of the long body</p></div><div class=comments>First! And a long answer to it</div>"
    assert html_extraction.article(f"<article>{body}</article><div class=ad>Buy</div>", None) == "Title\nAll of the long body"


@pytest.mark.parametrize("html", ["<div>" * 100_000 + "x", "<div class=ad>" * 100_000 + "x" + "</i></div>" * 100_000, "<b><h1>" * 50_000 + "x",
                                  "x" + "<a " * 350_000, "x" + "<!a " * 250_000, "x" + "<a '\"" * 200_000, "x" + "<a \"" * 250_001])
def test_deep_and_broken_markup_takes_seconds(html):
    began = perf_counter()
    assert "x" in html_extraction.article(html, None)
    assert perf_counter() - began < 10


def test_urls(spark):
    urls = {1: "http://WWW.Example.net/en/1?x", 2: "https://example.net/de", 3: "http://example.net", 4: None, 5: "nothing",
            6: "http://my.example.com/de/#a", 7: "http://notexample.com/de/", 8: "https://x.org/fr/a?b#c", 9: "a://b://c/d",
            10: "http://bestcasinobets.test/"}
    allowed = [(100 + i, f"http://{a}{b}.org/fr/", "x") for i, (a, b) in enumerate(product(["garden", "school", "river"], "abcdefghijklm"))]
    pages = spark.createDataFrame([(i, url, None) for i, url in urls.items()] + allowed, "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.judge(pages, queries.URL_RULES).where("page_id < 100").collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in found.items()} == {
        1: ("www.example.net", "/en/1", "example.net/en/"), 2: ("example.net", "/de", "net/"), 3: ("example.net", "", None),
        4: ("", "", None), 5: ("", "", None), 6: ("my.example.com", "/de/", "example.com/de/"),
        7: ("notexample.com", "/de/", None), 8: ("x.org", "/fr/a", "org/fr/"), 9: ("b:", "", None),
        10: ("bestcasinobets.test", "/", None)} | {9: ("b:", "//c/d", None)}
    assert found[1].verdict == found[8].verdict == found[4].verdict == "allow"
    assert found[2].verdict == found[6].verdict == found[10].verdict == "block"
    assert url_filter.best_split("redhouse", {(0, 3): 50, (3, 8): 40, (0, 2): 5}, 1000) == ["red", "house"]


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 3), (20, 21), (21, 20), (5, 5), (30, 31), (32, 31), (32, 33), (34, 33), (34, 35)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys([1, 2, 3, 9], 1), 20: 20, 21: 20, **dict.fromkeys(range(30, 36), 30)}


@pytest.mark.parametrize("n", [0, 400])
def test_near_vectors(spark, n):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 8))
    rows = [(i, (centres[i % 20] + rng.normal(size=8) * 0.2).tolist(), i % 2) for i in range(n)]
    rows += [(900, [1.0] * 8, 0), (901, [2.0] * 8, 0), (901, [1.0] * 8, 0), (902, [1.0] * 8, 1), (903, [0.0] * 8, 0), (904, None, 0),
             (905, [1.0] * 7 + [None], 0), (906, [float("nan")] * 8, 0), (907, [1.0] * 8, None), (908, [], 0), (909, [1.0] * 4, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    good = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    reached, links = list(range(len(rows))), [0] * len(rows)
    for a in good:
        for b in good:
            x, y = (np.float32(rows[k][1]).astype(float) for k in (a, b))
            if a != b and rows[a][2] == rows[b][2] and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                links[a] += 1
                low, high = sorted((reached[a], reached[b]))
                reached = [low if r == high else r for r in reached]
    want = sorted((rows[i][0], links[i], rows[reached[i]][0], rows[i][0] == rows[reached[i]][0]) for i in range(len(rows)))
    assert sorted(map(tuple, embedding_dedup.near_vectors(frame).collect())) == want


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(50, 10))
    index = embedding_dedup.MultiIndex(rng.normal(size=(7, 5)), rng.normal(size=(6, 5)), 20)
    far = (((rows[:, None, :5] - index.first) ** 2).sum(axis=2)[:, :, None] + ((rows[:, None, 5:] - index.second) ** 2).sum(axis=2)[:, None]).reshape(50, -1)
    cells = index.cells(rows)
    assert (cells == far.argsort(axis=1)[:, :20]).all() and (cells[:, 0] == index.home(rows)).all()
    assert (index.place(rows, cells[:, 12]) == 13).all()


@pytest.mark.parametrize("sample", [40, 800])
def test_vectors_in_pairs_find_each_other(spark, monkeypatch, sample):
    """Few sampled vectors have their partner in the sample."""
    monkeypatch.setattr(embedding_dedup, "SAMPLE", sample)
    rng = np.random.default_rng(5)
    one = rng.normal(size=(1000, 64))
    other = one + rng.normal(size=one.shape) * 0.33
    cosine = (one * other).sum(axis=1) / np.linalg.norm(one, axis=1) / np.linalg.norm(other, axis=1)
    rows = [(2 * i + k, v[i].tolist(), i % 2) for i in np.flatnonzero(cosine > 0.931).tolist() for k, v in enumerate((one, other))]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    linked = found.where("n_links = 1 AND component_id = vec_id - vec_id % 2").count()
    assert len(rows) > 1500 and linked >= 0.99 * len(rows)


def test_rare_lengths_among_many_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SAMPLE", 10)
    many = np.random.default_rng(6).normal(size=(1000, 64))
    rows = [(1000 + i, v.tolist()) for i, v in enumerate(many)] + [(10 * n + k, [float(k)] * n) for n in range(2, 12) for k in (1, 2)]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS label"))
    rare = found.where("vec_id < 1000").collect()
    assert len(rare) == 20 and all(r.n_links == 1 and r.component_id == r.vec_id // 10 * 10 + 1 for r in rare)


def test_a_very_long_host_gets_a_verdict(spark):
    long = "casino" + "q" * 100_000
    rows = [(1, f"http://{long}.example/a", "casino ferry"), (2, "http://ferry.example/", None), (3, None, None)]
    found = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), [("block", "example.net/")])
    assert {r.page_id: len(r.host) for r in found.where("verdict IS NOT NULL").collect()} == {1: len(long) + 8, 2: 13, 3: 0}
