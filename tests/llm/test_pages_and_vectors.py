"""Page extraction and vector links on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from starloom.llm import html_pages, vectors
from starloom.llm.components import local_labels

PAGE = """<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header class=top>Site</header><nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Head&amp;line</h1></header><p>One <b>bo</b>ld&nbsp;word<br>next<p>Two  lines
here</p><div class='ad'>Buy<div>now</div></div><aside>Side</aside><form>Mail <input></form><!-- <p>no</p> -->
<ul><li>Item</li></ul><section id="comments"><article>First!</article></section></article><footer>Foot</footer></body>"""


def test_article_without_its_surroundings():
    assert html_pages.page_blocks(PAGE) == (["Head&line", "One bold word next", "Two lines here", "Item"], [])
    assert html_pages.page_blocks(None) == ([], [])
    assert html_pages.page_blocks("a < b") == ([], ["a < b"])


def test_scripts_end_only_at_their_own_end_tag():
    page = '<article><p>One<script>for(i=0;i<n;i++){x="<p>"}</script><p>Two<style>a<b</STYLE ><p>Three<script>open'
    assert html_pages.page_blocks(page) == (["One", "Two", "Three"], [])


@pytest.mark.parametrize("around", [
    '<div class="content-sidebar-wrap">', '<div class="site with-sidebar">', '<form id="aspnetForm">', '<form id=form1>',
    '<div class="widget">', '<div class="notice"><div class="notice"><form>', '<div id="banner"><span class="ad">'])
@pytest.mark.parametrize("mark", ["article", "main"])
def test_elements_around_the_article_are_entered(around, mark):
    page = (f'{around}<div class="sidebar">Side</div><nav>Menu</nav><{mark}><h2 id="search-results">Search</h2>'
            f'<section id="discussion"><p>Text</section><div class="share-buttons">Share</div></{mark}>'
            '<section class="comments-area"><article>First!</article></section>')
    assert html_pages.page_blocks(page) == (["Search", "Text"], [])


def test_articles_beside_the_text_are_not_the_main_text():
    page = ('<p>A text without a mark</p><div class="sidebar"><article>Teaser</article></div>'
            '<div id="comments"><article>A comment that is longer than the text itself</article></div>')
    assert html_pages.page_blocks(page) == ([], ["A text without a mark"])


def test_many_open_elements_around_the_article_take_one_more_pass():
    assert html_pages.page_blocks("<form>" * 20000 + "<main>Text") == (["Text"], [])


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(0)
    for _ in range(500):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = html_pages.shared_lines(a, b)
        left = iter(b)
        assert len(shared) == best[-1][-1] and all(a[i] in left for i in sorted(shared))


def test_unmarked_pages_lose_what_the_nearest_page_has_too(spark):
    pages = spark.createDataFrame([
        (1, "http://a.b/x/1", "<div>Top</div><p>One<p>Foot"), (2, "http://a.b/x/2?q=1", "<div>Top</div><p>Two</p>Foot"),
        (3, "http://a.b/y/z", "<div>Top</div><p>Three</p>"), (4, None, None), (5, "http://c/", "<p>Alone"),
        (2, "http://a.b/x/2?q=1", "<div>Top</div><p>Two</p>Foot"), (None, "http://[bad", PAGE),
    ], "page_id long, url string, html string")
    found = sorted((r.page_id or 0, r.text) for r in html_pages.main_text(pages).collect())
    assert found == [(0, "Head&line\nOne bold word next\nTwo lines here\nItem"), (1, "One"), (2, "Two"), (2, "Two"),
                     (3, "Three"), (4, ""), (5, "Alone")]
    assert html_pages.main_text(pages.limit(0)).count() == 0


def test_marked_pages_are_compared_too_and_keep_what_they_quote(spark):
    page = "<div>Top</div><article><p>Quote<p>{}</article><div>{}</div>Foot"
    pages = spark.createDataFrame([(1, "http://a.b/1", page.format("One", "Own")), (2, "http://a.b/2", page.format("Two", "Of two")),
                                   (3, "http://a.b/3", "<div>Top</div><p>Three</p>Foot")], "page_id long, url string, html string")
    compared = html_pages._neighbours(html_pages._parsed(pages))
    assert sorted(r.path for r in compared.collect()) == ["/1", "/2", "/3"]
    found = {r.page_id: r.text for r in html_pages.main_text(pages).collect()}
    assert found == {1: "Quote\nOne", 2: "Quote\nTwo", 3: "Three"}  # its only neighbours mark their article


def test_pages_that_differ_by_query_are_neighbours_and_copies_are_not(spark):
    texts = {"?id=1": "One", "?id=2": "Two", "?id=2&ref=a/b": "Two", "?id=3": "Three", "": "Start"}
    pages = spark.createDataFrame([(i, f"http://a.b/index.php{query}", f"<div>Top</div><p>{text}</p>Foot")
                                   for i, (query, text) in enumerate(texts.items())], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_pages.main_text(pages).collect()}
    assert found == dict(enumerate(texts.values()))
    assert html_pages.url_parts("http://A.b/x/?utm_source=m&id=1/2&gclid=3") == ("a.b", "/x/?id=1%2F2")
    assert html_pages.url_parts("http://a.b/x/?gclid=3") == ("a.b", "/x")


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    made = [(centres[i % 12] + rng.normal(size=16) * rng.choice([0.01, 0.2, 0.4])).tolist() for i in range(300)]
    made += [made[0], made[0], [2 * x for x in made[0]], [0.0] * 16, None, [], [None] * 16, [float("nan")] * 16, [1.0] * 3]
    rows = [(1000 - i, v) for i, v in enumerate(made)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    units = np.stack([vectors.unit_rows(np.array([v]))[0] for v in made[:303]])
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    flipped = near[::-1, ::-1]  # position i is then vec_id 698 + i
    labels = local_labels(303, *np.nonzero(flipped))
    want = {698 + i: (int(flipped[i].sum()), 698 + int(labels[i])) for i in range(303)}
    want |= {1000 - i: (0, 1000 - i) for i in range(303, len(made))}
    for tile_rows in (4096, 40):
        found = vectors.link_vectors(table, 0.95, tile_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_pairs_of_tiles_are_listed_by_tasks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 4)))],
                                  "vec_id long, embedding array<double>")
    sent = []
    make = type(spark).createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame", lambda self, data, *a, **k: sent.append(len(data)) or make(self, data, *a, **k))
    assert vectors.link_vectors(table, 0.95, 4).count() == 60
    assert sum(sent) <= 60


def test_tiles_are_sent_once_per_near_block():
    # Tiles 0-5 lie around one centre and tiles 6-11 around another, at a right angle.
    tiles = pd.DataFrame({"centre": [0] * 6 + [1] * 6, "radius": [0.3] * 12})
    near = vectors._near_tiles(tiles, np.array([[0, np.pi / 2], [np.pi / 2, 0]]), 0.95)
    pairs = vectors._pairs_of_blocks(np.arange(12) + 100, near, 3)
    sent = pd.concat(pairs(iter([pd.DataFrame({"id": [0, 1]}), pd.DataFrame({"id": [2, 3]})])))
    assert not sent.duplicated(["tile", "pair"]).any()
    assert sent.groupby("tile").size().to_dict() == {tile: 2 for tile in range(100, 112)}
    met = {tuple(sorted(set(group.block))) for _, group in sent.groupby("pair")}
    assert met == {(0,), (0, 1), (1,), (2,), (2, 3), (3,)}


def test_rounding_bounds_never_lose_a_pair():
    rng = np.random.default_rng(2)
    x = vectors.unit_rows(rng.normal(size=(1, 8)) + rng.normal(size=(400, 8)) * 0.25)
    exact = np.argwhere(np.triu(np.einsum("ik,jk->ij", x, x) >= 0.95, 1))
    i, j = vectors.linked_pairs(x, x, 0.95, within=True)
    assert sorted(zip(i, j)) == sorted(map(tuple, exact))
