"""Page text, page addresses and vector search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.llm import page_text
from airlake.llm.url_filter import judge_urls
from airlake.llm.vector_search import top_products
from tests.llm import written_pages


@pytest.fixture(scope="module")
def labeller():
    return page_text.trained_labeller()


def test_held_out_pages(labeller):
    features, labels = page_text.labelled_pages(200, seed=99)
    right = np.concatenate([(s > 0) == (y > 0) for s, y in zip(labeller.scores(features), labels, strict=True)])
    assert right.mean() > 0.96


def test_main_text(spark, labeller):
    article = "<article><h1>A  title</h1><p>First &amp; <b>bold\n text.<p>Second one here.</p><script>x</script></article>"
    pages = [f"<html><body><nav><ul><li><a href=/>Home</a></ul></nav>{article}<footer>&copy; us</footer>", "", None, "<p", "<nav><a>Home</a></nav>"]
    table = spark.createDataFrame([(i, h, "u", "old") for i, h in enumerate(pages)], "page_id long, html string, url string, text string")
    texts = {r.page_id: r.text for r in page_text.main_texts(table, labeller=labeller).collect()}
    assert texts[0] == "A title\n\nFirst & bold text.\n\nSecond one here." and texts[1] == texts[2] == texts[4] == ""


@pytest.mark.parametrize("name", ["BARE", "WIKI", "BLOG", "MANUAL"])
def test_layouts_without_known_names(labeller, name):
    page, wanted = getattr(written_pages, name)
    assert page_text.label_pages([page_text.read_blocks(page)], labeller) == ["\n\n".join(wanted)]


def test_broken_and_very_long_pages_take_linear_time(spark, labeller):
    """Each page is text of a megabyte or more, made up of tags that never end."""
    tags = ["<a ", '<a b="', "<a<", "<svg ", "<!", "<a '<a \""]
    pages = [tag * (1_000_000 // len(tag)) for tag in tags] + ["<article>" + "<p>Some words here.</p>" * 50_000 + "</article>"]
    assert [[text for _, text, _ in page_text.read_blocks(page)] for page in pages[:6]] == [[" ".join(page.split())] for page in pages[:6]]
    table = spark.createDataFrame([(1, pages[6]), (1, pages[6]), (2, pages[0])], "page_id long, html string")
    assert [r.text.count("Some words here.") for r in page_text.main_texts(table, labeller=labeller).orderBy("page_id").collect()][:2] == [50_000, 50_000]
    assert page_text.main_texts(table.limit(0), labeller=labeller).count() == 0


def test_drawings_formulas_and_custom_elements_keep_the_text_around_them():
    page = (
        """<p>One <svg class="a>b" /> two.</p><p>Three <math/> four.</p><template-card>Five.</template-card><svg><text>drawn</text></svg>"""
        "<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding=tex>x = 2</annotation></semantics></math> holds.</p>"
        "<template><p>Not shown.</p></template><title-bar>Six.</title-bar>"
    )
    assert [text for _, text, _ in page_text.read_blocks(page)] == ["One two.", "Three four.", "Five.", "So x=2 holds.", "Six."]


def test_urls(spark):
    cases = {
        "http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://casino.example.com": ("casino.example.com", "", None, "block"),
        "http://notcom/": ("notcom", "/", None, "allow"),
        "http://b.org/free-bets": ("b.org", "/free-bets", None, "block"),
        "http://b.org/freely?free": ("b.org", "/freely", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in sorted(judge_urls(table).collect())]
    assert got == list(cases.values())


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("airlake.llm.vector_search.CANDIDATE_ROWS", 90)
    rng = np.random.default_rng(5)
    vectors = [(i, (v * (1 + i % 3)).tolist()) for i, v in enumerate(rng.standard_normal((300, 12)))]
    vectors += [(i, vectors[7][1]) for i in range(300, 340)] + [(400, None), (420, [None] * 12), (440, [float("nan")] * 12), (460, [1.0, 2.0]), (480, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(64 * x) for x in v] + [0] * (12 - len(v)) for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:20])]
    assert sorted(map(tuple, top_products(table, F.col("id") % 20 == 0, 20).collect())) == sorted(want)
    assert top_products(table.limit(0), F.col("id") % 20 == 0, 20).count() == 0


def test_repeated_queries_keep_all_their_matches(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    table = spark.createDataFrame([*rows, rows[20]], "vec_id long, embedding array<double>")
    found = [(r["rank"], r.vec_id) for r in top_products(table, F.col("id") == 20, 5).collect()]
    assert sorted(found) == sorted(2 * list(enumerate([29, 28, 27, 26, 25], 1)))
