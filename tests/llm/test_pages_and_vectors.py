"""Page extraction and nearest neighbours on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.llm import html_text, neighbours

ARTICLE = (
    "<head><title>t</title></head><nav>menu</nav><!-- <p>no</p> --><div class='ad x'>buy<div>this</div></div>"
    "<article><h1>Title &amp;\n more</h1><p>one <b>bo</b>ld<p>two&nbsp;x<br>y<script>var a='</p>';</script>"
    "<section id=comments><p>nice!</p></section></article><footer>&copy;</footer>"
)


def test_markup():
    assert html_text.main_text(ARTICLE, set()) == "Title & more one bold two x y"
    assert html_text.main_text(None, set()) == html_text.main_text("<p", set()).removeprefix("<p") == ""
    assert html_text.main_text("<p class=ad>buy<p>text<header>top</header>", set()) == "text"
    assert html_text.main_text("a < b & c " * 20_000, set()).count("<") == 20_000


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'>menu <article>whole text</article></div>",
    "<article class='post no-comments'>whole text</article>",
    "<main><div id='ad-free-edition'>whole text</div></main>",
    "<div class=widget><p>top</p><main>whole text</main></div><div class=related><article>other story</article></div>",
    "<main>whole text</main><ol class=comments><li><article class='comment-body'>me too</article></ol>",
])
def test_names_of_blocks_around_the_article(page):
    assert html_text.main_text(page, set()) == "whole text"


def test_copies_next_door_and_template_lines_in_the_article(spark):
    """Made-up sites: near copies beside each other, and a share prompt inside every article."""
    story = "".join(f"<p>paragraph {{0}} {k} of a long story</p>" for k in range(9))
    page = "<div>All news of the day</div>" + story + "<p>{1}</p>"
    rows = [(k, f"http://copies.example/{k // 2}/{k % 2}", page.format(k // 2, f"revision {k}")) for k in range(12)]
    article = "<article><p>Share this</p><p>{0} quotes</p><p>a common saying</p></article>"
    rows += [(20 + k, f"http://main.example/{k}", article.format(k).replace("common", "common" if k < 2 else f"new{k}")) for k in range(9)]
    found = {r["page_id"]: r["text"] for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(12):
        own = " ".join(f"paragraph {k // 2} {n} of a long story" for n in range(9))
        assert found[k] == f"{own} revision {k}"
    assert found[20] == "0 quotes a common saying" and found[28] == "8 quotes a new8 saying"


def test_longest_common_subsequence():
    def length(a, b):
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        return best[-1, -1]

    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(0, 12)), rng.integers(0, 5, rng.integers(0, 12))
        at = html_text.common_lines(a, b)
        assert len(at) == length(a, b) == length(a[at], b)
        assert (np.diff(at) > 0).all()


def test_template_lines_are_found_by_differencing(spark):
    page = "<div>All news</div><div>{}</div><div>Call us today</div>"
    rows = [(k, f"http://h{k % 3}.example/news/{k}?q=1", page.format(f"story {k}"), "extra") for k in range(30)]
    rows += [(30, None, None, ""), (31, "http://alone.example/a", "<div>only page</div>", ""), (32, "", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()}
    assert all(found[k] == f"story {k}" for k in range(30))
    assert (found[30], found[31], found[32]) == ("", "only page", "")
    assert html_text.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("dim", [3, 64])
def test_neighbours_match_brute_force(spark, dim):
    rng = np.random.default_rng(dim)
    vectors = rng.standard_normal((900, dim))
    vectors[100:160] = vectors[7]  # copies, whose ties go to the smaller id
    rows = [(k, v.tolist(), "extra") for k, v in enumerate(vectors)]
    rows += [(900, None, ""), (950, [0.0] * dim, ""), (1000, [None] * dim, ""), (1050, [float("nan")] * dim, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    got = neighbours.nearest(table, table.where("vec_id % 50 = 0")).toPandas()
    norms = np.sqrt((vectors**2).sum(axis=1))
    right = 0
    for q in range(0, 900, 50):
        scores = (vectors * vectors[q]).sum(axis=1) / (norms * norms[q])
        scores[q] = -2
        own = got[got["query_id"] == q].sort_values("rank")
        assert np.allclose(own["score"], scores[own["vec_id"]]) and own["rank"].tolist() == [1, 2, 3, 4, 5]
        right += len(set(own["vec_id"]) & set(np.lexsort((np.arange(900), -scores))[:5]))
    assert right / 90 >= 0.95 and set(got["query_id"]) == set(range(0, 900, 50))
    few = neighbours.nearest(table.where("vec_id < 3"), table.where("vec_id = 0"))
    assert few.agg(F.count("*")).first()[0] == 2
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
