"""Main text of pages: how pages are read, gradients, accuracy on held-out pages, and odd ones."""

from random import Random

import numpy as np
import pytest

from stratum.llm import page_layouts
from stratum.llm.page_blocks import blocks
from stratum.llm.page_text import INPUTS, Memory, main_texts, page_texts, page_vectors, trained_labeller
from stratum.session import read_table


@pytest.mark.parametrize("page, texts", [
    ("<p>a<b>b</b>c<br>d &amp; e&nbsp;<P class=x>f", ["abc d & e", "f"]),
    ("a < b<!-- no --> c<!-- <p>never closed", ["a < b c"]),
    ("<title>t</title><style>p{}</style><script>x='</p>'</script ><p>y<script>never closed", ["y"]),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>e", ["a", "b", "c", "d", "e"]),
    ("<table><tr><td>1<td>2<tr><td>3</table>", ["1", "2", "3"]),
    ("<a title='x > y' href=\"/>\">z</a> it's", ["z it's"]),
    ("</div></p>x<br/>\n y<div/>z<", ["x y", "z<"]),
    ("", []), (" \n ", []), ("<p <p <p", []),
])
def test_blocks_of_a_page(page, texts):
    assert [block.text for block in blocks(page)] == texts


def test_a_block_knows_its_tags_and_links():
    (block,) = blocks('<DIV CLASS="sideBar big" id=x1><p>one<p>to <a href=/>here</a></div>')[1:]
    assert block.path == (("div", "side", "bar", "big", "x"), ("p",)) and block.linked == 4


def test_deep_and_long_pages_end():
    assert [b.text for b in blocks("<div>" * 30_000 + "x" + "</div>" * 40_000 + "y")] == ["x", "y"]
    long = "<article>" + "<p>A sentence of the article that goes on.</p>" * 30_000 + "</article>"
    assert main_texts([long], trained_labeller())[0].count("goes on.") == 30_000


def test_gradients_equal_differences():
    draw = np.random.default_rng(1)
    memory, x = Memory(draw), draw.normal(size=(5, 3, INPUTS))
    memory.weights = [w.astype(float) for w in memory.weights]
    live = np.array([[1, 1, 1], [1, 1, 1], [1, 0, 1], [1, 0, 1], [0, 0, 1]], float)
    aim = draw.normal(size=(5, 3, memory.weights[1].shape[0]))
    trail = []
    memory.read(x, live, trail)
    for weight, gradient in zip(memory.weights, memory.learn(x, live, trail, aim), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), weight.shape)
        ends = []
        for step in (1e-3, -2e-3):
            weight[at] += step
            ends.append((memory.read(x, live) * aim).sum())
        weight[at] += 1e-3
        assert gradient[at] == pytest.approx((ends[0] - ends[1]) / 2e-3, rel=1e-2)


def test_accuracy_on_new_layouts():
    draw = Random(99)
    pages = [page_layouts.labelled_blocks(draw) for _ in range(300)]
    got = np.concatenate(trained_labeller().label([page_vectors(found) for found, _ in pages]))
    assert np.mean(got == np.concatenate([main for _, main in pages])) > 0.98


def test_articles_of_given_pages(spark, medium):
    pages = read_table(spark, medium, "pages")
    html = {r["page_id"]: r["html"] for r in pages.collect()}
    for row in page_texts(pages).collect():
        article = [b.text for b in blocks(html[row["page_id"]]) if ("article",) in b.path]
        assert row["text"] == " ".join(article) and row["n_chars"] == len(row["text"])


def test_odd_tables(spark):
    page = "<nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Title here</h1><p>Some text of this article.</p></article>"
    rows = [(1, "u", page, 0), (1, "u", page, 0), (2, None, None, 0), (None, "v", "", 0), (3, "w", "<nav><a href=/>Home</a></nav>", 0)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(((r["text"], r["n_chars"]) for r in page_texts(table).collect()), reverse=True)
    text = "Title here Some text of this article."
    assert got == [(text, len(text))] * 2 + [("", 0)] * 3
    assert page_texts(table.limit(0)).count() == 0
