"""Main-text extraction: block cutting on fixed pages, held-out accuracy of the labeller, and odd rows.  All pages are made up."""

from __future__ import annotations

import numpy as np
import pytest

from shelfspark.llm import main_text
from shelfspark.llm.html_blocks import text_blocks
from shelfspark.llm.made_pages import MARK, made_page

SENTENCES = ["The river bends here.", "Stones roll along its bed when the water is fast.", "Nobody knows why.", "Rain fell & fell all night long.",
             "A bridge was built of old oak, and later of iron.", "It holds.", "Boats with flat keels carried salt to the towns upstream."]
PAGE = """<!DOCTYPE html><title>River</title><script>var a = "</p><p>no";</script><body>
<div id="cookie-consent"><p>We use cookies to make this site better.</p><button>Fine</button></div>
<div id="top-menu"><a href="/">Home</a> <a href="/n">News</a></div>
<div class="post-content"><h1>How rivers&nbsp;move
 stones</h1><p>Stones <b>roll</b> along &lt;the&gt; bed.<p>Short.<br>Line.<!-- <p>gone --></p><ul><li>one<li>two</ul></div>
<section class="comments"><h3>2 comments</h3><div class="comment"><b>Ann</b><p>I liked this text very much.</p></div></section>
<div class="site-footer">&copy; 2020 Rivers</div>"""


@pytest.fixture(scope="module")
def labeller():
    return main_text.train(SENTENCES)


def test_blocks_of_untidy_markup():
    assert [b.text for b in text_blocks(PAGE)][3:8] == ["How rivers move stones", "Stones roll along <the> bed.", "Short. Line.", "one", "two"]
    assert text_blocks(PAGE)[2].linked > 0.8
    assert [b.text for b in text_blocks('a <b title="x > y">b</b> < c <p class="q>d</p>e')] == ["a b < c", "d", "e"]
    assert text_blocks("") == [] and text_blocks("<p> \n</p><!-- x") == []


def test_held_out_pages(labeller):
    rng = np.random.default_rng(77)
    pages = [text_blocks(made_page(rng, SENTENCES)) for _ in range(200)]
    labels = np.array([b.text.startswith(MARK) for page in pages for b in page])
    plain = [[b._replace(text=b.text.removeprefix(MARK)) for b in page] for page in pages]
    assert ((labeller.probabilities(main_text.Blocks(plain)) > 0.5) == labels).mean() > 0.98


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    network = main_text.BlockLabeller(rng)
    network.parameters = [p.astype(np.float64) for p in network.parameters]
    blocks = main_text.Blocks([text_blocks(made_page(rng, SENTENCES)) for _ in range(3)])
    labels = rng.random(blocks.size.sum()) > 0.5

    def loss() -> float:
        p = main_text._sigmoid(network.logits(network.read(blocks), blocks.size)[0])
        return float(-np.log(np.where(labels, p, 1 - p)).mean())

    for parameter, gradient in zip(network.parameters, network.gradients(blocks, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = parameter[at]
        parameter[at] = before + 0.01
        above = loss()
        parameter[at] = before - 0.01
        below, parameter[at] = loss(), before
        assert (above - below) / 0.02 == pytest.approx(gradient[at], rel=0.1, abs=2e-4)


def test_pages_with_odd_rows(spark, labeller):
    long = "<main>" + "<p>Stones roll along its bed when the water is fast.</p>" * 5_000 + "</main><footer>End</footer>"
    rows = [(1, PAGE, "clash"), (1, PAGE, "clash"), (2, None, None), (3, "", None), (None, long, None), (5, "<nav><a href=x>Home</a></nav>", None)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string").repartition(2), labeller).collect()
    texts = {r.page.page_id: r.text for r in found}
    assert len(found) == 6 and texts[2] == texts[3] == texts[5] == ""
    assert texts[1] == "How rivers move stones\nStones roll along <the> bed.\nShort. Line.\none\ntwo"
    assert texts[None].count("\n") == 4_999


def test_sample_of_an_empty_table(spark):
    assert main_text.sample_sentences(spark.createDataFrame([], "url string, html string")) == ["Text."]
