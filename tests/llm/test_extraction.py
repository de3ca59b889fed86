"""Articles of pages whose layout the model hasn't seen, broken pages and empty ones."""

import pytest

from panelreach.llm.extraction import default_model, main_text
from panelreach.llm.layouts import labelled_pages
from panelreach.llm.pages import blocks

SCHEMA = "page_id long, url string, html string"

# Pages made up for the test.
PLAIN = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header><a href=/>Site</a></header>
<nav><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></nav><article><h1>A &amp; B</h1><p>First  <b>bold
text</b>,<br>same block.<p>Second &eacute;t&#233;.<div class=ad>Buy this now.</div><ul><li>One thing.<li>Another.</ul></article>
<section class="comments"><p>I liked this text a lot, thank you.</p></section><form><p>Your name, please.</p><button>Send</button></form>
<footer>&copy; Site</footer></body></html>"""


def test_page_by_hand(spark):
    rows = [(1, "u", PLAIN), (2, None, None), (3, "u", ""), (4, "u", "<nav><a href=/>Home</a></nav>"), (None, "u", PLAIN), (5, "u", PLAIN[: PLAIN.index("Another")])]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = "A & B\n\nFirst bold text, same block.\n\nSecond été.\n\nOne thing.\n\nAnother."
    assert got == {1: want, None: want, 2: "", 3: "", 4: "", 5: want.removesuffix("\n\nAnother.")}


def test_unseen_layouts():
    model = default_model()
    pairs = [(a, b) for page, labels in labelled_pages(150, seed=77) for a, b in zip(model.decode(page), labels, strict=True)]
    assert sum(a == b for a, b in pairs) > 0.97 * len(pairs)


@pytest.mark.parametrize("html", ["<", "</p></div>", "<p", "&", "<!-- never closed", "<script>never closed", "\x00", "<b><i></b></i>"])
def test_broken_markup_has_no_blocks_or_plain_ones(html):
    assert all(b.text.strip() for b in blocks(html))


def test_very_deep_nesting():
    depth = 100_000
    page = "<div class='box main'>" * depth + "Deep down." + "</div>" * depth + "<p>After."
    assert [b.text for b in blocks(page)] == ["Deep down.", "After."]
    assert blocks(page)[0].around == ("div", ".box", ".main")
