"""Main texts of pages that are made up for the tests, so that their articles are known."""

from __future__ import annotations

import random
import time

from strata.llm.html_text import best_path, main_texts, read_page, text_below

SCHEMA = "page_id long, url string, html string, host string, main_text string, `a.b` int"
AROUND = """<nav><ul><li><a href="/a">Menu</a></ul></nav><header class=top><h2>Site</h2></header>%s
<aside>Side</aside><div class="cookie-notice">We use cookies</div><div id="comments"><p>A reader says this and that at length</p></div>
<form><input name=q>Search</form><footer>&copy; Someone</footer>"""


def _text(html: str) -> str:
    return text_below(read_page(html), [])


def test_blocks_and_markup():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head><body class="has-sidebar">
    <article><header><h1>A &amp; B</h1></header><p>First <b>bo</b>ld&nbsp;  and
    <i>more</i><!-- <p>no</p> --><p title="a > b">Second<br>line 1 < 2 <span class="share">no</span>end<div class="advert">no</div>
    <ul><li>one<li>two</ul><section class=comments>no</section></article></body>"""
    assert _text(AROUND % page) == "A & B First bold and more Second line 1 < 2 end one two"


def test_odd_pages():
    assert _text("") == _text("<p>") == _text("<script>x") == _text("<!-- x") == ""
    assert _text("just text &lt;p&gt;") == "just text <p>"
    assert _text("<head><p>no end of the head") == "no end of the head"
    assert _text("<p>open 'quote <a href=\"x>link</a> more</p><p>next</p>").endswith("next")
    start = time.monotonic()
    assert _text("<div>" * 60_000 + "deep" + "</p></i>" * 60_000) == "deep"
    assert _text("<p>long text</p>" * 60_000) == " ".join(["long text"] * 60_000)
    _text("<a href='" * 60_000 + '<"' * 60_000)
    assert time.monotonic() - start < 20


def test_pages_of_a_host_agree(spark):
    draw, rows, expected = random.Random(4), [], {}
    words = lambda n: " ".join(draw.choice(["some", "words", "of", "a", "text"]) for _ in range(n))
    for i in range(60):
        host, story, other = i % 3, words(5 if i % 10 == 0 else 300), words(60)
        body = (f'<div class="box"><div class="story-{i} main{i}"><p>{story}</p></div><div class="more"><p>{other}</p></div></div>', f"<article><h1>T</h1><p>{story}</article><div><p>{other}</div>",
                f'<table><tr><td class="text">{story}<td class="links"><p>{other}</table>')[host]
        rows.append((i, f"https://h{host}.example/{i}", AROUND % body, "x", "old", i))
        expected[i] = "T " * (host == 1) + story
    # A short article beside a long list of other things: the page alone does not tell which is which.
    assert best_path(read_page(rows[0][2])) != best_path(read_page(rows[3][2]))
    rows += [(100, None, None, None, None, None), (101, "no host", "<p>a</p>", None, None, None), (102, "https://new.example", "", None, None, None), (102, "https://new.example", "", None, None, None)]
    found = main_texts(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["page_id", "url", "html", "host", "a.b", "main_text"]
    got = [(r.page_id, r.main_text) for r in found.collect()]
    assert sorted(got) == sorted([*expected.items(), (100, ""), (101, "a"), (102, ""), (102, "")])
    assert main_texts(spark.createDataFrame([], SCHEMA)).collect() == []
