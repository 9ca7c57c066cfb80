"""Main text of small pages made up for the tests."""

from __future__ import annotations

import time

from epiwatch.llm.html import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/x>y">Menu</a></li></ul></nav><!-- <p>old</p> --><div class="ad">Buy now, long advert text.</div>
<article><h1>A title</h1><p><b>First &amp; fore</b>most&nbsp;text.<br>Next   line<p>Short.</p><div class="ad-box">Advert</div><p>x &lt; y</p>
<form><input name=q>Search</form></article><section id="comments"><p>Nice article, said a reader at length.</p></section>
<footer>&copy; site</footer>"""

TEXT = "A title First & foremost text. Next line Short. x < y"


def test_article_without_its_surroundings():
    assert main_text(PAGE) == TEXT


def test_unmarked_page_keeps_the_dense_stretch():
    body = "".join(f"<div>{'words of the main text ' * 8}</div><div>Short {i}.</div>" for i in range(5))
    page = f"<body><div>Home</div><ul class=menu><li>A<li>B</ul>{body}<div class='footer'>Contact</div><div>Imprint</div></body>"
    text = main_text(page)
    assert text.count("Short") == 5 and "Contact" not in text and "Imprint" not in text


def test_unmarked_page_keeps_short_parts_around_an_advert():
    dense = f"<p>{'words of the main text ' * 8}</p>"
    page = f"<body><nav>Menu</nav><h1>Title</h1><p>By A.</p><p>May</p><p>Lead</p>{dense}<div class=ad>Advert</div><p>The end.</p><footer>Contact</footer><p>Imprint</p>"
    text = main_text(page)
    assert text.startswith("Title By A. May Lead words") and text.endswith("text The end.")


def test_article_within_an_element_beside_the_text():
    for wrapper in ("form", 'div class="has-sidebar"', 'div id="search-page"', "aside"):
        page = f"<{wrapper}><nav>Menu</nav><div class=ad>Advert</div><article><p>The text.</article><p>Around</p></{wrapper.split()[0]}>"
        assert main_text(page) == "The text."
    assert main_text("<article>The text.</article><div id=comments><article>A comment.</article></div>") == "The text."


def test_headings_and_paragraphs_of_the_article_stay():
    page = """<article><h2 id="related-work">Related work</h2><p>One.</p><h2 id="search">Search</h2><p class="share-price">Shares fell.</p>
    <section id="comment-on-method"><p>Two.</p></section><div class="share-buttons">Share this</div><p class="lead advert">Buy</p></article>"""
    assert main_text(page) == "Related work One. Search Shares fell. Two."


def test_unmarked_text_within_a_page_wide_element():
    dense = f"<p>{'words of the main text ' * 8}</p>" * 3
    for wrapper in ('div id="page" class="has-sidebar"', "form action=/x"):
        text = main_text(f"<body><{wrapper}><ul class=menu><li>Home</ul>{dense}<div class=footer>Contact</div></{wrapper.split()[0]}></body>")
        assert text.count("main text") == 24 and "Home" not in text and "Contact" not in text


def test_elements_without_a_closing_tag():
    assert main_text('<article><p class="advert">BUY NOW<p>The <b>text</b>.<p class=ad>MORE<h2>End</h2></article>') == "The text. End"
    started = time.process_time()
    assert main_text("<article>" + "<div class=ad>x" * 50_000 + "</article>").count("x") == 50_000
    assert time.process_time() - started < 20


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain words"), (4, "u", "<p"), (5, "u", "<nav>open <article>text"), (6, "u", '<a b="' * 3000), (1, "u", None), (7, "u", "<p>" * 20000 + "end")]
    out = extract_text(spark.createDataFrame([(*r, 9) for r in rows], "page_id long, url string, html string, n_chars int")).collect()
    assert len(out) == len(rows) and all(r.n_chars == len(r.text) for r in out)
    texts = {r.page_id: r.text for r in out}
    assert texts[1] == texts[2] == "" and texts[3] == "plain words" and texts[5] == "text" and texts[7] == "end"
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
