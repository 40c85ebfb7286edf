"""Main text of small pages made up for the test."""

from __future__ import annotations

import time

import pytest

from churnflow.llm.html_extraction import extract_main_text, main_text_of

LONG = "The first paragraph is long enough. It has two sentences, and commas."

PAGES = [
    # A declared article between menu, advert and footer, with tags left open.
    (f"""<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
     <div class="ad">Buy this, it is very good. Really, buy it now!</div><article><h1>T &amp; U</h1><p><b>Short.<br><p>{LONG}
     <ul><li>one<li>two</ul><!-- <p>no</p> --></article><footer>&copy; 2020</footer>""", f"T & U\nShort.\n{LONG}\none\ntwo"),
    # No declared part: the element around the best paths is content.
    (f"""<body><div id=top><a href=/>Home</a> <a href=/n>News of the day</a></div><form>Search <input></form>
     <div class=text><h2>Title</h2><p>{LONG}</p><p>Short.</p></div><div class=end>Printed on paper</div>""", f"Title\n{LONG}\nShort."),
    # Reader comments and a teaser are other parts.
    (f"""<main><h1>T</h1><p>{LONG}</p><div class="reader-comments"><article>Nice, thanks. Good.</article></div></main>
     <article class=teaser>Read on</article>""", f"T\n{LONG}"),
    ("<p>a \t\n b&#32; &lt;i&gt;</p>", "a b <i>"), ("no markup, just text", "no markup, just text"), ("", ""), (None, ""),
    ("<nav>Home</nav>", ""),
]


def test_main_text(spark):
    rows = [(i, "http://a", page, "old") for i, (page, _) in enumerate(PAGES)] + [(0, "http://a", PAGES[0][0], "old")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert got.columns == ["page_id", "url", "text", "n_chars"] and got.count() == len(PAGES) + 1
    assert {r.page_id: r.text for r in got.collect()} == {i: text for i, (_, text) in enumerate(PAGES)}
    assert all(r.n_chars == len(r.text) for r in got.collect())
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("page", ['<a "' * 50_000, '<p =="' * 50_000, "<!--" * 50_000, "<p>" * 50_000, "<" * 100_000, "<b" * 50_000])
def test_broken_markup_takes_no_longer(page):
    start = time.perf_counter()
    main_text_of(page)
    assert time.perf_counter() - start < 5
