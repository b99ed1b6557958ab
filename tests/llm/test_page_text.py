"""The article is kept whole and everything around it is left out (pages are made up)."""

import time

import pytest

from routecast.llm.page_text import extract_text, main_text

LONG = "A sentence that is long enough to count, with a comma, and some more words after it."


def test_article_without_its_surroundings():
    html = f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy</div><div id="cookie-notice">We use cookies</div>
    <article><h1>Head &amp; line</h1><p><b>{LONG}<br><p>Second\n  par&eacute;.</p><p>Short.</p></article>
    <aside>Side</aside><div class="comments"><p>{LONG} says a reader</p></div><form><label>Mail</label></form>
    <footer>&copy; x</footer></body></html>"""
    assert main_text(html) == f"Head & line {LONG} Second paré. Short."


def test_best_container_is_found_by_its_points():
    html = f"""<body><div class="menu-list"><a href="/">One</a> <a href="/">Two</a></div>
    <div><div><a href="/1">{LONG}</a></div><div><p>{LONG}</p><p>{LONG} Again, twice.</p><p>End.</p></div></div></body>"""
    assert main_text(html) == f"{LONG} {LONG} Again, twice. End."


def test_article_split_over_long_and_short_parts_stays_whole():
    html = f"""<body><div><a href="/">Home</a> | <a href="/b">About us</a></div><div><h1>Title</h1>
    <div><div><p>{LONG * 30}</p></div></div>bare <b>te</b>xt<div><p>Short one.</p></div><a name="more"><div>Tiny</div>
    <a href="/x">Another page</a><div><p>{LONG}</p><ul><li><a href="/1">{LONG} {LONG}</a></li></ul></div></div>
    <div><div>The end.</div></div></body>"""
    assert main_text(html) == f"Title {LONG * 30} bare text Short one. Tiny {LONG} The end."


@pytest.mark.parametrize("name", [
    "content has-sidebar", "no-sidebar", "post comments-open", "page hasSidebar with-banner", "content sidebar-right",
])
def test_layout_notes_on_a_wrapper_do_not_hide_the_article(name):
    for tag in ("article", "div"):
        html = f"""<div class="{name}"><{tag}><p>{LONG}</p></{tag}><div class="sidebar content">Side</div>
        <div class="post-comments">{LONG}</div><div id="right-sidebar">Side</div></div>"""
        assert main_text(html) == LONG


@pytest.mark.parametrize("html", ["", "   ", "<", "<p", "<!-- ", "<nav><a href=x>only a menu</a></nav>", "</div></p>"])
def test_pages_without_an_article_do_not_fail(html):
    assert isinstance(main_text(html), str)


def test_whole_pages_in_spark(spark):
    body = "<p>" + f"{LONG} " * 20_000 + "</p>"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, f"<article>{body}</article>"), (3, "<div>" * 3000 + LONG)], "page_id long, html string")
    texts = [r[0] for r in pages.select(extract_text(pages.html)).collect()]
    assert texts == ["", "", " ".join([LONG] * 20_000), LONG]


@pytest.mark.parametrize("odd", ["<![foo bar]>", "<![if !IE]>", "<!ELEMENT x>", "<![endif]>", "<![CDATA[ x ]]>", "<!>", "<?php echo ?>"])
def test_malformed_declarations_are_comments(odd):
    assert main_text(f"<article>{odd}<p>{LONG}</p>{odd}</article>") == LONG
    assert isinstance(main_text(f"<p>{LONG}</p>{odd[:-1]}"), str)


def test_all_articles_and_the_text_beside_them_are_kept():
    html = f"""<main><header><h2>Site name</h2></header><article><header><h1>One</h1></header><p>{LONG * 9}</p></article>
    <p>{LONG} Between.</p><article><p>{LONG} Two.</p></article><article class="ad"><p>{LONG} Buy now.</p></article>
    <article class="comment"><p>{LONG} A reader.</p></article><article><a href="/next">{LONG} Elsewhere.</a></article></main>"""
    assert main_text(html) == f"One {LONG * 9} {LONG} Between. {LONG} Two."
    assert main_text(html.replace("main>", "div>")) == main_text(html)


def test_deep_nesting_takes_time_in_proportion():
    for opened, closed in (("<div>", "</div>"), ("<x-y>", "</section></p>"), ("<ul><li>", "")):
        start = time.perf_counter()
        assert main_text(opened * 50_000 + LONG + closed * 50_000) == LONG
        assert time.perf_counter() - start < 10
