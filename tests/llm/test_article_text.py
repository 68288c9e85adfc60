"""Main text of pages in several layouts, with broken markup."""

from __future__ import annotations

import time

from bucketeer.llm.article_text import article_text, extract_articles

P = "A paragraph of some length, with commas, about things that matter to its readers."


def test_layouts():
    chrome = ('<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, as others do, a lot, '
              'and want you to know, really.</div>')
    end = '<div id="comments"><p>Nice, really nice, so very nice, I say.</p></div><footer>&copy; us</footer>'
    assert article_text(f"<body>{chrome}<article><h1>T &amp; U</h1><p>{P}<p>Ti.<form>x</form></article><aside>{P}</aside>{end}") == f"T & U {P} Ti."
    assert article_text(f"{chrome}<div class=page><h1>T</h1><div class=text><p>{P}</p><p><b>b</b>old</p><ul><li>x</li></ul></div></div>{end}") == f"T {P} bold x"
    assert article_text(f"<main><header><h1>T</h1></header><section><p>{P}</section><section><p>s</section><article class='comment'>{P}</article></main>") == f"T {P} s"
    assert article_text(f"{chrome}{P}<br>more{end}") == f"{P} more"


def test_wrappers_of_the_whole_page_stay():
    side = "<div class='sidebar'><p>Other things, short.</p></div>"
    for start in ("<form id=aspnetForm action=/>", "<div class='content no-sidebar'>", "<div class=with-sidebar>", "<div class=elementor-widget>",
                  "<div class='widget'>", "<div aria-hidden='false'>", "<div title='A hidden valley'>", "<div data-role=navigation>"):
        end = "</form>" if "form" in start else "</div>"
        assert article_text(f"<body>{start}<nav>Menu</nav>{side}<div><p>{P}</p><p>{P}</p></div>{end}</body>") == f"{P} {P}", start
    widgets = "".join(f"<div class='elementor-widget'><p>{P}</p></div>" for _ in range(4))
    assert article_text(f"<div>{widgets}</div>") == " ".join([P] * 4)
    assert article_text(f"<div class=ad>{P}</div><article><p>A short one.</p><p>{P[:40]}</p></article>") == f"A short one. {P[:40].strip()}"
    assert article_text(f"<form><table><tr><td>{P}</td></tr></table></form>") == P
    assert article_text(f"<div><p>{P}</p></div><div hidden><p>{P * 9}</p></div><div class=comments><p>{P * 9}</p></div>") == P


def test_further_articles_stay_unless_they_are_links():
    articles = f"<article><h2>One</h2><p>{P}</p><p>{P}</p></article><article><h2>Two</h2><p>Short.</p></article>"
    teaser = f"<article><a href=/x>{P}</a> More.</article>"
    assert article_text(f"<div><nav>Menu</nav>{articles}{teaser}</div>") == f"One {P} {P} Two Short."


def test_buttons_and_drawings_are_left_out():
    assert article_text(f"<article><p>{P}</p><button type=button>Share <b>it</b></button><svg><text>x</text></svg><p>End.</article>") == f"{P} End."
    assert article_text(f"<p>{P}<svg/> a <svg width=1> b <button>c") == f"{P} a b c"


def test_markup():
    assert article_text('<p>a<!-- <p>x --> b<script>var t="</p><p>no";</script>\n c &lt;i&gt; 1 < 2 &amp d</p><p title="a > b">e') == "a b c <i> 1 < 2 & d e"
    assert article_text("") == article_text("<nav>x</nav>") == article_text("<!-- x") == ""
    assert article_text("plain") == "plain"


def test_long_broken_pages_take_linear_time():
    began = time.time()
    for piece in ('<a "', "<div>", "</div>", "<!--", "<a<", "<script>", "<p>x", "&", "<div class='", "<button>", "<svg>x"):
        article_text(piece * 100_000)
    assert time.time() - began < 30


def test_pages(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{P}é😀", "t"), (1, None, None, None)], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in extract_articles(pages).collect()] == [(1, "u", P + "é😀", len(P) + 2), (1, None, "", 0)]
