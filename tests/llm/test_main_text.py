"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from clickpath.llm.main_text import extracted, main_text

ARTICLE = "The first paragraph goes on for a while, as the text of an article does."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header class="site-header"><a href=/>Home</a> Welcome to our site</header>
<div id="cookie-notice">We use cookies to make this site better for you and for everybody else here.</div>
<nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav>
<div class="layout"><div class="content"><h1>Title &amp; more</h1>
<div class="body"><p>{ARTICLE}<br>And a&nbsp;line   with <a href=x>a link</a>.<ul><li>one<li>two</ul>
<div class="ad">Buy this thing now, it is the best thing that you have ever seen in your life.</div>
<p>The second paragraph is <b>long enough to count as text of the page.<script>x = "<p>not text</p>"</script></div>
<form>Your name <input></form></div>
<div class="sidebar"><p>Other stories that you may like to read on this site today.</p></div></div>
<section id="comments"><p>I do not agree with any of this at all, said the reader of the article.</p></section>
<footer>&copy; all rights</footer></body></html>"""


def test_only_the_article_stays():
    assert main_text(PAGE).split("\n\n") == [
        "Title & more", f"{ARTICLE} And a line with a link.", "one", "two", "The second paragraph is long enough to count as text of the page.",
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""), ("<p>", ""), ("just text <i>here</i>", "just text here"), ("<div>" * 3000 + "deep", "deep"), ("<!-- <p>no</p> --><p>yes", "yes"),
        ("<script>only()</script>", ""), ("</p></div>end", "end"), ("<article><p>a<p>b</article>", "a\n\nb"), ("1 < 2 &lt; 3 &#x41;", "1 < 2 < 3 A"),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "page-with-banner"])
@pytest.mark.parametrize("inner", ["<article><p>{}</p></article>", "<main><p>{}</p></main>", "<div><p>{}</p></div>"])
def test_layout_named_after_its_sidebar(name, inner):
    page = f'<body><div class="{name}">{inner.format(ARTICLE)}<div class="sidebar"><p>Other stories to read.</p></div></div><p><a href=x>Top</a></p></body>'
    assert main_text(page) == ARTICLE


def test_comments_that_are_articles_stay_out():
    page = f'<body><article><p>{ARTICLE}</p></article><div id="comments"><article><p>I do not agree with this at all.</p></article></div></body>'
    assert main_text(page) == ARTICLE


def test_whole_pages(spark):
    long = " ".join(["word"] * 50_000)
    rows = spark.createDataFrame([(1, None), (2, f"<p>{long}</p>")], "id int, html string").select("id", extracted("html").alias("t")).collect()
    assert {r.id: r.t for r in rows} == {1: "", 2: long}


@pytest.mark.parametrize("name", ["market-share", "search-results-note", "advertising-law", "media-menu-history"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_that_only_contain_a_word_keep_their_text(name, tag):
    page = f'<body><nav><a href=x>Home</a></nav><{tag}><p>{ARTICLE}</p><div class="{name}"><p>{ARTICLE} Again.</p></div><p>{ARTICLE}</p></{tag}></body>'
    assert main_text(page) == f"{ARTICLE}\n\n{ARTICLE} Again.\n\n{ARTICLE}"


@pytest.mark.parametrize("name", ["ad", "share-buttons", "related-posts", "newsletter-signup box", "social-links"])
def test_boxes_in_an_article_go(name):
    assert main_text(f'<article><p>{ARTICLE}</p><div class="{name}">Do this and that now.</div><p>{ARTICLE}</p></article>') == f"{ARTICLE}\n\n{ARTICLE}"


def test_headlines():
    assert main_text(f"<body><h1>The Daily Site</h1><article><h1>News</h1><p>{ARTICLE}</p></article></body>") == f"News\n\n{ARTICLE}"
    assert main_text(f"<body><h1>The Daily Site</h1><h1>News</h1><article><p>{ARTICLE}</p></article></body>") == f"News\n\n{ARTICLE}"


@pytest.mark.parametrize("tag", ["div", "span", "p", "li"])
def test_time_grows_with_the_page_and_not_with_its_depth(tag):
    assert main_text(f"<{tag}>" * 100_000 + "deep" + "</i>" * 100_000) == "deep"
