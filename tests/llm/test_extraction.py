import html as escapes
import os
import re
import time

import pytest
from tasador.llm.extraction import content_tree, extract_text, main_text, page_texts

# The pages in these tests are made up.
LONG = "Some plain sentence of an article that goes on for quite a while so that it looks like text. " * 3


def article_of(page):
    """For pages with one plain article element: its text, without tags."""
    inside = re.search(r"<article>(.*)</article>", page, re.S)[1]
    blocks = (escapes.unescape(re.sub(r"<[^>]*>", "", part)) for part in re.split(r"</?(?:p|h1)>", inside.replace("<br>", " ")))
    return "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())


def test_stored_pages_give_their_articles(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_texts(spark, folder).collect()
    assert {r.page_id: r.text for r in rows} == {page: article_of(html) for page, html in pages.items()}
    assert all(r.n_chars == len(r.text) for r in rows)


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<nav><a href=x>Home</a></nav>", ""), (f"<p>{LONG}", LONG.strip()),
    (f"<body class='has-sidebar'><div class=menu><a>One</a> <a>Two</a></div><p>{LONG}</p><p>A&nbsp;&amp;&#32;b <i>c</i>d</p><p>{LONG}</p>",
     f"{LONG.strip()}\n\nA & b cd\n\n{LONG.strip()}"),
    (f"<div id=cookie-notice><p>{LONG}</p></div><article><header><h1>Title</h1></header><p>Short.</p><script>'</p>'+1<2</script>"
     f"<form><p>{LONG}</p></form><ul><li>One<li>Two</ul><section class='comments'><p>{LONG}</p></section></article><aside>{LONG}</aside>",
     "Title\n\nShort.\n\nOne\n\nTwo"),
    ("<article><p>a < b and <b>c<!-- <p>x</p> --> d</article></b></p>", "a < b and c d"),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>"])
def test_text_next_to_links_is_kept(around):
    menu = "<ul><li><a href=/a>Home</a><li><a href=/b>All news</a></ul>"
    linked = "<a href=/c>two words</a> "
    blocks = ["Title", LONG, linked + LONG[:150], "One.", linked * 3 + LONG, LONG, linked + LONG[:90], "The last words."]
    inside = "".join(f"<p>{block}</p>" for block in blocks)
    text = "\n\n".join(re.sub("<[^>]*>", "", block).strip() for block in blocks)
    for nav, related in ((f"<nav>{menu}</nav>", f"<footer>{menu}</footer>"), (menu, menu)):
        assert main_text(nav + around.format(inside) + related) == text


@pytest.mark.parametrize("wrapper", [
    "div class='content has-sidebar'", "div id=page class=with-header", "div class='no-comments page_without_ads'", "div class=menu-open",
    "div class=sidebar-layout",
])
def test_layout_classes_are_no_furniture(wrapper):
    assert main_text(f"<{wrapper}><article><p>{LONG}</p></article></div>") == LONG.strip()


@pytest.mark.parametrize(("page", "text"), [
    (f"<div class='elementor-widget-container'><h1>Title</h1><p>{LONG}</p></div>", f"Title {LONG}"),
    (f"<div class=widget><h1>Title</h1><p>{LONG}</p><p>More.</p></div>", f"Title {LONG} More."),
    (f"<article><div class='entry-header'><h1>Title</h1></div><p>{LONG}</p></article>", f"Title {LONG}"),
    *((f"<section class='{name}'><h2>Part</h2><p>{LONG}</p></section><p>{LONG}</p>", f"Part {LONG} {LONG}")
      for name in ("related-work", "social-history", "notice-board-history")),
    (f"<p>{LONG}</p><p>See <a href=a>the first of the long reports</a> and <a href=b>the second one</a>.</p><p>{LONG}</p>",
     f"{LONG} See the first of the long reports and the second one. {LONG}"),
    (f"<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds<script>1</script>. {LONG}</p>", f"So x=2 holds. {LONG}"),
    (f"<form id=page><h1>Title</h1><p>{LONG}</p></form><form>Your name {LONG}</form>", f"Title {LONG}"),
    (f"<div class=teasers><article><p>Short teaser.</p></article></div><div><p>{LONG}</p><p>{LONG}</p></div>", f"Short teaser. {LONG} {LONG}"),
    (f"<a name=top><p>{LONG}</p><p>More.</p>", f"{LONG} More."),
])
def test_text_in_unusual_places_is_kept(page, text):
    assert main_text(page).split() == text.split()


@pytest.mark.parametrize("name", ["sidebar", "site-footer", "related-posts", "notice", "newsletter widget", "page_header", "shareBar"])
def test_parts_named_like_furniture_go(name):
    assert main_text(f"<p>{LONG}</p><p>{LONG}</p><div class='{name}'><p>Some words that are no part of the text.</p></div>").count(".") == 6


@pytest.mark.parametrize("tags", ["<div>", "<b>", "</i>", "<p><button>", "<ul><li>", "<table><tr><td>", "<form><h1>", "<div></span>"])
def test_deep_pages_take_seconds(tags):
    began = time.monotonic()
    assert main_text(tags * 50_000 + f"</button><p>{LONG}") in ("", LONG.strip())
    assert time.monotonic() - began < 20


def test_main_part_is_no_furniture_but_comments_are():
    comments = f"<div class='comments has-replies'><article><p>{LONG}</p></article></div>"
    assert main_text(comments) == ""
    assert main_text(f"<article><p>Text.</p></article>{comments}") == "Text."
    assert main_text(f"<div><p>{LONG}</p></div><section id=comments-list><article><p>A comment.</p></article></section>") == LONG.strip()
    assert main_text(f"<form><div class=header>Site</div><main><p>Text.</p>{comments}</main></form>") == "Text."


@pytest.mark.parametrize(("inside", "text"), [
    ("<p class=ad>Buy now<p>One</p><p>Two</p>", "One Two"),
    ("<p class=ad>Buy now<div>One</div>Two", "One Two"),
    ("<p class=ad>Buy <button><p>x</button>now<hr>One", "One"),
    ("<ul><li class=ad>Buy now<div><b>here</b><li>One<ul><li class=ad>Buy<li>Two</ul>Three</ul>", "One Two Three"),
    ("<ul><li class=ad>Buy now<ul><li>here</ul>now<li>One</ul>", "One"),
    ("<dl><dt class=ad>Buy<dd>One<dd hidden>x<dt>Two</dl>", "One Two"),
    ("<table><tr class=ad><td>Buy<td>now<tr><td class=ad>Buy<td>One<th hidden>x<td>Two</table>", "One Two"),
    ("<table><tbody class=ad><tr><td>Buy<table><tr><td>here</table>now<tbody><tr><td>One</table>", "One"),
])
def test_left_out_end_tags(inside, text):
    assert " ".join(main_text(f"<article>{inside}</article>").split()) == text


def test_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (1, "u", None, "x")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, "u", "", 0)] * 2
    assert extract_text(pages.limit(0)).count() == 0
    assert isinstance(content_tree(), tuple)
