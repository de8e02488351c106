"""Main texts of small web pages made up for these tests."""

from __future__ import annotations

import pytest

from plantwatch.llm.main_text import extract_main_text, main_text

FIRST = "The kiln was lit on Monday, and by noon, as the log shows, it had reached its working heat."
SECOND = "Two sensors disagreed. One of them, the older, was replaced the same day."
STORY = f"<h1>Kiln&nbsp;report</h1><p>{FIRST}</p><p>{SECOND}</p>"
WANTED = f"Kiln report\n{FIRST}\n{SECOND}"
LINKS = "<ul>" + "".join(f'<li><a href="/{k}">Page number {k}</a></li>' for k in range(5)) + "</ul>"
REMARK = "<p>Great read, thanks, I learned a lot, and so did my whole family, friends and neighbours, really.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body><nav>{LINKS}</nav><article>{STORY}</article><footer>(c) Plant</footer></body></html>",
        f"<div class='site-header'>Plant news, daily</div>{LINKS}<div id='content'>{STORY}</div><div class='ads'>Buy, buy</div>",
        f"<main>{STORY}<aside>See also, perhaps, this</aside></main><div class=sidebar>{REMARK}</div>",
        f"<article>{STORY}</article><section id='comments'><article class='comment'>{REMARK * 9}</article></section>",
        f"<article class='post'>{STORY}<div class='comment-list'>{REMARK * 9}</div></article>",
        f"<div class='page has-sidebar'>{STORY}</div><form>Your name, please <input></form>",
        f"<table><tr><td>{LINKS}<td><div>{STORY}</div></table>",
        f"<nav>{LINKS}<article>{STORY}</article>",  # the menu is never closed
        f"<article><header><h1>Kiln report</h1></header><section><p>{FIRST}</section><section><p>{SECOND}</section></article>",
        f"<body><script>var a = '<p>no, no, no</p>';</script><style>p{{}}</style><div>{STORY}{LINKS}</div>",
        f"<div class='cookie-notice'>{REMARK}</div><div role='dialog'>{REMARK}</div><div><div>{STORY}</div></div>",
        f"<article><h1>Kiln\n report</h1><p><b>{FIRST}<p hidden>secret</p><p>{SECOND}<!-- note --></article>",
    ],
)
def test_article_alone_is_kept(page):
    assert main_text(page) == WANTED


def test_blocks_and_references():
    page = "<article>one<br>line<p>a &lt;b&gt; &amp;amp; &#233;<ul><li>x<li>y<ul><li>z</ul></ul>last <i>wo</i>rd</article>"
    assert main_text(page) == "one line\na <b> &amp; é\nx\ny\nz\nlast word"


@pytest.mark.parametrize("page", ["", " ", "<", "<p", "<!-- open", f"<nav>{LINKS}</nav>", "<div class=ad>Buy, now</div>", "</p></div>"])
def test_pages_without_text(page):
    assert main_text(page) in ("", "<", "<p")


def test_a_short_article_beside_long_parts():
    assert main_text(f"<div class='ad'>{REMARK}</div><article><h1>Yes</h1><p>Yes</p></article><footer>{REMARK}</footer>") == "Yes\nYes"


def test_deep_and_long_pages():
    deep = "<div>" * 20_000 + "<b>" * 20_000 + "deep text" + "</i>" * 20_000
    assert main_text(deep) == "deep text"
    paragraphs = [f"Line {k}, of many." for k in range(20_000)]
    assert main_text("<p>" + "<p>".join(paragraphs)) == "\n".join(paragraphs)


def test_every_row_of_a_table(spark):
    page = f"<article>{STORY}</article>"
    rows = [(1, "u", page, "x", 5), (1, "u", page, "x", 5), (2, None, None, None, None), (None, "v", "", "y", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    want = [(1, "u", WANTED, len(WANTED))] * 2 + [(2, None, "", 0), (None, "v", "", 0)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
