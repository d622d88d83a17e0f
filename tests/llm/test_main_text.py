import re
from html import unescape

import pytest

from lakewright.llm import queries
from lakewright.llm.main_text import extract_article_text, extract_main_text
from tests.expected import assert_rows

FIRST_PARAGRAPH = "The first paragraph is long enough, has a comma, and goes on for a good while longer."
SECOND_PARAGRAPH = (
    "A second one follows, again with commas, so that the article earns its points."
)
COMMENT_TEXT = (
    "I read this, and I must say, at some length, that I disagree, strongly. " * 9
)
MENU = (
    "<ul>" + "<li><a href='/x'>A section of the site with a long name</a>" * 9 + "</ul>"
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><main><article>{BODY}</article></main>"
    f"<aside><p>{COMMENT_TEXT}</aside><footer>Imprint</footer>",
    "nameless": f"<div>{MENU}</div><div><div>{BODY}</div></div><div>All rights kept.</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>Small print</table>",
    "comments": f"<div class=post>{BODY}</div><div id=userComments>{f'<p>{COMMENT_TEXT}' * 9}</div>",
    "unnamed comments": f"<div>{BODY}</div><div><h3>9 Comments</h3>{f'<div>{COMMENT_TEXT}</div>' * 9}",
    "teaser": f"<div class=story>{BODY}</div><div><article>Also new</article></div>",
    "inserts": f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>Buy</div><form>Name<input></form>{MENU}"
    f"<p hidden>No<p style='display: none'>No<p>{SECOND_PARAGRAPH}<button>Like</button></article>",
    "siblings": f"<div class=part><p>{FIRST_PARAGRAPH}</div><div>{MENU}</div><div class=part><p>{SECOND_PARAGRAPH}</div>",
    "sections": f"<article><section><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND_PARAGRAPH}</section></article>",
    "line breaks": f"<div>{MENU}</div><div>{FIRST_PARAGRAPH.replace(' ', '<br>', 1)}<br> <br/>{SECOND_PARAGRAPH}</div>",
    "wrapped": f"<form><div class='has-sidebar'><main>{BODY}</main></div></form>",
    "scripts": f"<title>T</title><script>a='<p>'</SCRIPT><!-- <p>x -->"
    f"<p title='a>b'>{FIRST_PARAGRAPH}<P>{SECOND_PARAGRAPH}<",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        extract_article_text(LAYOUTS[layout]).removesuffix("<")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_unescapes_and_trims_blocks_in_document_order():
    html = """<article><header><h1> A &amp;amp; B</h1></header>loose <b>bo</b>ld<p>1 &lt; 2 <
        3&#33;</p>after<ul><li>one<li><a href=x>two</a></ul><pre>a\n  b</pre></article>"""
    assert (
        extract_article_text(html)
        == "A &amp; B\nloose bold\n1 < 2 < 3!\nafter\none\ntwo\na b"
    )


def test_handles_edge_case_rows(table):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        *[("plain", "plain")] * 2,
        ("<article>first</article><article>other</article>", "first"),
        ("<div>" * 50_000 + FIRST_PARAGRAPH + "</i>" * 50_000, FIRST_PARAGRAPH),
        (f"<p>{FIRST_PARAGRAPH}" * 20_000, "\n".join([FIRST_PARAGRAPH] * 20_000)),
        (FIRST_PARAGRAPH + "<a b='" * 50_000, FIRST_PARAGRAPH),
    ]
    pages = table([(html, 1) for html, _ in cases], "html string, text int")
    assert_rows(extract_main_text(pages), cases)
    assert extract_main_text(table([], "html string")).collect() == []


def test_report_matches_article_element_text(spark, small_data):
    expected = []
    for page in spark.read.parquet(f"{small_data}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.page_articles(spark, small_data), expected)
