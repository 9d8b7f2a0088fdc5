"""Tests for main-text extraction. All pages, ads and reader comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitemart.frames import create_literal_df
from sitemart.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import (
    LONG_TEXT,
    collect_sorted,
    generate_text,
    add_conflicting_columns,
)

TITLE = "A title"
FIRST = generate_text(60, 1)
SECOND = generate_text(45, 2)
ARTICLE = f"{TITLE}\n{FIRST}\nShort.\n{SECOND}"
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
FILLER_PARAGRAPHS = "".join(f"<p>{generate_text(90, seed)}</p>" for seed in range(3, 8))

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
        f"<section>{FILLER_PARAGRAPHS}</section></main><aside>{FILLER_PARAGRAPHS}</aside><footer>© Site</footer>"
    ),
    "named divisions": (
        f'<div id="topNav">{LINKS}</div><div class="page has-sidebar"><div class=post>{BODY}</div>'
        f'<div class="user-comments">{FILLER_PARAGRAPHS}</div></div><div class=cookie_bar>{FILLER_PARAGRAPHS}</div>'
    ),
    "nameless divisions": (
        f"<div>{LINKS}</div><div>We use cookies.</div><div><div>{BODY}</div>"
        f"<div><h3>More</h3>{LINKS}</div></div><div>© Site <a href=/>Home</a></div>"
    ),
    "nameless comments": f"<div>{LINKS}</div><div class=a>{BODY}</div><div class=b>{FILLER_PARAGRAPHS}</div>",
    "nested comments": f"<article>{BODY}<section><article>{FILLER_PARAGRAPHS}</article></section></article>",
    "headed comments": f"<article>{BODY}<section> <h3>5 Comments</h3>{FILLER_PARAGRAPHS}</section></article>",
    "own header": (
        f"<div class=header>Site</div><div><div class=post-header><h1>{TITLE}</h1></div>"
        f"<div class=text><p>{FIRST}<p>Short.<p>{SECOND}</div></div>"
    ),
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Buy now!<tr><td colspan=3>© Site</table>",
    "page in a form": f"<form action=/><div>{LINKS}</div><div>{BODY}</div><input name=q></form>",
    "furniture inside": (
        f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class='ad'>Buy!</div>Short."
        f"<form><p>Subscribe<button>Go</button></form><p hidden>Unseen<p>{SECOND}</p>{LINKS}"
        f"<footer>Filed under news</footer><div id=comments>{FILLER_PARAGRAPHS}</div></article>"
    ),
    "sections": (
        f"<div>{LINKS}</div><div><h1>{TITLE}</h1><div class=part><p>{FIRST}<p>Short.</div>"
        f"<div class=promo>Buy!</div><div class=part><p>{SECOND}</div></div>"
    ),
    "line breaks": f"<div>{LINKS}</div><div>{ARTICLE.replace(chr(10), '<br/>')}</div><p>© Site",
    "no container": f"<nav>{LINKS}</nav>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>Site</title><style>p{}</style><script>x = "</p><p>y"</script></head>'
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "page",
    [
        '<div class="layout sidebar-right"><main>{body}</main><aside>{chatter}</aside></div>',
        "<div id=sidebar-wrap><article>{body}</article><div id=sidebar>{chatter}</div></div>",
        '<article class="post comments-open">{body}</article><div class=comments>{chatter}</div>',
        "<form><div>{links}</div><div>{body}</div></form>",
        "<div>{body}</div><div class=comments><article>{chatter}</article></div>",
    ],
)
def test_extracts_article_without_h1_despite_misleading_wrapper(page):
    html = page.format(
        body=BODY.replace("h1", "h2"), chatter=FILLER_PARAGRAPHS, links=LINKS
    )
    assert extract_page_text(html) == ARTICLE


@pytest.mark.parametrize(
    "html",
    [
        f"<article></article><div class=comments><article>{FILLER_PARAGRAPHS}</article></div>",
        f"<aside><article>{FILLER_PARAGRAPHS}</article></aside>",
        "<form><p>Sign in<p><input name=user></form><div class=ad>Buy!</div>",
    ],
    ids=["comments", "teaser", "form"],
)
def test_boilerplate_only_page_returns_empty_text(html):
    assert extract_page_text(html) == ""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a \n\t b&amp;c &lt;i&gt; &#233;&#x1F642; &amp;amp; </p>",
            "a b&c <i> é🙂 &amp;",
        ),
        (
            "<p>un<b>bro</b>ken <A HREF='a>b'>it</A></p><p><a href=x>link</a>",
            "unbroken it\nlink",
        ),
        ("<p><b>never closed<br><p>next</i></span>", "never closed\nnext"),
        ("<p>1 < 2 <!-- <p>no --> > 0<![if x]><?php ?>", "1 < 2 > 0"),
        ("<ul><li>a<ul><li>b</ul><li>c</ul><p>d", "a\nb\nc\nd"),
        ("<div id=a>tie</div><div id=b>two</div><i></i>", "tie\ntwo"),
        ("<p>cut off <a href=", "cut off"),
        ("<p>&#" + "9" * 5_000 + ";", "�"),
        ("<nav><a href=/>Home</a></nav><article></article><footer>© Site</footer>", ""),
    ],
)
def test_extracted_text_matches_browser_rendering(html, text):
    assert extract_page_text(html) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <a> <h1> <nav> <td> <article> <div < > & ' x".split())
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_extract_main_text_handles_edge_cases(spark):
    nested_html = "<div>" * 20_000 + "deep"
    rows = [
        (0, None),
        (1, ""),
        (2, nested_html),
        (3, f"﻿<p>{LONG_TEXT}"),
        (None, "x"),
        (None, "x"),
    ]
    pages_df = add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, html string"), "text"
    )
    texts = [text for (text,) in collect_sorted(extract_main_text(pages_df), "text")]
    assert texts == ["", "", "deep", LONG_TEXT, "x", "x"]
    assert extract_main_text(pages_df.limit(0)).collect() == []
