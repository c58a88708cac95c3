"""Tests for article extraction. All pages, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repeatbuyer.llm import queries
from repeatbuyer.llm.main_text import main_text
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, read_rows

ONE, TWO, THREE, OTHER = (generate_text(seed, 30) for seed in range(4))
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}<ul><li>one<li>two</ul>"
    f"<blockquote><p>Said so</blockquote><table><tr><td>a<td>b</table><p>{THREE}</p>"
)
ARTICLE_BLOCKS = ["Title", ONE, "Part", TWO, "one", "two", "Said so", "a", "b", THREE]
LINKS = "".join(
    f'<li><a href="/{n}">Another page, number {n}.</a></li>' for n in range(40)
)
COMMENTS = f"<div class=c><span>Ann</span><p>{OTHER}</p></div>" * 9

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{OTHER}</nav><main><article>{ARTICLE_HTML}"
        f"<footer>{OTHER}</footer></article>{COMMENTS}</main><aside><p>{OTHER * 9}</aside>"
    ),
    "class names": (
        f'<div id="cookieNotice">{OTHER}</div><div class="page has-sidebar"><div>{ARTICLE_HTML}'
        f'<div class="ad-slot">{OTHER}</div><form><p>{OTHER}</form>'
        f'<div id="comments"><p>{OTHER * 9}</div></div></div>'
    ),
    "no hints": (
        f"<div><ul>{LINKS}</ul></div><div><div class=a>{ARTICLE_HTML}</div>"
        "<div class=b><h3>About</h3><p>We write about things.</p></div></div><div>(c) 2011</div>"
    ),
    "layout table": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td>Buy a hat.<tr><td>(c) 2011</table>"
    ),
    "form around all": f'<form><div class="sidebar-layout"><div>{ARTICLE_HTML}</div></div></form>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>T</title><style>p{}</style><script>"</p><p>x"</script>'
    assert main_text(f"{head}<body>{LAYOUTS[layout]}").split("\n\n") == ARTICLE_BLOCKS


def test_prefers_article_over_many_short_blocks_with_same_dom_path():
    body = "".join(f"<p>{text}</p>" for text in (ONE, TWO, THREE, ONE))
    assert (
        main_text(f"<div class=x>{body}</div><div class=y>{COMMENTS}</div>").count(
            "\n\n"
        )
        == 3
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "a &amp;lt; b&nbsp;&#233;&#x1F600; &copy &bogus;",
            "a &lt; b \xe9\U0001f600 \xa9 &bogus;",
        ),
        (
            "<P> un<B>bro</B>ken \n\t line<BR>next <!-- <p>no --> 1 < 2",
            "unbroken line next 1 < 2",
        ),
        ('<p title="a > b">x<p><b>y<br><p>z</div></span>', "x\n\ny\n\nz"),
        ("<p>a<span hidden>b<span>c</span>d</span>e<button>f</button>", "ae"),
        ('<p>x = 1 <span class="comment"># why</span>', "x = 1 # why"),
        ('<p>See <a href="/">this</a> for more, or not.', "See this for more, or not."),
        ('<h1><a href="/">Title</a></h1><p>Text.', "Title\n\nText."),
        ("<p>kept<script>never closed", "kept"),
        (f"<p>&#{'9' * 5_000};", "\ufffd"),
        ("just text", "just text"),
        ("<nav>only a menu</nav>", ""),
        ("", ""),
    ],
    ids=lambda value: repr(value[:20]),
)
def test_strips_markup_and_preserves_text(source, text):
    assert main_text(source) == text


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert main_text("<div>" * 50_000 + "deep" + "<span class=a>" * 50_000) == "deep"
    assert main_text("<p>Again." * 50_000) == "\n\n".join(["Again."] * 50_000)
    assert main_text("<a b='" * 50_000) == ""


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- --> & &# x . <p> </p> <h1> </h2> <header> <article> </article> <li> <td> "
            "<div> </div> <main> <body> </body> <svg> <hr> </span>".split()
            + [" ", "<a href=x>", "<span class=ad>", "<b hidden>"]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n") if text
    )


def test_page_articles_matches_article_element_of_generated_pages(
    spark, small_data, data_with
):
    def extract_article(source):
        inner_html = re.search(
            "<article>(.*?)(</article>|$)", source or "<article>", re.DOTALL
        )[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = [*read_rows(small_data, "pages"), (None, None, None)]
    expected = [
        (*page[:2], extract_article(page[2]), len(extract_article(page[2])))
        for page in pages
    ]
    assert_same_rows(queries.page_articles(spark, data_with(pages=pages)), expected)
