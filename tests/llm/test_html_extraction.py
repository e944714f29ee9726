"""Tests that article text is extracted exactly from synthetic page layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm import jobs
from chartlake.llm.html_extraction import extract_articles, extract_main_text
from tests.llm.corpus import make_df, generate_words, read_rows


def generate_sentences(seed, count):
    clauses = (
        (" ".join(generate_words((seed, i), 5)), " ".join(generate_words(i, 4)))
        for i in range(count)
    )
    return " ".join(f"{first}, {second}." for first, second in clauses)


FIRST = generate_sentences(1, 4)
SECOND = generate_sentences(2, 6)
THIRD = generate_sentences(3, 3)
BODY = (
    f"<p>{FIRST}</p><h2>Part two</h2><p>{SECOND} <a href='/x'>See this</a>."
    f"<ul><li>one<li>two</ul><blockquote><p>Quoted</p></blockquote>"
    f"<div class=x7>Buy one now!</div><table><tr><td>cell<td>next</table><p>{THIRD}</p><p>End."
)
ARTICLE = "\n".join(
    [
        "Title",
        FIRST,
        "Part two",
        f"{SECOND} See this.",
        "one",
        "two",
        "Quoted",
        "cell",
        "next",
    ]
    + [THIRD, "End."]
)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{generate_sentences(i, 1)}</a>" for i in range(12))
    + "</ul>"
)
NOTE = f"<p>{generate_sentences('note', 2)}</p>"
COMMENTS = "".join(
    f"<div><b>Name</b><p>{generate_sentences(i, 4)}</p></div>" for i in range(30)
)
HTML_FRAGMENTS = (
    "< </ > ' = <!-- <p> </p> <h1> <li> <td> <a href> </a> <main> a &".split()
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title"
    f"</h1></header><div>{BODY}</div><footer>{NOTE}</footer><article>{NOTE}</article></article>"
    f"<section>{COMMENTS}</section></main><aside>{NOTE}</aside><footer>{NOTE}</footer>",
    "named": f"<div id=topNav>{LINKS}</div><div class='cookie-bar'>{NOTE}</div><div class=post>"
    f"<h1>Title</h1><div class=text>{BODY}<div class='ad slot'>{NOTE}</div><form>{NOTE}</form>"
    f"{LINKS}<p hidden>No</div></div><div id=comments><p>{generate_sentences(9, 90)}</div>",
    "unnamed": f"<div>{LINKS}</div><div>{NOTE}</div><div><h1>Title</h1>{BODY}</div>"
    f"<div>{COMMENTS}</div><div>{NOTE}</div>",
    "meaningless names": f"<div class=c1>{NOTE}</div><div class=c2><div class=c3><h2>Title</h2>"
    f"{BODY}</div><div class=c4>{NOTE}{LINKS}</div></div><div class=c5>{NOTE}</div>",
    "comments inside": f"<div id=a>{NOTE}</div><div id=b><h1>Title</h1>{BODY}<div>{COMMENTS}</div>",
    "teasers": f"<div><div class=t1><h1>Title</h1></div>{BODY}</div>"
    f"<div><article>{NOTE}</article><article>{NOTE}</article></div>",
    "table": f"<table><tr><td>{LINKS}{NOTE}<td><h1>Title</h1>{BODY}<tr><td>{NOTE}</table>",
    "wrapped": f"<form><div class=content-sidebar-wrap><div class=entry><h1>Title</h1>{BODY}</div>"
    f"<div class=sidebar>{NOTE}</div></div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><html><head><title>T</title><script>x='</p><p>no'</script></head>"
    assert (
        extract_main_text(
            f"{head}<body class=has-sidebar>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "body",
    [
        "<div>{}</div><h2>Next</h2><div>{}</div><div>End.</div>",
        "{}<br><br>Next<br><br>{}<br>\n<br>End.",
        "<div><p>{}</p></div><div><h2>Next</h2><p>{}</p></div><div><p>End.</p></div>",
        "<section><p>{}</p></section><section><h2>Next</h2><p>{}<p>End.</section>",
    ],
    ids=["boxes", "breaks", "wrapped", "sections"],
)
def test_detects_paragraphs_across_markup_styles(body):
    article = body.format(FIRST, SECOND)
    aside = f"<div>{generate_sentences('aside', 1)}</div>"
    page = (
        f"<html><body>{aside}{LINKS}<div id=k4>{article}</div>{aside}<div>{NOTE}</div>"
    )
    assert extract_main_text(page) == f"{FIRST}\nNext\n{SECOND}\nEnd."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("plain  text", "plain text"),
        (f"<nav>{LINKS}</nav><footer>{NOTE}</footer>", ""),
        (LINKS, ""),
        ("<p>a &amp;lt; &eacute;&#x21;&nbsp;b\n\tc", "a &lt; é! b c"),
        ("<P title='a > b'>un<B>bro</B>ken<br>on<br><br>next", "unbroken on\nnext"),
        ("<p>1 < 2 <!-- <p>no --> yes<style>p{}</style></i></div>.", "1 < 2 yes."),
        ("<p>shown<span style='display: none'>no</span><button>no</button>", "shown"),
        ("<p>cut off</p><a href='x", "cut off"),
        ("<p>cut off<script>no", "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(11),
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_main_text(page) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_text("<div><b>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"
    assert extract_main_text("<p>Again, and again." * 20_000).count("\n") == 19_999


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_nonempty_normalized_lines(fragments):
    lines = extract_main_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_extracted_text_matches_article_element_on_sample_pages(spark, sample_dir):
    text_by_page_id = {
        row.page_id: row.text for row in jobs.article_texts(spark, sample_dir).collect()
    }
    for page in read_rows(sample_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (re.sub("<[^>]*>?", "", block) for block in article.split("<p>"))
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert text_by_page_id[page["page_id"]] == "\n".join(filter(None, lines))


def test_overwrites_conflicting_columns_and_counts_code_points(spark):
    pages = make_df(spark, [("<p>\U0001f600é", 1), (None, 2)], "html string, Text int")
    assert extract_articles(pages).drop("html").collect() == [
        ("\U0001f600é", 2),
        ("", 0),
    ]
