"""Tests for main text extraction. The HTML pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from playtally.llm.main_text import extract_main_blocks, with_main_text
from playtally.llm.queries import page_articles, read_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import get_data_dir, get_physical_plan

A, B, C, NOISE = (
    f"{random_text(20, seed)}, {random_text(20, -seed)}, {random_text(9, 9 + seed)}."
    for seed in (1, 2, 3, 4)
)
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(6, n)}, more</a>' for n in range(30))
    + "</ul>"
)

LAYOUTS = {
    "semantic tags": f"<header>{NOISE}</header><nav>{LINKS}</nav><article>{BODY}</article><aside><p>{NOISE}</aside>",
    "plain divs": f"<div>{LINKS}</div><div>{BODY}</div><div>Short notice, nothing more.</div>",
    "a table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved</table>",
    "longer comments": f'<div>{BODY}</div><div id="readerComments">{f"<p>{NOISE}" * 20}</div>',
    "unmarked comments": f"<main><article>{BODY}</article><div>{f'<div><p>{NOISE}</p></div>' * 5}</div></main>",
    "inserts": f'<article><p>{A}<div class="ad-slot">{NOISE}</div><p>{B}</p>{LINKS}<form>{NOISE}</form><p>{C}',
    "hidden parts": f'<div>{BODY}<p hidden>{NOISE}</p><div style="display: none">{NOISE}</div></div>',
    "code": f'<style>p{{}}</style><script>"<p>{NOISE}</p>"</script><div>{BODY}<!-- <p>{NOISE} --></div><script>x',
    "split siblings": f'<div class="x"><p>{A}<p>{B}</div><div>Buy now</div><div class="x"><p>{C}</div>',
    "wrappers": f'<div class="x"><div><p>{A}<p>{B}</div></div><div class="x"><div><p>{C}</div></div><div>Top</div>',
    "a form around all": f'<form><div>Sign in</div><div class="content has-sidebar">{BODY}</div></form>',
    "a marked frame": f'<div id="content"><div>{BODY}</div><div><p>About us</p><p>We write.</p></div></div>',
    "a frame named after its parts": f'<div class="content-sidebar-wrap"><article>{BODY}</article><p>{NOISE}</div>',
    "a frame with a sidebar": f'<div id="page-with-sidebar"><div>{BODY}</div><div id="page-sidebar">{NOISE * 9}</div>',
    "an open anchor": f'<a name="top"><div>{BODY}</div>',
    "self-closed furniture": f'<div class="ad"/><nav /><div>{BODY}</div>',
    "replies as articles": f'<article>{BODY}<article class="reply"><p>{NOISE}</article></article>',
    "adverts as articles": f'<article class="comments-open">{BODY}</article><article class="sponsored"><p>{NOISE * 9}',
    "media fallbacks": f"<div><p>{A}<video>No player.</video><p>{B}<canvas>No chart.</canvas><p>{C}</div>",
    "broken markup": f"<DIV title='a > b'></span><P><b>{A}<br><p>{B}</i></p></p><p>{C}</p><a href=",
}
TAG_SOUP = [
    template.format(tag)
    for tag in "p div li ul td tr a b article main form nav h1 button".split()
    for template in ("<{}>", "</{}>", "<{}>text, ", "<{} class=ad>")
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_main_blocks(
        f"<!DOCTYPE html><html><head><title>{NOISE}</title></head><body>{LAYOUTS[layout]}"
    ) == [A, B, C]


def test_preserves_all_article_blocks_in_order():
    page = f"""<article><h1>Title</h1><section>{BODY}</section>loose text<section><h2>End</h2>
        <ul><li>one<li>two</ul><blockquote>said</blockquote><p><a href="x">A source</a>.</section></article>"""
    assert extract_main_blocks(page) == [
        "Title",
        A,
        B,
        C,
        "loose text",
        "End",
        "one",
        "two",
        "said",
        "A source.",
    ]


@pytest.mark.parametrize(
    "header", ["<header>{}</header>", '<div class="entry-header">{}</div>']
)
def test_keeps_only_article_headline_from_headers(header):
    site_header = header.format("<h1>Site</h1>")
    article_header = header.format(
        "<h1>Title</h1><p>Posted today</p><nav><h2>Menu</nav>"
    )
    form = f"<form>{header.format('<h2>Join</h2>')}</form>"
    assert extract_main_blocks(
        f"<main>{site_header}<article>{article_header}{BODY}{form}</article></main>"
    ) == ["Title", A, B, C]


def test_prefers_marked_article_and_keeps_its_short_paragraphs():
    assert extract_main_blocks(f"<div>{NOISE}</div><article><p>Yes.</p></article>") == [
        "Yes."
    ]
    long_text = " ".join([A] * 20)
    page = f'<div class="post"><div>{long_text}</div><div><p>Yes.</p></div></div><div>No.</div>'
    assert extract_main_blocks(page) == [long_text, "Yes."]


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p> a&nbsp;&amp;amp;\n\t<b>b</b>old<br>&#x6F22; &lt;p&gt; 1 < 2 </p>"
    assert extract_main_blocks(page) == ["a &amp; bold 漢 <p> 1 < 2"]
    assert extract_main_blocks(f"&#{'9' * 5000};") == ["\ufffd"]


@pytest.mark.parametrize(
    "unit",
    ["<div>a", "<ul><li>a", "<b><p>a", "<a href='", "<!--", "<", "</b>", '<p x="'],
)
def test_parses_pathological_markup_in_linear_time(unit):
    extract_main_blocks(unit * 50_000)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP)))
def test_tag_soup_yields_non_empty_trimmed_blocks(tags):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_main_blocks("".join(tags))
    )


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, f"<p>{A}" * 5000),
        *[(None, "<p>a<p>b")] * 2,
    ]
    pages = with_clashing_columns(
        make_documents(spark, rows, "page_id bigint, html string")
    ).withColumn("text", lit(0))
    result = with_main_text(pages)
    assert sorted(row.text for row in result.collect()) == sorted(
        ["", "", "", "\n".join([A] * 5000), "a\nb", "a\nb"]
    )
    assert_clashing_columns_preserved(result)
    assert with_main_text(pages.limit(0)).isEmpty()


def test_query_extracts_sample_articles_without_shuffle(spark):
    data_dir = get_data_dir("sf0.1")
    result = page_articles(spark, data_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("extracted(") == 1
    )
    actual = {row.page_id: (row.text, row.n_chars) for row in result.collect()}
    for page in read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected_text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page.page_id] == (expected_text, len(expected_text))
