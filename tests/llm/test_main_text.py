"""Tests for main-text extraction on pages built around a known article."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from tests.llm.corpus import collect_by_id, generate_text
from zonewatt.llm.main_text import extract_main_text, main_text
from zonewatt.llm.queries import main_texts

A, B, C, OTHER = (
    f"{generate_text(seed, 15)}, {generate_text(seed + 10, 15)}." for seed in range(4)
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 6)}, more</a>' for n in range(12))
    + "</ul>"
)
BOILERPLATE_HTML = [
    f"<nav>{LINKS}</nav>",
    f"<div>{LINKS}</div>",
    f"<header><h1>Site</h1><p>{OTHER}</p></header>",
    f"<footer>{OTHER}</footer>",
    f"<aside><p>{OTHER}<p>{OTHER}</aside>",
    f'<div class="cookieNotice"><p>{OTHER}</p></div>',
    f"<div id=ad-top>{OTHER}</div>",
    f"<form><p>{OTHER}</p><textarea></p>{OTHER}</textarea></form>",
    f'<section id="comments">{f"<article><p>{OTHER}</p></article>" * 9}</section>',
    f'<script>let p = "<p>{OTHER}</p>";</script><style>p > a {{}}</style><!-- <p>{OTHER} -->',
    f'<div style="display: none"><p>{OTHER}</p></div><div role="complementary"><p>{OTHER}</p></div>',
]
ARTICLES = [
    f"<article><h1>Title</h1><p>{A}</p><p>{B}</p><p>Short.</p><p>{C}</p></article>",
    f"<article><header><h1>Title</h1>by me</header><section><p>{A}<p>{B}</section><p>Short.<div><p>{C}</article>",
    f"<div><h1>Title</h1><p><b>{A}<br><P>{B}</b></P><ul><li>Short.<li>{C}</ul></div>",
    f'<div><h1>Title</h1><div class="part"><p>{A}<p>{B}<p>Short.</div><div class="part"><p>{C}</div></div>',
    f'<div class="post"><div class="post-header"><h1>Title</h1>by me</div><p>{A}<p>{B}<p>Short.<p>{C}</div>',
    f"<div><div>Title</div><div>{A}</div><div>{B}</div><div>Short.</div><div>{C}</div></div>",
    f"<table><tr><td>{LINKS}<td><h1>Title</h1>{A}<br><br>{B}<br> <br>Short.<hr>{C}</table>",
    f'<main class="has-sidebar"><h1>Title</h1><p>{A}<div class="ad">{OTHER}</div><p>{B}{LINKS}<p>Short.<p>{C}</main>',
]


@pytest.mark.parametrize("article", ARTICLES, ids=range(len(ARTICLES)))
def test_extracts_article_from_surrounding_boilerplate(article):
    for boilerplate in ["", *BOILERPLATE_HTML, "".join(BOILERPLATE_HTML)]:
        page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{boilerplate}{article}{boilerplate}"
        assert main_text(page).split("\n\n") == [
            "Title",
            A,
            B,
            "Short.",
            C,
        ], boilerplate


def test_extracts_article_wrapped_in_form_and_misleading_class():
    page = f'<form><div class="content-sidebar-wrap">{ARTICLES[0]}<div class="sidebar">{OTHER}</div></div></form>'
    assert main_text(page) == main_text(ARTICLES[0])


def test_ranks_containers_by_comma_count_and_link_density():
    plain = A.replace(",", "")
    with_commas = B.replace(" ", ", ")
    template = (
        "<div><div><p>{}</p></div><p>.</p></div><div><div><p>{}</p></div><p>.</p></div>"
    )
    assert main_text(template.format(plain, with_commas)) == with_commas
    assert main_text(template.format(plain, f'<a href="/">{with_commas}</a>')) == plain


def test_prefers_short_article_with_headline_over_unmarked_notices():
    notice = f'<div class="x1">{OTHER}</div>'
    assert (
        main_text(f'{notice}<div class="x2"><h1>Title</h1><p>{A}<p>Short.</div>')
        == f"Title\n\n{A}\n\nShort."
    )


def test_normalizes_html_entities_inline_markup_and_whitespace():
    page = '<p title="a > b">1 &lt; 2 < 3 &amp;amp; caf&eacute;\n\t<i>un</i>done&#x21;<br>&#33; <a href=x>link</a> </p>'
    assert main_text(page) == "1 < 2 < 3 &amp; café undone! ! link"


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<p>{A}" * 20_000) == "\n\n".join([A] * 20_000)
    assert main_text("<div><span>" * 20_000 + A + "</i>" * 20_000) == A
    assert main_text(f"<p>{A}&#{'1' * 5000};" + '<a b="' * 20_001) == f"{A}�"


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;x",
                "<p>",
                "</p>",
                "<a href>",
                "</a>",
                "<li>",
                "<h1>",
                "<div>",
                "<!--",
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(parts):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(parts)).split("\n\n")
    )


def test_handles_empty_pages_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, "<p>a"),
        (None, "<p>a"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", F.lit(0)
    )
    assert to_sorted_rows(extract_main_text(pages_df), "page_id", "text") == [
        (None, "a"),
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, ""),
    ]
    assert to_sorted_rows(extract_main_text(pages_df.limit(0))) == []


def test_main_texts_query_returns_article_blocks_for_each_sample_page(
    spark, sample_dir
):
    extracted = collect_by_id(main_texts(spark, sample_dir), "page_id")
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert list(extracted[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]
