"""Tests for main-text extraction on synthetic page layouts and the stored pages dataset."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from finstress.llm import queries
from finstress.llm.html_text import (
    find_cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    main_text,
)
from finstress.llm.tables import CORPUS_SCHEMAS
from tests.llm.corpus import (
    row_multiset,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import table_rows

BLOCKS = [
    "A short title",
    generate_text(1, 90),
    "Yes.",
    "A subheading",
    generate_text(2, 150),
    generate_text(3, 60),
    "The end.",
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p><p>{}</p>".format(
    *BLOCKS
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div><a href="/u">Reader {n}</a> <i>today</i><p>{generate_text(n, 25)}</p></div>'
    for n in range(5)
)
LONG_COMMENT = f"<p>{generate_text(7, 900)}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<aside>{LONG_COMMENT}</aside></main><footer>{generate_text(5, 40)}</footer>",
    "named": f'<body class="has-sidebar"><div id="cookieNotice">{generate_text(4, 50)}</div><div class="post tag-ads">{ARTICLE}'
    f'</div><div class="comments-area"><article>{LONG_COMMENT}</article></div>',
    "anonymous": f"<div>{MENU}</div><div>We use cookies.</div><div><div>{ARTICLE}</div><div><h3>More</h3>{MENU}</div>"
    f"</div><div>{COMMENTS}</div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU}<p>Our other sites</p><td>{ARTICLE}<td>{MENU}</table><div>Imprint</div>",
    "flat": f"{MENU}{ARTICLE}{MENU}<div>Imprint</div>",
    "wrapped in a form": f"<form>{MENU}<article>{ARTICLE}</article><label>Search</label></form>",
    "wrapped with its sidebar": f'<div class="page sidebar-left"><div>{ARTICLE}</div><div class="side">{LONG_COMMENT}',
    "anonymous within main": f"<main><div>{ARTICLE}</div><div>{COMMENTS}</div></main><div>{LONG_COMMENT}</div>",
    "sections of main": f"<main><section>{ARTICLE.replace('<p>', '</section><section><p>')}</section></main>",
    "title apart": f"<div>{MENU}</div><div>{ARTICLE.replace('</h1>', '</h1><div>By someone</div><div>')}</div></div>",
    "interrupted": "<article>"
    + ARTICLE.replace(
        "<h2>",
        f'<div class="ad-slot">{generate_text(6, 80)}</div>{MENU}<script>a = "<p>"</script><h2>',
    )
    + f'<form><p>Sign up</p></form><section id="comments">{LONG_COMMENT}</section></article>',
    "with teasers": f"<article>{ARTICLE}</article>"
    + f"<article><h2>Next</h2><p>{generate_text(8, 25)}</p></article>" * 3,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head>{LAYOUTS[layout]}"
    assert main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> caf&eacute; &amp;lt;\n\t&#x41;<b>B</b> <!-- no -->C&nbsp;</p>",
            "café &lt; AB C",
        ),
        (
            "<article><p><b>one<br><p>two<li>three<li>four</article>five",
            "one\ntwo\nthree\nfour",
        ),
        (
            '<article><p class="ad">Buy<p>Read <a href="/">this</a><span hidden>not</span>.',
            "Read this.",
        ),
        (
            "<article><header><h1>Title</h1></header><p>Body</p><footer>Tags</footer></article>",
            "Title\nBody",
        ),
        ("<p>a</div></span><![odd]> b", "a b"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{MENU}</nav><footer>Imprint</footer>", ""),
        ("<script>never closed", ""),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/&;![-"= x',
                "p",
                "li",
                "a href",
                "div",
                "td",
                "main",
                "script",
                "&#1114112;",
            ]
        )
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_long_deeply_nested_pages():
    paragraphs = [generate_text(n, 20) for n in range(5000)]
    assert (
        main_text("<div>" * 20_000 + "<p>" + "<p>".join(paragraphs)).split("\n")
        == paragraphs
    )


def test_smoothing_keeps_short_inner_line_and_excludes_edges():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 1, 0.0]))
    assert np.flatnonzero(smoothed >= find_cluster_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


def test_page_texts_query_returns_article_element_text(spark, medium_book):
    expected = []
    for page in table_rows(medium_book, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert row_multiset(queries.page_texts(spark, medium_book)) == row_multiset(
        expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>😀</p>"),
        (None, "u", "<p>😀</p>"),
    ]
    pages = with_clashing_columns(
        create_df(spark, rows, CORPUS_SCHEMAS["pages"] + ", text string")
    )
    assert row_multiset(extract_main_text(pages), "page_id", "text") == row_multiset(
        [(1, ""), (2, ""), (None, "😀"), (None, "😀")]
    )
    assert extract_main_text(pages.filter("false")).count() == 0
    # A synthetic page containing invalid UTF-8.
    assert (
        extract_main_text(spark.sql("SELECT string(X'3C703E61FF') AS html"))
        .first()
        .text
        == "a�"
    )
