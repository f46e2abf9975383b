"""Tests for article text extraction. The pages below, including notices and reader comments, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm import queries
from lapledger.llm.main_text import (
    extract_article_text,
    composite_density,
    extract_articles,
)
from tests.llm.made_up import random_text, read_sample_rows
from tests.support import assert_rows, get_sample_dir, table

CONTENT_BLOCKS = [
    "The title",
    random_text(1, 60),
    "Short.",
    random_text(2, 45),
    random_text(3, 70),
]
TITLE = f"<h1>{CONTENT_BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in CONTENT_BLOCKS[1:])
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
BOILERPLATE = f"<p>{random_text(4, 300)}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}</header>{BODY}"
    f"<footer>Filed under</footer></article><section id=comments><article>{BOILERPLATE}</article></section></main>"
    f"<aside>{BOILERPLATE}</aside><form><p>Join us<input></form>",
    "named": f'<div class="cookieBanner">Cookies?</div><div class="sidebar-layout"><div class=post>{TITLE}{BODY}'
    f'<div class="ad">Buy</div></div><div class="sidebar">{random_text(5, 40)}</div></div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>Buy now</div><div><div>{TITLE}{BODY}<ul>{LINKS}</ul></div>"
    f"<div><h3>More</h3><ul>{LINKS}</ul></div></div><div>All rights reserved <a href=/>Home</a></div>",
    "unnamed comments": f"<div>{TITLE}{BODY}</div><div><p>{random_text(6, 60)}</p><p>{random_text(7, 60)}</p></div>",
    "topic classes": f"<template><p>Later</template><div class='post tag-cookies'><h2>{CONTENT_BLOCKS[0]}</h2>{BODY}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{TITLE}{BODY}<tr><td colspan=2>Imprint</table>",
    "wrapped in a form": f"<form><div><ul>{LINKS}</ul></div><div>{TITLE}<div>{BODY}</div></div></form>",
    "bare": f"<html><head><title>Tab</title></head><body>{TITLE}{BODY}<p hidden>Unseen",
}
TAGS = re.findall(r"<[^>]*>", "".join(LAYOUTS.values()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article_text(LAYOUTS[layout]) == "\n\n".join(CONTENT_BLOCKS)


def test_extracts_untitled_two_part_article_by_text_density():
    parts = [
        f"<div><p>{random_text(seed, 50)}</p><p>{random_text(seed + 1, 50)}</p></div>"
        for seed in (1, 3)
    ]
    page = f"<ul>{LINKS}</ul>{parts[0]}<div><a href=/x>Win a prize</a></div>{parts[1]}<div>Imprint</div>"
    assert extract_article_text(page) == "\n\n".join(
        random_text(seed, 50) for seed in range(1, 5)
    )


@pytest.mark.parametrize(
    "teaser",
    [
        "<article><p>{}</p></article>",
        "<article><h1>Next</h1><p>{}</p></article>",
        "<main><p>{}</p></main>",
    ],
    ids=["article", "titled article", "main"],
)
@pytest.mark.parametrize(
    "title", [TITLE, f"<h2>{CONTENT_BLOCKS[0]}</h2>"], ids=["h1", "h2"]
)
def test_prefers_dense_article_over_teaser_in_semantic_tag(teaser, title):
    article_html = f"<div>{title}{BODY}</div>"
    teaser = teaser.format(random_text(8, 12))
    assert (
        extract_article_text(article_html + teaser)
        == extract_article_text(teaser + article_html)
        == "\n\n".join(CONTENT_BLOCKS)
    )


def test_links_and_tags_reduce_text_density():
    plain, tag_heavy, link_heavy = (
        composite_density(500, *node_stats, 0.2)
        for node_stats in [(2, 0, 0), (20, 0, 0), (20, 400, 10)]
    )
    assert plain > tag_heavy > link_heavy
    assert composite_density(500, 10, 500, 10, 0.2) == 0


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; b&#33; &eacute;&#x1F600; 1 < 2", "a &lt; b! é😀 1 < 2"),
        (
            "<p> un<b>bro</b>ken\n\t line<br>next <P>second",
            "unbroken line next\n\nsecond",
        ),
        (
            '<p title="a>b">in<script>var x = "</p>"</script><!-- <p>no --><style>p{}</style>side',
            "inside",
        ),
        ("<ul><li>one<li>two</ul></div></span>tail", "one\n\ntwo\n\ntail"),
        (
            "<p>see <a href=x>this</a> and <a href=y>that</a></p><!-- open",
            "see this and that",
        ),
        (f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep"),
    ],
    ids=range(7),
)
def test_parses_html_leniently(markup, text):
    assert extract_article_text(f"<article>{markup}") == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([*TAGS, "x ", "<", "&", '"']), max_size=40))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (None, "<nav>menu</nav>", "x"),
        (3, "bare", None),
        (3, "bare", None),
    ]
    pages_df = table(spark, "page_id long, html string, text string", *rows)
    assert_rows(
        extract_articles(pages_df),
        [(1, ""), (2, ""), (None, ""), (3, "bare"), (3, "bare")],
    )
    assert extract_articles(pages_df.limit(0)).collect() == []


def test_query_matches_article_element_text_on_sample_pages(spark):
    def extract_expected_text(page):
        inner_html = "".join(
            re.findall("<article>(.*)</article>", page or "", re.DOTALL)
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(" ".join(block) for block in blocks if block)

    sample_dir = get_sample_dir("sf0.01")
    expected = [
        (row["page_id"], row["url"], extract_expected_text(row["html"]))
        for row in read_sample_rows(sample_dir, "pages")
    ]
    assert_rows(
        queries.page_articles(spark, sample_dir),
        [(*row, len(row[2])) for row in expected],
    )
