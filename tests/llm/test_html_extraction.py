"""Tests for HTML main content extraction. The pages defined here are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    collect_sorted_rows,
    values,
    with_conflicting_columns,
)
from tests.support import create_df
from tickerloom.llm import queries
from tickerloom.llm.html_extraction import (
    select_content_nodes,
    extract_main_text,
    train_extractor,
    build_training_pages,
)
from tickerloom.llm.page_layouts import generate_synthetic_pages
from tickerloom.llm.page_tree import PageTrees

TITLE = "The harbour reopens"
FIRST_PARAGRAPH = "After three months of repairs, the harbour opened again on Monday. The first ferry left at dawn, half empty."
SECOND_PARAGRAPH = "Fishing crews, who had moored along the coast since the storm, said that they would return by the weekend."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
COMMENT_HTML = "<p>I have lived here for forty years, and I never saw the sea that high. The council was far too slow.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Coast News</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><h3>Most read</h3>{COMMENT_HTML}</aside></main><footer><p>All rights reserved.</p></footer>",
    "named": f'<div id="cookieNotice"><p>We use cookies.</p><button>OK</button></div><div class="top-menu">{MENU_HTML}</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div id="sidebar">{COMMENT_HTML}</div><div class="site-footer">Imprint</div>',
    "comments in the article": f'<article>{ARTICLE_HTML}<section id="comments"><h2>Replies</h2>'
    + f'<article class="comment"><div class="content">{COMMENT_HTML}</div></article>'
    * 5
    + "<form><label>Your name</label><input><textarea>Write here</textarea></form></section></article>",
    "advert between paragraphs": f"<nav>{MENU_HTML}</nav><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p>"
    f'<div class="advert"><p>Buy two boats, and get a third one free.</p></div><p>{SECOND_PARAGRAPH}</p></article>',
    "bare": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div></div><div>Coast News, 2020</div>",
    "misleading wrapper": f'<div class="has-sidebar"><div id="main">{ARTICLE_HTML}</div><div id="widget">{MENU_HTML}</div></div>',
    "nothing else": ARTICLE_HTML,
}


def create_pages_df(spark, html_pages):
    return create_df(spark, list(enumerate(html_pages)), "page_id long, html string")


def extract_all_text(page: str) -> str:
    trees = PageTrees([page])
    return trees.main_texts(np.ones(len(trees.parents), bool))[0]


@pytest.fixture(scope="module")
def scorer(spark):
    """Extraction model trained only on synthetic pages, with no crawled data."""
    return train_extractor(build_training_pages(create_pages_df(spark, [])))


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\t&amp;amp; &lt;b&gt;&nbsp;&#x1F600;<b>c</b><i>d</i> </p>",
            "a &amp; <b> 😀cd",
        ),
        ("<p><b>a<br><p>b</p></b></div>c<hr>d", "a\nb\nc\nd"),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>c</p> -->a',
            "a",
        ),
        (
            '<p>a<span hidden>x</span>b<svg><g>y</g></svg>c</p><div style="display: none"><p>z</div>d',
            "abc\nd",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<ul><li>e</ul>f<li>g",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        ("a &#" + "9" * 5000 + "; 1 < 2", "a � 1 < 2"),
    ],
    ids=["spaces", "broken", "unseen", "hidden", "implied ends", "absurd"],
)
def test_extracts_visible_text_blocks(page, text):
    assert extract_all_text(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        ("<![if old]>a<![CDATA[x]]>b<![ y>c<![unknown]>d", "abcd"),
        ("a<!-->b<!-- x --!>c<!-- <p>never closed</p>", "abc"),
        ('<p>a &amp; b</p><div class="cut', "a & b"),
        ("<p>a" + "<b " * 100_000, "a"),
        ("a</p>b</br>c<h1>d</h2>e &amp", "a\nb\nc\nd\ne &"),
    ],
    ids=["marked sections", "comments", "cut off", "endless tag", "stray end tags"],
)
def test_parses_malformed_markup_like_a_browser(page, text):
    assert extract_all_text(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        ("""<p title="1 > 0" lang='<b>'>a</p><p data-note=it's>b""", "a\nb"),
        ("<P>a<SCRIPT>x = '<p>y'</Script ><DIV HIDDEN>z</div>b", "a\nb"),
        ("<p>a<script>if (x < y) z = '</scripted><p>'", "a"),
        ('<script src="x.js"/><svg/><p>a<br/>b', "a\nb"),
        ('<p title="hidden" data-style="display: none">a', "a"),
        ("<p>a" + '<script x="' * 100_000, "a"),
    ],
    ids=[
        "quoted brackets",
        "capitals",
        "endless script",
        "self-closing",
        "words in values",
        "endless quotes",
    ],
)
def test_detects_tag_and_script_boundaries(page, text):
    assert extract_all_text(page) == text


def test_parser_handles_fuzzed_markup():
    rng = random.Random(0)
    fragments = '< > </ <! <![ ]]> <!-- --> <? &#x & ; = " / \0 d800 a p h2 td tr svg script <p> <li> <td> <h1> <button>'
    pages = [
        "".join(rng.choices([" ", *fragments.split()], k=rng.randrange(30)))
        for _ in range(10_000)
    ]
    trees = PageTrees(pages)
    assert np.isfinite(trees.features()).all()
    assert len(pa.array(trees.main_texts(np.ones(len(trees.parents), bool)))) == len(
        pages
    )


def test_decoding_finds_optimal_consistent_node_selection():
    rng = np.random.default_rng(0)
    for _ in range(100):
        parents, log_odds = np.array(
            [0, *(rng.integers(node) for node in range(1, 7))]
        ), rng.normal(size=7)
        internal_nodes = set(parents[1:])
        masks = (np.array(mask) for mask in itertools.product([False, True], repeat=7))
        valid_masks = [
            mask
            for mask in masks
            if set(parents[1:][mask[1:]])
            == {node for node in internal_nodes if mask[node]}
        ]
        assert (
            select_content_nodes(parents, log_odds)
            == max(valid_masks, key=lambda mask: log_odds @ mask)
        ).all()


def test_extracts_article_from_handwritten_layouts(spark, scorer):
    pages_df = create_pages_df(
        spark,
        [f"<html><head></head><body>{body}</body></html>" for body in LAYOUTS.values()],
    )
    actual = dict(zip(LAYOUTS, values(extract_main_text(pages_df, scorer), "text")))
    assert actual == dict.fromkeys(
        LAYOUTS, f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_generalizes_to_held_out_layouts(spark, scorer):
    html_pages, expected_texts = zip(*generate_synthetic_pages(300, seed=1))
    actual_texts = values(
        extract_main_text(create_pages_df(spark, html_pages), scorer), "text"
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(actual_texts, expected_texts)
            ]
        )
        > 0.9
    )


def test_handles_edge_case_rows(spark, scorer):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 20_000}</article>"
    nested_page = "<div>" * 20_000 + f"<article>{ARTICLE_HTML}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (4, long_page),
        (5, nested_page),
        (5, nested_page),
        (None, f"<p>😀 {FIRST_PARAGRAPH}"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id long, html string")
    )
    result = assert_columns_preserved(extract_main_text(pages_df, scorer))
    article_text = f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    assert [row["text"] for row in result] == [
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        article_text,
        article_text,
        f"😀 {FIRST_PARAGRAPH}",
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in result)


def test_handles_empty_input(spark, scorer):
    assert extract_main_text(create_pages_df(spark, []), scorer).collect() == []


def test_query_returns_exact_article_text(spark, delivered_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = collect_sorted_rows(queries.load_table(spark, delivered_dir, "pages"))
    assert values(queries.html_extraction(spark, delivered_dir), "text") == [
        extract_article_text(page["html"]) for page in pages
    ]
