"""Tests for main text extraction on synthetic HTML pages."""

import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchflow.llm.html_text import extract_main_text, html_to_main_text, score_blocks
from tests.builders import make_df
from tests.compare import assert_rows_equal

SENTENCE = "The river rose, slowly at first, and then the town woke up. Nobody, it seems, had seen it coming."
PARAGRAPHS_HTML = f"<p>{SENTENCE}</p>" * 4
PARAGRAPHS_TEXT = " ".join([SENTENCE] * 4)
MENU_HTML = "<ul>" + "<li><a href='/x'>A section</a></li>" * 8 + "</ul>"
HTML_FRAGMENTS = "<p> </p> <a> </a> <div> </div> <li> <td> </table> <b> </b> <![ <!-- <svg> < & x".split()
COMMENTS_HTML = f"<div class='k7'><b>A reader</b><p>{SENTENCE}</p></div>" * 9


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div class="cookie-notice">We use cookies, sorry.</div>
            <main><article><header><h1>Flood</h1></header>{PARAGRAPHS_HTML}<div class="adSlot">Buy this, now.</div>
            <form><label>Mail</label></form><footer>Tags</footer></article>
            <section id="comments"><article>{PARAGRAPHS_HTML * 3}</article></section></main>
            <aside>{PARAGRAPHS_HTML * 2}</aside><footer>All rights reserved.</footer>""",
        f"""<div class="a1">{MENU_HTML}</div><div class="b2"><h1>Flood</h1><div class="c3">{PARAGRAPHS_HTML}</div></div>
            <div class="d4">{COMMENTS_HTML}</div><div class="e5">Buy one, get one free.</div>""",
        f"""<form><div class="page has-sidebar"><div class="post"><h1><a href="/">Flood</a></h1>{PARAGRAPHS_HTML}{MENU_HTML}</div>
            <div class="sidebar"><p>{SENTENCE}</p></div></div></form>""",
        f"""<table><tr><td class="l">{MENU_HTML}<td class="m">Flood<br>{f"{SENTENCE}<br>" * 4}</table><div>Imprint</div>""",
        f"<title>No</title><h1>Flood</h1>{PARAGRAPHS_HTML.replace('</p>', '')}<div>Imprint, and so on.</div>",
        f"<div class=x><h1>Flood</h1>{f'<section><p>{SENTENCE}<p>{SENTENCE}</section>' * 2}</div><div>Bye</div>",
        f"<div class=x><h2>Flood</h2>{f'<div class=y>{SENTENCE}</div>' * 4}</div><div>{SENTENCE}</div>",
        f"<div class=x><h1>Flood</h1><div class=y>{SENTENCE}</div><div>{f'<p>{SENTENCE}' * 3}</div></div>",
        f"<article class='tag-social'><h2>Flood</h2>{PARAGRAPHS_HTML}<ins class=ad>Buy</ins></article>",
        f"<article><h1>Flood</h1>{PARAGRAPHS_HTML}</article><article><p>Also, read this.</p></article>",
    ],
    ids="semantic opaque wrappers table bare sections divisions lead tagged teaser".split(),
)
def test_extracts_article_across_layouts(page):
    assert html_to_main_text(page) == f"Flood {PARAGRAPHS_TEXT}"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<article><p>a&amp;amp;b &lt;i&gt; &#x1F600;&nbsp;&copy;\n\t c</article>",
            "a&amp;b <i> 😀 © c",
        ),
        (
            "<article>un<b>bro</b>ken<br>line<p>1<p><b>2<p>see <a href=x>this</a>.",
            "unbroken line 1 2 see this.",
        ),
        (
            "<article>a<script>'</p>'</script><style>p{}</style><!-- x --><span hidden>x</span>b</article>",
            "ab",
        ),
        (
            f"<article><h2>Hi</h2>{PARAGRAPHS_HTML}<ul><li>x<li>y</ul><table><tr><td>1<td>2",
            f"Hi {PARAGRAPHS_TEXT} x y 1 2",
        ),
        (
            f"<div class=ad>{PARAGRAPHS_TEXT}</div><div>A line of no use, at all.</div><article><p>Hi</article>",
            "Hi",
        ),
        (f"<nav>{MENU_HTML}</nav><footer>{SENTENCE}</footer>", ""),
        ("no markup at all", "no markup at all"),
    ],
)
def test_text_is_decoded_and_joined(page, expected):
    assert html_to_main_text(page) == expected


@pytest.mark.parametrize(
    "around",
    [
        "<article class='post comments-open'>{}</article>",
        "<div class='page has-header'><article>{}</article></div>",
        "<div class='content-and-sidebar'>{}</div>",
        "<form>{}</form>",
    ],
)
def test_extracts_article_inside_boilerplate_like_wrapper(around):
    assert (
        html_to_main_text(
            around.format(f"<h1>Flood</h1>{PARAGRAPHS_HTML}") + "<div>Imprint</div>"
        )
        == f"Flood {PARAGRAPHS_TEXT}"
    )


@pytest.mark.parametrize(
    ("part", "text"),
    [
        *(
            (
                f"<section id='{section_id}'><h2>More</h2><p>{SENTENCE}</p></section>",
                f" More {SENTENCE}",
            )
            for section_id in (
                "discussion",
                "related-work",
                "social-impact",
                "header-files",
            )
        ),
        (
            "<h2><a href='#x'>Aftermath</a></h2><ul><li><a href='/r'>A report</a></ul>",
            " Aftermath A report",
        ),
        (
            "<pre><code>x = 1 <span class='comment'># one</span></code></pre>",
            " x = 1 # one",
        ),
        (
            f"<section><h2>Step</h2><p>{SENTENCE}</p></section>" * 9,
            f" Step {SENTENCE}" * 9,
        ),
        ("<span class='cookie-notice'>We use cookies, sorry.</span>", ""),
        (f"<x-end role='contentinfo'>{SENTENCE}</x-end>", ""),
        ("<div class='share'>Share this:</div>", ""),
        (MENU_HTML, ""),
        (COMMENTS_HTML, ""),
        (f"<section id='discussion'><h2>Readers say</h2>{COMMENTS_HTML}</section>", ""),
    ],
)
def test_elements_inside_article_are_classified_individually(part, text):
    assert (
        html_to_main_text(f"<article>{PARAGRAPHS_HTML}{part}</article>")
        == PARAGRAPHS_TEXT + text
    )


def test_extracts_body_split_across_sibling_divs():
    page = f"<div class=a>{PARAGRAPHS_HTML}</div><div class=b><p>{SENTENCE}</p></div><div class=c><p>Imprint.</p></div>"
    assert html_to_main_text(page) == f"{PARAGRAPHS_TEXT} {SENTENCE}"


def test_blocks_are_scored_by_weighted_ratios_and_filtered_by_threshold():
    page = f"<div class=a><h2>Hi</h2>{PARAGRAPHS_HTML}</div><div class=b>One, two.</div><div class=b>Three</div>"
    page += f"<div class=ad>{SENTENCE}</div>"
    article_score = math.sqrt((2 + 4 * len(SENTENCE)) * (4 * 6 + 1))
    fragment_score = math.sqrt(14 / 2 * (2 + 1) / 2)
    ad_score = 0.02 * math.sqrt(len(SENTENCE) * (6 + 1))
    assert [score for _, score in score_blocks(page)] == pytest.approx(
        [article_score] * 5 + [fragment_score] * 2 + [ad_score]
    )
    extra_texts = [
        html_to_main_text(page, threshold).removeprefix(f"Hi {PARAGRAPHS_TEXT}")
        for threshold in (0.5, 0.02, 0)
    ]
    assert extra_texts == ["", " One, two. Three", f" One, two. Three {SENTENCE}"]


@pytest.mark.parametrize("name", [" class=x{}x", ""])
def test_extracts_sample_pages_without_semantic_markup(sample_dir, name):
    semantic_tag_pattern = re.compile('<(/?)(nav|article|footer|div class="ad")>')
    for page in pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist():
        generic_page = semantic_tag_pattern.sub(
            lambda match: f"<{match[1]}div{name.format(match[2][0])}>", page
        )
        assert (
            html_to_main_text(generic_page)
            == html_to_main_text(page)
            != html_to_main_text(page, threshold=0)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = html_to_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_duplicate_nested_and_long_pages_with_column_name_collisions(
    spark,
):
    rows = [
        (1, None, 7),
        (2, "", 7),
        (3, "<div><b>" * 20_000 + "deep", 7),
        (4, PARAGRAPHS_HTML * 3000, 7),
    ]
    rows += [(None, "é😀", 7)] * 2
    actual_df = extract_main_text(
        make_df(spark, "page_id long, html string, text int", rows)
    ).drop("html")
    long_text = " ".join([PARAGRAPHS_TEXT] * 3000)
    assert_rows_equal(
        actual_df,
        [(1, "", 0), (2, "", 0), (3, "deep", 4), (4, long_text, len(long_text))]
        + [(None, "é😀", 2)] * 2,
    )
