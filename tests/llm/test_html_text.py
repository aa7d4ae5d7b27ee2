"""Tests for main-text extraction from HTML. All pages in this file are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chunkwell.llm.html_text import extract_main_text
from chunkwell.llm.kernels.tag_ratios import (
    extract_article_text,
    gaussian_smooth,
    threshold,
)
from chunkwell.llm.queries import page_texts
from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import make_df, random_words, read_sample_rows

FIRST, SECOND, REMARK = (
    " ".join(random_words(seed, n_words))
    for seed, n_words in ((1, 80), (2, 60), (3, 25))
)
BODY_HTML = f"<p>{FIRST}<p>Short.<h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\nPart\none\ntwo\n{SECOND}"
LINKS_HTML = "<ul>" + "<li><a href='/a'>Another page</a>" * 6 + "</ul>"
COMMENTS_HTML = f"<div><div><b>Reader</b></div><div><p>{REMARK}</p></div></div>" * 12
HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> </a> <h1> </h1> <nav> <header> <article> <main> <svg> <br/> <![x[ <!-- < &# x".split(),
    *("<a href=x>", "<b class=menu>", "<p hidden>", "Comments"),
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article><h1>Title</h1>{BODY_HTML}</article>"
    f"<aside>{REMARK}</aside><footer>{REMARK}</footer>",
    "unmarked": f"<div>{LINKS_HTML}</div><div><h1>Title</h1>{BODY_HTML}</div><div>{COMMENTS_HTML}</div><div>{REMARK}{LINKS_HTML}</div>",
    "named": f"<div id=cookieNotice>{REMARK}</div><h1>Title</h1><div class=text>{BODY_HTML}</div>"
    f"<div class='post-comments'><p>{FIRST * 9}</div>",
    "cluttered article": f"<article><header><h1>Title</h1><p>By someone</header>{BODY_HTML}<div class=ad>{REMARK}</div>"
    f"{LINKS_HTML}<form>{REMARK}</form><p hidden>{REMARK}</p>"
    f"<section id=comments><article>{REMARK}</article></section></article>",
    "wrapped in a form": f"<form><div class=has-sidebar><div><h1>Title</h1>{BODY_HTML}</div>"
    f"<div class=sidebar>{REMARK}</div></div></form>",
    "in sections": f"<div>{LINKS_HTML}</div><div><h1>Title</h1><div class=s><p>{FIRST}<p>Short.</div>"
    f"<div class=s><h2>Part</h2>one<br>two<p>{SECOND}</div></div><div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td><h1>Title</h1>{BODY_HTML}<td>Buy now</table>",
    "cut off": f"<title>T</title><script>a='</p><p>x'</script><style>p{{}}</style><!-- <p>x -->"
    f"<h1>Title</h1>{BODY_HTML[:-4]}",
    "classed by topic": f"<article class='post category-social tag-search'><h2>Title</h2>{BODY_HTML}</article>",
    "classed by company": f"<div class='page with-sidebar'><div><h2>Title</h2>{BODY_HTML}</div>"
    f"<div class=sidebar>{REMARK}</div></div>",
    "wrapper around main": f"<div class=content-sidebar-wrap><main><h2>Title</h2>{BODY_HTML}</main></div>",
    "loose in the body": f"<div>{REMARK} <a href=x>OK</a></div><div>{LINKS_HTML}</div><h1>Title</h1>{BODY_HTML}"
    f"<div><a href=x>Privacy</a> | <a href=x>Terms</a></div><div>{REMARK}</div>",
    "captioned boxes": f"<div><h1>Title</h1>{BODY_HTML}<div><h3>More stories</h3>{LINKS_HTML}</div>"
    f"<div><h3>12 Comments</h3>{COMMENTS_HTML}</div></div>",
    "site name as headline": f"<div><h1><a href=/>Site</a></h1>{LINKS_HTML}</div><div><h2>Title</h2>{BODY_HTML}</div>",
    "teasers": f"<div><h2>Title</h2>{BODY_HTML}</div><div>"
    + f"<article><h3>Other</h3><p>{REMARK}</article>" * 4,
    "marked in other ways": f"<main><h1>Title</h1><div aria-label=Advertisement>{REMARK}</div><video>{REMARK}</video>"
    f"{BODY_HTML}<small class=copyright>{REMARK}</small><ol class=commentlist><li>{REMARK}</ol></main>",
    "in a page builder's box": f"<h1>Title</h1><div class=elementor-widget-container>{BODY_HTML}</div><div>Imprint</div>",
    "form with a lesser title": f"<form><div>{LINKS_HTML}</div><div><h2>Title</h2>{BODY_HTML}</div></form><div>Imprint</div>",
    "in unlike boxes": f"<div class=lead><h1>Title</h1><p>{FIRST}<p>Short.<h2>Part</h2>one<br>two</div>"
    f"<div class=rest><p>{SECOND}</div><div>{LINKS_HTML}</div>",
    "comments under a heading": f"<article><h1>Title</h1>{BODY_HTML}<h3>Comments</h3><h4>Reader</h4><p>{FIRST}</article>",
}


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(page_texts(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_text(f"<html><body>{LAYOUTS[layout]}") == ARTICLE_TEXT


@pytest.mark.parametrize(
    "name", ["related-work", "search-strategy", "social-networks", "informed-consent"]
)
@pytest.mark.parametrize("outer", ["article", "div"])
def test_keeps_dense_text_despite_boilerplate_like_id(name, outer):
    section = f"<section id={name}><h2>Part</h2><p>{SECOND}<p>{FIRST}</section><div class={name}>Follow us</div>"
    page = f"<{outer}><h1>Title</h1>{BODY_HTML}{section}<p>{FIRST}</{outer}>"
    assert (
        extract_article_text(page)
        == f"{ARTICLE_TEXT}\nPart\n{SECOND}\n{FIRST}\n{FIRST}"
    )


def test_threshold_selects_article_among_unlabeled_divs(monkeypatch):
    page = f"<div>Welcome back</div><div><h1>Title</h1>{BODY_HTML}</div><div>{COMMENTS_HTML}</div><div>Imprint</div>"
    assert extract_article_text(page) == ARTICLE_TEXT
    monkeypatch.setattr("chunkwell.llm.kernels.tag_ratios.threshold", lambda values: 0)
    assert {"Welcome back", REMARK, "Imprint"} <= set(
        extract_article_text(page).splitlines()
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([3, 17, 61, 211, 997]), min_size=1, max_size=4),
        min_size=1,
        max_size=6,
    )
)
def test_matches_naive_implementation_on_unlabeled_divs(divs):
    page = "".join(
        "<div>" + "".join(f"<p>{'x' * size}</p>" for size in sizes) + "</div>"
        for sizes in divs
    )
    ratios = []
    positions = [0]
    div_indices = [div_index for div_index, sizes in enumerate(divs) for _ in sizes]
    for markup, text in re.findall("([^x]+)(x+)", page):
        ratios.append(min(len(text) / markup.count("<"), 400))
        positions.append(positions[-1] + 1 + markup.count("div") / 2)
    smoothed = []
    for line, ratio in enumerate(ratios):
        window = range(max(line - 4, 0), min(line + 5, len(ratios)))
        weights = [
            np.exp(-((positions[line + 1] - positions[neighbour + 1]) ** 2) / 4.5)
            for neighbour in window
        ]
        smoothed.append(
            min(
                np.average(
                    [ratios[neighbour] for neighbour in window], weights=weights
                ),
                2 * ratio,
            )
        )
    centroid = max(smoothed)
    for _ in smoothed:
        centroid = np.mean([value for value in smoothed if value >= centroid / 2])
    dense_divs = [
        div_index
        for div_index, value in zip(div_indices, smoothed)
        if value >= centroid / 2
    ]
    assert [*map(len, extract_article_text(page).splitlines())] == sum(
        divs[dense_divs[0] : dense_divs[-1] + 1], []
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = (
        "<p> a&amp;b\n\t<i>c</i>d&nbsp;&#x1F600; see <a href=x>this</a> &lt;p&gt; &#"
        + "9" * 5_000
    )
    assert extract_article_text(page) == "a&b cd \U0001f600 see this <p> �"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (f"<p>See <a href=x>{REMARK}</a>.</p>", f"See {REMARK}."),
        (f"<p><a name=x>{REMARK}</a></p>", REMARK),
        (
            "<p>a <a class=related href=x>b</a> <span class=search-term>c</span> <i class=ad>Buy</i> d</p>",
            "a b c d",
        ),
        ("<p>one <noscript><div>No</div></noscript>block</p>", "one block"),
        ("<p hidden>no<p>yes", "yes"),
        ("<pre><code><span class=comment># why</span></code></pre>", "# why"),
    ],
)
def test_preserves_content_of_last_block(markup, text):
    assert (
        extract_article_text(f"<article><h1>Title</h1>{BODY_HTML}{markup}</article>")
        == f"{ARTICLE_TEXT}\n{text}"
    )


def test_handles_edge_case_and_duplicate_pages(cramped):
    long_page = f"<p>{FIRST}" * 3_000
    pages = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "\U0001f600 plain",
        "\U0001f600 plain",
        long_page,
        "<div><b>" * 5_000 + "deep",
    ]
    expected = ["", "", "", pages[3], pages[3], "\n".join([FIRST] * 3_000), "deep"]
    pages_df = make_df(cramped, [*enumerate(pages)], "page_id", "html").withColumn(
        "text", F.lit(1)
    )
    actual = collect_sorted_tuples(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    )
    assert actual == [
        (page_id, text, len(text)) for page_id, text in enumerate(expected)
    ]
    assert collect_rows(extract_main_text(pages_df.filter("false"))) == []


def test_smoothing_keeps_short_line_and_threshold_drops_boilerplate():
    smoothed = gaussian_smooth(
        np.array([0, 0, 0, 0, 5, 5, 5, 0, 5, 5, 5, 0, 0, 0, 1, 0.0])
    )
    assert np.flatnonzero(smoothed >= threshold(smoothed)).tolist() == list(
        range(3, 12)
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_tolerates_malformed_html(fragments):
    text = extract_article_text("".join(fragments))
    assert text == text.strip() and "\n\n" not in text
