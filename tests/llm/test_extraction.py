"""Test leaf block parsing, CRF decoding against brute force, and extraction on unseen layouts.

All pages, including their reader comments, are synthetic.
"""

import random
import time
from itertools import pairwise, product

import numpy as np
import pytest

from spanhouse.llm.crf import ChainCrf, fit_crf
from spanhouse.llm.extraction import extract_main_text, fit_extractor, main_text
from spanhouse.llm.html_blocks import parse
from spanhouse.llm.page_layouts import Layout, generate_synthetic_pages
from tests.helpers import bag, table
from tests.llm.corpora import generate_text

PAGE_SCHEMA = "page_id long, url string, html string, text string, main_text string"
FIRST, SECOND, OTHER = (
    generate_text(random.Random(seed), 45) + "." for seed in range(3)
)
ARTICLE_HTML = (
    f"<h1>The title</h1><p>{FIRST}</p><h2>More</h2><p>Short.</p><p>{SECOND}</p>"
)
EXPECTED_TEXT = f"The title\n{FIRST}\nMore\nShort.\n{SECOND}"
NAV_LINKS_HTML = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About us</a></ul>"
)

HANDWRITTEN_PAGES = [
    f"<body><header><h1>Site</h1><p>A motto</p></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"</article><section id=comments><h3>Replies</h3><article><p>{OTHER * 4}</p></article>"
    f"</section></main><aside><p>{OTHER}</p></aside><footer>&copy; Site</footer>",
    f'<body class="has-sidebar"><div id="cookieNotice">{OTHER}<button>OK</button></div>'
    f'<div class="top-menu">{NAV_LINKS_HTML}</div><div class="post-body">{ARTICLE_HTML}</div>'
    f'<div class="comment-list"><div><p>{OTHER}</p></div></div><div id="site_footer">{OTHER}</div>',
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><a href=/t>Terms</a> | <a href=/p>Privacy</a></div>"
    "<div>&copy; 2024 Site</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Site</table>",
    f'<form id="all"><nav>{NAV_LINKS_HTML}</nav><div class="content sidebar-right">{ARTICLE_HTML}</div></form>',
    f'<article><header><h1>The title</h1></header><p>{FIRST}<div class="ad-slot">{OTHER}</div>'
    f"<h2>More</h2><p>Short.<form><p>Sign up for our letter.<input></form><p>{SECOND}"
    f'<div class="share"><a href=#>Share</a></div><footer>Filed under things</footer></article>',
    ARTICLE_HTML,
    f'<div class="c1">{NAV_LINKS_HTML}</div><div class="c2"><p>We use cookies.<button>OK</button></div>'
    f'<div class="c3"><div class="c4">{ARTICLE_HTML}</div><div class="c5"><h3>More</h3>{NAV_LINKS_HTML}</div></div>'
    '<div class="c6"><p>All rights reserved.</div>',
    f'<div role="banner"><p>{OTHER}</div><div role="main">{ARTICLE_HTML}<div class="comments"><p>{OTHER}'
    f'<p>{OTHER}</div></div><div role="complementary"><p>{OTHER}</div>',
    f"<div><p>{OTHER}</p></div><article>{ARTICLE_HTML}</article><div><p>{OTHER}</p><p>{OTHER}</p></div>",
    f'<main><h1>The title</h1><div class="text"><p>{FIRST}</p><aside><p>{OTHER}</aside>'
    f"<h2>More</h2><ul><li>Short.</ul><blockquote><p>{SECOND}</blockquote></div></main>",
]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f</p>g", ["a bc d", "e f", "g"]),
        ("<p>&lt;i&gt; &amp;amp; &eacute;&#233;&#xE9;&nbsp;x</p>", ["<i> &amp; ééé x"]),
        (
            '<title>t</title><script>a="</p>"</SCRIPT>x<style>p{}</style><!-- <p>c -->y',
            ["xy"],
        ),
        ("""<p title="a>b" lang='>'>1 < 2 > 0""", ["1 < 2 > 0"]),
        (
            '<p hidden>a<p style="display: none">b<p>c<select><option>d</select><svg/>e',
            ["ce"],
        ),
        (
            "</div></b>a<div><b>b<div>c</b>d</div>e<!-- never closed <p>f",
            ["a", "b", "cd", "e"],
        ),
        ("&#" + "9" * 5000 + "; <a href='x", ["�"]),
        ("", []),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in parse(html).blocks] == blocks


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for length in list(range(7)) * 10:
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        model = ChainCrf(dict(zip("abcdefg", scores.tolist())), transitions.tolist())
        best_labels = max(
            product((0, 1), repeat=length),
            key=lambda labels: scores @ labels
            + sum(transitions[pair] for pair in pairwise(labels)),
        )
        assert model.decode(
            [[feature, "unknown"] for feature in "abcdefg"[:length]]
        ) == list(best_labels)


def test_crf_learns_label_transitions():
    examples = [
        ([[first_feature], ["same"], ["same"], ["same"]], [first_feature == "yes"] * 4)
        for first_feature in ("yes", "no")
    ]
    model = fit_crf(examples * 20)
    assert all(model.decode(sequence) == labels for sequence, labels in examples)


@pytest.fixture(scope="module")
def model(spark):
    pages = [
        (page_id, None, f"<p>{generate_text(random.Random(page_id), 300)}", "", "")
        for page_id in range(40)
    ]
    pages += [(None,) * 5, (50, "", "<p></p>", "", "")]
    return fit_extractor(generate_synthetic_pages(table(spark, PAGE_SCHEMA, pages)))


@pytest.mark.parametrize("number", range(len(HANDWRITTEN_PAGES)))
def test_extracts_main_text_from_handwritten_layouts(model, number):
    assert main_text(HANDWRITTEN_PAGES[number], model) == EXPECTED_TEXT


def test_held_out_accuracy(model):
    words = generate_text(random.Random(7), 2000, "bcdfgu").split()
    is_correct = []
    for seed in range(10_000, 10_200):
        html, expected = Layout(words, random.Random(seed)).page()
        extracted_blocks, expected_blocks = set(
            main_text(html, model).split("\n")
        ), set(expected.split("\n"))
        is_correct += [
            (block.text in extracted_blocks) == (block.text in expected_blocks)
            for block in parse(html).blocks
        ]
    assert np.mean(is_correct) > 0.95


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>", "<", "<a x='", "</i>", "<p><i>x", "<!--", "&"]
)
def test_degenerate_pages_take_linear_time(model, unit):
    start_time = time.process_time()
    main_text(unit * 30_000, model)
    assert time.process_time() - start_time < 5


def test_extracts_every_row_without_truncation(spark, model):
    long_html = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST}' * 3000}</article>"
    pages = [(1, "a", HANDWRITTEN_PAGES[0])] * 2 + [
        (None, None, None),
        (2, "b", ""),
        (3, "c", long_html),
    ]
    expected_texts = [EXPECTED_TEXT, EXPECTED_TEXT, "", "", "\n".join([FIRST] * 3000)]
    result_df = extract_main_text(
        table(spark, PAGE_SCHEMA, [(*page, "x", "x") for page in pages]), model
    )
    assert bag(result_df) == bag(
        (*page[:2], text) for page, text in zip(pages, expected_texts)
    )


def test_model_trained_on_empty_input_extracts_nothing(spark):
    pages_df = table(spark, PAGE_SCHEMA, [])
    model = fit_extractor(generate_synthetic_pages(pages_df))
    assert (
        main_text(ARTICLE_HTML, model) == ""
        and extract_main_text(pages_df, model).collect() == []
    )
