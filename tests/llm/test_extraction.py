import html
import re
import time
from itertools import product

import numpy as np
import pytest

from cleanmart.llm import jobs, labelled
from cleanmart.llm.blocks import parse_text_blocks
from cleanmart.llm.extraction import (
    IN_ARTICLE,
    IN_MAIN_BOX,
    OUTSIDE,
    BlockFeatures,
    Split,
    block_features,
    fit_block_tree,
    grow_tree,
    is_content,
    extract_main_text,
)
from tests.llm.support import random_text

LONG, OTHER, NOISE = (f"{random_text(seed, 45)}." for seed in range(3))
MENU = '<a href="/">Home</a> <a href="/a">About</a>'


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(labelled.load_page_blocks(spark))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b> \n\t c&nbsp;d<br>e</p><p> </p><div>f", ["ab c d e", "f"]),
        ("&amp;lt; &#233;&#x41; &eacute; 1 < 2 &bogus;", ["&lt; éA é 1 < 2 &bogus;"]),
        ('<script>x = "</p><p>no";</SCRIPT>a<!-- <p>no -->b<style>p{}</style>', ["ab"]),
        ("<p title=\"a > b\" data-x='<p>'>text", ["text"]),
        (
            '<title>no</title><p hidden>no<p>a<span style="display: none">no</span>',
            ["a"],
        ),
        (
            "<p>a <svg><path d='1'/><text>no</text></svg> b<button>no</button></p>",
            ["a b"],
        ),
        ("</div></p>a<p>b<a href='", ["a", "b"]),
        ("&#" + "9" * 5000 + ";&#0000000000065;", ["\ufffdA"]),
    ],
)
def test_blocks_contain_only_visible_text(page, expected):
    assert [block.text for block in parse_text_blocks(page)] == expected


def test_features_describe_block_and_its_neighbours():
    blocks = parse_text_blocks(
        f'<div>{MENU}</div><p>one two <a href="#">three</a> four.</p><p>end'
    )
    assert list(block_features(blocks))[1][:7] == (IN_MAIN_BOX, 4, 0.25, 2, 1.0, 1, 0.0)


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<p><b>", "<div>", "</i>", '<a b="', "<![", "<"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_text_blocks(piece * 100_000)
    assert time.process_time() - start_time < 10


def test_tree_learns_rule_requiring_two_splits():
    features = np.array(list(product(range(4), range(4))), float)
    fitted_tree = grow_tree(
        features, (features[:, 0] > 1) & (features[:, 1] < 3), max_depth=2
    )
    assert fitted_tree == Split(0, 1.5, False, Split(1, 2.5, True, False))


def test_plain_text_is_classified_by_markup_regardless_of_length_and_neighbours(tree):
    word_counts = (0, 1, 3, 12, 300)
    link_densities = (0.0, 0.5, 1.0)
    for placement, n_words, *other_features in product(
        (IN_ARTICLE, OUTSIDE),
        word_counts[1:],
        word_counts,
        link_densities,
        word_counts,
        link_densities,
        *[(False, True)] * 2,
    ):
        features = BlockFeatures(placement, n_words, 0.0, *other_features)
        assert is_content(tree, features) == (placement == IN_ARTICLE)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{NOISE}</header><main><h1>Title</h1><p>{LONG}<p>Yes.<p>{OTHER}</main><p>{NOISE}",
        f'<div class="page has-sidebar"><article><h1>Title</h1><p>{LONG}</p><p class="ad">{NOISE}'
        f'<p>Yes.</p><p>{OTHER}</p><div id="comments"><article>{NOISE}</article></div></article>'
        f'<div class="right-sidebar">{NOISE}</div></div>',
        f"<main><article><h1>Title</h1>{LONG} Yes. {OTHER}</article>{f'<p>{NOISE}' * 5}</main>",
        f"<form><div>{MENU}</div><article><h1>Title</h1>{LONG}<br>Yes.<p>{OTHER}</article></form>",
        f"<div>{MENU}</div><h1>Title</h1><p>{LONG}</p><p>Yes.</p><p>{OTHER}</p><div>{MENU}</div>"
        "<div>Made by us</div>",
        f"<div>{NOISE}</div><div><h1>Title</h1><p>{LONG}<div>{NOISE}</div><p>Yes.<p>{OTHER}</div>"
        f"<div><div><p>{NOISE}</p></div><div><p>{NOISE}</p></div></div><div>{MENU}</div>",
        f"<div>{MENU}</div><h1>Title</h1><div>{LONG}</div><div>Yes.</div><div>{OTHER}</div>"
        f"<div>{MENU}</div><div>Made by us</div>",
    ],
    ids=[
        "semantic",
        "classes",
        "bare comments",
        "form",
        "unmarked",
        "wordy boxes",
        "divisions",
    ],
)
def test_extracts_main_text_from_unseen_layouts(tree, page):
    assert extract_main_text(page, tree) == f"Title {LONG} Yes. {OTHER}"


@pytest.mark.parametrize("page", [None, "", "<html></html>", f"<nav>{MENU}</nav>"])
def test_returns_empty_text_for_page_without_content(tree, page):
    assert extract_main_text(page, tree) == ""


def test_job_extracts_exact_article_text(spark, sample_data):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = spark.read.parquet(f"{sample_data}/pages.parquet").collect()
    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in pages
    ]
    assert sorted(jobs.extract_page_texts(spark, sample_data).collect()) == sorted(
        expected
    )
