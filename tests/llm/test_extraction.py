"""Tests for main text extraction from HTML. All pages and reader comments here are synthetic."""

from __future__ import annotations

import html
import re
import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingflow.llm import queries
from filingflow.llm.extraction import (
    WORD_KINDS,
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from filingflow.llm.html_tokens import tokenize
from filingflow.llm.tables import read_corpus
from tests.builders import make_df
from tests.comparing import rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    collect_multiset,
    prose,
    with_conflicting_columns,
)

A = "The first paragraph has several words in it."
B = "The second one has a few more of them."
BOTH_PARAGRAPHS = f"{A}\n\n{B}"

CASES = {
    None: "",
    "": "",
    "<nav>Home</nav><p> </p>": "",
    "1 < 2 &amp;&#x41;&eacute;&#99999999999; &lt;p&gt;": "1 < 2 &Aé� <p>",
    "<P>One \n\t two<BR>th<b>ree</P><p>Four": "One two three\n\nFour",
    f"<p><a href='>'>Linked</a> {A}</p>": f"Linked {A}",
    f'<title>T</title><script>x="</p><p>"</script><p>{A}<p>{B}': BOTH_PARAGRAPHS,
    f"<p>{A}<style>p{{}}</style><!-- <p>no --><p>{B}": BOTH_PARAGRAPHS,
    f'<p>{A}</p><div class="ad-slot"><div>{A}</div>{A}</div><p>{B}</p>': BOTH_PARAGRAPHS,
    f"<p>{A}<p class=promo>Buy<p hidden>x<form><label>Mail</label></form><p>{B}": BOTH_PARAGRAPHS,
    f'<p>{A}</p><p>{B}</p><section id="comments"><article><p>{A * 9}</p></article></section>': BOTH_PARAGRAPHS,
    f"<p>{A}</p><article><p>{A}<p>{B}</article><div><p>{B * 9}</p></div>": BOTH_PARAGRAPHS,
    f"<header>Site</header><article><header><h1>{A}</h1></header><p>{B}</p></article>": BOTH_PARAGRAPHS,
    f'<body class="nav-open"><div class="has-sidebar"><p>{A}<p>{B}</div><aside>{A * 9}': BOTH_PARAGRAPHS,
    f"<form><main><ul><li>{A}<li class='share'>x<li>{B}</ul></main></form>": BOTH_PARAGRAPHS,
    f'<div class="sidebar-left"><nav>x</nav><article><h1>{A}</h1><p>{B}</article>x</div>': BOTH_PARAGRAPHS,
    f'<article class="post comments-open"><header><h1>{A}</h1></header><p>{B}</article>': BOTH_PARAGRAPHS,
    f"<form><p>Sign in<article><h1>{A}</h1><p>{B}</article><div>{B * 9}</div></form>": BOTH_PARAGRAPHS,
    f"<article><p>{A}<div class=promo><h1>Buy</h1>{A}</div><p>{B}</article>": BOTH_PARAGRAPHS,
    f"<p>{A}<p>{B}<aside><article><h1>{A}</h1><p>{A * 9}</article></aside>": BOTH_PARAGRAPHS,
    f"<h1>{A}</h1><p>{B}<div id=related><article><h1>{A}</h1><p>{A * 9}</article></div>": BOTH_PARAGRAPHS,
    f"<div><nav>unclosed</div><svg/><p>{A}<p>{B}<a href=": BOTH_PARAGRAPHS,
    f"<p>{A}</p>" * 50_000: "\n\n".join([A] * 50_000),
}


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[i:j]) for i in bounds for j in bounds
    )


def test_removes_markup_and_boilerplate(spark):
    records = [(n, None, page) for n, page in enumerate(CASES)] * 2
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, records)
    ).withColumn("text", F.lit(0))
    expected = dict.fromkeys(enumerate(CASES.values()), 2)
    assert collect_multiset(extract_main_text(pages_df), "page_id", "text") == expected


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script>", "<div>", "</p>", "&#1"]
)
def test_tokenizes_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    list(tokenize(piece * 100_000))
    assert time.process_time() - start_time < 3


def test_fitted_weights_extract_articles_without_markup_hints(spark):
    rng = Random(1)
    labelled, expected = [], []
    for _ in range(80):
        blocks = [prose(rng, 40), prose(rng, 24), prose(rng, 3)]
        prefix = f"<table><tr><td>{prose(rng, 8)}</td></tr></table><div>"
        article = "".join(f"<section>{block}</section>" for block in blocks)
        suffix = f"</div><ul><li>{prose(rng, 8)}<li><a>{prose(rng, 8)}</a></ul>"
        labelled.append((prefix + article + suffix, len(prefix), len(prefix + article)))
        expected.append("\n\n".join(blocks))
    train_df = make_df(
        spark, "html string, begin int, end int", [*labelled[:60], (None, 0, 1)]
    )
    weights = fit_token_weights(train_df, sample_size=50)
    held_out_df = make_df(
        spark, PAGES_SCHEMA, [(n, None, labelled[n][0]) for n in range(60, 80)]
    )

    def count_correct(token_weights):
        extracted = rows(
            extract_main_text(held_out_df, token_weights), "page_id", "text"
        )
        return sum(text == expected[n] for n, text in extracted)

    assert (count_correct(TokenWeights()), count_correct(weights)) == (0, 20)
    assert {
        kind for kind, score in weights.scores().items() if score >= 0
    } == WORD_KINDS


def test_labels_only_pages_with_a_single_closed_article(spark):
    pages = [
        "é<ARTICLE>a</article>",
        "<article>a",
        "<article></article>" * 2,
        "a",
        None,
    ]
    labelled_df = label_by_markup(
        make_df(spark, PAGES_SCHEMA, [(1, None, page) for page in pages])
    )
    assert rows(labelled_df) == [(pages[0], 2, 11)]
    assert fit_token_weights(labelled_df.limit(0)) == TokenWeights()


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = []
    for page_id, url, page in rows(read_corpus(spark, data_dir, "pages")):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(f).split()) for f in fragments if f.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.page_texts(spark, data_dir)) == expected
