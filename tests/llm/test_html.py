"""Tests for HTML main-text extraction. The pages are synthetic and not part of the model's training data."""

import html
import itertools
import re

import numpy as np
import pytest

from reeltrack.llm import queries
from reeltrack.llm.corpus import TABLE_SCHEMAS, read_corpus
from reeltrack.llm.html.dom import Forest
from reeltrack.llm.html.extraction import (
    extract_main_text,
    extract_text_batch,
    train_extractor,
)
from reeltrack.llm.html.layouts import generate_labelled_layouts
from reeltrack.llm.html.tree_crf import CONTENT, labelled_states, sum_product
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import LONG_TEXT, random_text, with_clashing_columns

FIRST = random_text(1, 60)
SECOND = random_text(2, 45)
NOISE = "noise " * 30
LINKS = "".join(f'<li><a href="/{n}">noise</a></li>' for n in range(5))
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>noise</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{STORY}</article>
        <section id="comments"><article><p>{NOISE * 9}</p></article></section></main><aside><p>{NOISE}</p></aside>
        <footer>{NOISE}</footer>""",
    "named": f"""<div class="cookieBanner"><p>{NOISE}</p><button>noise</button></div><div class="page has-sidebar">
        <div class="post-body">{STORY}</div><div id=sidebar><div class="text">{NOISE}</div></div></div>
        <div class="comment-list"><div class="comment-body"><p>{NOISE * 9}</p></div></div>
        <div class='foot'>noise</div>""",
    "inserts": f"""<article><header><h1>Title</h1></header><p>{FIRST}</p><div class="ad-slot">{NOISE}</div>
        <aside>{NOISE}</aside><p style="display: none">{NOISE}</p><p>{SECOND}<span hidden>noise</span></p>
        <form><label>noise</label><p>{NOISE}</p></form><div class="comments"><p>{NOISE}</p></div></article>""",
    "bare": f"<div><ul>{LINKS}</ul></div><div><div>{STORY}</div><div><ul>{LINKS}</ul></div></div><div>{NOISE}</div>",
    "table": f"<table><tr><td colspan=2><a href=/>noise</a><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>noise</table>",
    "in one form": f"<FORM><NAV>{LINKS}</NAV><DIV ID='content'>{STORY}</DIV><FOOTER>{NOISE}</FOOTER></FORM>",
    "no container": f"<nav>{LINKS}</nav><div class='ad'>{NOISE}</div>{STORY}<footer>{NOISE}</footer>",
    "nothing else": STORY,
    "in parts": f"<div><h1>Title</h1><div><p>{FIRST}</div><div class=promo>{NOISE}</div><div><p>{SECOND}</div></div>",
    "deep": f"<div>{LINKS}</div><div><h1>Title</h1><div><div>{FIRST}</div></div><div><div>{SECOND}</div></div></div>",
    "teasers": f"<div>{STORY}</div><div>{f'<article><h3><a href=/>noise</a></h3><p>{NOISE}</article>' * 3}</div>",
    "misnamed": f"<nav>{LINKS}</nav><article class='post comments-open'><p>Title<p>{FIRST}<p>{SECOND}</article>",
}


@pytest.fixture(scope="module")
def model():
    return train_extractor()


def test_sum_product_matches_brute_force_marginals():
    forest = Forest(["<div><p>a</p><p>b</p></div>", "c"])
    rng = np.random.default_rng(0)
    potentials = rng.normal(0, 2, (len(forest.tag), 3))
    edges = rng.normal(0, 2, (3, 3))
    states = np.array(list(itertools.product(range(3), repeat=len(forest.tag))))
    children = np.flatnonzero(forest.parent >= 0)
    parent_states = states[:, forest.parent[children]]
    child_states = states[:, children]
    weights = np.exp(
        potentials[np.arange(len(forest.tag)), states].sum(axis=1)
        + edges[parent_states, child_states].sum(axis=1)
    )
    weights = weights / weights.sum()
    one_hot = np.eye(3)
    marginals, expected_edges = sum_product(forest, potentials, edges)
    assert marginals == pytest.approx(np.einsum("a,ans->ns", weights, one_hot[states]))
    assert expected_edges == pytest.approx(
        np.einsum(
            "a,anp,anc->pc", weights, one_hot[parent_states], one_hot[child_states]
        )
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_only_article_text(model, name):
    assert extract_text_batch([LAYOUTS[name]], model)[0] == [f"Title {FIRST} {SECOND}"]


def test_strips_markup_decodes_entities_and_collapses_whitespace(model):
    page = """<!DOCTYPE html><title>no</title><script>"</p><p>no"</script>
        <article><h1 title="a>b">A&nbsp;&amp;lt;\n B</h1>
        <p>un<b>bro</b><!-- <p>no -->ken<br>line 1 < 2 &#x1F600;<p><a href="/">linked</a> words<ul><li>one<li>two</ul>
        <table><tr><td>c<td>d</table><pre> x   y </pre></span></div></article><style>no"""
    assert extract_text_batch([page], model)[0] == [
        "A &lt; B unbroken line 1 < 2 😀 linked words one two c d x y"
    ]


def test_accuracy_on_held_out_layouts(model):
    forest = Forest(generate_labelled_layouts(300, seed=7))
    is_correct = (model.content_marginals(forest) > 0.5) == (
        labelled_states(forest) == CONTENT
    )
    assert np.average(is_correct, weights=[len(text) for text in forest.text]) > 0.98


def test_trains_on_labelled_pages(spark):
    page = "<aside{}><p>wanted text</p></aside><article{}><p>other text</p></article>"
    labelled = page.format(' data-label="content"', ' data-label="boilerplate"')
    trained_model = train_extractor(
        make_df(spark, "html string", [(labelled,)] * 10 + [(None,)]), layouts=0
    )
    assert extract_text_batch([page.format("", "")], trained_model)[0] == [
        "wanted text"
    ]


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page_id, url, page in read_corpus(spark, sample, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.extract_page_texts(spark, sample).drop("confidence"), expected)


def test_handles_edge_case_rows(spark, model):
    pages = [
        (1, None, None),
        (2, "b", ""),
        (3, "c", f"<nav>{LINKS}</nav>"),
        *[(None, "d", f"<article><p>{LONG_TEXT}")] * 2,
        (
            5,
            "e",
            "<article>"
            + "<div>" * 5000
            + f"{FIRST} &#{'9' * 5000};"
            + '<a x="' * 50_000,
        ),
    ]
    texts = extract_main_text(
        with_clashing_columns(make_df(spark, TABLE_SCHEMAS["pages"], pages)), model
    )
    expected = [
        (1, "", True),
        (2, "", True),
        (3, "", True),
        *[(None, LONG_TEXT, False)] * 2,
        (5, f"{FIRST} �", False),
    ]
    assert_rows(texts.selectExpr("page_id", "text", "confidence IS NULL"), expected)


def test_handles_empty_input(spark, model):
    assert_rows(
        extract_main_text(make_df(spark, TABLE_SCHEMAS["pages"], []), model), []
    )
