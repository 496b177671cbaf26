"""Test malformed HTML parsing, the CRF against brute force, and main text extraction. All pages are synthetic."""

from __future__ import annotations

import itertools
import math
import random
import re
from html import unescape

import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text, table
from tierscope.llm import jobs
from tierscope.llm.crf import ChainModel, LabelledSequence, fit_crf
from tierscope.llm.html_blocks import Page
from tierscope.llm.main_text import (
    train_default_extractor,
    extract_main_text,
    extract_page_text,
    train_extractor,
)
from tierscope.llm.page_layouts import generate_synthetic_page

ONE, TWO, OTHER = (
    generate_text(length, length).capitalize() + "." for length in (40, 25, 70)
)
LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
STORY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
LAYOUTS = {
    "semantic": f"<header><h1><a href='/'>Site</a></h1><p>Motto</p></header><nav>{LINKS}</nav><main><article>{STORY}"
    f"<footer>Filed under things</footer></article><section id=comments><h2>Comments</h2><article><p>{OTHER}</p>"
    f"</article></section></main><aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>",
    "named": f'<div class="cookieBanner"><p>{OTHER}</p></div><div class="page has-sidebar"><div class="post">{STORY}'
    f'</div><div class="side-col"><p>{OTHER}</p></div></div><div class="comment-list">{f"<p>{OTHER}</p>" * 9}</div>',
    "unnamed": f'<div class="c1">{LINKS}</div><div class="c2">{TWO}</div><div class="c3">{STORY}</div>'
    f'<div class="c4"><h3>Have your say</h3><div><p>{OTHER}</p></div><div><p>{OTHER}</p></div></div><div>© Site</div>',
    "table": f"<table><tr><td colspan=3>Site<tr><td>{LINKS}<td>{STORY}<td>{TWO}</table><center>© Site</center>",
    "inside a form": f"<form><div id=menu>{LINKS}</div><div id=main>{STORY}</div><div id=foot>{TWO}</div></form>",
    "interrupted": f'<article><h1>Title</h1><p>{ONE}<div class="ad-slot">{OTHER}</div><p>Short.<form><p>{TWO}</form>'
    f"<aside>{OTHER}</aside><p>{TWO}</article>",
    "nested": f'<div><ul><li>{LINKS}</ul></div><div><h1>Title</h1><div class="entry-content"><div>{ONE}</div>'
    f'<div>Short.</div><div>{TWO}</div></div></div><div role="contentinfo">{OTHER}</div>',
}


@pytest.fixture(scope="module")
def model():
    return train_default_extractor()


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e&nbsp;f<p>&lt;g&gt; &amp;amp; &#233;",
            ["a bc d e f", "<g> &amp; é"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no -->a<div>b</div>c',
            ["a", "b", "c"],
        ),
        (
            "<div hidden><div>no</div>no</div>a<span style='display: none'>no</span><svg><text>no</text></svg>",
            ["a"],
        ),
        (
            "</div></p><ul><li>a<li>b</ul><p hidden>no<p>1 < 2<![odd]>",
            ["a", "b", "1 < 2"],
        ),
        ("<div>a<button>never closed</div><p>b", ["a", "b"]),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
        ("", []),
    ],
)
def test_parses_blocks_from_edge_case_html(html, texts):
    page = Page(html)
    assert [block.text for block in page.blocks] == texts and len(
        page.features()[0]
    ) == len(texts)


def compute_path_score(model: ChainModel, features, relations, labels) -> float:
    emission_score = sum(
        model.weights[name] * label
        for names, label in zip(features, labels)
        for name in names
    )
    return emission_score + sum(
        model.transitions[relation][a][b]
        for relation, a, b in zip(relations[1:], labels, labels[1:])
    )


def random_labelled_sequence(rng: random.Random) -> LabelledSequence:
    length = rng.randint(0, 6)
    return LabelledSequence(
        [rng.sample("abcd", 2) for _ in range(length)],
        *[rng.choices([0, 1], k=length) for _ in "rl"],
    )


def test_viterbi_finds_highest_scoring_path():
    rng = random.Random(0)
    for _ in range(200):
        transitions = [
            [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)] for _ in range(2)
        ]
        model = ChainModel({name: rng.gauss(0, 1) for name in "abcd"}, transitions)
        features, relations, _ = random_labelled_sequence(rng)
        paths = itertools.product([0, 1], repeat=len(features))
        scores = [
            compute_path_score(model, features, relations, path) for path in paths
        ]
        assert compute_path_score(
            model, features, relations, model.decode(features, relations)
        ) == pytest.approx(max(scores))


def test_fit_crf_maximizes_regularized_log_likelihood():
    rng = random.Random(0)
    sequences = [random_labelled_sequence(rng) for _ in range(30)]

    def objective(model: ChainModel) -> float:
        weights = [
            *model.weights.values(),
            *(value for matrix in model.transitions for row in matrix for value in row),
        ]
        total = -sum(weight**2 for weight in weights) / 2
        for features, relations, labels in sequences:
            paths = itertools.product([0, 1], repeat=len(labels))
            normalizer = sum(
                math.exp(compute_path_score(model, features, relations, path))
                for path in paths
            )
            total += compute_path_score(model, features, relations, labels) - math.log(
                normalizer
            )
        return total

    fitted_model = fit_crf(sequences, 2)
    for _ in range(20):
        weights = {
            name: weight + rng.gauss(0, 0.02)
            for name, weight in fitted_model.weights.items()
        }
        transitions = [
            [[value + rng.gauss(0, 0.02) for value in row] for row in matrix]
            for matrix in fitted_model.transitions
        ]
        assert objective(ChainModel(weights, transitions)) < objective(fitted_model)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_default_model_extracts_article_from_handwritten_layouts(model, layout):
    assert (
        extract_page_text(f"<html><body>{LAYOUTS[layout]}", model)
        == f"Title\n{ONE}\nShort.\n{TWO}"
    )


def test_default_model_reaches_90_percent_exact_match_on_held_out_pages(model):
    pages = [generate_synthetic_page(seed) for seed in range(10_000, 10_300)]
    assert (
        sum(extract_page_text(html, model) == main_text for html, main_text in pages)
        >= 270
    )


def test_extractor_learns_custom_labels(spark):
    pages = [
        (
            f"<p>{generate_text(30, n)}</p><aside>{generate_text(9, -n)}</aside>",
            generate_text(9, -n),
        )
        for n in range(1, 60)
    ]
    edge_case_pages = [(None, "x"), ("", ""), ("x", None)]
    labelled_df = table(
        spark, pages + edge_case_pages, {"html": pa.string(), "main_text": pa.string()}
    )
    extracted_df = extract_main_text(
        labelled_df.filter("NOT html <=> 'x'"),
        train_extractor(labelled_df, max_pages=30),
    )
    assert sorted(row.text for row in extracted_df.collect()) == sorted(
        ["", "", *(text for _, text in pages)]
    )
    assert extract_page_text(pages[0][0], train_extractor(labelled_df.limit(0))) == ""


def test_job_extracts_article_element_from_every_sample_page(spark, large_sample_dir):
    text_by_page_id = dict(
        jobs.page_texts(spark, large_sample_dir).select("page_id", "text").collect()
    )
    for page in jobs.read_table(spark, large_sample_dir, "pages").collect():
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = [
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
        ]
        assert text_by_page_id[page.page_id] == "\n".join(filter(None, lines))
