"""Tests for main text extraction on unseen page layouts. All sites are synthetic."""

import random
import re
from collections import Counter
from html import unescape

import numpy as np
import pytest
from pyspark.sql.functions import col

from comarca.llm import queries
from comarca.llm.pages import (
    extract_main_text,
    lstm,
    predict_main_texts,
    train_block_labeller,
)
from comarca.llm.pages.blocks import leaf_blocks
from comarca.sources.tables import create_literal_df
from tests.llm.corpus import documents, prose, with_edge_case_ids
from tests.support.frames import read_input_records

# Template placeholders: [n] expands to n words of article text, {n} to n words of boilerplate.
SITE_TEMPLATES = {
    "semantic": """<!doctype html><html><head><title>{5}</title></head><body class="has-sidebar">
        <header><a href="/">{2}</a><p>{6}</p><nav><ul><li><a>{1}</a><li><a>{2}</a></ul></nav>
        </header><div role="dialog"><p>{30}</p><button>OK</button></div>
        <main><article><header><h1>[7]</h1><p class="byline">{4}</p></header><p>[50]<p>[2]
        <aside><p>{35}</p></aside><h2>[3]</h2><p>[40]</p><ul><li>[4]<li>[6]</ul>
        <div class="ad-slot">{12}</div><blockquote>[20]</blockquote><p>[60]</p></article>
        <section id="comments"><h2>{2}</h2><article><b>{2}</b><p>{60}</p></article>
        <article><b>{1}</b><p>{45}</p></article><form><label>{3}</label></form></section></main>
        <footer><p>{25}</p></footer></body></html>""",
    "classes": """<html><body><div id="topBar"><a>{1}</a> | <a>{1}</a></div>
        <div class="cookie-banner">{25} <a>{2}</a></div><div class="row"><div class="col sidebar">
        <h3>{2}</h3><p>{40}</p></div><div class="col"><div class="post category-ads"><h1>[6]</h1>
        <div class="entry-content"><p>[45]</p><p>[30]</p><table><tr><td>[1]<td>[2]</table>
        <p class="sponsored">{20}</p><p>[70]</p></div><div class="share"><a>{1}</a></div></div>
        <ol class="commentlist"><li><p>{50}</p><li><p>{20}</p></ol></div></div>
        <div id="footer">{12}</div></body></html>""",
    "nameless": """<html><body><div class="x1"><div><a>{1}</a></div><ul><li><a>{1}</a></li>
        <li><a>{2}</a></li><li><a>{1}</a></li></ul></div><div class="x2"><div class="x3">
        <h1>[8]</h1><p>[55]</p><p>[40]</p><h2>[3]</h2><p>[65]</p><p>[30]</p></div>
        <div class="x4"><h3>{2}</h3><div><div>{2}</div><p>{25}</p><a>Reply</a></div>
        <div><div>{2}</div><p>{18}</p><a>Reply</a></div></div></div>
        <div class="x5"><h4>{2}</h4><ul><li><a>{6}</a><li><a>{7}</a></ul></div>
        <div class="x6">&copy; {6}</div></body></html>""",
    "no article": """<html><body><nav><a>{1}</a> <a>{1}</a></nav><div class="ad">{15}</div>
        <footer>{10}</footer></body></html>""",
    "classes of state": """<nav><a>{1}</a></nav><article class="post comments-open share-enabled">
        <h1>[8]</h1><p>[50]</p><p>[40]</p></article><div id="comments"><p>{40}</p></div>""",
    "article of two classes": """<nav><a>{1}</a></nav><main class="legal"><h1>[4]</h1><p>[50]</p>
        <p>[70]</p></main><footer>{10}</footer>""",
    "within a form": """<form><div id="header">{5}</div><nav><a>{1}</a></nav><div id="content">
        <h1>[8]</h1><p>[50]</p><p>[40]</p></div><div id="footer">{9}</div></form>""",
    "site's name as heading": """<body><header><h1>{3}</h1><p>{12}</p></header><div class="entry">
        <h2>[6]</h2><p>[50]</p></div><footer>{10}</footer></body>""",
    "disguised advert": """<body><article class="sponsored"><h2>{6}</h2><p>{40}</p></article>
        <article><h1>[8]</h1><p>[50]</p><p>[40]</p></article></body>""",
    "barrier": """<body><div class="cookie-wall"><h1>{4}</h1><p>{50}</p><p>{30}</p>
        <button>{1}</button></div></body>""",
    "fragment": "<p>[30]</p><p>[25]</p>",
    "note": '<div class="notice">{20}</div><article><p>[2]</p></article><footer>{30}</footer>',
}


def render_page(template, rng):
    """Fill a site template with random text and return the HTML and its expected main text."""
    article_blocks = []

    def fill_placeholder(match):
        text = prose(rng, int(match[2])) + ("." if int(match[2]) > 9 else "")
        article_blocks.extend([text] if match[1] == "[" else [])
        return text

    return re.sub(r"([\[{])(\d+)[\]}]", fill_placeholder, template), "\n\n".join(
        article_blocks
    )


@pytest.fixture(scope="module")
def labeller(spark):
    return train_block_labeller(create_literal_df(spark, [], "html string"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<P>a<B>b</b> \n c<br>d<p>e", ["ab c d", "e"]),
        ("x<div>y</div>z", ["x", "y", "z"]),
        (
            "&lt;p&gt;&nbsp;&amp;amp; &#241;&#x1F3AD; &bogus; 1 < 2",
            ["<p> &amp; ñ🎭 &bogus; 1 < 2"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
        (
            'a<script>"</p><!--"</SCRIPT >b<!-- <p>c --><style>p{}</style><![if x]><?d?>',
            ["ab"],
        ),
        ("<a title='1 > 0' href=/x/>a</a><img alt=\"it's\">b", ["ab"]),
        (
            '<p hidden>a<p style="display: none">b<p title="hidden">c<svg><text>d</svg>',
            ["c"],
        ),
        ("<b><p>a</b>b</p></div></i>c", ["ab", "c"]),
        ("a<!-- open", ["a"]),
        ("a<script>open", ["a"]),
        ('a<p class="open', ["a"]),
    ],
    ids=range(11),
)
def test_leaf_blocks_contain_visible_text(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


@pytest.mark.parametrize(
    "piece", ["<div>", "<b></i>", "<li><ul>", "<a ", "<!--", "<p a='"]
)
def test_parses_deeply_nested_and_malformed_html_in_linear_time(piece):
    assert [block.text for block in leaf_blocks("a" + piece * 100_000)] == ["a"]


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_exact_article_text_from_unseen_sites(labeller, site):
    rng = random.Random(34)
    pages, articles = zip(*(render_page(SITE_TEMPLATES[site], rng) for _ in range(40)))
    assert sum(map(str.__eq__, predict_main_texts(labeller, pages), articles)) >= 38


def test_extraction_handles_edge_case_rows_and_very_long_page(split_spark, labeller):
    rng = random.Random(35)
    long_template = SITE_TEMPLATES["semantic"].replace(
        "<p>[2]", "<p>[12]" * 20_000 + "<p>[200000]"
    )
    templates = [long_template, *SITE_TEMPLATES.values()]
    expected = {None: "", "": "", "<html></html>": ""} | dict(
        render_page(t, rng) for t in templates
    )
    rows = with_edge_case_ids(expected)
    pages_df = documents(split_spark, rows).withColumn("html", col("text"))
    result_df = extract_main_text(pages_df, labeller)
    assert result_df.columns == pages_df.columns[:-1]
    assert Counter(result_df.select("doc_id", "text", "row").collect()) == Counter(
        (page_id, expected[html], "own") for page_id, html in rows
    )


def test_model_is_independent_of_duplicates_and_partitioning(spark):
    rng = random.Random(36)
    rows = [render_page(SITE_TEMPLATES["semantic"], rng)[:1] for _ in range(20)]
    baseline_model, retrained_model = (
        train_block_labeller(
            create_literal_df(spark, training_rows, "html string").repartition(
                partitions
            ),
            8,
            10,
            5,
        )
        for training_rows, partitions in ((rows, 1), (rows * 9, 5))
    )
    assert all(map(np.array_equal, baseline_model, retrained_model))


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_input_records(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split(
            "</?(?:p|h1)>", article.replace("<br>", " ").replace("<b>", "")
        )
        text = "\n\n".join(
            filter(None, (" ".join(unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(expected)


@pytest.fixture(scope="module")
def small_problem():
    rng = np.random.default_rng(37)
    lengths = np.array([3, 0, 7, 1, 7])
    vectors = rng.normal(size=(18, 5))
    labels = rng.choice([0, 1, 1, np.nan], 18)
    weights = lstm.train(vectors, labels, lengths, updates=5)
    return (
        lstm.Labeller(*(array.astype(float) for array in weights)),
        vectors,
        labels,
        lengths,
    )


def test_batched_predictions_match_reference_lstm(small_problem):
    network, vectors, _, lengths = small_problem

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def iter_logits(sequence, direction):
        hidden_state = cell_state = np.zeros(lstm.LSTM_UNITS)
        for vector in sequence:
            inputs = np.append(np.tanh(vector @ network.embedding), hidden_state)
            preactivations = (
                inputs @ network.gates[direction] + network.gate_bias[direction, 0]
            )
            input_gate, forget_gate, output_gate, candidate = np.split(
                preactivations, 4
            )
            cell_state = sigmoid(forget_gate) * cell_state + sigmoid(
                input_gate
            ) * np.tanh(candidate)
            hidden_state = sigmoid(output_gate) * np.tanh(cell_state)
            yield hidden_state @ network.output[direction, :, 0]

    expected = [
        sigmoid(forward + backward + network.output_bias[0])
        for sequence in np.split(vectors, lengths.cumsum())
        for forward, backward in zip(
            iter_logits(sequence, 0), [*iter_logits(sequence[::-1], 1)][::-1]
        )
    ]
    assert lstm.predict_probabilities(
        network, np.split(vectors, 3), lengths
    ) == pytest.approx(expected)


def test_gradients_match_finite_differences(small_problem):
    network, vectors, labels, lengths = small_problem

    def loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        likelihoods = np.abs(
            1 - labels - lstm.predict_probabilities(perturbed, [vectors], lengths)
        )
        return -np.nansum(np.log(likelihoods)) / len(labels)

    for name, grad in (
        lstm.compute_gradients(network, vectors, labels, lengths)._asdict().items()
    ):
        step = 1e-6 * np.random.default_rng(38).normal(size=grad.shape)
        assert loss(name, step) - loss(name, -step) == pytest.approx(
            2 * (grad * step).sum(), 1e-4
        )
