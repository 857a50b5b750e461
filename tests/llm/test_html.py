"""Tests for HTML leaf block parsing, the CRF (against brute-force enumeration) and extraction on held-out pages.

All pages are synthetic.
"""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import assert_rows, collect_rows
from upswell.llm.crf import Chain, Likelihood
from upswell.llm.html_blocks import parse_blocks
from upswell.llm.html_examples import generate_example_pages
from upswell.llm.html_extraction import extract_main_text, fit_extractor, main_text
from upswell.llm.queries import main_texts
from upswell.llm.recipe import read_table

FIRST_PARAGRAPH = "The river rose by two metres overnight, and the old bridge was closed to all traffic until further notice."
SECOND_PARAGRAPH = "Engineers will inspect the piers on Monday. Until then a ferry runs every half hour from the market square."
READER_COMMENT = "I have lived here for forty years and never seen anything like it. Somebody really ought to do something."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>What next</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Stay away</li><li>Listen</li></ul><p>End."
ARTICLE = (
    f"Flood\n{FIRST_PARAGRAPH}\nWhat next\n{SECOND_PARAGRAPH}\nStay away\nListen\nEnd."
)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
    )
    + "</ul>"
)

TAGS = "p li td tr h1 a b svg div br form article".split()
HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "x",
    " ",
    '"',
    "=",
    *[f"<{end}{tag}>" for end in ("", "/") for tag in TAGS],
]

PAGES = {
    "semantic": f"""<header><h1><a href=/>Town Post</a></h1><nav>{LINKS}</nav></header><main><article>{BODY}
        <footer>Filed under weather</footer></article><section id=comments><h2>Comments</h2><article><p>{READER_COMMENT}</p>
        </article></section></main><aside><p>{READER_COMMENT}</p></aside><footer>&copy; Town Post</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookie-banner"><p>{READER_COMMENT}</p><button>OK</button></div>
        <div id="menu">{LINKS}</div><div class="post-body">{BODY}</div><div class="comment-list"><div class="content">
        <p>{READER_COMMENT}</p></div></div><div class="site-footer">All rights reserved.</div>""",
    "interrupted": f"""<nav>{LINKS}</nav><article>{BODY.replace("<h2>", f'<div class="ad-slot">{READER_COMMENT}</div><h2>')}
        <form><label>Get our letter</label><input></form><div class="share">{LINKS}</div></article>""",
    "bare": f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}&copy; 2020 Town Post</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>&copy; Town Post | <a href=/>Imprint</a></table>",
    "one form": f'<form id="page"><div class="nav">{LINKS}</div><div id="main">{BODY}</div></form>',
    "own header": f"<nav>{LINKS}</nav><article>{BODY.replace('<h1>Flood</h1>', '<header><h1>Flood</h1></header>')}",
    "misleading names": f'<nav>{LINKS}</nav><div class="sidebar-left"><article class="comments-open">{BODY}</article>',
    "unnamed comments": f"<div>{LINKS}</div><article>{BODY}</article><div class=x1><p>{READER_COMMENT}<p>{READER_COMMENT}</div>",
    "site name": f"<div><h1>Town Post</h1>{LINKS}</div><div>{BODY}</div><div><div><a href=/>Al</a><p>{READER_COMMENT}</div>",
    "line breaks": f"<table><td>{LINKS}<td>{'<br><br>'.join(ARTICLE.splitlines())}</table><div>&copy; Town Post</div>",
    "announced comments": f"<main>{BODY}<section><h2>2 Comments</h2><p>{READER_COMMENT}<p>{READER_COMMENT}</section></main>",
    "nothing else": BODY,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_example_pages(spark))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<P>a<B>b</B> \n c&nbsp;&amp;&#233;&lt;p&gt;<br>d", ["ab c &é<p>", "d"]),
        (
            '<script>x="</p>"</script><style>p{}</style><title>t</title><!-- <p>no --><p>yes',
            ["yes"],
        ),
        ('<a title="1 > 0" href=x>link</a> 1 < 2 &am', ["link 1 < 2 &am"]),
        (
            '<p hidden>no<p style="display: none">no<p>yes<svg><text>no</text></svg><svg/>!',
            ["yes!"],
        ),
        (
            "</div></b><li>one<li>two<table><td>three<td>four</table>",
            ["one", "two", "three", "four"],
        ),
        ("text<!-- never closed <p>no", ["text"]),
        ('text<div class="cut', ["text"]),
    ],
)
def test_parse_blocks_returns_visible_text(html, texts):
    assert [block.text for block in parse_blocks(html)[0]] == texts


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_extraction_handles_malformed_html(model, html):
    assert "<p>" not in main_text(html, model)


def total_score(model, chain, labels):
    emission_score = sum(
        model.weights[name]
        for names, label in zip(chain.features, labels)
        for name in names
        if label
    )
    return emission_score + sum(
        model.transitions[edge][a][b]
        for edge, a, b in zip(chain.edges[1:], labels, labels[1:])
    )


def test_viterbi_and_gradient_match_brute_force():
    rng = Random(0)
    chains = [
        Chain(
            [rng.sample("abcd", 2) for _ in range(size)],
            *(rng.choices([0, 1], k=size) for _ in range(2)),
        )
        for size in (1, 2, 5, 7)
    ]
    likelihood = Likelihood(chains, edge_kinds=2)
    base_params = np.random.default_rng(0).normal(size=likelihood.size)

    def score_sequences(params, chain):
        label_sequences = product([0, 1], repeat=len(chain.labels))
        return {
            labels: total_score(likelihood.model(params), chain, labels)
            for labels in label_sequences
        }

    def log_likelihood(params):
        observed_score = sum(
            score_sequences(params, chain)[tuple(chain.labels)] for chain in chains
        )
        return observed_score - sum(
            np.logaddexp.reduce([*score_sequences(params, chain).values()])
            for chain in chains
        )

    for chain in chains:
        best_path = likelihood.model(base_params).viterbi(chain.features, chain.edges)
        assert score_sequences(base_params, chain)[tuple(best_path)] == max(
            score_sequences(base_params, chain).values()
        )
    perturbed_params = base_params + 1e-6 * np.eye(len(base_params))
    numerical_gradient = [
        (log_likelihood(params) - log_likelihood(base_params)) / 1e-6
        for params in perturbed_params
    ]
    assert likelihood.gradient(base_params) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_handwritten_pages(model, name):
    assert main_text(PAGES[name], model) == ARTICLE


def test_held_out_accuracy(spark, model):
    pairs = collect_rows(
        extract_main_text(generate_example_pages(spark, 300, seed=1), model),
        "text",
        "main_text",
    )
    actual, expected = (
        {(i, line) for i, text in enumerate(texts) for line in text.split("\n")}
        for texts in zip(*pairs)
    )
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


def test_handles_edge_case_pages(spark, model):
    long_page = "<article>" + "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}" * 5000
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (long_page, "\n".join([FIRST_PARAGRAPH] * 5000)),
    ]
    cases += [(BODY, ARTICLE)] * 2
    pages_df = make_df(
        spark,
        "html string, text int, draw string",
        [(html, 0, "mine") for html, _ in cases],
    )
    assert_rows(extract_main_text(pages_df, model), [(*case, "mine") for case in cases])
    assert extract_main_text(pages_df.limit(0), model).isEmpty()


def test_model_without_training_examples_extracts_no_text(spark):
    assert (
        main_text(
            BODY,
            fit_extractor(
                make_df(spark, "html string, main_text string", [(None, None)])
            ),
        )
        == ""
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages_df = main_texts(spark, sample_dir).join(
        read_table(spark, sample_dir, "pages"), "page_id"
    )
    for text, n_chars, html in collect_rows(pages_df, "text", "n_chars", "html"):
        article = html.partition("<article>")[2].partition("</article>")[0]
        assert text.split("\n") == [
            block.text for block in parse_blocks(article)[0]
        ] and n_chars == len(text)
