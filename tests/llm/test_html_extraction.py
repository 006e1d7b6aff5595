from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywick.llm.dom import Forest
from tallywick.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from tallywick.llm.tree_model import TreeModel, Trees
from tests.llm.corpus import prose

LABELLED_SCHEMA = "html string, blocks array<string>"
MARKUP_FRAGMENTS = "< > </ <p> </p> <div <![ <!-- --> <?x <a href='x'> </a> <script> <svg/> <li> &# &amp ; ' \" x <span class=ad>"


def made_page(seed):
    """Return a synthetic HTML page without semantic tags, and the text blocks of its article."""
    rng = Random(seed)

    def generate_text(min_words, max_words):
        return prose(rng.random(), rng.randint(min_words, max_words))

    blocks = [
        generate_text(3, 8),
        *(generate_text(3, 80) for _ in range(rng.randint(1, 5))),
    ]
    menu = "".join(f"<li><a href='/'>{generate_text(1, 2)}</a>" for _ in range(4))
    advert = f"<div class='sponsored'>{generate_text(5, 20)}</div>" * (seed % 2)
    comments = "".join(
        f"<div><div>{generate_text(1, 2)}</div><p>{generate_text(20, 90)}</p></div>"
        for _ in range(seed % 4)
    )
    article = f"<h1>{blocks[0]}</h1>{advert}" + "".join(
        f"<p>{block}" for block in blocks[1:]
    )
    footer = f"<div>© {generate_text(2, 9)}</div>"
    return (
        f"<ul>{menu}</ul><div>{article}</div><div id='userComments'>{comments}</div>{footer}",
        blocks,
    )


@pytest.fixture(scope="module")
def model(small):
    return train_extractor(
        small.createDataFrame(
            [*map(made_page, range(120)), (None, None)], LABELLED_SCHEMA
        ),
        steps=100,
    )


def runs(html):
    return [text for text in Forest.parse([html]).texts if text]


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    trees = Trees(
        parents, depths, rng.integers(2, size=7), rng.integers(9, size=(7, 2))
    )
    tree_model = TreeModel(rng.normal(size=(9, 3)), rng.normal(size=(2, 3, 3)))
    children = np.flatnonzero(depths)
    node_marginals = np.zeros((7, 3))
    edge_marginals = np.zeros((7, 3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[children]], states[children]
        score = tree_model.unary[trees.features, states[:, None]].sum()
        score += tree_model.pairwise[(trees.edge_kinds[children], *edge_states)].sum()
        node_marginals[np.arange(7), states] += np.exp(score)
        edge_marginals[(children, *edge_states)] += np.exp(score)
    for actual, expected in zip(
        tree_model.marginals(trees), (node_marginals, edge_marginals)
    ):
        assert np.allclose(actual, expected / node_marginals[0].sum())


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a &amp; b&#33;\n\t c<br>d<p>un<b>broken</b> <a href=x>link</a>",
            ["a & b! c d", "unbroken link"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- b -->c',
            ["ac"],
        ),
        (
            "<p>one <button>Go</button>sentence<svg><text>x</text></svg>.</p>",
            ["one sentence."],
        ),
        (
            "</div><ul><li>a<li>b</ul>1 < 2 <![if x]><p>cut <a href='",
            ["a", "b", "1 < 2", "cut"],
        ),
        ("<p>&lt;p&gt; &amp;amp;", ["<p> &amp;"]),
    ],
)
def test_parses_html_into_text_runs(html, expected):
    assert runs(html) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(MARKUP_FRAGMENTS.split()) | st.text(max_size=3)).map(
        "".join
    )
)
def test_arbitrary_markup_parses_to_well_formed_tree(html):
    forest = Forest.parse([html, "<p>next page"])
    children = np.flatnonzero(forest.depths)
    assert (forest.ends[children] <= forest.ends[forest.parents[children]]).all()
    assert forest.blocks(np.ones(len(forest), bool))[1] == ["next page"]


def test_extracts_article_text_from_unseen_pages(small, model):
    pages_df = small.createDataFrame(
        list(map(made_page, range(1000, 1100))), LABELLED_SCHEMA
    )
    assert (
        sum(
            row.text == " ".join(row.blocks)
            for row in extract_main_text(pages_df, model).collect()
        )
        >= 97
    )


def test_extraction_handles_edge_case_pages(small, model):
    long_text = prose(0, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<ul><li><a href='/'>Home</a></ul>", ""),
        ("<div>" * 5000, ""),
    ]
    cases += [
        (f"<div><h1>The long one</h1><p>{long_text}</div>", f"The long one {long_text}")
    ] * 2
    pages_df = small.createDataFrame(
        [(*case, "old") for case in cases], "html string, expected string, text string"
    )
    assert all(
        row.text == row.expected for row in extract_main_text(pages_df, model).collect()
    )
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
    untrained_model = train_extractor(small.createDataFrame([], LABELLED_SCHEMA))
    assert {
        row.text for row in extract_main_text(pages_df, untrained_model).collect()
    } == {""}


def test_model_trained_on_markup_labels_extracts_articles(small, data_root):
    labelled_df = label_by_markup(
        small.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    )
    pages_df = small.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    for row in extract_main_text(
        pages_df, train_extractor(labelled_df, steps=60)
    ).collect():
        assert row.text == " ".join(
            runs(row.html.partition("<article>")[2].partition("</article>")[0])
        )
