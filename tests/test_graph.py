import random
from collections import Counter

import pytest

from tallywick.operators.graph import connected_components
from tallywick.plans.vocabulary import keyword_graph_rank
from tests.support import (
    LARGE_INPUT_SETTINGS,
    collect_multiset,
    create_isolated_session,
    read_table_rows,
    tokenize_words,
)


@pytest.mark.parametrize(
    ("tables", "overrides"), [("generated", None), ("odd", LARGE_INPUT_SETTINGS)]
)
def test_keyword_pagerank_matches_reference_power_iteration(
    spark, table_dirs, tables, overrides
):
    tokenized_lines = [
        tokenize_words(row["line"])
        for row in read_table_rows(table_dirs[tables], "feed_lines")
    ]
    edges = Counter(pair for words in tokenized_lines for pair in zip(words, words[1:]))
    out_degrees = Counter(word for words in tokenized_lines for word in words[:-1])
    nodes = {word for words in tokenized_lines for word in words}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(15):
        dangling_mass = sum(
            score for word, score in scores.items() if word not in out_degrees
        )
        previous_scores, scores = scores, dict.fromkeys(
            nodes, (0.15 + 0.85 * dangling_mass) / len(nodes)
        )
        for (source, target), weight in edges.items():
            scores[target] += (
                0.85 * previous_scores[source] * weight / out_degrees[source]
            )

    result = keyword_graph_rank(
        create_isolated_session(spark, overrides), table_dirs[tables]
    ).collect()
    assert len(result) == len(nodes)
    assert dict(result) == pytest.approx(scores, rel=1e-9)


def test_connected_components_separates_long_chain_star_and_pair(spark):
    chain = [
        f"c{number:05d}" for number in random.Random(0).sample(range(30_000), 30_000)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *(("s50", f"s{n}") for n in range(10, 50)),
        ("y", "x"),
        ("x", "y"),
    ]
    expected = [(node, "c00000", 30_000) for node in chain] + [
        (f"s{n}", "s10", 41) for n in range(10, 51)
    ]
    components_df = connected_components(
        create_isolated_session(spark).createDataFrame(
            edges, "source string, target string"
        )
    )
    assert collect_multiset(components_df) == Counter(
        [*expected, ("x", "x", 2), ("y", "x", 2)]
    )
