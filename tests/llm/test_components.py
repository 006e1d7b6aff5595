from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywick.llm.components import find_connected_components, union
from tallywick.llm.tiles import find_candidate_buckets, spanning_links
from tallywick.workspace import store
from tests.llm.corpus import brute_force_component_labels


@given(st.sets(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_labels_components_with_min_node(edges):
    sources, targets = np.array(sorted(edges), int).reshape(-1, 2).T
    expected = brute_force_component_labels(
        range(20), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert union(np.arange(20), sources, targets).tolist() == expected


def test_chain_and_star_graphs_converge_to_min_node(large):
    chain = Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7000, 7000),
    ]
    roots = find_connected_components(
        large.createDataFrame(edges, "source long, target long"), store
    )
    expected = {
        **dict.fromkeys(range(-19, 20), -20),
        **dict.fromkeys([*range(101, 200), 500], 100),
    }
    assert dict(roots.rows.collect()) == expected


def test_hot_bucket_splits_into_bounded_tiles_without_emitting_all_pairs(small):
    def match_all(members):
        assert np.unique(np.asarray(members["tile"]), return_counts=True)[1].max() < 500
        return lambda sources, targets: np.ones(len(sources), bool)

    entries_df = small.range(1000).select(
        F.lit(7).alias("bucket"), F.col("id").alias("node"), F.lit(True).alias("home")
    )
    edges = np.array(
        spanning_links(
            entries_df.join(find_candidate_buckets(entries_df, 200), "bucket"),
            match_all,
        ).collect()
    )
    assert len(edges) < 5 * 1000 and not union(np.arange(1000), *edges.T).any()
