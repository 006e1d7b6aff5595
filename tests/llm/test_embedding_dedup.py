import numpy as np
import pytest

from tallywick.llm.embedding_dedup import GraphSearchConfig, cluster_embeddings
from tallywick.llm.hnsw import HnswGraph
from tallywick.llm.queries import embedding_duplicates
from tests.llm.corpus import brute_force_component_labels
from tests.support import read_table_rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(rows):
    vec_ids, vectors, labels = zip(*rows)
    vectors = l2_normalize(np.array(vectors, np.float32).astype(float))
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(vec_ids), dtype=bool)
    )
    roots = brute_force_component_labels(vec_ids, lambda a, b: adjacency[a, b])
    return sorted(
        (vec_id, degree, root, vec_id == root)
        for vec_id, degree, root in zip(vec_ids, adjacency.sum(axis=1).tolist(), roots)
    )


def make_synthetic_embeddings(dimensions=24):
    """Generate random vectors, near-duplicate pairs, a loose and a tight cluster, exact duplicates, and a chain along an arc."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, dimensions))
    angles = np.arange(12)[:, None] * 0.15
    near_duplicates = [
        centre + rng.normal(size=(count, dimensions)) * noise
        for centre, count, noise in (
            (base[:60], 60, 0.15),
            (base[70], 120, 0.14),
            (base[71], 150, 0.01),
        )
    ]
    arc = (
        np.cos(angles) * np.eye(dimensions)[0] + np.sin(angles) * np.eye(dimensions)[1]
    )
    vectors = np.vstack([base, *near_duplicates, np.tile(base[5], (50, 1)), arc])
    return [
        (int(vec_id), vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]


def test_hnsw_search_finds_nearest_neighbours():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(3200, 32)))
    graph = HnswGraph.build(vectors[:3000], degree=16, beam=32)
    approx_neighbours, _ = graph.search(vectors[3000:], beam=64)
    exact_neighbours = np.argsort(-vectors[3000:] @ vectors[:3000].T, axis=1)[:, :10]
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_neighbours, approx_neighbours)
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize("session, shard_rows", [("small", 16_384), ("large", 150)])
def test_link_counts_and_components_match_brute_force(request, session, shard_rows):
    df = request.getfixturevalue(session).createDataFrame(
        make_synthetic_embeddings(), SCHEMA
    )
    assert sorted(
        cluster_embeddings(df, search=GraphSearchConfig(shard_rows)).collect()
    ) == brute_force_dedup(make_synthetic_embeddings())


def test_beam_width_increases_to_meet_min_recall(small):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(500, 32))
    vectors = np.vstack([base, base + 0.05 * rng.normal(size=base.shape)])
    df = small.createDataFrame(
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)], SCHEMA
    )

    def measure_recall(min_recall):
        search_config = GraphSearchConfig(degree=2, beam=6, min_recall=min_recall)
        return cluster_embeddings(df, search=search_config).filter(
            "n_links = 1"
        ).count() / len(vectors)

    assert measure_recall(0.0) < 0.9 and measure_recall(0.995) > 0.99


def test_invalid_rows_form_singleton_clusters(small):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    rows += [(22, [1.0, 2.0, 0.0], 1), (23, [-1.0, -2.0], 1), (None, [1.0, 2.0], 1)]
    duplicate_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e-30, 2e-30], 1),
        (32, [1e30, 2e30], 1),
    ]
    df = small.createDataFrame(rows + duplicate_rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS n_links"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicate_rows
    ]
    assert sorted(map(tuple, cluster_embeddings(df).collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_clusters(small):
    assert cluster_embeddings(small.createDataFrame([], SCHEMA), label=None).isEmpty()


def test_embedding_duplicates_query_matches_brute_force(small, data_root):
    rows = [
        tuple(row.values())
        for row in read_table_rows(data_root / "sf0.001", "embeddings")
    ]
    assert sorted(
        embedding_duplicates(small, str(data_root / "sf0.001")).collect()
    ) == brute_force_dedup(rows)
