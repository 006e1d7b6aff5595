"""Near-duplicate clustering of embeddings by cosine similarity, using one HNSW graph per shard.

Identical vectors are deduplicated first. The distinct vectors of each label are partitioned into shards
of bounded size, and a task builds each shard's graph. Every vector is then compared against every shard
of its label: one task per shard pair queries one shard's graph with the other's vectors and counts each
edge at both endpoints. Tasks return counts and a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.components import find_connected_components, map_to_roots, union
from tallywick.llm.hnsw import NO_NODE, HnswGraph
from tallywick.llm.rows import join_results, named
from tallywick.llm.tiles import replicate_to_block_pairs
from tallywick.session import get_shuffle_partitions
from tallywick.workspace import MaterializedFrame, scratch_tables, store

THRESHOLD = 0.98

# Graph search uses float32. Candidates scoring at least the threshold minus this tolerance are verified in float64.
_SIMILARITY_TOLERANCE = 1e-3

_MAX_BLOCK_CELLS = 4 * 1024 * 1024
_VECTOR_SPACE_KEYS = ("label", "dimensions")


@dataclass(frozen=True)
class GraphSearchConfig:
    """HNSW settings: about ``shard_rows`` per shard, ``degree`` edges per node, ``beam`` for build and initial search.

    Each task checks ``audit_rows`` queries, and as many indexed vectors, against brute-force search,
    doubling the beam width until mean recall reaches ``min_recall``. A query whose matches fill half
    its beam is saturated: it may have arbitrarily many more, so it falls back to a full shard scan.
    """

    shard_rows: int = 16_384
    degree: int = 16
    beam: int = 32
    audit_rows: int = 256
    min_recall: float = 0.995

    def __post_init__(self) -> None:
        if not 2 <= self.degree <= self.beam:
            raise ValueError("the degree must lie between 2 and the beam")


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    search: GraphSearchConfig = GraphSearchConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return each row's ID, ``n_links`` (match count), ``component_id`` (smallest reachable ID) and ``kept`` flag.

    Rows match if their labels are equal and their float64 cosine similarity is at least ``threshold``.
    Pass ``label=None`` to compare all rows. A row has no matches if its ID, label or vector is null,
    or if the vector is zero, empty, or contains a null or non-finite value. Vectors of different
    dimensions never match. Duplicate rows match each other.
    """
    ids = embeddings[key].cast("long")
    values = embeddings[vector]
    labels = F.lit(0) if label is None else embeddings[label]
    is_valid = F.forall(values, lambda x: F.abs(x) < float("inf")) & F.exists(
        values, lambda x: x != 0
    )
    valid_vector = F.when(ids.isNotNull() & labels.isNotNull() & is_valid, values)
    df = embeddings.select(
        ids.alias("id"), labels.alias("label"), valid_vector.alias("vector")
    )
    hash_cols = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "label", "vector") for seed in (0, 1)
    }

    with scratch_tables(embeddings.sparkSession) as keep:
        deduped = (
            df.dropna()
            .groupBy("label", "vector")
            .agg(F.min("id").alias("least"), F.count("*").alias("copies"))
        )
        nodes = keep(
            deduped.withColumns({"node": F.monotonically_increasing_id(), **hash_cols})
        ).rows
        matches = keep(
            _search_shards(_build_shards(nodes, search, keep), threshold, search)
        ).rows
        roots = find_connected_components(
            matches.select(F.col("node").alias("source"), "target"), keep
        )
        with_counts = nodes.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        matched_nodes = with_counts.select(*hash_cols, "least", n_links, "node").filter(
            F.col("n_links") > 0
        )
        clustered = keep(map_to_roots(matched_nodes, "node", roots)).rows
        representatives = keep(
            clustered.groupBy("node").agg(F.min("least").alias("component_id"))
        )
        results = keep(
            clustered.join(representatives.join_side, "node").drop("node", "least")
        )

        hashed = df.select("id", *named(hash_cols))
        joined = join_results(
            hashed, {name: hashed[name] for name in hash_cols}, results
        )
        component_id = F.coalesce("component_id", "id")
        columns = (
            "id",
            F.coalesce("n_links", F.lit(0)),
            component_id,
            component_id.eqNullSafe(F.col("id")),
        )
        return store(
            joined.select(*columns).toDF(key, "n_links", "component_id", "kept")
        ).rows


def _build_shards(
    nodes: DataFrame, search: GraphSearchConfig, keep: Callable[..., MaterializedFrame]
) -> DataFrame:
    """Materialize each distinct vector with its shard, shard count, position (``place``) and per-layer neighbours."""
    df = nodes.withColumn("dimensions", F.size("vector"))
    counts = keep(
        df.groupBy(*_VECTOR_SPACE_KEYS).agg(
            F.ceil(F.count("*") / search.shard_rows).cast("int").alias("shards")
        )
    )
    shard = F.pmod("digest_0", "shards").cast("int").alias("shard")
    columns = (
        *_VECTOR_SPACE_KEYS,
        "shards",
        shard,
        "node",
        "copies",
        "vector",
        F.col("digest_1").alias("place"),
    )
    sharded = df.join(counts.join_side, list(_VECTOR_SPACE_KEYS)).select(*columns)

    def build_index(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        layers = HnswGraph.build(
            _normalize_vectors(table), search.degree, search.beam
        ).layers
        neighbours = [
            [layer[i] for layer in layers if i < len(layer)] for i in range(len(table))
        ]
        indexed = table.drop_columns("place").append_column(
            "place", pa.array(np.arange(len(table)))
        )
        return indexed.append_column(
            "neighbours", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
        )

    schema = sharded.withColumn(
        "neighbours", F.lit(None).cast("array<array<int>>")
    ).schema
    shuffled = sharded.repartition(
        get_shuffle_partitions(nodes.sparkSession), *_VECTOR_SPACE_KEYS, "shard"
    )
    return keep(
        shuffled.groupBy(*_VECTOR_SPACE_KEYS, "shard").applyInArrow(build_index, schema)
    ).rows


def _search_shards(
    index: DataFrame, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    """Return each matched ``node`` per shard pair, with its match count (``links``) and local root (``target``)."""

    def search_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("place", "ascending")])
        vectors = _normalize_vectors(table)
        copies = np.asarray(table["copies"])
        nodes = np.asarray(table["node"])
        graph = _restore_graph(vectors, table["neighbours"].drop_null())
        match_counts = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for left, right in _iter_similar_pairs(graph, vectors, threshold, search):
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
            roots = union(roots, left, right)
        return pa.table(
            {"node": nodes, "links": match_counts, "target": nodes[roots]}
        ).filter(match_counts > 0)

    shard_pairs = replicate_to_block_pairs(index, F.col("shard"), F.col("shards"))
    shard_pairs = shard_pairs.withColumn(
        "neighbours", F.when(F.col("shard") == F.col("low"), F.col("neighbours"))
    )
    shuffled = shard_pairs.repartition(
        get_shuffle_partitions(index.sparkSession), *_VECTOR_SPACE_KEYS, "low", "high"
    )
    return shuffled.groupBy(*_VECTOR_SPACE_KEYS, "low", "high").applyInArrow(
        search_pair, "node long, links long, target long"
    )


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    vectors = np.asarray(pc.list_flatten(table["vector"]), np.float64).reshape(
        len(table), -1
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _restore_graph(vectors: np.ndarray, neighbours: pa.ChunkedArray) -> HnswGraph:
    """Rebuild the graph over the first ``len(neighbours)`` vectors from their per-layer adjacency lists."""
    heights = np.asarray(pc.list_value_length(neighbours))
    adjacency = (
        pc.list_element(neighbours[: np.count_nonzero(heights > level)], level)
        for level in range(heights[0])
    )
    layers = [
        np.asarray(pc.list_flatten(layer)).reshape(len(layer), -1)
        for layer in adjacency
    ]
    return HnswGraph(vectors[: len(heights)].astype(np.float32), layers)


def _iter_similar_pairs(
    graph: HnswGraph, vectors: np.ndarray, threshold: float, search: GraphSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each matching pair once, in blocks of bounded size.

    The queries are the vectors after the indexed ones. If there are none, the shard is self-joined.
    """
    index_size = len(graph.vectors)
    queries = np.arange(index_size % len(vectors), len(vectors))
    beam = _tune_beam_width(graph, vectors, queries, threshold, search)
    needs_scan = np.zeros(len(vectors), bool)
    if beam is None:
        needs_scan[queries] = True
    else:
        left, right, needs_scan[queries] = _find_graph_matches(
            graph, vectors, queries, threshold, beam
        )
        pairs = np.sort(np.stack([queries[left], right])[:, ~needs_scan[right]], axis=0)
        yield tuple(np.unique(pairs[:, pairs[0] != pairs[1]], axis=1))

    for block in _iter_blocks(np.flatnonzero(needs_scan), 4 * index_size):
        left, right = np.nonzero(vectors[block] @ vectors[:index_size].T >= threshold)
        should_emit = ~needs_scan[right] | (right > block[left])
        yield block[left[should_emit]], right[should_emit]


def _tune_beam_width(
    graph: HnswGraph,
    vectors: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    search: GraphSearchConfig,
) -> int | None:
    """Return the first beam width that reaches ``min_recall``, or None if even a shard-sized beam falls short."""
    index_size = len(graph.vectors)
    # Sample the last rows: the order is random, and a shard's last rows appear only in the base layer.
    sample = np.union1d(
        queries[-search.audit_rows :], np.arange(index_size)[-search.audit_rows :]
    )
    exact = [
        (vectors[block] @ vectors[:index_size].T >= threshold).sum(axis=1)
        for block in _iter_blocks(sample, index_size)
    ]
    expected = np.concatenate(exact)
    beam = search.beam
    while True:
        left, _, is_saturated = _find_graph_matches(
            graph, vectors, sample, threshold, beam
        )
        retrieved = np.where(
            is_saturated, expected, np.bincount(left, minlength=len(sample))
        )
        recalls = retrieved[expected > 0] / expected[expected > 0]
        if recalls.sum() >= search.min_recall * len(recalls):
            return beam
        if beam >= index_size:
            return None
        beam *= 2


def _find_graph_matches(
    graph: HnswGraph,
    vectors: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    beam: int,
) -> tuple[np.ndarray, ...]:
    """Return verified matches as indices into ``queries`` and graph nodes, plus a mask of skipped saturated queries."""
    results = []
    for block in _iter_blocks(
        np.arange(len(queries)),
        max(len(graph.vectors) // 4, 2 * beam * vectors.shape[1]),
    ):
        nodes, similarities = graph.search(vectors[queries[block]], beam)
        is_candidate = (nodes != NO_NODE) & (
            similarities >= threshold - _SIMILARITY_TOLERANCE
        )
        is_saturated = 2 * is_candidate.sum(axis=1) >= beam
        rows, cols = np.nonzero(is_candidate & ~is_saturated[:, None])
        left, right = block[rows], nodes[rows, cols]
        is_match = (
            np.einsum("ij,ij->i", vectors[queries[left]], vectors[right]) >= threshold
        )
        results.append((left[is_match], right[is_match], is_saturated))
    return tuple(np.concatenate(parts) for parts in zip(*results))


def _iter_blocks(rows: np.ndarray, cells_per_row: int) -> Iterator[np.ndarray]:
    block_size = max(1, _MAX_BLOCK_CELLS // cells_per_row)
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )
