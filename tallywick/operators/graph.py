"""PageRank and connected components for graphs stored as edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.operators.slices import choose_slice_count
from tallywick.session import get_shuffle_partitions
from tallywick.workspace import (
    broadcast_if_small,
    cached,
    checkpoint_with_metrics,
    materialize,
)


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` and its PageRank ``score`` after a fixed number of iterations from uniform scores.

    ``edges`` has one row per ``source`` and ``target`` with a ``weight``. Every node must appear as
    a source, with a null target if necessary. The scores of dangling nodes (no outgoing edges) are
    redistributed across all nodes, so the scores always sum to 1.

    The edges are partitioned once, with high-degree nodes salted to avoid skew. Each iteration then
    shuffles only the scores, replicated per salt, and the partial sums of incoming contributions.
    """
    spark = edges.sparkSession
    edge_checkpoint = checkpoint_with_metrics(edges)
    num_slices = max(
        1,
        choose_slice_count(spark, edge_checkpoint.count, get_shuffle_partitions(spark)),
    )
    out_weight = F.sum(F.when(F.col("target").isNotNull(), F.col("weight"))).alias(
        "outgoing"
    )
    num_salts = F.ceil(F.count("*") * num_slices / max(edge_checkpoint.count, 1)).alias(
        "salts"
    )
    is_dangling = F.col("outgoing").isNull()
    nodes = checkpoint_with_metrics(
        edge_checkpoint.rows.groupBy("source").agg(out_weight, num_salts),
        dead_ends=F.count_if(is_dangling),
    )

    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    contribution_sum = F.coalesce(
        F.sum(F.col("score") * F.col("share")), F.lit(0.0)
    ).alias("inflow")
    node_attribute_aggs = [F.max(name).alias(name) for name in ("outgoing", "salts")]
    dangling_contribution_sum = F.sum(F.when(is_dangling, F.col("inflow")))

    uniform_score = 1 / max(nodes.count, 1)
    scores = nodes.rows.withColumn("score", F.lit(uniform_score))
    dangling_mass = nodes.figures["dead_ends"] * uniform_score
    salted_edges = _build_salted_edges(edge_checkpoint.rows, nodes.rows, nodes.size)
    with cached(
        salted_edges.repartition(
            min(num_slices, get_shuffle_partitions(spark)), "source", "salt"
        )
    ) as cached_edges:
        for _ in range(iterations):
            contributions = cached_edges.join(
                scores.select("source", exploded_salt, "score").hint("shuffle_hash"),
                ["source", "salt"],
            )
            node_totals = contributions.groupBy(F.col("target").alias("source")).agg(
                contribution_sum, *node_attribute_aggs
            )
            totals_checkpoint = checkpoint_with_metrics(
                node_totals, stranded=dangling_contribution_sum
            )
            base_score = (1 - damping + damping * dangling_mass) * uniform_score
            scores = totals_checkpoint.rows.withColumn(
                "score", base_score + damping * F.col("inflow")
            )
            dangling_mass = nodes.figures["dead_ends"] * base_score + damping * (
                totals_checkpoint.figures["stranded"] or 0.0
            )
    return scores.select(F.col("source").alias("node"), "score")


def _build_salted_edges(
    edges: DataFrame, nodes: DataFrame, node_bytes: int
) -> DataFrame:
    """Return each edge with its ``salt`` and normalised weight (``share``), plus one self-loop per node.

    The self-loop has a null share. It preserves the node's attributes for the next iteration,
    even if the node has no incoming edges.
    """
    joined_edges = edges.dropna(subset="target").join(
        broadcast_if_small(nodes, node_bytes), "source"
    )
    salt = F.pmod(F.xxhash64("target"), "salts").alias("salt")
    normalised_edges = joined_edges.select(
        "source", "target", salt, (F.col("weight") / F.col("outgoing")).alias("share")
    )
    self_loops = nodes.withColumns({"target": F.col("source"), "salt": F.lit(0)})
    return normalised_edges.unionByName(self_loops, allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its component's minimum node (``least``) and ``size``.

    ``edges`` holds undirected ``source`` and ``target`` pairs without self-loops. Each step
    contracts every node into its minimum-hash neighbour, using a new hash each time. This removes a
    constant fraction of the nodes in expectation, so even a long chain takes a logarithmic number of
    steps (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    label_mappings = []
    # Materialize the edges as tables rather than checkpoints. A checkpoint keeps its plan's size
    # estimate, which each step would cube until the number is large enough to stall query planning.
    remaining_edges = materialize(edges.select("source", "target"))
    while not label_mappings or not remaining_edges.isEmpty():
        label_mappings.append(
            broadcast_if_small(
                _label_by_min_neighbour(remaining_edges, step=len(label_mappings))
            )
        )
        remaining_edges = materialize(
            _relabel_edges(remaining_edges, label_mappings[-1])
        )

    labels = label_mappings.pop()
    while label_mappings:
        final_labels = labels.toDF("label", "final")
        joined_labels = label_mappings.pop().join(final_labels, "label", "left")
        labels = broadcast_if_small(
            joined_labels.select("node", F.coalesce("final", "label").alias("label"))
        )
    components = labels.groupBy("label").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return labels.join(broadcast_if_small(components), "label").drop("label")


def _label_by_min_neighbour(edges: DataFrame, step: int) -> DataFrame:
    """Return each ``node`` with a ``label``: the minimum-hash node among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(step), name).alias("hash"), F.col(name).alias("label")
        )
        for name in edges.columns
    ]
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(*hashed_endpoints).alias("choice"),
    )
    return candidates.groupBy("node").agg(F.min("choice")["label"].alias("label"))


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, then drop self-loops and deduplicate."""
    labelled_edges = edges.join(labels.toDF("source", "one"), "source").join(
        labels.toDF("target", "other"), "target"
    )
    cross_label_edges = labelled_edges.filter(F.col("one") != F.col("other"))
    return cross_label_edges.select(
        F.least("one", "other").alias("source"),
        F.greatest("one", "other").alias("target"),
    ).distinct()
