"""Connected components, using union-find within a task and graph contraction across the cluster."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.workspace import MaterializedFrame


def union(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each pair. ``roots`` maps each index to the smallest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_connected_components(
    edges: DataFrame, keep: Callable[..., MaterializedFrame]
) -> MaterializedFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    ``edges`` has ``source`` and ``target`` columns, and ``keep`` materializes a DataFrame. Each iteration hooks
    every node to its smallest neighbour, flattens the resulting trees by pointer jumping and contracts them.
    The number of nodes with edges at least halves every two iterations. Star graphs of duplicates need only one.
    """
    remaining = keep(_normalize_edges(edges))
    roots = None
    while roots is None or remaining.count:
        parents = remaining.rows.groupBy(F.col("source").alias("node")).agg(
            F.min("target").alias("root")
        )
        trees = _compress_paths(keep(parents), keep)
        roots = (
            trees
            if roots is None
            else keep(map_to_roots(roots.rows, "root", trees).unionByName(trees.rows))
        )
        contracted = map_to_roots(
            map_to_roots(remaining.rows, "source", trees), "target", trees
        )
        remaining = keep(_normalize_edges(contracted).distinct())
    return roots


def map_to_roots(df: DataFrame, name: str, roots: MaterializedFrame) -> DataFrame:
    """Replace the nodes in column ``name`` with their roots."""
    joined = df.join(
        roots.join_side.select(F.col("node").alias(name), F.col("root").alias("_root")),
        name,
        "left",
    )
    return joined.withColumn(name, F.coalesce("_root", name)).select(df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("source", "target").alias("source"), F.least(
        "source", "target"
    ).alias("target")
    return edges.filter(F.col("source") != F.col("target")).select(*endpoints)


def _compress_paths(
    trees: MaterializedFrame, keep: Callable[..., MaterializedFrame]
) -> MaterializedFrame:
    while not trees.rows.join(
        trees.join_side.select(F.col("node").alias("root")), "root", "semi"
    ).isEmpty():
        trees = keep(map_to_roots(trees.rows, "root", trees))
    return trees
