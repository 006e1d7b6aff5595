"""Deterministic k-means clustering with no empty clusters.

MLlib's initialization depends on partitioning, and it can produce empty clusters. This implementation
derives all randomness from key hashes and computes sums with exact decimal arithmetic.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Centroids = list[list[float]]


@dataclass(frozen=True)
class Clusters:
    """A fitted clustering. Points are assigned to the nearest of ``anchors``; ``centres`` are the cluster means."""

    anchors: Centroids
    centres: Centroids

    def assign(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Add a zero-based ``cluster_no`` and the squared Euclidean ``distance`` to that cluster's centroid."""
        assigned_df = df.withColumn(
            "cluster_no", _nearest_centroid(vector_col, self.anchors)
        )
        return assigned_df.withColumn(
            "distance", F.get(_distances(vector_col, self.centres), "cluster_no")
        )


def k_means(
    df: DataFrame, key: str, vector_col: str, k: int, *, tolerance: float = 0.01
) -> Clusters:
    """Group points into ``k`` clusters, or one per distinct vector if there are fewer than ``k``.

    Lloyd's algorithm runs until the fraction of points that would be reassigned is at most
    ``tolerance``. Clusters are numbered by their minimum ``key``. Coordinates must be below one
    million in absolute value. Every iteration scans ``df``, so it should be materialized.
    """
    prev_centroids, centroids = None, _seed_centroids(df, key, vector_col, [], k)
    while centroids:
        clusters = _summarize_clusters(df, key, vector_col, centroids, prev_centroids)
        num_reassigned = sum(row.unsettled for row in clusters)
        num_points = sum(row.size for row in clusters)
        if prev_centroids is not None and num_reassigned <= tolerance * num_points:
            return Clusters(prev_centroids, centroids)
        means = [row.mean for row in clusters]
        if len(clusters) < len(centroids):
            prev_centroids, centroids = None, _seed_centroids(
                df, key, vector_col, means, k
            )
        else:
            prev_centroids, centroids = [
                centroids[row.centre] for row in clusters
            ], means
    return Clusters([], [])


def _seed_centroids(
    df: DataFrame, key: str, vector_col: str, centroids: Centroids, k: int
) -> Centroids:
    """Sample additional centroids with k-means++, weighting points by squared distance to the nearest centroid."""
    while len(centroids) < k:
        weight = (
            F.array_min(_distances(vector_col, centroids)) if centroids else F.lit(1.0)
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(str(len(centroids))), key), 11) + 1
        ) / 2.0**53
        # Taking the minimum exponential variate samples each point with probability proportional to its weight.
        variate = F.try_divide(-F.log(uniform), weight).alias("wait")
        sampled = (
            df.select(key, vector_col, variate)
            .orderBy(F.asc_nulls_last("wait"), key)
            .first()
        )
        if sampled is None or sampled["wait"] is None:
            break
        centroids = [*centroids, sampled[vector_col]]
    return centroids


def _summarize_clusters(
    df: DataFrame,
    key: str,
    vector_col: str,
    centroids: Centroids,
    prev_centroids: Centroids | None,
) -> list[Row]:
    """Assign points to ``centroids`` and collect one summary row per non-empty cluster, sorted by minimum key."""
    is_reassigned = F.lit(False)
    if prev_centroids is not None:
        df = df.withColumn("_distances", _distances(vector_col, centroids))
        is_reassigned = F.get(
            "_distances", _nearest_centroid(vector_col, prev_centroids)
        ) > F.array_min("_distances")
    assigned_df = df.select(
        key,
        vector_col,
        _nearest_centroid(vector_col, centroids).alias("centre"),
        is_reassigned.alias("unsettled"),
    )
    means = (
        f"double(sum(cast(`{vector_col}`[{dim}] AS decimal(22, 16)))) / count(*)"
        for dim in range(len(centroids[0]))
    )
    summary_df = assigned_df.groupBy("centre").agg(
        F.min(key).alias("least"),
        F.count("*").alias("size"),
        F.count_if("unsettled").alias("unsettled"),
        F.array(*map(F.expr, means)).alias("mean"),
    )
    return sorted(summary_df.collect(), key=lambda row: row.least)


def _distances(vector_col: str, centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squares = F.zip_with(centroid, vector_col, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(_centroids_literal(centroids), squared_distance)


def _nearest_centroid(vector_col: str, centroids: Centroids) -> Column:
    """Return the nearest centroid's index. Ties break on coordinates, so centroid order does not affect assignment."""
    candidates = F.transform(
        _distances(vector_col, centroids),
        lambda distance, index: F.struct(
            distance, F.get(_centroids_literal(centroids), index), index.alias("index")
        ),
    )
    return F.array_min(candidates)["index"]


def _centroids_literal(centroids: Centroids) -> Column:
    return F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
