"""Compare items within each bucket in bounded-size tiles, without emitting every pair.

A similarity join assigns each item (``node``) to several ``bucket`` keys, either as an index entry
(``home`` is true) or as a probe. Two items are candidates if they share a bucket in which at least one
is indexed. Large buckets are split into index blocks and probe blocks. Each pair of blocks that
includes an index block is a *tile*, which any task can process independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.llm.arrays import concat_ranges
from tallywick.llm.components import union
from tallywick.session import get_shuffle_partitions

BLOCK_ROWS = 1024
PAIRS_PER_STEP = 250_000

# Takes a table of bucket members and returns a vectorised match predicate over pairs of row indices.
Matcher = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def find_candidate_buckets(entries: DataFrame, block_rows: int) -> DataFrame:
    """Return each ``bucket`` that contains a candidate pair, with its number of ``blocks``.

    The first ``home_blocks`` of these are index blocks.
    """
    indexed_node = F.when(F.col("home"), F.col("node"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min(indexed_node).alias("least"),
        F.max(indexed_node).alias("greatest"),
        F.count_if("home").alias("residents"),
        F.count_if(~F.col("home")).alias("visitors"),
    )
    index_count = F.col("residents")
    probe_count = F.col("visitors")
    has_pair = (index_count > 0) & (
        (probe_count > 0) | (F.col("least") != F.col("greatest"))
    )
    index_blocks, probe_blocks = (
        F.ceil(count / block_rows).cast("int") for count in (index_count, probe_count)
    )
    num_blocks = F.when(index_count + probe_count <= block_rows, 1).otherwise(
        index_blocks + probe_blocks
    )
    return bucket_stats.filter(has_pair).select(
        "bucket", index_blocks.alias("home_blocks"), num_blocks.alias("blocks")
    )


def replicate_to_block_pairs(
    df: DataFrame, block_id: Column, num_blocks: Column
) -> DataFrame:
    """Replicate each row to every ``(low, high)`` block pair that includes its block."""
    replicated = df.withColumn("high", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    return replicated.withColumns(
        {"low": F.least(block_id, "high"), "high": F.greatest(block_id, "high")}
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate ``members`` so each candidate pair shares one ``tile`` in which their ``side`` bits are disjoint.

    Probes are only paired with index blocks, which limits replication when many probes hit few index entries.
    """
    is_indexed = F.col("home")
    index_blocks = F.col("home_blocks")
    num_blocks = F.col("blocks")
    node_hash = F.xxhash64("node")
    probe_block_id = index_blocks + F.pmod(
        node_hash, F.greatest(num_blocks - index_blocks, F.lit(1))
    )
    block_id = (
        F.when(is_indexed | (num_blocks == 1), F.pmod(node_hash, index_blocks))
        .otherwise(probe_block_id)
        .cast("int")
    )
    side = (
        F.when(F.col("low") == F.col("high"), 0)
        .when(block_id == F.col("low"), 1)
        .otherwise(2)
        .cast("byte")
    )
    return (
        replicate_to_block_pairs(
            members, block_id, F.when(is_indexed, num_blocks).otherwise(index_blocks)
        )
        .withColumns({"tile": F.xxhash64("bucket", "low", "high"), "side": side})
        .drop("bucket", "home_blocks", "blocks", "low", "high")
    )


def spanning_links(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return ``(source, target)`` edges with the same connected components as the full set of matching candidates.

    ``members`` holds entries joined with the output of ``find_candidate_buckets``, plus any columns that
    ``matcher`` needs. There are always fewer edges than tile rows, regardless of how many pairs match.
    """
    repartitioned = assign_tiles(members).repartition(
        get_shuffle_partitions(members.sparkSession), "tile"
    )
    tiles = repartitioned.sortWithinPartitions("tile", F.desc("home"))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_link_tiles(table, matcher) for table in _rebatch_by_tile(batches))

    return tiles.mapInArrow(find_edges, "source long, target long")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        tiles = np.asarray(table["tile"])
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield table[:last_tile_start]
        pending = table[last_tile_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _link_tiles(table: pa.Table, matcher: Matcher) -> pa.RecordBatch:
    """Compare each index entry with later rows in its tile. Steps start small so connected pairs can be skipped."""
    tiles = np.asarray(table["tile"])
    sides = np.asarray(table["side"])
    nodes, node_indices = np.unique(np.asarray(table["node"]), return_inverse=True)
    following_rows = np.searchsorted(tiles, tiles, "right") - np.arange(len(tiles)) - 1
    candidate_counts = np.where(np.asarray(table["home"]), following_rows, 0)
    is_match = matcher(table)
    roots = np.arange(len(nodes))
    offset = 0
    while (active_rows := np.flatnonzero(candidate_counts > offset)).size:
        step = max(1, min(offset, PAIRS_PER_STEP // active_rows.size))
        counts = np.minimum(candidate_counts[active_rows] - offset, step)
        left = np.repeat(active_rows, counts)
        right = concat_ranges(active_rows + offset + 1, counts)
        components = roots[node_indices]
        should_compare = (components[left] != components[right]) & (
            sides[left] & sides[right] == 0
        )
        left = left[should_compare]
        right = right[should_compare]
        matched = is_match(left, right)
        roots = union(roots, node_indices[left[matched]], node_indices[right[matched]])
        offset += step
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
    )
