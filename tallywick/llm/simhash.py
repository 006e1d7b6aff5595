"""SimHash near-duplicate detection using a range join on per-segment bit counts.

Each fingerprint is split into 32 two-bit segments and mapped to a point of their bit counts. Flipping a
bit changes one count by one, so the Manhattan distance between two points never exceeds the Hamming
distance between their fingerprints. Candidates are found with grid indexes and then verified exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallywick.functions.columns import ColumnOrName
from tallywick.llm.arrays import map_texts
from tallywick.llm.components import find_connected_components, map_to_roots
from tallywick.llm.rows import join_results, identity, named
from tallywick.llm.tiles import find_candidate_buckets, spanning_links
from tallywick.session import get_shuffle_partitions
from tallywick.workspace import MaterializedFrame, scratch_tables, store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Rows are only eight bytes, so blocks can be large, which reduces replication of skewed cells.
BLOCK_ROWS = 8192

# Above roughly this many fingerprints, a wider grid radius prunes enough candidates to offset its extra probes.
WIDE_RADIUS_ROWS = 30_000_000

SEGMENTS = 32
_EVEN_BITS_MASK = np.uint64(0x5555_5555_5555_5555)


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    The text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
    words (or all words of a shorter text) is joined with spaces and hashed with XXH64. A bit is set
    if it is set in more than half of those hashes. Null texts and texts without words return 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text_bytes, shingle_words)
            for text_bytes in np.asarray(texts.cast(pa.binary()))
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(text, compute_fingerprints, "long")


def cluster_by_simhash(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, so all texts without
    words form one cluster. Duplicate rows are preserved. Rows with null ids are clustered normally
    but never supply the cluster id, so a cluster of only such rows has a null ``component_id``.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        grouped = _assign_fingerprint_groups(
            documents, shingle_words, max_distance, key, text, materialize
        )
        group_stats = grouped.groupBy("group").agg(
            F.min("id").alias("least"), F.count("*").alias("members")
        )
        labelled = grouped.join(
            materialize(group_stats.filter(F.col("members") > 1)).join_side,
            "group",
            "left",
        )
        component_id = F.coalesce("least", "id").alias("component_id")
        return store(
            labelled.select(F.col("id").alias(key), "fingerprint", component_id)
        ).rows


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster: the one with the lowest id, nulls last.

    Ties on id are broken by a hash of the text. If both are equal, the row with the lowest
    full-row hash is kept.
    """
    keys = identity(documents, key, text)
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    with scratch_tables(documents.sparkSession) as materialize:
        grouped = _assign_fingerprint_groups(
            documents, shingle_words, max_distance, key, text, materialize
        )
        group_stats = grouped.groupBy("group").agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("members")
        )
        duplicates = grouped.join(
            materialize(group_stats.filter(F.col("members") > 1)).join_side, "group"
        )
        canonical_counts = duplicates.groupBy(*keys).agg(
            F.count_if(sort_key == F.col("leader")).alias("leading")
        )
        dedup_results = store(canonical_counts, ties=F.count_if(F.col("leading") > 1))

    packed = documents.select(*named(keys), F.struct("*").alias("row"))
    joined = join_results(packed, {name: packed[name] for name in keys}, dedup_results)
    deduplicated = joined.filter(F.coalesce("leading", F.lit(1)) == 1).select("row")
    if dedup_results.figures["ties"]:
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            joined.filter(F.col("leading") > 1)
            .groupBy(*keys)
            .agg(canonical_row)
            .select("row")
        )
    return deduplicated.select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    keep: Callable[..., MaterializedFrame] = store,
    *,
    grid_radius: int = 1,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(source, target)`` edges that connect all ``fingerprint`` values within ``max_distance`` bits.

    A single grid over all 32 counts would have too many neighbouring cells, so the dimensions are split
    across several grids. The sum of ``radius + 1`` over all grids exceeds ``max_distance``, so any two
    points in range are within the radius of at least one grid, where one probes the other's cell.
    A larger ``grid_radius`` gives fewer, finer grids, with more probes but far fewer candidates.
    ``keep`` materializes intermediate results.
    """
    distance_budgets = [
        min(grid_radius + 1, remaining)
        for remaining in range(max_distance + 1, 0, -grid_radius - 1)
    ]
    if not 0 < len(distance_budgets) <= SEGMENTS:
        raise ValueError(
            f"cannot search within {max_distance} bits on grids of radius {grid_radius}"
        )
    axes_by_grid = np.array_split(np.arange(SEGMENTS), len(distance_budgets))
    grids = [
        (axes, _forward_neighbour_offsets(len(axes), budget - 1))
        for axes, budget in zip(axes_by_grid, distance_budgets)
    ]

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            cells
            for batch in batches
            for cells in _assign_grid_cells(np.asarray(batch["node"]), grids)
        )

    nodes = fingerprints.select(F.col("fingerprint").alias("node")).dropna().distinct()
    repartitioned = nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    entries = keep(
        repartitioned.mapInArrow(assign_cells, "bucket long, node long, home boolean")
    ).rows
    members = entries.join(
        keep(find_candidate_buckets(entries, block_rows)).join_side, "bucket"
    )
    return spanning_links(
        members, partial(_build_hamming_matcher, max_distance=max_distance)
    )


def _compute_fingerprint(text_bytes: bytes, shingle_words: int) -> bytes:
    words = text_bytes.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _assign_fingerprint_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    key: str,
    text: str,
    keep: Callable[..., MaterializedFrame],
) -> DataFrame:
    """Return each row's document key, ``fingerprint`` and ``group``, the minimum fingerprint in its component."""
    fingerprint = simhash(documents[text], shingle_words).alias("fingerprint")
    fingerprints = keep(
        documents.select(*named(identity(documents, key, text)), fingerprint)
    )
    edges = find_hamming_edges(
        fingerprints.rows,
        max_distance,
        keep,
        grid_radius=1 if fingerprints.count < WIDE_RADIUS_ROWS else 2,
    )
    return map_to_roots(
        fingerprints.rows.withColumn("group", F.col("fingerprint")),
        "group",
        find_connected_components(edges, keep),
    )


def _forward_neighbour_offsets(dimensions: int, radius: int) -> np.ndarray:
    """Return the zero offset and one of each pair of opposite offsets within Manhattan distance ``radius``."""
    offsets = [()]
    for _ in range(dimensions):
        extended = ((*offset, delta) for offset in offsets for delta in range(-2, 3))
        offsets = [offset for offset in extended if sum(map(abs, offset)) <= radius]
    return np.array(
        [offset for offset in offsets if offset >= (0,) * dimensions], np.int8
    )


def _assign_grid_cells(
    nodes: np.ndarray, grids: list[tuple[np.ndarray, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's own cell and the neighbouring cells it probes on every grid."""
    points = np.bitwise_count(nodes[:, None] >> 2 * np.arange(SEGMENTS) & 3).astype(
        np.int8
    )
    for grid_id, (axes, offsets) in enumerate(grids):
        strides = len(grids) * 3 ** np.arange(len(axes))
        for offset in offsets:
            cells = points[:, axes] + offset
            in_bounds = ((cells >= 0) & (cells <= 2)).all(axis=1)
            buckets = cells[in_bounds] @ strides + grid_id
            is_indexed = np.full(len(buckets), not offset.any())
            yield pa.record_batch(
                {"bucket": buckets, "node": nodes[in_bounds], "home": is_indexed}
            )


def _build_hamming_matcher(
    members: pa.Table, max_distance: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    bits = np.asarray(members["node"]).view(np.uint64)
    low = bits & _EVEN_BITS_MASK
    high = bits >> np.uint64(1) & _EVEN_BITS_MASK
    # Encode each count in unary (00, 01 or 11) so Manhattan distance reduces to Hamming distance.
    points = low | high | (low & high) << np.uint64(1)

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        in_range = np.bitwise_count(points[left] ^ points[right]) <= max_distance
        in_range[in_range] = (
            np.bitwise_count(bits[left[in_range]] ^ bits[right[in_range]])
            <= max_distance
        )
        return in_range

    return is_match
