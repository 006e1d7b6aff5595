from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallywick.llm.tiles import assign_tiles, find_candidate_buckets

BLOCK_ROWS = 10


def collect_tiles(spark, num_indexed, num_probes):
    nodes_df = spark.range(num_indexed + num_probes).toDF("node")
    entries_df = nodes_df.withColumns(
        {"bucket": F.lit(7), "home": F.col("node") < num_indexed}
    )
    tiles = defaultdict(list)
    for row in (
        assign_tiles(
            entries_df.join(find_candidate_buckets(entries_df, BLOCK_ROWS), "bucket")
        )
        .orderBy("node")
        .collect()
    ):
        tiles[row.tile].append(row)
    return list(tiles.values())


@pytest.mark.parametrize(
    "residents, visitors", [(0, 30), (1, 0), (2, 0), (3, 7), (3, 8), (45, 0), (35, 60)]
)
def test_each_candidate_pair_is_generated_exactly_once(small, residents, visitors):
    pairs = (
        pair
        for tile in collect_tiles(small, residents, visitors)
        for pair in combinations(tile, 2)
    )
    pair_counts = Counter(
        (left.node, right.node)
        for left, right in pairs
        if left.home and not left.side & right.side
    )
    assert pair_counts == Counter(
        pair
        for pair in combinations(range(residents + visitors), 2)
        if pair[0] < residents
    )


def test_probe_heavy_bucket_is_split_without_replicating_probes(small):
    tiles = collect_tiles(small, 2, 2000)
    assert sum(not row.home for tile in tiles for row in tile) == 2000
    assert max(map(len, tiles)) <= 3 * BLOCK_ROWS
