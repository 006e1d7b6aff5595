import re
from collections import Counter
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tallywick.llm.queries import simhash_duplicates
from tallywick.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    simhash,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    brute_force_component_labels,
    prose,
)
from tests.support import read_table_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(1, len(words) - 3))
        if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_implementation(small):
    texts = [*EDGE_CASE_TEXTS, "a b c d e", "A\vB\fC\x1cD", prose(0, 20_000)]
    actual = dict(
        documents(small, enumerate(texts)).select("doc_id", simhash("text")).collect()
    )
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize("max_distance, grid_radius", [(4, 1), (4, 2), (3, 0), (0, 1)])
def test_grid_join_components_match_brute_force(large, max_distance, grid_radius):
    rng = Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        for _ in range(1000)
    )
    values = sorted(
        {
            *centres,
            *(
                centre ^ mask
                for centre, mask in zip(centres * 2 + centres[:1] * 150, flip_masks)
            ),
        }
    )
    signed = [value - 2**64 * (value >> 63) for value in values]
    df = large.createDataFrame([(value,) for value in signed], "fingerprint long")
    edges = set(
        map(
            frozenset,
            find_hamming_edges(
                df, max_distance, grid_radius=grid_radius, block_rows=16
            ).collect(),
        )
    )
    expected = brute_force_component_labels(
        values, lambda a, b: (values[a] ^ values[b]).bit_count() <= max_distance
    )
    assert (
        brute_force_component_labels(
            values, lambda a, b: {signed[a], signed[b]} in edges
        )
        == expected
    )


def test_query_matches_brute_force(small, data_root):
    rows = read_table_rows(data_root / "sf0.001", "documents")
    doc_ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    component_ids = brute_force_component_labels(
        doc_ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = sorted(
        zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )
    assert (
        sorted(simhash_duplicates(small, str(data_root / "sf0.001")).collect())
        == expected
    )


LONG_TEXT = prose(5, 3000)
EDGE_CASE_ROWS = [
    (None, LONG_TEXT),
    (4, LONG_TEXT),
    (4, LONG_TEXT),
    (4, f"{LONG_TEXT} more"),
    (9, LONG_TEXT.upper()),
    (7, None),
    (6, ""),
    (8, "\n"),
]
EDGE_CASE_ROWS += [
    (None, "alone without an id"),
    (4, "another text under a used id"),
    (12, "twice"),
    (12, "twice"),
]


def test_edge_case_rows_get_expected_clusters(small):
    clusters = (
        cluster_by_simhash(documents(small, EDGE_CASE_ROWS, clashing=True))
        .select("doc_id", "component_id")
        .collect()
    )
    expected = [4] * 5 + [6] * 3 + [None, 4, 12, 12]
    assert Counter(map(tuple, clusters)) == Counter(
        zip((doc_id for doc_id, _ in EDGE_CASE_ROWS), expected)
    )


def test_deduplication_keeps_one_row_per_cluster(large):
    df = documents(large, EDGE_CASE_ROWS, clashing=True)
    deduplicated_df = drop_near_duplicates(df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == df.dtypes and all(
        row[5:] == CONFLICTING_COLUMNS for row in rows
    )
    assert Counter(row.doc_id for row in rows) == {4: 2, 6: 1, 12: 1, None: 1}


def test_empty_input_returns_no_clusters(small):
    assert cluster_by_simhash(documents(small, [])).isEmpty()
