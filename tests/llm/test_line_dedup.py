from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallywick.llm import line_dedup
from tallywick.llm.arrays import code_points
from tallywick.llm.edit_distance import within_edit_distance
from tallywick.llm.line_dedup import dedup_lines
from tallywick.llm.queries import deduplicated_lines
from tallywick.llm.segments import segment_keys, find_selective_boundaries
from tallywick.llm.tiles import assign_tiles, spanning_links
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    brute_force_component_labels,
    levenshtein,
    add_typos,
    prose,
)
from tests.support import read_table_rows


@pytest.mark.parametrize("pairs", [5, 400])
@pytest.mark.parametrize("limit", [0, 1, 3, 7, 31])
def test_banded_edit_distance_matches_full_levenshtein(limit, pairs):
    rng = Random(limit)
    originals = [
        "".join(rng.choices("ab", k=rng.choice([0, 1, 5, 17, 70])))
        for _ in range(pairs)
    ]
    variants = [
        add_typos(rng, text, rng.randint(0, 2 * limit + 2)) for text in originals
    ]
    within_limit = within_edit_distance(
        code_points(pa.array(originals + variants)),
        np.arange(pairs),
        np.arange(pairs) + pairs,
        limit,
    )
    assert within_limit.tolist() == [
        levenshtein(left, right) <= limit for left, right in zip(originals, variants)
    ]


@pytest.mark.parametrize(
    "session, max_edits, min_chars", [("small", 3, 32), ("large", 2, 6)]
)
def test_removed_lines_match_brute_force(request, session, max_edits, min_chars):
    rng = Random(max_edits)
    originals = [prose(seed, 30)[: min_chars + seed % 20 - 2] for seed in range(30)] + [
        "ab" * 20
    ] * 10
    lines = [
        add_typos(rng, line, rng.randint(0, max_edits + 1)) for line in originals * 4
    ]
    rng.shuffle(lines)

    def is_duplicate(a, b):
        is_fuzzy_candidate = (
            min(len(lines[a]), len(lines[b])) >= min_chars
            and abs(len(lines[a]) - len(lines[b])) <= max_edits
        )
        return (
            lines[a] == lines[b]
            or is_fuzzy_candidate
            and levenshtein(lines[a], lines[b]) <= max_edits
        )

    first_occurrence = brute_force_component_labels(range(len(lines)), is_duplicate)
    rows, expected = [], []
    for doc_id in range(len(lines) // 4):
        line_indices = range(4 * doc_id, 4 * doc_id + 4)
        removed = [
            i for i in line_indices if first_occurrence[i] != i and lines[i].strip()
        ]
        rows.append((doc_id, "\n".join(lines[i] for i in line_indices)))
        text = "\n".join(lines[i] for i in line_indices if i not in removed)
        expected.append(
            (
                doc_id,
                text,
                [i % 4 for i in removed],
                [first_occurrence[i] // 4 for i in removed],
            )
        )
    df = documents(request.getfixturevalue(session), rows).select("doc_id", "text")
    result = dedup_lines(
        df, max_edits=max_edits, min_fuzzy_chars=min_chars, block_rows=8
    )
    assert sorted(result.collect()) == expected


def test_detects_three_edits_at_any_position_and_line_length(small):
    rng = Random(0)
    lines = [prose(length, length)[:length] for length in range(36, 1100)]
    df = documents(
        small,
        [
            (doc_id, f"{line}\n{add_typos(rng, line, 3)}")
            for doc_id, line in enumerate(lines)
        ],
    )
    assert [row.text for row in dedup_lines(df).orderBy("doc_id").collect()] == lines


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_near_duplicates_share_a_key_for_any_segment_boundaries(max_edits):
    rng = Random(max_edits)
    lines = [prose(seed, 20)[: rng.randint(12, 40)] for seed in range(3000)]
    shorter, longer = zip(
        *(sorted([line, add_typos(rng, line, max_edits)], key=len) for line in lines)
    )
    boundaries = np.array(
        [[0, *sorted(rng.choices(range(45), k=max_edits)), 1000] for _ in lines]
    )
    index_keys, probe_keys = (
        segment_keys(pa.array(texts), max_edits, 4, boundaries).to_pylist()
        for texts in (shorter, longer)
    )
    assert all(
        {*left["segments"]} & {*right["segments"], *right["probes"]}
        for left, right in zip(index_keys, probe_keys)
    )


def make_templated_line(rng):
    """Generate a synthetic line from a template with one variable field."""
    return f"Thank you for shopping with us, we have packed your order {rng.getrandbits(64):016x} and sent it."


def test_boundaries_split_template_field_and_are_skipped_when_not_selective():
    rng = Random(0)
    lines = [make_templated_line(rng) for _ in range(500)]
    field_start = lines[0].index("order ") + len("order ")
    assert find_selective_boundaries(pa.array(lines), 3)[1:-1].tolist() == [
        field_start + 4,
        field_start + 8,
        field_start + 12,
    ]
    assert (
        find_selective_boundaries(
            pa.array([add_typos(rng, lines[0], 1) for _ in range(500)]), 3
        )
        is None
    )
    assert find_selective_boundaries(pa.array(["one", "three"]), 3) is None


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows assigned to tiles in each ``spanning_links`` call."""
    counts = []

    def spanning_links_spy(members, matcher):
        counts.append(assign_tiles(members).count())
        return spanning_links(members, matcher)

    monkeypatch.setattr(line_dedup, "spanning_links", spanning_links_spy)
    return counts


@pytest.mark.parametrize("session", ["small", "large"])
def test_templated_lines_avoid_all_pairs_comparison_without_missing_duplicates(
    request, session, tile_rows
):
    rng = Random(0)
    lines = [make_templated_line(rng) for _ in range(3000)]
    near_duplicates = [
        add_typos(rng, line, 1 + doc_id % 3) for doc_id, line in enumerate(lines[:600])
    ]
    result = dedup_lines(
        documents(request.getfixturevalue(session), enumerate(lines + near_duplicates)),
        block_rows=32,
    )
    first_seen = {
        row.doc_id: row.first_seen_in for row in result.collect() if row.removed_lines
    }
    assert first_seen == {
        len(lines) + doc_id: [doc_id] for doc_id in range(len(near_duplicates))
    }
    assert tile_rows[0] < 20 * len(lines)


def test_exact_duplicates_add_no_comparisons(small, tile_rows):
    line = prose(0, 12)
    for num_copies in (1, 2000):
        df = documents(small, [(0, f"{line}!"), (1, "\n".join([line] * num_copies))])
        assert [
            row.text
            for row in dedup_lines(df, block_rows=8).orderBy("doc_id").collect()
        ] == [f"{line}!", ""]
    assert tile_rows[0] == tile_rows[1]


def test_handles_edge_case_rows(small):
    long_text = prose(1, 40_000)
    cases = [
        (None, "first\n\n", "first\n\n"),
        (1, None, None),
        (2, "", ""),
        (3, "first\n \nYes.\n \nYes.\nYet.", " \nYes.\n \nYet."),
        (4, "same row\nfirst", "same row"),
        (4, "same row\nfirst", "same row"),
        (5, long_text, long_text),
        (6, f"!{long_text[:9999]}{long_text[10000:]}?", ""),
        (7, f"!!{long_text}??!", f"!!{long_text}??!"),
    ]
    result = (
        dedup_lines(documents(small, [case[:2] for case in cases], clashing=True))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.text) for row in result] == [
        (doc_id, text) for doc_id, _, text in cases
    ]
    assert all(row[5:-2] == CONFLICTING_COLUMNS for row in result)


def test_handles_empty_input_and_rejects_invalid_limits(small):
    assert dedup_lines(documents(small, [])).isEmpty()
    with pytest.raises(ValueError):
        dedup_lines(documents(small, []), max_edits=5, min_fuzzy_chars=5)


def test_query_leaves_no_duplicates_and_removes_only_reported_lines(small, data_root):
    original_lines = {
        row["doc_id"]: row["text"].split("\n")
        for row in read_table_rows(data_root / "sf0.001", "documents")
    }
    result = deduplicated_lines(small, str(data_root / "sf0.001")).collect()
    retained = [line for row in result for line in row.text.split("\n") if line.strip()]
    assert len(result) == len(original_lines) and len(retained) == len(
        set(retained)
    ) > 0.95 * len(set(sum(original_lines.values(), [])))
    for row in result:
        assert row.text == "\n".join(
            line
            for i, line in enumerate(original_lines[row.doc_id])
            if i not in row.removed_lines
        )
