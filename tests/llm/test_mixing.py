from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallywick.llm.mixing import SourceMixture
from tallywick.llm.queries import source_mix
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents, prose
from tests.support import read_table_rows


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(plan, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    assert Counter(row.doc_id for row in plan) == Counter(doc_id for doc_id, *_ in rows)
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        max_group_size = max(
            count * row.size for row, count in Counter(source_rows).items()
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_group_size / 2 + 1e-6
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_query_meets_source_targets(small, data_root):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(data_root / "sf0.01", "documents")
    ]
    assert_meets_targets(source_mix(small, str(data_root / "sf0.01")).collect(), rows)


def test_mixture_of_edge_cases_and_skewed_sources_is_consistent_across_scales(
    small, large
):
    rng = Random(0)
    sources = ["hot"] * 8 + ["B", "a", "é", "￮", "🙂", "", None]
    rows = [
        (doc_id, prose(doc_id, rng.randint(1, 40)), rng.choice(sources))
        for doc_id in range(300)
    ]
    rows += (
        [(None, text, "odd") for text in EDGE_CASE_TEXTS]
        + rows[:20]
        + [(900, None, "void"), (901, "few words", "A")]
    )
    mixture = SourceMixture(documents(large, rows, clashing=True), (5, 2, 1))
    plan = mixture.plan().collect()
    sampled_rows = mixture.documents().collect()
    assert_meets_targets(plan, rows)
    assert Counter(plan) == Counter(
        SourceMixture(documents(small, rows[::-1]), (5, 2, 1)).plan().collect()
    )
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert all(row[5:] == CONFLICTING_COLUMNS for row in sampled_rows)


def test_documents_are_sampled_in_proportion_to_quality(small):
    df = documents(small, [(doc_id, "word") for doc_id in range(20_000)])
    quality = F.when(F.col("doc_id") % 2 == 0, 3.0).when(F.col("doc_id") > 100, 1.0)
    sampled_ids = [
        row.doc_id
        for row in SourceMixture(df, {"web": 1}, budget=1000, quality=quality)
        .documents()
        .collect()
    ]
    assert (
        len(set(sampled_ids)) == 1000
        and 700 < sum(doc_id % 2 == 0 for doc_id in sampled_ids) < 790
    )
    assert not any(doc_id % 2 and doc_id <= 100 for doc_id in sampled_ids)


def test_named_weights_with_excess_budget_are_capped_at_max_epochs(small):
    df = documents(small, [(1, "a b", "x"), (2, "c", None), (3, "d e f", "unnamed")])
    plan = SourceMixture(df, {"x": 1, None: 1}, budget=100, max_epochs=4).plan()
    assert sorted(plan.select("doc_id", "target", "taken").collect()) == [
        (1, 8, 8),
        (2, 4, 4),
        (3, 0, 0),
    ]


def test_handles_empty_input_and_rejects_negative_weights(small):
    mixture = SourceMixture(documents(small, []), (1,))
    assert mixture.plan().isEmpty() and mixture.documents().isEmpty()
    with pytest.raises(ValueError):
        SourceMixture(documents(small, []), {"web": -1})
