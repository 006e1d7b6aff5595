import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallywick.llm.quality import dual_coordinate_descent, score_quality, train_quality
from tallywick.llm.queries import (
    quality_scores,
    toxicity_scores,
    load_training_examples,
)
from tallywick.llm.toxicity import score_toxicity, train_toxicity
from tallywick.llm.training import SampleLimit, bounded_sample, join_labels
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents, prose
from tests.support import read_table_rows

TRAINING_SCHEMA = "text string, label int"

# Made-up insults for the tests.
INSULTS = ("grobnitz", "zwackling", "fyxxoid")

CLASSIFIERS = [(train_quality, score_quality), (train_toxicity, score_toxicity)]


def make_toxic_text(seed, insult):
    words = prose(seed, 100).split()
    for pos in Random(seed).sample(range(100), 3):
        words[pos] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(small):
    rows = [(make_toxic_text(seed, INSULTS[seed % 3]), 1) for seed in range(60)] + [
        (None, 0),
        ("", 1),
        ("a", None),
        ("b", 7),
    ]
    return small.createDataFrame(
        rows + [(prose(seed, 100), 0) for seed in range(60, 300)], TRAINING_SCHEMA
    )


@pytest.mark.parametrize(
    "query, label, recall",
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.9)],
)
def test_held_out_recall_meets_threshold(small, data_root, query, label, recall):
    true_labels = {
        row["doc_id"]: row[label]
        for row in read_table_rows(data_root / "sf0.1", "labels")
    }
    scored_rows = query(small, str(data_root / "sf0.1")).collect()
    assert len(scored_rows) == len(read_table_rows(data_root / "sf0.1", "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    for class_label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert predictions.count(class_label) >= recall * len(predictions) > 0


def test_training_set_excludes_held_out_documents(small, data_root):
    table_dir = data_root / "sf0.001"
    doc_ids = [row["doc_id"] for row in read_table_rows(table_dir, "labels")]
    train_rows = load_training_examples(
        documents(small, [(doc_id, str(doc_id)) for doc_id in doc_ids]),
        str(table_dir),
        "toxic",
    ).collect()
    assert sorted(int(row.text) for row in train_rows) == sorted(
        doc_id for doc_id in doc_ids if zlib.crc32(b"%d" % doc_id) % 3 != 1
    )


def test_toxicity_model_generalizes_to_unseen_misspellings(examples):
    model = train_toxicity(examples)
    misspelled_texts = [
        make_toxic_text(1000, word)
        for word in ("GROBNITS!", "zwacklling", "fyxxoyd", "ungrobnitzly")
    ]
    misspelled_texts.append(f"{prose(0, 20_000)} {'grobnits ' * 1000}")
    assert model.score(pa.array(misspelled_texts)).min() > 0.7
    assert (
        model.score(pa.array([prose(seed, 100) for seed in range(2000, 2100)])).max()
        < 0.7
    )


def test_coordinate_descent_converges_to_max_margin():
    points = [
        (np.arange(2), np.array(point, float))
        for point in ([2, 0], [3, 1], [-2, 0], [-4, 1])
    ]
    weights, bias = dual_coordinate_descent(
        points, np.array([1, 1, -1, -1]), 2, cost=100
    )
    assert [*weights, bias] == pytest.approx([0.5, 0, 0], abs=0.03)


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_edge_case_scores_are_independent_of_partitioning(
    small, examples, train, score
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 200_000),
        f"{prose(0, 200_000)} {' '.join(INSULTS * 3000)}",
    ]
    docs_df = documents(
        small, [*enumerate(texts), (None, "twice"), (None, "twice")], clashing=True
    )
    baseline, repartitioned = (
        score(docs_df, train(df)).orderBy("doc_id").collect()
        for df in (examples, examples.repartition(5))
    )
    assert baseline == repartitioned and all(
        0 <= row.score <= 1 and row[5:-2] == CONFLICTING_COLUMNS for row in baseline
    )
    assert [row.score for row in baseline[2:5]] == [0, 0, 0] and baseline[
        -2
    ].predicted == 0
    assert baseline[-1].score > baseline[-2].score


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_handles_empty_and_single_class_training_sets(small, train, score):
    docs_df = documents(small, [(1, "some words")])
    untrained_model = train(small.createDataFrame([], TRAINING_SCHEMA))
    assert (
        score(docs_df, untrained_model).first().score == 0.5
        and score(documents(small, []), untrained_model).isEmpty()
    )
    for label in (0, 1):
        single_class_df = small.createDataFrame(
            [(prose(seed, 50), label) for seed in range(5)], TRAINING_SCHEMA
        )
        assert score(docs_df, train(single_class_df)).first().predicted == label


def test_bounded_sample_respects_row_and_byte_limits(large):
    rows = [(f"{n:010d}", 0) for n in range(100)] * 3 + [
        (f"{n:0100d}", 1) for n in range(100)
    ]
    sample_df = bounded_sample(
        large.createDataFrame(rows, TRAINING_SCHEMA),
        SampleLimit(rows=20, text_bytes=500),
    )
    assert dict(sample_df.groupBy("label").count().collect()) == {0: 20, 1: 5}


def test_join_labels_handles_null_duplicate_and_conflicting_labels(large):
    labels_df = large.createDataFrame(
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (3, 0)], "doc_id long, toxic int"
    )
    docs_df = documents(
        large, [(1, "a"), (2, "b"), (3, "c"), (None, "d")], clashing=True
    )
    assert sorted(join_labels(docs_df, labels_df, "toxic").collect()) == [
        ("a", 1),
        ("c", 0),
    ]
