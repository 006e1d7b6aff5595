from collections import Counter

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

import corpus_pipeline
from tallywick.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_table, documents, prose
from tests.llm.test_classifiers import INSULTS, make_toxic_text
from tests.support import create_isolated_session

CLEAN_DOCS = {
    doc_id: f"{prose(doc_id, 60)}\n{prose(-doc_id - 0.5, 40)}" for doc_id in range(200)
}
TOXIC_DOCS = {
    doc_id: make_toxic_text(doc_id, INSULTS[doc_id % 3]) for doc_id in range(200, 270)
}
LONG_TEXT = prose(1000, 5000)
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[0],
    301: f"{CLEAN_DOCS[1]}!\nA line of its own.",
    302: LONG_TEXT,
    303: f"{LONG_TEXT} with a longer end",
}


def write_tables(table_dir, rows, labels):
    parquet.write_table(make_documents_table(rows), table_dir / "documents.parquet")
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    parquet.write_table(pa.table(columns), table_dir / "labels.parquet")
    return str(table_dir)


@pytest.fixture(scope="module")
def after(small, tmp_path_factory):
    """Return the output DataFrame of each pipeline stage, keyed by stage name."""
    rows = [
        (doc_id, text, f"source{doc_id % 3}")
        for doc_id, text in {**CLEAN_DOCS, **TOXIC_DOCS, **DUPLICATE_DOCS}.items()
    ]
    rows += [
        (doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 400)
    ] + [(None, "no id", None), rows[5]]
    labels = {doc_id: int(doc_id in TOXIC_DOCS) for doc_id in range(260)}
    table_dir = write_tables(tmp_path_factory.mktemp("corpus"), rows, labels)
    stage_outputs = {
        "input": documents(small, rows, clashing=True).selectExpr(
            "*", "1 AS score", "2 AS removed_lines"
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize(
            stage(small, list(stage_outputs.values())[-1], table_dir)
        )
    return stage_outputs


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(after):
    assert all(df.dtypes == after["input"].dtypes for df in list(after.values())[:-1])


def test_removes_toxic_documents_including_unlabelled(after):
    assert set(ids(after["input"]) - ids(after["toxicity"])) == set(TOXIC_DOCS)


def test_line_dedup_removes_duplicate_lines_and_emptied_documents(after):
    rows_by_id = {row.doc_id: row for row in after["line_dedup"].collect()}
    assert set(ids(after["toxicity"]) - ids(after["line_dedup"])) == {300}
    assert (rows_by_id[301].text, rows_by_id[301].n_chars) == ("A line of its own.", 18)
    assert all(rows_by_id[doc_id].text == text for doc_id, text in CLEAN_DOCS.items())


def test_near_dedup_keeps_one_document_per_cluster(after):
    assert set(ids(after["line_dedup"]) - ids(after["simhash_near_dedup"])) == {
        5,
        303,
        401,
        402,
        407,
    }


def test_source_mixing_resamples_documents_and_all_are_tokenized(after):
    mixed_counts = ids(after["source_mixing"])
    assert set(mixed_counts.values()) == {1, 2, 3} and set(mixed_counts) < set(
        ids(after["simhash_near_dedup"])
    )
    assert ids(after["sentencepiece"].filter("round_trip")) == mixed_counts


@pytest.mark.parametrize("rows", [[], [(1, "only one")]])
def test_run_handles_empty_document_and_label_tables(small, tmp_path, rows):
    result_df = corpus_pipeline.run(small, write_tables(tmp_path, rows, {}))
    assert [(row.doc_id, row.n_tokens) for row in result_df.collect()] == [
        (1, 2)
    ] * len(rows)


def test_encode_limits_arrow_batch_size(spark):
    session = create_isolated_session(spark)
    texts_df = session.range(0, 1000, 1, 1).select(
        F.rpad(F.col("id").cast("string"), 10_000, "a").alias("text")
    )
    corpus_pipeline.encode(session, texts_df, "")

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    assert (
        max(
            size
            for (size,) in texts_df.mapInArrow(get_batch_sizes, "size bigint").collect()
        )
        < 3_000_000
    )


@pytest.mark.parametrize("limit", [None, "12345"])
def test_run_restores_arrow_batch_setting(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    session = create_isolated_session(
        spark, limit and {corpus_pipeline.ARROW_BATCH_SETTING: limit}
    )
    corpus_pipeline.run(session, write_tables(tmp_path, [(1, "only one")], {}))
    assert session.conf.get(corpus_pipeline.ARROW_BATCH_SETTING, None) == limit
