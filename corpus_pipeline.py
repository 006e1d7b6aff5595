"""From raw documents to token ids: drop toxic ones, repeated lines and near duplicates, then mix and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

``TABLES`` holds ``documents.parquet`` and ``labels.parquet``. Every stage maps ``(spark, docs, sf_dir)``
to the documents of the next one. Nulls, empty texts and repeated rows are treated as the stage's
operator says, and no documents give no documents. All stages but the last keep the columns they get.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.llm.line_dedup import dedup_lines
from tallywick.llm.minhash import WORD_PATTERN
from tallywick.llm.mixing import SourceMixture
from tallywick.llm.pieces import encode_pieces
from tallywick.llm.queries import (
    PIECE_VOCABULARY,
    SOURCE_WEIGHTS,
    load_corpus_table,
    load_training_examples,
)
from tallywick.llm.simhash import drop_near_duplicates
from tallywick.llm.toxicity import score_toxicity, train_toxicity
from tallywick.llm.vocabularies import resolve_vocabulary_path
from tallywick.session import build_session, settings
from tallywick.storage import Folder
from tallywick.workspace import materialize, new_location

# Each Arrow batch is held off-heap three times: as vectors, as serialized bytes, and in the Python worker.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * 1024 * 1024


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled tables. Null and empty text is kept."""
    _limit_arrow_batches(spark)
    model = train_toxicity(
        load_training_examples(
            load_corpus_table(spark, sf_dir, "documents"), sf_dir, "toxic"
        )
    )
    scored_df = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored_df.filter(F.col("predicted") == 0).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and update ``n_chars``. Drop documents that lose all their words."""
    row_without_text = F.struct("*").withField("text", F.lit(None).cast("string"))
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", row_without_text.alias("row"))
    )
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster. Documents without words form a single cluster."""
    _limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, targeting the input's total word count. Each document appears zero to three times."""
    return SourceMixture(docs, SOURCE_WEIGHTS).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, replacing ``text`` with ``ids``, ``n_tokens`` and ``round_trip``."""
    _limit_arrow_batches(spark)
    return encode_pieces(docs, resolve_vocabulary_path(PIECE_VOCABULARY)).drop("text")


def _get_arrow_batch_bytes(spark: SparkSession) -> str:
    return spark.conf.get(ARROW_BATCH_SETTING, None) or str(ARROW_BATCH_BYTES)


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit if unset. It is not restored, because stages are evaluated lazily."""
    spark.conf.set(ARROW_BATCH_SETTING, _get_arrow_batch_bytes(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage and deleting the previous one."""
    work_dir = Folder(spark, new_location(spark, "corpus"))
    docs = load_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        stage_table = work_dir.fresh_name(f"{name}-")
        with settings(spark, {ARROW_BATCH_SETTING: _get_arrow_batch_bytes(spark)}):
            docs = materialize(stage(spark, docs, sf_dir), work_dir.child(stage_table))
        if previous_table:
            work_dir.discard(previous_table)
        previous_table = stage_table
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where to write the encoded documents as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
