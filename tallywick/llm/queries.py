"""Predefined ``(spark, data_dir)`` queries that apply the corpus operators to full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.llm.embedding_dedup import cluster_embeddings
from tallywick.llm.line_dedup import dedup_lines
from tallywick.llm.minhash import to_hex
from tallywick.llm.mixing import SourceMixture
from tallywick.llm.pieces import encode_pieces
from tallywick.llm.quality import score_quality, train_quality
from tallywick.llm.simhash import cluster_by_simhash
from tallywick.llm.token_files import read_token_files, write_token_files
from tallywick.llm.toxicity import score_toxicity, train_toxicity
from tallywick.llm.training import is_held_out, join_labels
from tallywick.llm.vocabularies import resolve_vocabulary_path
from tallywick.sources.tables import spread, table_path
from tallywick.workspace import new_location

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 0

# Assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema from its Parquet files, partitioned to use all task slots."""
    path = table_path(data_dir, name)
    return spread(spark.read.parquet(path), path)


def load_training_examples(
    documents: DataFrame, data_dir: str, label: str
) -> DataFrame:
    """Join documents to the given label from the ``labels`` table, excluding the held-out set."""
    labels = documents.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return join_labels(documents, labels.filter(~is_held_out("doc_id")), label)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    path = new_location(spark, "tokens")
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    write_token_files(
        documents, path, resolve_vocabulary_path(BYTE_VOCABULARY), end_id=END_ID
    )
    return read_token_files(spark, path, with_ids=False)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cosine-similarity matches within its label, its cluster and whether it is retained."""
    return cluster_embeddings(spark.read.parquet(table_path(data_dir, "embeddings")))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_by_simhash(
        load_corpus_table(spark, data_dir, "documents")
    ).withColumn("fingerprint", to_hex("fingerprint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, reporting each document's removed lines and their first occurrences."""
    deduplicated = dedup_lines(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the training split and score every document."""
    documents = load_corpus_table(spark, data_dir, "documents")
    return _build_score_report(
        score_quality(
            documents,
            train_quality(load_training_examples(documents, data_dir, "quality")),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training split and score every document."""
    documents = load_corpus_table(spark, data_dir, "documents")
    return _build_score_report(
        score_toxicity(
            documents,
            train_toxicity(load_training_examples(documents, data_dir, "toxic")),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to sample from each document for a source-weighted mixture the size of the corpus."""
    return SourceMixture(
        load_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).plan()


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = encode_pieces(
        load_corpus_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(PIECE_VOCABULARY),
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def _build_score_report(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )
