"""A bag-of-subwords toxicity classifier (Joulin et al., "Bag of tricks for efficient text classification", 2017).

Each text is represented by the mean embedding of its words and their character n-grams, which a
linear softmax layer maps to class probabilities. An unseen misspelling shares most of its n-grams
with the known word, so it gets a similar embedding.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from tallywick.llm.arrays import (
    RaggedArray,
    SubstringHashes,
    iter_text_chunks,
    code_points,
    count_distinct,
    lengths_to_offsets,
    mix64,
    split_words,
    to_buckets,
)
from tallywick.llm.training import (
    Adam,
    SampleLimit,
    bounded_sample,
    fit_in_task,
    with_scores,
)

THRESHOLD = 0.7
SAMPLE = SampleLimit(rows=3000, text_bytes=8 * 1024 * 1024)

NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 21

# Pad every bag with this many zero vectors so one spurious n-gram cannot dominate a very short text.
NEUTRAL_SUBWORDS = 200

_CHUNK_BYTES = 2 * 1024 * 1024
_BAG_CHUNK_BYTES = 512 * 1024
_WEIGHT_LEARNING_RATE = 0.003
_BIAS_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Subwords below ``min_documents`` or ``min_relevance`` keep a zero embedding.

    ``learning_rate`` applies to the embeddings, which grow large because a few words can determine
    the class of a long text.
    """

    dimensions: int = 8
    steps: int = 800
    batch_size: int = 128
    learning_rate: float = 10.0
    min_documents: int = 3
    min_relevance: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Trained ``embeddings`` for the selected hash ``buckets``, plus the softmax ``weights`` and ``bias``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. The linear layer commutes with averaging, so it is applied first."""
        words, subwords = _extract_subwords(texts)
        bag_sizes = words.totals(subwords.lengths)
        logits = np.zeros((len(texts), len(self.bias)))
        bucket_logits = np.zeros(1 << BUCKET_BITS, np.float32)
        for label, projected in enumerate((self.embeddings @ self.weights).T):
            bucket_logits[self.buckets] = projected
            logits[:, label] = words.totals(subwords.totals(bucket_logits)) / (
                bag_sizes + NEUTRAL_SUBWORDS
            )
        return np.where(bag_sizes > 0, _softmax(logits + self.bias)[:, 1], 0.0)


def train_toxicity(
    examples: DataFrame,
    sample: SampleLimit = SAMPLE,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a bounded ``sample`` of ``examples``, which has ``text`` and ``label`` (1 toxic, 0 not) columns.

    Other labels are ignored, examples are deduplicated, and both classes are weighted equally. If only
    one class is present, the model predicts that class. With no examples, any text with a word scores 0.5.
    """
    return ToxicityModel(
        *fit_in_task(bounded_sample(examples, sample), partial(_fit, training=training))
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns based on the full text. Null texts and texts with no words score 0."""
    return with_scores(documents, model.score, threshold, text, _CHUNK_BYTES)


def _extract_subwords(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the word IDs of each text and the subword hash buckets of each distinct word."""
    raw_words, sequences = split_words(texts.cast(pa.string()))
    normalized = pc.ascii_trim(
        pc.utf8_lower(raw_words), string.punctuation
    ).dictionary_encode()
    delimited = code_points(
        pc.binary_join_element_wise("<", normalized.dictionary, ">", "")
    )
    starts = np.arange(len(delimited.values))
    word_ids = delimited.owners
    word_ends = delimited.offsets[1:][word_ids]

    hashes = SubstringHashes(delimited.values)
    buckets = np.empty((len(starts), len(NGRAM_SIZES) + 1), np.int32)
    is_valid = np.empty(buckets.shape, bool)
    for i, size in enumerate(NGRAM_SIZES):
        is_valid[:, i] = starts + size <= word_ends
        buckets[:, i] = to_buckets(hashes.of_length(size), BUCKET_BITS)
    is_long = delimited.lengths > max(NGRAM_SIZES)
    long_starts = delimited.offsets[:-1][is_long]
    long_ends = delimited.offsets[1:][is_long]
    is_valid[:, -1] = False
    is_valid[long_starts, -1] = True
    buckets[long_starts, -1] = to_buckets(
        mix64(hashes.of(long_starts, long_ends)), BUCKET_BITS
    )

    counts = (
        sum(np.maximum(delimited.lengths - size + 1, 0) for size in NGRAM_SIZES)
        + is_long
    )
    words = RaggedArray(
        np.asarray(normalized.indices)[sequences.values], sequences.offsets
    )
    return words, RaggedArray(buckets[is_valid], lengths_to_offsets(counts))


def _iter_subword_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct subword buckets and their relative frequencies."""
    for chunk in iter_text_chunks(texts, _BAG_CHUNK_BYTES):
        words, subwords = _extract_subwords(chunk)
        occurrences = words.expand(subwords)
        distinct, counts = count_distinct(
            occurrences.owners, occurrences.values, len(chunk)
        )
        freqs = RaggedArray(
            counts / (occurrences.lengths + NEUTRAL_SUBWORDS)[distinct.owners],
            distinct.offsets,
        )
        yield from ((distinct[row], freqs[row]) for row in range(len(chunk)))


def _score_subword_relevance(documents: np.ndarray) -> np.ndarray:
    """Score how predictive each subword is from its per-class document counts, normalized by the top score.

    The score is the log odds ratio at the lower bound of a Wilson interval (z = 2). Without this
    weighting, the model would overfit to rare subwords before learning the informative ones.
    """
    doc_freq = documents.sum(axis=0)
    lower_bound = np.maximum(
        (documents + 2 - 2 * np.sqrt(documents.prod(axis=0) / doc_freq + 1))
        / (doc_freq + 4),
        1e-9,
    )
    class_totals = documents.sum(axis=1, keepdims=True) + 1
    log_odds_ratio = np.log(
        lower_bound / (1 - lower_bound) * class_totals[::-1] / class_totals
    ).max(axis=0)
    return log_odds_ratio / log_odds_ratio.max(initial=1e-9)


def _fit(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Jointly train the embeddings and the softmax layer on class-balanced batches."""
    doc_counts = np.zeros((2, 1 << BUCKET_BITS))
    for (bag, _), label in zip(_iter_subword_bags(texts), labels):
        doc_counts[label, bag] += 1
    frequent_buckets = np.flatnonzero(doc_counts.sum(axis=0) >= training.min_documents)
    relevance = _score_subword_relevance(doc_counts[:, frequent_buckets])
    buckets, relevance = (
        values[relevance >= training.min_relevance]
        for values in (frequent_buckets, relevance)
    )
    row_index = np.full(1 << BUCKET_BITS, -1, np.int32)
    row_index[buckets] = np.arange(len(buckets))
    bags = [
        (row_index[bag][row_index[bag] >= 0], freqs[row_index[bag] >= 0])
        for bag, freqs in _iter_subword_bags(texts)
    ]

    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((len(buckets), training.dimensions))
    bias = np.zeros(2)
    weights = rng.normal(size=(training.dimensions, 2))
    weights /= np.linalg.norm(weights[:, 1] - weights[:, 0])
    learning_rates = (
        training.learning_rate * relevance[:, None] ** 2,
        _WEIGHT_LEARNING_RATE,
        _BIAS_LEARNING_RATE,
    )
    optimizer = Adam((embeddings, weights, bias), learning_rates, training.steps)
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    for _ in range(training.steps if class_indices else 0):
        batch = np.concatenate(
            [rng.choice(indices, training.batch_size // 2) for indices in class_indices]
        )
        rows, freqs = (
            np.concatenate(parts) for parts in zip(*(bags[i] for i in batch))
        )
        bag_ids = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
        hidden = np.stack(
            [
                np.bincount(bag_ids, dim[rows] * freqs, len(batch))
                for dim in embeddings.T
            ],
            axis=1,
        )
        errors = (_softmax(hidden @ weights + bias) - np.eye(2)[labels[batch]]) / len(
            batch
        )
        row_errors = np.stack(
            [
                np.bincount(rows, error[bag_ids] * freqs, len(buckets))
                for error in errors.T
            ],
            axis=1,
        )
        optimizer.step(row_errors @ weights.T, hidden.T @ errors, errors.sum(axis=0))
    return buckets, embeddings, weights, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
