"""Text quality classifier using an SVM with Naive Bayes features (Wang and Manning, "Baselines and bigrams", 2012).

Features are binary indicators for word unigrams, bigrams and word-shape n-grams. Shapes capture
all-caps text, markup and repetition even in out-of-vocabulary words. Each indicator is scaled by its
log-count ratio between the two classes, and a linear model is trained with hinge loss.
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
from pyspark.sql import functions as F

from tallywick.llm.arrays import (
    HASH_BASE,
    RaggedArray,
    SubstringHashes,
    iter_text_chunks,
    count_distinct,
    mix64,
    split_words,
    to_buckets,
    utf8_bytes,
)
from tallywick.llm.training import (
    SampleLimit,
    bounded_sample,
    fit_in_task,
    logistic,
    filter_valid_examples,
    with_scores,
)

THRESHOLD = 0.5
SAMPLE_LIMIT = SampleLimit(rows=8000, text_bytes=16 * 1024 * 1024)

WORD_NGRAM_ORDER = 2
SHAPE_NGRAM_ORDER = 4
FEATURE_BITS = 20

# Chosen so that a text on the margin boundary scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0

_CHUNK_BYTES = 1024 * 1024
_MAX_EPOCHS = 50
_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ``ratios``, plus the ``weights`` and ``bias`` of the separating hyperplane."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score texts from 0 to 1 (0.5 on the decision boundary). Features are L2-normalised to avoid length bias."""
        features = _extract_binary_features(texts)
        doc_indices = features.owners
        scaled = self.ratios[features.values]
        norms = np.sqrt(np.bincount(doc_indices, scaled**2, len(texts)))
        dot_products = np.bincount(
            doc_indices, scaled * self.weights[features.values], len(texts)
        )
        margins = dot_products / np.maximum(norms, 1e-12) + self.bias
        return np.where(features.lengths > 0, logistic(_SCORE_SLOPE * margins), 0.0)


def train_quality(
    examples: DataFrame,
    sample: SampleLimit = SAMPLE_LIMIT,
    *,
    cost: float = 10.0,
    min_documents: int = 3,
) -> QualityModel:
    """Train a model on ``examples`` with ``text`` and ``label`` columns, where 1 means high quality.

    Log-count ratios use all examples, for features found in at least ``min_documents`` of them. The
    SVM is trained on a bounded ``sample``, with ``cost`` as the hinge loss penalty. Labels other than
    0 and 1 are ignored. If only one class is present, the model always predicts it. With no examples,
    any text containing a word scores 0.5.
    """
    ratios = _log_count_ratios(filter_valid_examples(examples), min_documents)
    weights, bias = fit_in_task(
        bounded_sample(examples, sample), partial(_fit, ratios=ratios, cost=cost)
    )
    return QualityModel(ratios, weights, bias)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns based on the full text. Null texts and texts without words score 0."""
    return with_scores(documents, model.score, threshold, text, _CHUNK_BYTES)


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the hinge loss.

    Each row is a sparse vector of feature indices and values, labelled 1 or -1 in ``signs``. Each step
    solves exactly for one row's dual variable (Hsieh et al., "A dual coordinate descent method for
    large-scale linear SVM", 2008).
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(rows)):
            indices, values = rows[row]
            gradient = signs[row] * (weights[indices] @ values + bias) - 1
            delta = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if delta:
                duals[row] += delta
                weights[indices] += delta * signs[row] * values
                bias += delta * signs[row]
                max_violation = max(max_violation, abs(delta) * hessian_diag[row])
        if max_violation < _TOLERANCE:
            break
    return weights, float(bias)


def _extract_binary_features(texts: pa.Array) -> RaggedArray:
    """Return the distinct hashed feature indices of each text."""
    vocabulary, words = split_words(texts)
    lowercased = utf8_bytes(pc.utf8_lower(vocabulary))
    is_word = (lowercased.lengths > 0)[words.values]
    doc_indices = words.owners[is_word]
    word_ids = words.values[is_word]
    word_hashes = mix64(
        SubstringHashes(lowercased.values).of(
            lowercased.offsets[:-1], lowercased.offsets[1:]
        )
    )[word_ids]
    is_repeat = np.zeros(len(word_ids), np.uint64)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    shape_hashes = mix64(
        _extract_word_shapes(utf8_bytes(vocabulary))[word_ids] << np.uint64(1)
        | is_repeat
    )

    all_doc_indices, all_features = [], []
    for tokens, order in (
        (word_hashes, WORD_NGRAM_ORDER),
        (shape_hashes, SHAPE_NGRAM_ORDER),
    ):
        ngrams = tokens
        for offset in range(order):
            in_same_doc = doc_indices[offset:] == doc_indices[: len(ngrams)]
            all_doc_indices.append(doc_indices[offset:][in_same_doc])
            all_features.append(to_buckets(ngrams[in_same_doc], FEATURE_BITS))
            ngrams = ngrams[:-1] * HASH_BASE + tokens[offset + 1 :]
    return count_distinct(
        np.concatenate(all_doc_indices), np.concatenate(all_features), len(texts)
    )[0]


def _extract_word_shapes(words: RaggedArray) -> np.ndarray:
    """Encode each word as its first byte's character class, the other bytes' classes and any final punctuation byte."""
    class_by_byte = np.ones(256, np.uint8)
    for char_class, chars in (
        (2, string.ascii_uppercase),
        (4, string.digits),
        (8, string.punctuation),
    ):
        class_by_byte[list(chars.encode())] = char_class
    shapes = np.zeros(len(words), np.uint64)
    if len(words.values):
        starts = words.offsets[:-1][words.lengths > 0]
        ends = words.offsets[1:][words.lengths > 0]
        classes = class_by_byte[words.values]
        first_class = classes[starts]
        end_punct = np.where(classes[ends - 1] == 8, words.values[ends - 1], 0)
        classes[starts] = 0
        shapes[words.lengths > 0] = (
            end_punct.astype(np.uint64) << 8
            | first_class << 4
            | np.bitwise_or.reduceat(classes, starts)
        )
    return shapes


def _log_count_ratios(examples: DataFrame, min_documents: int) -> np.ndarray:
    """Compute log-count ratios from per-class document frequencies.

    Counts are pre-aggregated in each task. The result collected to the driver is bounded by the feature space.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
        for batch in batches:
            for label, class_counts in enumerate(doc_counts):
                for chunk in iter_text_chunks(
                    batch["text"].filter(pc.equal(batch["label"], label)), _CHUNK_BYTES
                ):
                    np.add.at(class_counts, _extract_binary_features(chunk).values, 1)
        seen = np.flatnonzero(doc_counts.any(axis=0))
        yield pa.record_batch(
            {"feature": seen, "bad": doc_counts[0, seen], "good": doc_counts[1, seen]}
        )

    partial_counts = examples.mapInArrow(
        count_features, "feature long, bad long, good long"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    frequent = totals.filter(F.col("bad") + F.col("good") >= min_documents).toArrow()
    bad, good = (np.asarray(frequent[name], np.float64) for name in ("bad", "good"))
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    if bad.any() and good.any():
        # Smooth relative frequencies instead of raw counts so rare features don't favour the minority class.
        smoothing = 1 / min(bad.sum(), good.sum())
        ratios[np.asarray(frequent["feature"])] = np.log(
            (good / good.sum() + smoothing) / (bad / bad.sum() + smoothing)
        )
    return ratios


def _fit(
    texts: pa.Array, labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    rows = []
    for features in map(
        _extract_binary_features, iter_text_chunks(texts, _CHUNK_BYTES)
    ):
        for row in range(len(features)):
            indices = features[row][ratios[features[row]] != 0]
            rows.append((indices, ratios[indices] / np.linalg.norm(ratios[indices])))
    weights, bias = dual_coordinate_descent(rows, 2.0 * labels - 1, len(ratios), cost)
    return weights.astype(np.float32), bias
