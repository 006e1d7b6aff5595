"""Utilities for preparing labelled examples, drawing bounded samples and fitting models to them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName, column
from tallywick.llm.arrays import CHUNK_BYTES, map_texts, sanitize_utf8
from tallywick.workspace import scratch_tables, store

Fitted = TypeVar("Fitted")


@dataclass(frozen=True)
class SampleLimit:
    """Per-class sample limit: at most ``rows`` untruncated texts, stopping once ``text_bytes`` is reached."""

    rows: int
    text_bytes: int


def is_held_out(key: ColumnOrName) -> Column:
    """Return whether an ID is in the evaluation split (one third of all documents). False for null IDs."""
    return (F.crc32(column(key).cast("string")) % 3).eqNullSafe(1)


def join_labels(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` for documents labelled 0 or 1. Conflicting labels for an ID resolve to 1."""
    valid_df = labels.filter(labels[label].cast("int").isin(0, 1))
    resolved = store(
        valid_df.groupBy(labels[key].alias("id")).agg(
            F.max(labels[label].cast("int")).alias("label")
        )
    )
    texts_df = documents.select(
        documents[key].alias("id"), documents[text].alias("text")
    )
    return texts_df.join(resolved.join_side, "id").drop("id")


def filter_valid_examples(examples: DataFrame) -> DataFrame:
    """Return the text, cleaned with ``sanitize_utf8``, and the label of each example labelled 0 or 1."""
    label = F.col("label").cast("int").alias("label")
    return examples.select(sanitize_utf8("text").alias("text"), label).filter(
        F.col("label").isin(0, 1)
    )


def hash_sample_predicate(
    df: DataFrame, limit: SampleLimit, strata: Sequence[Column] = ()
) -> Column:
    """Build a predicate that selects the lowest-hash texts up to ``limit``, per stratum or overall.

    The sample is independent of partitioning and row order, and duplicate texts count once.
    """
    strata = strata or [F.lit(True)]
    text_hash = F.xxhash64("text")
    stratum = F.array_position(F.array(*strata), True)
    is_sampled = F.lit(False)
    with scratch_tables(df.sparkSession) as materialize:
        sizes_df = materialize(
            df.select(stratum, text_hash, F.octet_length("text"))
            .toDF("stratum", "rank", "size")
            .distinct()
        ).rows
        for stratum_id, in_stratum in enumerate(strata, start=1):
            candidates = (
                sizes_df.filter(F.col("stratum") == stratum_id)
                .orderBy("rank")
                .limit(limit.rows)
                .collect()
            )
            byte_offsets = accumulate((row.size for row in candidates), initial=0)
            if hashes := [
                row.rank
                for row, offset in zip(candidates, byte_offsets)
                if offset < limit.text_bytes
            ]:
                is_sampled |= in_stratum & (text_hash <= hashes[-1])
    return is_sampled


def bounded_sample(examples: DataFrame, limit: SampleLimit) -> DataFrame:
    """Return a deduplicated sample of ``examples``, applying ``limit`` to each class."""
    valid_df = filter_valid_examples(examples)
    return valid_df.filter(
        hash_sample_predicate(
            valid_df, limit, [F.col("label") == 0, F.col("label") == 1]
        )
    ).distinct()


def fit_in_task(
    sample_df: DataFrame, fit: Callable[[pa.Array, np.ndarray], Fitted]
) -> Fitted:
    """Run ``fit(texts, labels)`` on a bounded sample in a single task, so only the model is collected."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            model = fit(
                table["text"].cast(pa.large_string()).combine_chunks(),
                np.asarray(table["label"]),
            )
            yield pa.record_batch({"fitted": [cloudpickle.dumps(model)]})

    sorted_df = sample_df.repartition(1).sortWithinPartitions(
        F.xxhash64("text"), "label"
    )
    results = sorted_df.mapInArrow(fit_partition, "fitted binary").collect()
    return (
        cloudpickle.loads(results[0].fitted)
        if results
        else fit(pa.array([], pa.string()), np.zeros(0, int))
    )


def with_scores(
    documents: DataFrame,
    scorer: Callable[[pa.Array], np.ndarray],
    threshold: float,
    text: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``). ``scorer`` is broadcast with its model."""
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(scorer)}
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        if "score" not in broadcast.value:
            broadcast.value["score"] = cloudpickle.loads(broadcast.value["pickled"])
        return pa.array(broadcast.value["score"](texts), pa.float64())

    scored_df = documents.withColumn(
        "score", map_texts(text, score_batch, "double", chunk_bytes)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). Learning rates decay linearly to zero over ``steps``."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rates: Sequence[float | np.ndarray],
        steps: int,
    ):
        self._parameters = parameters
        self._rates = learning_rates
        self._steps = steps
        self._done = 0
        self._moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]

    def step(self, *gradients: np.ndarray) -> None:
        decay_factor = 1 - self._done / self._steps
        for parameter, rate, (mean, mean_sq), grad in zip(
            self._parameters, self._rates, self._moments, gradients
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            parameter -= rate * decay_factor * mean / (np.sqrt(mean_sq) + 1e-12)
        self._done += 1
