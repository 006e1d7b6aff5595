"""Running word counts over ordered texts, without shuffling or sorting individual tokens.

``running_total`` would shuffle and sort one row per token. Here the texts are range-partitioned
into slices instead. A map-side aggregation gives each word's count per slice, and from that its
offset: its count in all preceding slices. Only the texts and offsets are shuffled, and each task
then counts its slice in one pass. A hot word causes no skew, as it is still one row per slice.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.text import SEPARATOR, tokens
from tallywick.monitor import logger
from tallywick.operators.slices import (
    MAX_SLICES,
    SLICE,
    plan_slices,
    choose_slice_count,
)
from tallywick.operators.tokens import tokenize
from tallywick.session import get_shuffle_partitions

# Approximate limit on the text per slice, because a task holds a slice's distinct words in memory.
SLICE_TEXT_BYTES = 64 * 1024 * 1024
BYTES_PER_WORD = 6


def text_size_aggregates(text: str) -> dict[str, Column]:
    """Return the aggregates used to size slices: the row count (``texts``) and total size (``bytes``)."""
    return {
        "texts": F.count("*"),
        "bytes": F.coalesce(F.sum(F.octet_length(text)), F.lit(0)),
    }


def with_running_counts(
    df: DataFrame,
    text: str,
    order: Sequence[str],
    *,
    openings: DataFrame | None = None,
    separator: str = SEPARATOR,
    extent: Mapping[str, int] | None = None,
) -> DataFrame:
    """Replace ``text`` with an array of its ``words`` and an array of their running ``counts``.

    Words are counted by ``order``, then from left to right. ``openings`` provides the initial
    ``total`` per ``word`` from previously processed texts. Passing the results of
    ``text_size_aggregates`` as ``extent`` saves a pass over the input.
    """
    spark = df.sparkSession
    passthrough_cols = [name for name in df.columns if name != text]
    extent = (
        extent
        or df.agg(
            *(
                agg_expr.alias(name)
                for name, agg_expr in text_size_aggregates(text).items()
            )
        ).first()
    )
    row_count = extent["texts"]
    total_bytes = extent["bytes"]
    num_slices = max(
        1,
        total_bytes // SLICE_TEXT_BYTES,
        choose_slice_count(
            spark, total_bytes // BYTES_PER_WORD, get_shuffle_partitions(spark)
        ),
    )
    if total_bytes // SLICE_TEXT_BYTES > MAX_SLICES:
        logger.warning(
            "a task will hold the words of %d bytes of text; consider bounded batches",
            total_bytes // MAX_SLICES,
        )
    sliced_df = plan_slices(
        df, [], order, row_count=row_count, slices=num_slices
    ).assign(df)

    combined_df = sliced_df.unionByName(
        _compute_slice_offsets(sliced_df, text, openings, separator),
        allowMissingColumns=True,
    )
    num_tasks = max(
        get_shuffle_partitions(spark), min(total_bytes // SLICE_TEXT_BYTES, MAX_SLICES)
    )
    partitioned_df = combined_df.repartitionById(min(num_slices, num_tasks), SLICE)
    sorted_df = partitioned_df.sortWithinPartitions(
        SLICE, F.col("_word").isNull(), *order
    )
    words = F.coalesce(tokens(text, separator), F.array()).alias("words")
    tokenized_df = sorted_df.select(*passthrough_cols, words, SLICE, "_word", "_offset")
    output_schema = tokenized_df.select(
        *passthrough_cols, "words", F.lit(None).cast("array<bigint>").alias("counts")
    ).schema
    return tokenized_df.mapInArrow(_count_words_in_slices, output_schema)


def explode_running_counts(counts_df: DataFrame) -> DataFrame:
    """Explode the output of ``with_running_counts`` into rows of ``pos``, ``word`` and ``running_count``."""
    passthrough_cols = [
        name for name in counts_df.columns if name not in ("words", "counts")
    ]
    exploded_df = counts_df.select(
        *passthrough_cols,
        F.posexplode(F.arrays_zip("words", "counts")).alias("pos", "pair"),
    )
    return exploded_df.select(
        *passthrough_cols,
        "pos",
        F.col("pair.words").alias("word"),
        F.col("pair.counts").alias("running_count"),
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, text: str, openings: DataFrame | None, separator: str
) -> DataFrame:
    """Return one row per slice and ``_word`` in it, with the word's count before the slice as ``_offset``."""
    counts_df = (
        tokenize(sliced_df, text, [SLICE], separator=separator)
        .groupBy("word", SLICE)
        .count()
    )
    if openings is not None:
        counts_df = counts_df.unionByName(
            openings.select("word", F.col("total").alias("count")),
            allowMissingColumns=True,
        )
    offset = F.sum("count").over(Window.partitionBy("word").orderBy(SLICE)) - F.col(
        "count"
    )
    return counts_df.select(
        SLICE, F.col("word").alias("_word"), offset.alias("_offset")
    ).dropna(subset=SLICE)


def _count_words_in_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute running word counts. Each slice must arrive as offset rows followed by sorted text rows."""
    vocabulary = pd.Index([])
    word_totals = np.zeros(0, np.int64)
    for is_offset_group, batch_group in groupby(
        _split_batches_by_row_type(batches),
        lambda batch: batch["_word"].null_count == 0,
    ):
        if is_offset_group:
            offsets = pa.Table.from_batches(batch_group)
            vocabulary = pd.Index(offsets["_word"].to_numpy())
            word_totals = offsets["_offset"].to_numpy().copy()
        else:
            for text_batch in batch_group:
                counts = _update_running_counts(
                    text_batch["words"], vocabulary, word_totals
                )
                yield text_batch.drop_columns(
                    [SLICE, "_word", "_offset"]
                ).append_column("counts", counts)


def _update_running_counts(
    word_lists: pa.ListArray, vocabulary: pd.Index, word_totals: np.ndarray
) -> pa.ListArray:
    """Return running counts for ``word_lists`` and update ``word_totals``, indexed by ``vocabulary``, in place."""
    encoded_words = word_lists.flatten().dictionary_encode()
    codes = encoded_words.indices.to_numpy()
    vocab_indices = vocabulary.get_indexer(
        encoded_words.dictionary.to_numpy(zero_copy_only=False)
    )
    counts = (
        word_totals[vocab_indices][codes]
        + pd.Series(codes).groupby(codes, sort=False).cumcount().to_numpy()
        + 1
    )
    word_totals[vocab_indices] += np.bincount(codes)
    list_offsets = word_lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(list_offsets - list_offsets[0], counts)


def _split_batches_by_row_type(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at every transition between offset rows and text rows."""
    for batch in batches:
        is_text = batch["_word"].is_null().to_numpy(zero_copy_only=False)
        boundaries = [0, *(np.flatnonzero(np.diff(is_text)) + 1), len(batch)]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )
