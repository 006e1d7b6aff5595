"""Tokenization of text columns into one row per word or line, for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName
from tallywick.functions.text import (
    SEPARATOR,
    lower_case,
    drop_empty_strings,
    split_text,
    tokens,
    drop_trailing_empty_strings,
)
from tallywick.functions.times import epoch_seconds


def tokenize(
    rows: DataFrame,
    text: ColumnOrName,
    keep: Sequence[ColumnOrName] = (),
    *,
    separator: str = SEPARATOR,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per word with the ``keep`` columns, its 0-based ``pos`` in the text, and ``word``.

    With ``keep_empty``, a text that is empty or starts with a separator also produces an empty word.
    """
    # Project before exploding so the passthrough columns and the split are evaluated once per text.
    split_df = rows.select(
        *keep, split_text(lower_case(text), separator).alias("_pieces")
    )
    words = (
        drop_trailing_empty_strings("_pieces")
        if keep_empty
        else drop_empty_strings("_pieces")
    )
    return split_df.select(
        *split_df.columns[:-1], F.posexplode(words).alias("pos", "word")
    )


def with_unit_count(words_df: DataFrame) -> DataFrame:
    """Add a ``cnt`` column with the constant value 1."""
    return words_df.withColumn("cnt", F.lit(1))


def explode_timestamped_words(
    rows: DataFrame, text: ColumnOrName, timestamp_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one timestamped row per word: the ``keep`` columns, ``pos``, ``word``, ``cnt``, ``time_s`` and ``dt``."""
    words_df = tokenize(
        rows,
        text,
        [
            *keep,
            epoch_seconds(timestamp_col).alias("time_s"),
            F.col(timestamp_col).alias("dt"),
        ],
    )
    return with_unit_count(words_df).select(*keep, "pos", "word", "cnt", "time_s", "dt")


def explode_bigrams(rows: DataFrame, text: ColumnOrName) -> DataFrame:
    """Return one row per word with the ``next_word`` in the same text, which is null for the last word."""
    words = F.col("words")
    next_words = F.slice(words, 2, F.array_size(words))
    # inline_outer stops Spark from inferring an empty-array filter that would tokenize the text again.
    bigrams_df = rows.select(tokens(text).alias("words")).select(
        F.inline_outer(F.arrays_zip(words, next_words))
    )
    return bigrams_df.toDF("word", "next_word").filter(F.col("word").isNotNull())


def explode_lines(
    rows: DataFrame, text: ColumnOrName, keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return one row per line with the ``keep`` columns, 1-based ``line_no``, ``line`` and ``ended``.

    Only LF terminates a line. Non-empty text after the last LF is returned as a line with ``ended`` false.
    """
    split_df = rows.select(*keep, F.split(text, "\n").alias("_pieces"))
    passthrough_cols = split_df.columns[:-1]
    exploded_df = split_df.withColumn("_line_ends", F.array_size("_pieces") - 1).select(
        *passthrough_cols,
        "_line_ends",
        F.posexplode_outer("_pieces").alias("_place", "line"),
    )
    lines_df = exploded_df.select(
        *passthrough_cols,
        (F.col("_place").cast("long") + 1).alias("line_no"),
        "line",
        (F.col("_place") < F.col("_line_ends")).alias("ended"),
    )
    return lines_df.filter(F.col("ended") | (F.col("line") != ""))
