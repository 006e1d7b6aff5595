"""Word trend and bigram reports, all built on map-side aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.buckets import explode_time_grains
from tallywick.functions.columns import ColumnOrName
from tallywick.functions.times import HOUR, epoch_seconds, floor_to
from tallywick.operators.counts import keyed_totals, with_key_total
from tallywick.operators.running import running_aggregate, running_total
from tallywick.operators.tokens import explode_bigrams, tokenize
from tallywick.workspace import broadcast_if_small, checkpoint_with_metrics


def compute_hourly_totals(
    records: DataFrame, time_col: ColumnOrName, value_col: ColumnOrName
) -> DataFrame:
    """Aggregate ``records`` and ``total`` per ``word`` and ``hour`` (the hour's start in epoch seconds)."""
    return keyed_totals(
        records, [floor_to(time_col, HOUR).alias("hour"), "word"], value_col
    )


def explode_words_with_hour(
    lines: DataFrame, text: ColumnOrName, timestamp_col: ColumnOrName
) -> DataFrame:
    """Explode ``text`` into one row per ``word``, with the ``hour`` of ``timestamp_col`` in epoch seconds."""
    return tokenize(
        lines, text, [floor_to(epoch_seconds(timestamp_col), HOUR).alias("hour")]
    )


def roll_up_totals(hourly_totals: DataFrame) -> DataFrame:
    """Roll up ``compute_hourly_totals`` output per ``grain`` and ``bucket``: hourly, daily and all-time."""
    grouped = hourly_totals.select(
        explode_time_grains("hour"), "word", "records", "total"
    ).groupBy("grain", "bucket", "word")
    return grouped.agg(F.sum("records").alias("records"), F.sum("total").alias("total"))


def with_lift(hourly_totals: DataFrame, hours: int = 24) -> DataFrame:
    """Add each word's ``prior_records`` over the preceding ``hours`` and its ``lift`` to the hourly totals.

    Expects ``compute_hourly_totals`` output. Lift is ``records / (prior hourly mean + 1)``. Skew is
    bounded because even a hot key contributes only one row per hour to the window.
    """
    lookback_window = (
        Window.partitionBy("word").orderBy("hour").rangeBetween(-hours * HOUR, -HOUR)
    )
    with_prior = hourly_totals.withColumn(
        "prior_records", F.coalesce(F.sum("records").over(lookback_window), F.lit(0))
    )
    return with_prior.withColumn(
        "lift", hours * F.col("records") / (F.col("prior_records") + hours)
    )


def compute_vocabulary_growth(words: DataFrame) -> DataFrame:
    """Count ``tokens``, distinct ``words``, ``new_words`` and the cumulative ``vocabulary`` per hour.

    Expects ``explode_words_with_hour`` output.
    """
    word_counts = words.groupBy("hour", "word").count()
    flagged = word_counts.withColumn(
        "is_new", F.col("hour") == F.min("hour").over(Window.partitionBy("word"))
    )
    agg_exprs = (
        F.sum("count").alias("tokens"),
        F.count("*").alias("words"),
        F.count_if("is_new").alias("new_words"),
    )
    hourly_stats = checkpoint_with_metrics(flagged.groupBy("hour").agg(*agg_exprs))
    return running_total(
        hourly_stats.rows,
        [],
        ["hour"],
        "new_words",
        into="vocabulary",
        row_count=hourly_stats.count,
    )


def rank_with_coverage(totals: DataFrame) -> DataFrame:
    """Add ``word_rank`` by descending ``total``, and ``coverage``, the cumulative share of the grand total."""
    checkpoint = checkpoint_with_metrics(totals, tokens=F.sum("total"))
    sum_exprs = {"word_rank": F.lit(1).cast("long"), "covered": F.col("total")}
    ranked = running_aggregate(
        checkpoint.rows,
        [],
        [-F.col("total"), "word"],
        sum_exprs,
        row_count=checkpoint.count,
    )
    return ranked.withColumn(
        "coverage", F.col("covered") / (checkpoint.figures["tokens"] or 1)
    ).drop("covered")


def count_bigrams(lines: DataFrame, text: ColumnOrName) -> DataFrame:
    """Count each (``word``, ``next_word``) bigram as ``total``. ``next_word`` is null at the end of a text."""
    return (
        explode_bigrams(lines, text)
        .groupBy("word", "next_word")
        .agg(F.count("*").alias("total"))
    )


def compute_bigram_shares(bigrams: DataFrame) -> DataFrame:
    """Add each bigram's ``share`` of all bigram occurrences with the same first word.

    Expects materialized ``count_bigrams`` output. Rows with a null ``next_word`` are dropped.
    """
    with_totals = with_key_total(
        bigrams.filter(F.col("next_word").isNotNull()),
        "word",
        "next_word",
        "total",
        into="starts",
    )
    return with_totals.withColumn("share", F.col("total") / F.col("starts")).drop(
        "starts"
    )


def build_phrase_edges(
    bigrams: DataFrame, min_count: int = 2, ratio: int = 3
) -> DataFrame:
    """Build ``source`` to ``target`` edges from materialized ``count_bigrams`` output.

    A bigram becomes an edge if its words differ, it occurs at least ``min_count`` times, and it
    accounts for at least ``1 / ratio`` of each word's occurrences.
    """
    word_counts = bigrams.groupBy("word").agg(F.sum("total").alias("uses"))
    frequent_words = broadcast_if_small(word_counts.filter(F.col("uses") >= min_count))
    candidates = bigrams.filter(
        (F.col("total") >= min_count) & (F.col("word") != F.col("next_word"))
    )
    joined = candidates.join(frequent_words, "word").join(
        frequent_words.toDF("next_word", "next_uses"), "next_word"
    )
    edges = joined.filter(ratio * F.col("total") >= F.greatest("uses", "next_uses"))
    return edges.select(
        F.col("word").alias("source"), F.col("next_word").alias("target")
    )
