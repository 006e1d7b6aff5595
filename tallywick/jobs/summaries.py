"""Precomputed indexes, sketches and models, written once to a new directory and queried repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.buckets import explode_time_grains
from tallywick.functions.columns import ColumnOrName
from tallywick.functions.times import DAY, HOUR, epoch_seconds, floor_to
from tallywick.operators.clustering import k_means
from tallywick.operators.counts import with_key_total, word_totals
from tallywick.operators.rhythm import (
    HOURS_PER_DAY,
    count_by_hour_of_day,
    fit_daily_seasonality,
    predict_hourly_count,
)
from tallywick.operators.sketches import (
    CountMinSketch,
    distinct_estimate,
    distinct_sketch,
)
from tallywick.operators.tokens import explode_lines, tokenize
from tallywick.operators.vocabulary import explode_words_with_hour
from tallywick.storage import Folder
from tallywick.workspace import cached, checkpoint_with_metrics, materialize


def write_inverted_index(files: DataFrame, output: str) -> DataFrame:
    """Write a posting per ``word`` and ``file_id`` with ``occurrences``, ``first_line`` and document frequency (``files``)."""
    lines = explode_lines(files, "body", ["file_id"])
    by_word_and_file = tokenize(lines, "line", ["file_id", "line_no"]).groupBy(
        "word", "file_id"
    )
    with cached(
        by_word_and_file.agg(
            F.count("*").alias("occurrences"), F.min("line_no").alias("first_line")
        )
    ) as postings:
        return materialize(
            with_key_total(postings, "word", "file_id", F.lit(1), into="files"), output
        )


def write_hourly_sketches(
    lines: DataFrame, text: ColumnOrName, timestamp: ColumnOrName, output: str
) -> DataFrame:
    """Write one row per ``hour``, with its number of ``tokens`` and a distinct-count ``sketch`` of its words."""
    by_hour = explode_words_with_hour(lines, text, timestamp).groupBy("hour")
    return materialize(
        by_hour.agg(
            F.count("*").alias("tokens"), distinct_sketch("word").alias("sketch")
        ),
        output,
    )


def estimate_distinct_words_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into ``tokens`` and estimated distinct ``words`` per hour, per day and overall."""
    by_period = sketches.select(
        explode_time_grains("hour"), "tokens", "sketch"
    ).groupBy("grain", "bucket")
    return by_period.agg(
        F.sum("tokens").alias("tokens"), distinct_estimate("sketch").alias("words")
    )


def write_frequency_sketch(
    df: DataFrame,
    text: ColumnOrName,
    output: str,
    count_min: CountMinSketch = CountMinSketch(),
) -> DataFrame:
    """Write a fixed-size count-min sketch for estimating the frequency of any word in ``text``."""
    return materialize(
        count_min.summarise(word_totals(df, text), "word", "total"), output
    )


def estimate_frequencies(
    sketches: DataFrame, words: DataFrame, count_min: CountMinSketch = CountMinSketch()
) -> DataFrame:
    """Return each distinct ``word`` with its ``estimate`` from the merged ``sketches`` and their exact ``tokens`` total."""
    total_tokens = F.lit(count_min.total(sketches)).cast("long")
    return count_min.estimate(
        count_min.merge(sketches), words.dropna(subset="word"), "word"
    ).withColumn("tokens", total_tokens)


def cluster_by_hourly_profile(
    records: DataFrame,
    key: str,
    event_seconds: ColumnOrName,
    output: str,
    *,
    clusters: int = 4,
    min_records: int = 20,
) -> DataFrame:
    """Cluster keys with at least ``min_records`` records by hour-of-day distribution, and save the centroids.

    Returns each of these keys with its ``cluster_no`` and its squared ``distance`` from the centroid.
    """
    frequent_keys = count_by_hour_of_day(records, key, event_seconds).filter(
        F.col("records") >= min_records
    )
    hourly_distribution = F.transform(
        "by_hour", lambda count: count / F.col("records")
    ).alias("profile")
    profiles = checkpoint_with_metrics(
        frequent_keys.select(key, "records", hourly_distribution)
    ).rows
    model = k_means(profiles, key, "profile", clusters)
    Folder(records.sparkSession, output).create_json("centres.json", model.centres)
    return model.assign(profiles, "profile").drop("profile")


def backtest_daily_seasonality(
    records: DataFrame,
    key: str,
    timestamp: ColumnOrName,
    output: str,
    *,
    burst_ratio: float | None = None,
) -> DataFrame:
    """Fit and save each key's daily seasonality, holding out the last UTC day, then forecast that day by hour.

    Returns, per key and ``window_start``, the ``actual`` record count, the ``baseline`` (the key's mean
    per training hour) and the ``predicted`` count. See ``fit_daily_seasonality`` for ``burst_ratio``.
    """
    hour = floor_to(epoch_seconds(timestamp), HOUR).alias("hour")
    day_start = floor_to("hour", DAY)
    counts = records.groupBy(key, hour).agg(F.count("*").alias("records"))
    hourly_counts = checkpoint_with_metrics(
        counts, first_day=F.min(day_start), last_day=F.max(day_start)
    )
    first_day = hourly_counts.figures["first_day"] or 0
    holdout_day = hourly_counts.figures["last_day"] or 0

    train_counts = hourly_counts.rows.filter(F.col("hour") < holdout_day)
    train_days = (holdout_day - first_day) // DAY
    baselines = train_counts.groupBy(key).agg(
        (F.sum("records") / (max(train_days, 1) * HOURS_PER_DAY)).alias("baseline")
    )
    model = materialize(
        fit_daily_seasonality(
            train_counts, key, train_days, burst_ratio=burst_ratio
        ).join(baselines, key),
        output,
    )
    holdout_hours = F.explode(
        F.sequence(
            F.lit(holdout_day).cast("long"),
            F.lit(holdout_day + DAY - HOUR),
            F.lit(HOUR),
        )
    )
    model_with_actuals = model.withColumn("hour", holdout_hours).join(
        hourly_counts.rows, [key, "hour"], "left"
    )
    return model_with_actuals.select(
        key,
        F.timestamp_seconds("hour").alias("window_start"),
        F.coalesce("records", F.lit(0)).alias("actual"),
        "baseline",
        predict_hourly_count("hour").alias("predicted"),
    )
