"""Approximate queries based on sketches or fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.times import epoch_seconds, is_valid_epoch_seconds
from tallywick.jobs import summaries
from tallywick.operators.sketches import approx_percentiles
from tallywick.operators.tokens import tokenize
from tallywick.plans.common import filter_valid_timestamped_counts
from tallywick.sources.tables import (
    read_balanced_table,
    read_table,
    stream_balanced_table,
)
from tallywick.streaming.leaders import maintain_heavy_hitters
from tallywick.streaming.run import StreamRun
from tallywick.workspace import new_location

# With 2,000 counters, an estimate undercounts by at most 0.05% of all tokens, so a 0.1% reporting
# threshold finds every word with a true frequency of at least 0.2%.
FREQUENT_WORD_COUNTERS = 2_000
TOKENS_PER_REPORTED_OCCURRENCE = 1_000


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per hour, per day and overall from one persisted sketch per hour."""
    lines = read_balanced_table(spark, data_dir, "feed_lines")
    output_path = new_location(spark, "hourly-sketches")
    return summaries.estimate_distinct_words_per_period(
        summaries.write_hourly_sketches(lines, "line", "received_at", output_path)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter words in the line stream using fixed-size state."""
    words = tokenize(stream_balanced_table(spark, data_dir, "feed_lines"), "line")
    output_path = new_location(spark, "frequent-words")
    summary = maintain_heavy_hitters(
        words,
        "word",
        FREQUENT_WORD_COUNTERS,
        output_path,
        StreamRun.inside(output_path),
    )
    estimates = summary.read().withColumn(
        "tokens", F.lit(summary.notes["records"]).cast("long")
    )
    return estimates.filter(
        F.col("estimate") * TOKENS_PER_REPORTED_OCCURRENCE >= F.col("tokens")
    )


def approx_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each watchlist word's combined frequency in files and lines from one persisted sketch per source."""
    files_sketch, lines_sketch = (
        summaries.write_frequency_sketch(
            read_balanced_table(spark, data_dir, table_name),
            text_col,
            new_location(spark, "sketch"),
        )
        for table_name, text_col in (("text_files", "body"), ("feed_lines", "line"))
    )
    return summaries.estimate_frequencies(
        files_sketch.unionByName(lines_sketch),
        read_table(spark, data_dir, "watch_words"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's p50, p90 and p99 delay between event time and arrival time."""
    records = read_table(spark, data_dir, "word_events").filter(
        is_valid_epoch_seconds("time_s") & F.col("feed_id").isNotNull()
    )
    delay = epoch_seconds("received_at") - F.col("time_s")
    return approx_percentiles(records, ["feed_id"], delay, [50, 90, 99], into="delay_s")


def word_daytime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign words with at least 20 records to four clusters by their time-of-day usage profile."""
    records = filter_valid_timestamped_counts(
        read_table(spark, data_dir, "word_events")
    )
    output_path = new_location(spark, "daytime-clusters")
    return summaries.cluster_by_hourly_profile(
        records, "word", "time_s", output_path, clusters=4, min_records=20
    )


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's hourly volume on the last day with the forecast of a persisted model fit on prior days."""
    records = read_table(spark, data_dir, "word_events").filter(
        F.col("feed_id").isNotNull()
    )
    return summaries.backtest_daily_seasonality(
        records, "feed_id", "received_at", new_location(spark, "daily-rhythm")
    )
