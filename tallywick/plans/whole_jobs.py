"""Queries that run each word count job end to end on a table and read back its output.

Each line's ``received_at`` is used as the processing time so that results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.formats import AVRO_SOURCE, TextFormat
from tallywick.functions.buckets import DAY_PATTERN, bucket_from_path, input_file_path
from tallywick.jobs import batch_counts, stream_counts
from tallywick.plans.common import read_text_sinks, read_timestamped_counts
from tallywick.plans.sql import (
    FEED_RUNNING_COUNTS,
    FEED_TOKENS,
    FILE_TOKENS,
    FLAGGED_EVENTS,
    sql_hour_bucket,
    sql_timestamp_seconds,
    sql_iso,
)
from tallywick.plans.text import RAW_TOKENS_SQL, unpack_text_files, unpacked_file_id
from tallywick.sinks.table import Table
from tallywick.sources.buckets import read_buckets, read_in_order
from tallywick.sources.lines import LineSource
from tallywick.sources.tables import table_path
from tallywick.workspace import new_location

SINK_NAMES = ("main", "mirror")


def _feed_line_source(data_dir: str) -> LineSource:
    return LineSource(table_path(data_dir, "feed_lines"))


def batch_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in the feed lines, including empty tokens."""
    return batch_counts.count_words(spark, _feed_line_source(data_dir))


RAW_TOKEN_TOTALS_SQL = (
    f"SELECT word, count(*) AS total FROM ({RAW_TOKENS_SQL}) GROUP BY word"
)


def stream_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running word count for each token in the line stream."""
    return stream_counts.stream_word_counts(spark, _feed_line_source(data_dir)).read()


OCCURRENCE_NUMBERS_SQL = f"SELECT word, n AS running_count FROM {FEED_RUNNING_COUNTS}"


def lines_to_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token with its running count and rendered output line."""
    result = batch_counts.lines_to_text(spark, _feed_line_source(data_dir))
    return result.counts.select("line_id", "pos", "word", "running_count", "rendered")


RENDERED_COUNTS_SQL = f"""
SELECT line_id, pos, word, n AS running_count, '(' || word || ',' || n || ')' AS rendered FROM {FEED_RUNNING_COUNTS}
"""


def lines_to_default_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write running word counts to single-level hourly bucket directories and read them back."""
    output_path = new_location(spark, "hours")
    batch_counts.lines_to_buckets(
        spark, _feed_line_source(data_dir), output_path, clock="received_at"
    )
    return read_buckets(spark, output_path, TextFormat(), depth=1)


COUNTS_BY_FLAT_HOUR_SQL = f"""
SELECT strftime(received_at, '%Y-%m-%d--%H') AS bucket, '(' || word || ',' || n || ')' AS rendered
FROM {FEED_RUNNING_COUNTS}
"""


def second_window_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per one-second processing-time window, with each row's output bucket."""
    windows_table = Table(spark, new_location(spark, "second-windows"))
    output_path = new_location(spark, "hours")
    stream_counts.second_windows(
        spark,
        _feed_line_source(data_dir),
        output_path,
        clock="received_at",
        also_to=windows_table,
        end_of_input=True,
    )
    return windows_table.read()


TOTALS_PER_SECOND_SQL = f"""
SELECT window_start, word, count(*) AS total, strftime(window_start + INTERVAL 1 SECOND, '%Y-%m-%d--%H') AS bucket
FROM (SELECT date_trunc('second', received_at) AS window_start, word FROM {FEED_TOKENS})
GROUP BY window_start, word
"""


def files_to_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running word counts for a directory of text files, with output line numbers."""
    output_path = batch_counts.files_to_text(
        spark, unpack_text_files(spark, data_dir), file_order=unpacked_file_id()
    )
    return read_in_order(spark, output_path, TextFormat())


FILE_COUNTS_IN_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY file_id, pos) AS line_no,
    '(' || word || ',' || row_number() OVER (PARTITION BY word ORDER BY file_id, pos) || ')' AS rendered
FROM {FILE_TOKENS}
"""


def clock_buckets_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write running word counts to two sinks, bucketed by processing-time hour, and read both back."""
    root = new_location(spark, "sinks")
    output_paths = [f"{root}/{name}" for name in SINK_NAMES]
    stream_counts.clock_buckets(
        spark, _feed_line_source(data_dir), output_paths, clock="received_at"
    )
    return read_text_sinks(spark, root)


COUNTS_IN_BOTH_SINKS_SQL = f"""
SELECT unnest(['main', 'mirror']) AS sink, strftime(received_at, '%Y/%m/%d/%H') AS bucket,
    '(' || word || ',' || n || ')' AS rendered
FROM {FEED_RUNNING_COUNTS}
"""


def event_hour_avro_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write running counts per word and event-time second to hourly Avro buckets and read them back."""
    output_path = new_location(spark, "avro")
    stream_counts.event_hour_avro(spark, _feed_line_source(data_dir), output_path)
    return read_timestamped_counts(spark, output_path)


COUNTS_BY_EVENT_HOUR_SQL = f"""
SELECT {sql_hour_bucket("time_s")} AS bucket, word, row_number() OVER (PARTITION BY word, time_s)::INT AS cnt, time_s,
    {sql_iso(sql_timestamp_seconds("time_s"))} AS dt
FROM {FEED_TOKENS}
WHERE time_s IS NOT NULL
"""


def daily_window_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write on-time counts per word and event-time second to hourly buckets in two sinks and read both back."""
    root = new_location(spark, "sinks")
    output_paths = [f"{root}/{name}" for name in SINK_NAMES]
    stream_counts.daily_windows(
        spark, _feed_line_source(data_dir), output_paths, end_of_input=True
    )
    return read_text_sinks(spark, root)


ON_TIME_COUNTS_IN_BOTH_SINKS_SQL = f"""
WITH marked AS (
    SELECT word, time_s, max(time_s) OVER (ORDER BY received_at, line_id) AS seen_s
    FROM {FEED_TOKENS}
    WHERE time_s IS NOT NULL
), totals AS (
    SELECT word, time_s, count(*) AS total
    FROM marked
    WHERE (floor(time_s / 86400) + 1) * 86400 + 3600 > seen_s
    GROUP BY ALL
)
SELECT unnest(['main', 'mirror']) AS sink, {sql_hour_bucket("time_s")} AS bucket,
    'WordCountWithTime(' || concat_ws(',', word, total, time_s, {sql_iso(sql_timestamp_seconds("time_s"))}) || ')' AS rendered
FROM totals
"""


def stream_named_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line stream's running counts as ``WordCount(word,count)`` text, with output line numbers."""
    return read_in_order(
        spark,
        stream_counts.named_records(spark, _feed_line_source(data_dir)),
        TextFormat(),
    )


NAMED_COUNTS_IN_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY received_at, line_id, pos) AS line_no,
    'WordCount(' || word || ',' || n || ')' AS rendered
FROM {FEED_RUNNING_COUNTS}
"""


def closed_window_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and min/max ``cnt`` per word and day, written when each window closes."""
    output_path = new_location(spark, "extremes")
    layout = stream_counts.OutputLayout(DAY_PATTERN, prefix="day-")
    source_path = table_path(data_dir, "word_events")
    stream_counts.closed_windows_to_avro(
        spark, source_path, output_path, layout=layout, end_of_input=True
    )
    schema = "word string, records bigint, min_cnt int, max_cnt int"
    output_df = spark.read.schema(schema).load(
        output_path, format=AVRO_SOURCE, recursiveFileLookup=True
    )
    return output_df.select(
        bucket_from_path(input_file_path(), depth=3).alias("bucket"), "*"
    )


ON_TIME_DAILY_MIN_MAX_SQL = f"""
SELECT strftime({sql_timestamp_seconds("time_s")}, '%Y/%m/%d') AS bucket, word, count(*) AS records, min(cnt) AS min_cnt,
    max(cnt) AS max_cnt
FROM {FLAGGED_EVENTS}
WHERE NOT late
GROUP BY ALL
"""
