"""Example queries that demonstrate each extension point with a user-defined function."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import Any

import regex
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.formats import ParquetFormat
from tallywick.functions.times import event_time, iso_week
from tallywick.operators.custom import (
    WindowBounds,
    WindowFunction,
    flat_map,
    map_values,
    map_with_resource,
)
from tallywick.operators.windows import TumblingWindow
from tallywick.plans.common import filter_valid_timestamped_counts
from tallywick.plans.sql import (
    FEED_TOKENS,
    TIMESTAMPED_EVENTS,
    sql_timestamp_seconds,
    sql_utc,
)
from tallywick.sinks.files import FileSink
from tallywick.sinks.table import Table
from tallywick.sources.buckets import read_buckets
from tallywick.sources.tables import (
    RECORD_ORDER,
    read_balanced_table,
    read_table,
    stream_table,
    table_path,
)
from tallywick.storage import Folder, resolve_arrow_filesystem
from tallywick.streaming.run import StreamRun
from tallywick.streaming.windows import ByEndOfInput, apply_to_closed_windows
from tallywick.workspace import new_location

_WORD = regex.compile("[a-z0-9_]+")
_UNICODE_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def fold_spelling(word: str) -> str:
    """Normalize a word to NFKC, case-fold it and strip surrounding spaces."""
    return unicodedata.normalize("NFKC", word).casefold().strip(" ")


def udf_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's word and flag whether it changed."""
    records = read_table(spark, data_dir, "word_events")
    normalized = records.withColumn(
        "folded", map_values("word", fold_spelling, "string")
    )
    return normalized.select(
        "record_id",
        "folded",
        (~F.col("folded").eqNullSafe(F.col("word"))).alias("changed"),
    )


def words_with_offsets(
    line_id: int, line: str | None
) -> Iterator[tuple[int, int, str, int]]:
    """Yield each token of Unicode letters, marks and numbers in a line, with its index and code point offset."""
    for pos, match in enumerate(_UNICODE_WORD.finditer(line or "")):
        yield line_id, pos, match.group(), match.start()


def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into words in any Unicode script, with their offsets."""
    lines = read_balanced_table(spark, data_dir, "feed_lines").select("line_id", "line")
    return flat_map(
        lines,
        words_with_offsets,
        "line_id bigint, pos int, token string, start_offset int",
    )


WORDS_WITH_OFFSETS_SQL = r"""
WITH runs AS (
    SELECT line_id, unnest(runs) AS token, generate_subscripts(runs, 1) AS place
    FROM (SELECT line_id, regexp_extract_all(line, '[\pL\pM\pN]+|[^\pL\pM\pN]+') AS runs FROM feed_lines)
), located AS (
    SELECT *, sum(length(token)) OVER (PARTITION BY line_id ORDER BY place) - length(token) AS start_offset FROM runs
)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY place) - 1)::INT AS pos, token,
    start_offset::INT AS start_offset
FROM located
WHERE regexp_matches(token, '^[\pL\pM\pN]')
"""


def describe_window(
    key: tuple, window: WindowBounds, records: Iterator[tuple[Any, int]]
) -> Iterator[tuple[str]]:
    """Yield a message with the window's bounds in milliseconds and its record count."""
    count = sum(occurrences for _, occurrences in records)
    yield (
        f"Window TimeWindow{{start={window.start * 1000}, end={window.end * 1000}}} count: {count}",
    )


def udaf_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one message per word and three-second window, using a function that receives all its records."""
    output_path = new_location(spark, "messages")
    messages_table = Table(spark, output_path)
    stream_run = StreamRun.inside(output_path)
    window_function = WindowFunction(
        describe_window, fields=["cnt", "time_s"], schema="message string"
    )
    records = filter_valid_timestamped_counts(
        stream_table(spark, data_dir, "word_events")
    ).select("word", *window_function.fields)
    close_policy = ByEndOfInput()
    apply_to_closed_windows(
        records,
        TumblingWindow(3),
        "time_s",
        ["word"],
        window_function,
        close_policy,
        messages_table,
        stream_run,
        end_of_input=True,
    )
    return messages_table.read()


WINDOW_MESSAGES_SQL = f"""
SELECT word, {sql_timestamp_seconds("start_s")} AS window_start,
    printf('Window TimeWindow{{start=%d, end=%d}} count: %d', start_s * 1000, (start_s + 3) * 1000, count(*)) AS message
FROM (SELECT word, time_s // 3 * 3 AS start_s FROM {TIMESTAMPED_EVENTS})
GROUP BY word, start_s
"""


def feed_week_bucket(timestamp_col: Column) -> Column:
    """Build a bucket path like ``feed-1001/2025-W01``, using ``none`` and ``undated`` for a null feed and timestamp."""
    feed_id = F.coalesce(F.col("feed_id").cast("string"), F.lit("none"))
    return F.concat(
        F.lit("feed-"),
        feed_id,
        F.lit("/"),
        F.coalesce(iso_week(timestamp_col), F.lit("undated")),
    )


def udf_bucketer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records partitioned by feed and ISO week, then read back each record's bucket."""
    records = read_table(spark, data_dir, "word_events")
    bucket_expr = feed_week_bucket(event_time(records, "dt"))
    sink = FileSink(
        new_location(spark, "weeks"),
        ParquetFormat(records.schema),
        RECORD_ORDER,
        bucket_expr,
    )
    sink(records)
    return read_buckets(spark, sink.root, sink.file_format, depth=2).select(
        "record_id", "bucket"
    )


FEED_WEEK_FOLDERS_SQL = f"""
SELECT record_id, 'feed-' || coalesce(feed_id::VARCHAR, 'none') || '/'
    || coalesce(strftime({sql_utc("dt")}, '%G-W%V'), 'undated') AS bucket
FROM word_events
"""


def udf_with_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the watchlist matches in each line, loading the watchlist once per task."""
    watchlist_uri = Folder(spark, table_path(data_dir, "watch_words")).qualified()

    def load_watchlist(task_context: TaskContext) -> set[str]:
        file_system, path = resolve_arrow_filesystem(watchlist_uri)
        return set(
            parquet.read_table(path, columns=["word"], filesystem=file_system)["word"]
            .drop_null()
            .to_pylist()
        )

    def match_watchlist(
        watchlist: set[str], line_id: int, line: str | None
    ) -> tuple[int, int, str | None]:
        hits = [
            word for word in _WORD.findall((line or "").lower()) if word in watchlist
        ]
        return line_id, len(hits), hits[0] if hits else None

    lines = read_balanced_table(spark, data_dir, "feed_lines").select("line_id", "line")
    return map_with_resource(
        lines,
        load_watchlist,
        match_watchlist,
        set.clear,
        "line_id bigint, hits int, first_hit string",
    )


WATCHED_WORD_HITS_SQL = f"""
SELECT line_id, count(word)::INT AS hits, arg_min(word, pos) AS first_hit
FROM feed_lines
LEFT JOIN (SELECT * FROM {FEED_TOKENS} WHERE word IN (SELECT word FROM watch_words)) USING (line_id)
GROUP BY line_id
"""
