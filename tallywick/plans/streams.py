"""Streaming queries that maintain keyed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.text import token_count
from tallywick.functions.times import HOUR, MINUTE
from tallywick.jobs.live_words import (
    count_distinct_messages,
    log_new_words,
    raise_alerts,
    resume_counts,
)
from tallywick.operators.counts import word_totals
from tallywick.operators.tokens import tokenize
from tallywick.plans.common import filter_valid_counts
from tallywick.plans.sql import (
    VALID_EVENTS,
    FEED_RUNNING_COUNTS,
    FEED_TOKENS,
    FILE_TOKENS,
    sql_tokens,
    sql_utc,
)
from tallywick.sinks.routing import through
from tallywick.sinks.table import Table
from tallywick.sources.tables import (
    RECORD_ORDER,
    read_balanced_table,
    read_table,
    stream_balanced_table,
    stream_table,
)
from tallywick.streaming.keyed import stream_running_total
from tallywick.streaming.leaders import maintain_leaderboard
from tallywick.streaming.run import StreamRun
from tallywick.streaming.sessions import stream_expiring_total, stream_sessions
from tallywick.workspace import new_location

LEADERBOARD_SIZE = 100
SESSION_GAP = 5 * MINUTE


def _select_running_totals(totals: DataFrame) -> DataFrame:
    return totals.select("record_id", "word", "running_total")


def source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``word_events`` as a typed stream into a table and read it back."""
    output = new_location(spark, "records")
    table = Table(spark, output)
    StreamRun.inside(output).process(
        stream_table(spark, data_dir, "word_events"), table
    )
    return table.read()


RECORDS_SQL = f"SELECT * REPLACE ({sql_utc('received_at')} AS received_at, {sql_utc('dt')} AS dt) FROM word_events"


def stream_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed record with its word's running total, using state that never expires."""
    records = filter_valid_counts(stream_table(spark, data_dir, "word_events")).select(
        *RECORD_ORDER, "word", "cnt"
    )
    output = new_location(spark, "totals")
    table = Table(spark, output)
    sink = through(_select_running_totals, table)
    stream_running_total(
        records, ["word"], RECORD_ORDER, sink, StreamRun.inside(output), value="cnt"
    )
    return table.read()


STREAM_TOTALS_SQL = f"""
SELECT record_id, word, sum(cnt) OVER (PARTITION BY word ORDER BY received_at, record_id)::BIGINT AS running_total
FROM {VALID_EVENTS}
"""


def stream_expiring_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its word's running total, reset when the word is inactive for over an hour."""
    records = filter_valid_counts(stream_table(spark, data_dir, "word_events")).select(
        *RECORD_ORDER, "word", "cnt"
    )
    output = new_location(spark, "totals")
    table = Table(spark, output)
    sink = through(_select_running_totals, table)
    stream_expiring_total(
        records, ["word"], RECORD_ORDER, "cnt", HOUR, sink, StreamRun.inside(output)
    )
    return table.read()


EXPIRING_TOTALS_SQL = f"""
WITH marked AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER arrival > 3600000000 AS restarts
    FROM {VALID_EVENTS}
    WINDOW arrival AS (PARTITION BY word ORDER BY received_at, record_id)
), spells AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY word ORDER BY received_at, record_id) AS spell FROM marked
)
SELECT record_id, word,
    sum(cnt) OVER (PARTITION BY word, spell ORDER BY received_at, record_id)::BIGINT AS running_total
FROM spells
"""


def stream_resume_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap word totals from a batch count of ``text_files``, then update them from the line stream."""
    historical_totals = word_totals(
        read_balanced_table(spark, data_dir, "text_files"), "body"
    )
    output = new_location(spark, "totals")
    return resume_counts(
        historical_totals,
        stream_balanced_table(spark, data_dir, "feed_lines"),
        output,
        StreamRun.inside(output),
    ).read()


RESUMED_TOTALS_SQL = f"""
SELECT word, count(*) FILTER (is_history) AS history_total, count(*) AS total
FROM (SELECT word, true AS is_history FROM {FILE_TOKENS} UNION ALL SELECT word, false FROM {FEED_TOKENS})
GROUP BY word
"""


def stream_dedup_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the line stream, deduplicating messages so producer retries do not inflate totals."""
    lines = stream_balanced_table(spark, data_dir, "feed_lines")
    output = new_location(spark, "totals")
    return count_distinct_messages(lines, output, StreamRun.inside(output)).read()


DISTINCT_MESSAGE_TOTALS_SQL = f"""
WITH messages AS (
    SELECT line FROM feed_lines
    QUALIFY feed_id IS NULL OR msg_id IS NULL
        OR row_number() OVER (PARTITION BY feed_id, msg_id ORDER BY received_at, line_id) = 1
)
SELECT word, count(*) AS total FROM (SELECT unnest({sql_tokens("line")}) AS word FROM messages) GROUP BY word
"""


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final leaderboard of the 100 most frequent words in the line stream."""
    words = tokenize(stream_balanced_table(spark, data_dir, "feed_lines"), "line")
    output = new_location(spark, "board")
    leaderboard = maintain_leaderboard(
        words, "word", LEADERBOARD_SIZE, output, StreamRun.inside(output)
    )
    return leaderboard.read().withColumnRenamed("rank", "word_rank")


LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS word_rank, word, count(*) AS total
FROM {FEED_TOKENS}
GROUP BY word
QUALIFY word_rank <= {LEADERBOARD_SIZE}
"""


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each word in the line stream."""
    output = new_location(spark, "new-words")
    table = log_new_words(
        stream_balanced_table(spark, data_dir, "feed_lines"),
        output,
        StreamRun.inside(output),
    )
    return table.read().select("word", "line_id", "received_at", "pos")


FIRST_APPEARANCES_SQL = (
    f"SELECT word, line_id, received_at, pos FROM {FEED_RUNNING_COUNTS} WHERE n = 1"
)


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per watchlist entry per day, on the line where the word's count reaches the threshold."""
    lines = stream_balanced_table(spark, data_dir, "feed_lines")
    watchlist = read_table(spark, data_dir, "watch_words")
    output = new_location(spark, "alerts")
    return raise_alerts(lines, watchlist, output, StreamRun.inside(output)).read()


ALERTS_SQL = f"""
SELECT watch_id, alert_day, word, line_id, received_at
FROM (
    SELECT *, received_at::DATE AS alert_day,
        row_number() OVER (PARTITION BY word, received_at::DATE ORDER BY received_at, line_id, pos) AS threshold
    FROM {FEED_TOKENS}
)
JOIN watch_words USING (word, threshold)
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed on inactivity gaps of over five minutes and return both closed and open sessions."""
    lines = stream_balanced_table(spark, data_dir, "feed_lines").dropna(
        subset="feed_id"
    )
    activity = lines.select(
        "feed_id", "received_at", token_count("line").alias("tokens")
    )
    output = new_location(spark, "sessions")
    closed_sessions = Table(spark, output)
    run = StreamRun.inside(output)
    open_sessions = stream_sessions(
        activity,
        ["feed_id"],
        "received_at",
        ["tokens"],
        SESSION_GAP,
        closed_sessions,
        run,
    )
    return (
        closed_sessions.read()
        .unionByName(open_sessions)
        .withColumnRenamed("records", "line_count")
    )


FEED_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT feed_id, line_id, epoch_us(received_at) AS micros, coalesce(len({sql_tokens("line")}), 0) AS tokens,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER arrival > {SESSION_GAP} * 1000000 AS begins
    FROM feed_lines
    WHERE feed_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY feed_id ORDER BY received_at, line_id)
)
SELECT feed_id, make_timestamp(min(micros)) AS first_at, make_timestamp(max(micros)) AS last_at, count(*) AS line_count,
    sum(tokens)::BIGINT AS tokens
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY feed_id ORDER BY micros, line_id) AS session_no FROM marked)
GROUP BY feed_id, session_no
"""
