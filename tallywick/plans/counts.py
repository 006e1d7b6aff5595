"""Queries for keyed totals and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.jobs.totals import merge_incremental_loads
from tallywick.operators.counts import keyed_totals, merge_records, word_totals
from tallywick.operators.running import running_total
from tallywick.plans.common import filter_valid_counts, filter_valid_timestamped_counts
from tallywick.plans.sql import VALID_EVENTS, TIMESTAMPED_EVENTS, sql_tokens, sql_utc
from tallywick.sinks.routing import get_quarantine_table
from tallywick.sinks.table import Table
from tallywick.sources.positions import ROW_ID_COLUMNS, with_row_id
from tallywick.sources.tables import RECORD_ORDER, read_balanced_table, read_table
from tallywick.workspace import new_location


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return word_totals(
        read_balanced_table(spark, data_dir, "documents"), "text"
    ).withColumnRenamed("total", "count")


WORD_TOTALS_SQL = f"""
SELECT word, count(*) AS "count" FROM (SELECT unnest({sql_tokens("text")}) AS word FROM documents) GROUP BY word
"""


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a per-word running total to each count record. Duplicate rows are accumulated one at a time."""
    counts = with_row_id(
        filter_valid_counts(read_table(spark, data_dir, "word_tallies"))
    )
    totals = running_total(counts, ["word"], ["seq", *ROW_ID_COLUMNS], "cnt")
    return totals.select("seq", "word", "cnt", "running_total")


RUNNING_TOTALS_SQL = """
SELECT seq, word, cnt, sum(cnt) OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total
FROM word_tallies
WHERE word IS NOT NULL AND cnt IS NOT NULL
"""


def running_count_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a running total per word and event-time second to each timestamped record."""
    records = filter_valid_timestamped_counts(
        read_table(spark, data_dir, "word_events")
    )
    totals = running_total(records, ["word", "time_s"], RECORD_ORDER, "cnt")
    return totals.select("record_id", "word", "time_s", "dt", "running_total")


RUNNING_TOTALS_BY_TIME_SQL = f"""
SELECT record_id, word, time_s, {sql_utc("dt")} AS dt,
    sum(cnt) OVER (PARTITION BY word, time_s ORDER BY received_at, record_id)::BIGINT AS running_total
FROM {TIMESTAMPED_EVENTS}
"""


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum counts per word, keeping the timestamps of its earliest-arriving record."""
    records = filter_valid_counts(read_table(spark, data_dir, "word_events"))
    return merge_records(records, ["word"], RECORD_ORDER, "cnt", carry=["time_s", "dt"])


MERGED_RECORDS_SQL = f"""
SELECT word, sum(cnt)::BIGINT AS total, first(time_s ORDER BY received_at, record_id) AS time_s,
    first({sql_utc("dt")} ORDER BY received_at, record_id) AS dt
FROM {VALID_EVENTS}
GROUP BY word
"""


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by a composite key: ``feed_id`` plus two derived columns, first letter and word length."""
    records = filter_valid_counts(read_table(spark, data_dir, "word_events")).filter(
        F.col("feed_id").isNotNull()
    )
    keys = [
        "feed_id",
        F.substring("word", 1, 1).alias("initial"),
        F.length("word").alias("word_length"),
    ]
    return keyed_totals(records, keys, "cnt")


COMPOSITE_KEY_TOTALS_SQL = f"""
SELECT feed_id, left(word, 1) AS initial, length(word)::INT AS word_length, count(*) AS records,
    sum(cnt)::BIGINT AS total
FROM {VALID_EVENTS}
WHERE feed_id IS NOT NULL
GROUP BY ALL
"""


def totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily loads into a word totals table, one commit per load, and return its contents."""
    output_path = new_location(spark, "totals")
    totals_table = Table(spark, output_path)
    merge_incremental_loads(
        read_table(spark, data_dir, "word_tallies"),
        totals_table,
        get_quarantine_table(spark, output_path),
    )
    return totals_table.read()


LOADED_TOTALS_SQL = """
SELECT word, sum(cnt)::BIGINT AS total, min(load_no) AS first_load, max(load_no) AS last_load
FROM (SELECT DISTINCT * FROM word_tallies WHERE word IS NOT NULL AND cnt IS NOT NULL)
GROUP BY word
"""
