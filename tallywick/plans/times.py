"""Queries that parse, convert and bucket event times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.buckets import (
    DAY_PATTERN,
    HOUR_PATTERN,
    MINUTE_PATTERN,
    bucket_path,
)
from tallywick.functions.times import (
    MINUTE,
    epoch_seconds,
    event_time,
    floor_to,
    format_iso,
    from_epoch_seconds,
    parse_iso,
    is_valid_epoch_seconds,
)
from tallywick.jobs.timed_lines import write_timed_words
from tallywick.plans.sql import (
    FEED_TOKENS,
    sql_timestamp_seconds,
    sql_iso,
    sql_iso_seconds,
    sql_utc,
)
from tallywick.sinks.routing import get_quarantine_table
from tallywick.sinks.table import Table
from tallywick.sources.tables import read_balanced_table, read_table
from tallywick.workspace import new_location

_FRACTION = r"(\.\d{1,3})?"

_PARSED_EXPORTS = rf"""(
    SELECT *, try_cast(rpad(regexp_extract(dt, '\.(\d+)', 1), 6, '0') AS INT) AS micros,
        make_timestamp(parsed_s * 1000000 + micros) AS parsed
    FROM (SELECT *, {sql_iso_seconds("dt", _FRACTION)} AS parsed_s FROM export_records)
)"""

_VALID_EVENT_TIMESTAMP = sql_timestamp_seconds(
    "CASE WHEN time_s BETWEEN 0 AND 9999999999 THEN time_s END"
)


def project_timed_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one timestamped unit count per token. Lines without a valid timestamp are quarantined."""
    output = new_location(spark, "timed-words")
    table = Table(spark, output)
    write_timed_words(
        read_balanced_table(spark, data_dir, "feed_lines"),
        table,
        get_quarantine_table(spark, output),
    )
    return table.read()


TIMESTAMPED_WORDS_SQL = f"""
SELECT line_id, pos, word, 1 AS cnt, time_s, {sql_timestamp_seconds("time_s")} AS dt FROM {FEED_TOKENS} WHERE time_s IS NOT NULL
"""


def time_parse_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each export record's ISO 8601 string to UTC and validate it against the record's epoch seconds."""
    parsed = read_table(spark, data_dir, "export_records").withColumn(
        "at", parse_iso("dt", fraction=True)
    )
    seconds = epoch_seconds("at")
    status = (
        F.when(seconds.isNull(), "bad_dt")
        .when(F.col("time_s").isNull(), "no_time")
        .when(F.col("time_s") != seconds, "mismatch")
        .otherwise("ok")
    )
    return parsed.select(
        "seq",
        seconds.alias("parsed_s"),
        format_iso("at").alias("iso_utc"),
        status.alias("status"),
    )


VALIDATED_TIMES_SQL = f"""
SELECT seq, parsed_s, {sql_iso("parsed")} AS iso_utc,
    CASE WHEN parsed_s IS NULL THEN 'bad_dt' WHEN time_s IS NULL THEN 'no_time'
        WHEN time_s <> parsed_s THEN 'mismatch' ELSE 'ok' END AS status
FROM {_PARSED_EXPORTS}
"""


def time_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's ``dt`` to whole epoch seconds and its ``time_s`` to a timestamp."""
    return read_table(spark, data_dir, "word_events").select(
        "record_id",
        epoch_seconds("dt").alias("dt_s"),
        from_epoch_seconds("time_s").alias("time_at"),
    )


EPOCH_SECONDS_SQL = f"""
SELECT record_id, epoch_us(date_trunc('second', {sql_utc("dt")})) // 1000000 AS dt_s, {_VALID_EVENT_TIMESTAMP} AS time_at
FROM word_events
"""


def time_format_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's timestamp as an ISO 8601 string in UTC."""
    return read_table(spark, data_dir, "word_events").select(
        "record_id", format_iso("dt").alias("iso_utc")
    )


ISO_TIMES_SQL = (
    f"SELECT record_id, {sql_iso(sql_utc('dt'))} AS iso_utc FROM word_events"
)


def event_time_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each export record's event time from both its epoch-seconds and ISO 8601 columns."""
    records = read_table(spark, data_dir, "export_records")
    return records.select(
        "seq",
        event_time(records, "time_s").alias("from_seconds"),
        event_time(records, "dt").alias("from_text"),
    )


EVENT_TIMES_SQL = f"SELECT seq, {_VALID_EVENT_TIMESTAMP} AS from_seconds, parsed AS from_text FROM {_PARSED_EXPORTS}"


def time_bucket_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per bucket path for both time columns at day, hour and minute granularity.

    Records are pre-aggregated by minute, so paths are formatted per minute rather than per record.
    """
    event_times = read_table(spark, data_dir, "word_events").select(
        "time_s", epoch_seconds("dt").alias("dt")
    )
    valid_times = event_times.unpivot(
        [], ["time_s", "dt"], "time_field", "seconds"
    ).filter(is_valid_epoch_seconds("seconds"))
    minute_counts = valid_times.groupBy(
        "time_field", floor_to("seconds", MINUTE).alias("minute")
    ).count()
    path_structs = (
        F.struct(
            F.lit(pattern), bucket_path("out", F.timestamp_seconds("minute"), pattern)
        )
        for pattern in (DAY_PATTERN, HOUR_PATTERN, MINUTE_PATTERN)
    )
    paths = minute_counts.select(
        "time_field",
        F.inline(F.array(*path_structs)).alias("pattern", "bucket_path"),
        "count",
    )
    return paths.groupBy("time_field", "pattern", "bucket_path").agg(
        F.sum("count").alias("records")
    )


RECORDS_PER_PATH_SQL = f"""
WITH times AS (
    SELECT 'time_s' AS time_field, {_VALID_EVENT_TIMESTAMP} AS instant FROM word_events
    UNION ALL
    SELECT 'dt', {sql_utc("dt")} FROM word_events WHERE epoch_us(dt) BETWEEN 0 AND 9999999999999999
)
SELECT time_field, pattern, 'out/' || left(strftime(instant, '%Y/%m/%d/%H/%M'), length(pattern)) AS bucket_path,
    count(*) AS records
FROM (SELECT *, unnest(['yyyy/MM/dd', 'yyyy/MM/dd/HH', 'yyyy/MM/dd/HH/mm']) AS pattern FROM times)
WHERE instant IS NOT NULL
GROUP BY ALL
"""
