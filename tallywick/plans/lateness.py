"""Queries for watermarks, late data and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.buckets import time_bucket
from tallywick.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    is_valid_epoch_seconds,
)
from tallywick.jobs.totals import merge_late_records, publish_on_time_totals
from tallywick.monitor import Monitor
from tallywick.operators.lateness import (
    count_dropped_records,
    profile_out_of_order_records,
)
from tallywick.operators.sessions import sessionize
from tallywick.operators.windows import TumblingWindow
from tallywick.plans.common import filter_valid_timestamped_counts
from tallywick.plans.sql import (
    FLAGGED_EVENTS,
    sql_hour_bucket,
    sql_timestamp_seconds,
    sql_utc,
)
from tallywick.sinks.routing import make_preview_sink
from tallywick.sinks.table import Table
from tallywick.sources.tables import RECORD_ORDER, read_table, stream_table
from tallywick.streaming.run import StreamRun
from tallywick.streaming.watermarks import route_late_records, log_watermark
from tallywick.workspace import new_location

SWEEP_WINDOW_SIZES = [MINUTE, HOUR, DAY]
SWEEP_WATERMARK_DELAYS = [0, MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY]


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every advance of a watermark that lags the maximum event time by one hour."""
    output_path = new_location(spark, "watermarks")
    watermark_log = Table(spark, output_path)
    records = filter_valid_timestamped_counts(
        stream_table(spark, data_dir, "word_events")
    )
    log_watermark(
        records,
        "time_s",
        RECORD_ORDER,
        HOUR,
        watermark_log,
        StreamRun.inside(output_path),
    )
    return watermark_log.read().select("record_id", "received_at", "watermark_s")


WATERMARK_ADVANCES_SQL = f"""
SELECT record_id, {sql_utc("received_at")} AS received_at, time_s - 3600 AS watermark_s
FROM {FLAGGED_EVENTS}
WHERE seen_s IS NULL OR time_s > seen_s
"""


def late_data_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late records dropped by daily windows, each with the watermark at its arrival."""
    records = filter_valid_timestamped_counts(
        stream_table(spark, data_dir, "word_events")
    ).select(*RECORD_ORDER, "word", "cnt", "time_s")
    output_path = new_location(spark, "late")
    late_table = Table(spark, output_path)
    side_output = make_preview_sink(
        late_table, Monitor("dropped-records", preview_rows=0)
    )
    route_late_records(
        records,
        "time_s",
        RECORD_ORDER,
        TumblingWindow(DAY),
        HOUR,
        side_output,
        StreamRun.inside(output_path),
    )
    return late_table.read().drop("received_at")


LATE_RECORDS_SQL = f"SELECT record_id, word, cnt, time_s, seen_s - 3600 AS watermark_s FROM {FLAGGED_EVENTS} WHERE late"


def late_records_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily word totals before and after backfilling late records."""
    totals_table = Table(spark, new_location(spark, "days"), partition_by="event_day")
    late_table = Table(spark, new_location(spark, "late"))
    publish_on_time_totals(
        filter_valid_timestamped_counts(read_table(spark, data_dir, "word_events")),
        RECORD_ORDER,
        totals_table,
        late_table,
    )
    merge_late_records(totals_table, late_table)
    return totals_table.read()


BACKFILLED_TOTALS_SQL = f"""
SELECT {sql_timestamp_seconds("time_s")}::DATE AS event_day, word, (sum(cnt) FILTER (NOT late))::BIGINT AS on_time_total,
    sum(cnt)::BIGINT AS total
FROM {FLAGGED_EVENTS}
GROUP BY ALL
"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each combination of window size and watermark delay would drop, in a single pass."""
    records = filter_valid_timestamped_counts(
        read_table(spark, data_dir, "word_events")
    )
    return count_dropped_records(
        records, "time_s", RECORD_ORDER, SWEEP_WINDOW_SIZES, SWEEP_WATERMARK_DELAYS
    )


DROPS_PER_SETTING_SQL = f"""
WITH timed AS MATERIALIZED {FLAGGED_EVENTS}
SELECT window_s, delay_s, (SELECT count(*) FROM timed) AS records,
    (SELECT count(*) FROM timed WHERE (time_s // window_s + 1) * window_s + delay_s <= seen_s) AS dropped
FROM (SELECT window_s, unnest({SWEEP_WATERMARK_DELAYS}) AS delay_s FROM (SELECT unnest({SWEEP_WINDOW_SIZES}) AS window_s))
"""


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order record counts and the maximum event-time lag within each registered feed."""
    records = read_table(spark, data_dir, "word_events").filter(
        is_valid_epoch_seconds("time_s") & F.col("feed_id").isNotNull()
    )
    profiles = profile_out_of_order_records(
        records, ["feed_id"], "time_s", RECORD_ORDER, delay=HOUR
    )
    return (
        read_table(spark, data_dir, "feeds")
        .select("feed_id", "host")
        .join(profiles, "feed_id", "left")
        .fillna(0)
    )


FEED_OUT_OF_ORDER_STATS_SQL = """
SELECT feed_id, host, count(behind) AS records, count(*) FILTER (behind > 0) AS out_of_order,
    count(*) FILTER (behind > 3600) AS beyond_delay, coalesce(max(behind), 0) AS max_behind_s
FROM feeds
LEFT JOIN (
    SELECT feed_id, max(time_s) OVER (PARTITION BY feed_id ORDER BY received_at, record_id) - time_s AS behind
    FROM word_events
    WHERE time_s BETWEEN 0 AND 9999999999
) USING (feed_id)
GROUP BY feed_id, host
"""


def bucket_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize arrivals per event-hour bucket, starting a new session after more than an hour of inactivity."""
    records = read_table(spark, data_dir, "word_events").filter(
        is_valid_epoch_seconds("time_s")
    )
    sessions = sessionize(
        records.withColumn("hour", floor_to("time_s", HOUR)),
        ["hour"],
        "received_at",
        gap=HOUR,
    )
    bucket = time_bucket(F.timestamp_seconds("hour")).alias("bucket")
    return sessions.select(
        bucket, "spell_no", F.col("first_at").alias("opened_at"), "last_at", "records"
    )


BUCKET_SESSIONS_SQL = f"""
WITH arrivals AS (
    SELECT {sql_hour_bucket("time_s")} AS bucket, epoch_us(received_at) AS micros, count(*) AS records
    FROM word_events
    WHERE time_s BETWEEN 0 AND 9999999999
    GROUP BY ALL
), marked AS (
    SELECT *, coalesce(micros - lag(micros) OVER (PARTITION BY bucket ORDER BY micros) > 3600000000, true) AS begins
    FROM arrivals
)
SELECT bucket, spell_no, make_timestamp(min(micros)) AS opened_at, make_timestamp(max(micros)) AS last_at,
    sum(records)::BIGINT AS records
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY bucket ORDER BY micros)::INT AS spell_no FROM marked)
GROUP BY bucket, spell_no
"""
