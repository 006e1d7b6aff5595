"""Queries that aggregate a stream over time windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName
from tallywick.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    is_valid_epoch_seconds,
    utc_date,
)
from tallywick.operators.folds import Fold
from tallywick.operators.tokens import tokenize
from tallywick.operators.windows import SlidingWindow, TumblingWindow
from tallywick.plans.common import filter_valid_counts, filter_valid_timestamped_counts
from tallywick.plans.sql import (
    FILE_TOKENS,
    FLAGGED_EVENTS,
    TIMESTAMPED_EVENTS,
    sql_timestamp_seconds,
    sql_utc,
)
from tallywick.sinks.table import Table
from tallywick.sources.tables import (
    RECORD_ORDER,
    read_table,
    stream_balanced_table,
    stream_table,
)
from tallywick.streaming.run import StreamRun
from tallywick.streaming.upserts import upsert_window_aggregates, upsert_window_folds
from tallywick.streaming.windows import (
    Aggregate,
    WatermarkClosePolicy,
    emit_closed_windows,
    maintain_processing_time_aggregates,
    maintain_window_aggregates,
)
from tallywick.workspace import broadcast_if_small, new_location


def _run_window_aggregation(
    stream_df: DataFrame,
    window: TumblingWindow | SlidingWindow,
    time_col: ColumnOrName,
    keys: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Aggregate ``stream_df`` and return all windows, including those still open."""
    output_path = new_location(stream_df.sparkSession, "windows")
    return maintain_window_aggregates(
        stream_df,
        window,
        time_col,
        keys,
        output_path,
        StreamRun.inside(output_path),
        **aggregates,
    ).read()


def window_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per word, dropping late records using a one-hour watermark delay."""
    events_df = filter_valid_timestamped_counts(
        stream_table(spark, data_dir, "word_events")
    ).select(*RECORD_ORDER, "word", "cnt", "time_s")
    output_path = new_location(spark, "days")
    daily_table = Table(spark, output_path)
    run = StreamRun.inside(output_path)
    close_policy = WatermarkClosePolicy(RECORD_ORDER, delay=HOUR)
    options = {
        "aggregates": {"total": Aggregate.of("sum", "cnt")},
        "end_of_input": True,
    }
    emit_closed_windows(
        events_df,
        TumblingWindow(DAY),
        "time_s",
        ["word"],
        close_policy,
        daily_table,
        run,
        **options,
    )
    return daily_table.read().drop("window_end")


ON_TIME_DAILY_TOTALS_SQL = f"""
SELECT {sql_timestamp_seconds("time_s // 86400 * 86400")} AS window_start, word, sum(cnt)::BIGINT AS total
FROM {FLAGGED_EVENTS}
WHERE NOT late
GROUP BY ALL
"""


def window_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals per one-second processing-time (wall-clock) window."""
    events_df = filter_valid_counts(stream_table(spark, data_dir, "word_events"))
    output_path = new_location(spark, "seconds")
    run = StreamRun.inside(output_path)
    return maintain_processing_time_aggregates(
        events_df, TumblingWindow(1), ["word"], output_path, run, total=F.sum("cnt")
    ).read()


def ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly word totals, using each file's modification time as the ingestion time."""
    words_df = tokenize(
        stream_balanced_table(spark, data_dir, "text_files"),
        "body",
        [F.col("modified_at").alias("ingested_at")],
    )
    return _run_window_aggregation(
        words_df, TumblingWindow(HOUR), "ingested_at", ["word"], total=F.count("*")
    ).drop("window_end")


TOTALS_BY_INGESTION_HOUR_SQL = f"""
SELECT date_trunc('hour', modified_at) AS window_start, word, count(*) AS total FROM {FILE_TOKENS} GROUP BY ALL
"""


def window_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals per three-second tumbling window with a one-second offset."""
    events_df = filter_valid_timestamped_counts(
        stream_table(spark, data_dir, "word_events")
    )
    return _run_window_aggregation(
        events_df,
        TumblingWindow(3, offset=1),
        from_epoch_seconds("time_s"),
        ["word"],
        total=F.sum("cnt"),
    )


SHIFTED_WINDOW_TOTALS_SQL = f"""
SELECT {sql_timestamp_seconds("end_s - 3")} AS window_start, {sql_timestamp_seconds("end_s")} AS window_end, word, sum(cnt)::BIGINT AS total
FROM (SELECT *, (time_s + 2) // 3 * 3 + 1 AS end_s FROM {TIMESTAMPED_EVENTS})
GROUP BY ALL
"""


def window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals over one-hour windows that slide every 15 minutes."""
    events_df = filter_valid_timestamped_counts(
        stream_table(spark, data_dir, "word_events")
    )
    return _run_window_aggregation(
        events_df,
        SlidingWindow(HOUR, 15 * MINUTE),
        from_epoch_seconds("time_s"),
        ["word"],
        total=F.sum("cnt"),
    )


SLIDING_TOTALS_SQL = f"""
SELECT {sql_timestamp_seconds("start_s")} AS window_start, {sql_timestamp_seconds("start_s + 3600")} AS window_end, word,
    sum(cnt)::BIGINT AS total
FROM (SELECT word, cnt, (time_s // 900 - unnest([0, 1, 2, 3])) * 900 AS start_s FROM {TIMESTAMPED_EVENTS})
GROUP BY ALL
"""


def window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and total across all words per one-minute event-time window."""
    events_df = (
        stream_table(spark, data_dir, "word_events")
        .filter(is_valid_epoch_seconds("time_s"))
        .fillna(0, "cnt")
    )
    aggregates = {"records": F.count("*"), "total": F.sum("cnt")}
    return _run_window_aggregation(
        events_df,
        TumblingWindow(MINUTE),
        from_epoch_seconds("time_s"),
        [],
        **aggregates,
    ).drop("window_end")


THROUGHPUT_PER_MINUTE_SQL = f"""
SELECT {sql_timestamp_seconds("time_s // 60 * 60")} AS window_start, count(*) AS records, sum(coalesce(cnt, 0))::BIGINT AS total
FROM word_events
WHERE time_s BETWEEN 0 AND 9999999999
GROUP BY ALL
"""


def window_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum value per event type and hour."""
    events_df = stream_table(spark, data_dir, "events").dropna(
        subset=["ts", "event_type", "value"]
    )
    aggregates = {"min_value": F.min("value"), "max_value": F.max("value")}
    return _run_window_aggregation(
        events_df, TumblingWindow(HOUR), "ts", ["event_type"], **aggregates
    ).drop("window_end")


HOURLY_MIN_MAX_SQL = f"""
SELECT date_trunc('hour', {sql_utc("ts")}) AS window_start, event_type, min(value) AS min_value, max(value) AS max_value
FROM events
WHERE ts IS NOT NULL AND event_type IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
"""


def build_total_and_balance_fold() -> Fold:
    """Build a fold that tracks the ``total``, the ``first`` record's dt, and a running ``balance`` floored at 0.

    Any contiguous segment of records maps a balance ``b`` to ``max(floor, b + add)``, so partial
    aggregates of adjacent segments can be merged and a hot key can be folded in parallel.
    """
    zero = F.lit(0).cast("long")

    def build_state(total: Column, first: Column, balance: Column) -> Column:
        return F.struct(
            total.alias("total"), first.alias("first"), balance.alias("balance")
        )

    def build_partial(delta: Column, first: Column, floor: Column) -> Column:
        return F.struct(delta.alias("add"), first.alias("first"), floor.alias("floor"))

    def update_state(acc: Column, partial: Column) -> Column:
        balance = F.greatest(partial["floor"], acc["balance"] + partial["add"])
        return build_state(
            acc["total"] + partial["add"],
            F.coalesce(acc["first"], partial["first"]),
            balance,
        )

    def merge_partials(earlier: Column, later: Column) -> Column:
        floor = F.greatest(later["floor"], earlier["floor"] + later["add"])
        return build_partial(earlier["add"] + later["add"], earlier["first"], floor)

    initial_state = build_state(zero, F.lit(None).cast("struct<dt: timestamp>"), zero)
    return Fold(
        build_partial(F.col("cnt").cast("long"), F.struct("dt"), zero),
        initial_state,
        update_state,
        merge_partials,
    )


def window_reduce_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, first dt and balance per word and hour, flooring the balance at zero after each record."""
    events_df = filter_valid_timestamped_counts(
        stream_table(spark, data_dir, "word_events")
    ).drop("feed_id")
    output_path = new_location(spark, "balances")
    state_table = upsert_window_folds(
        events_df,
        TumblingWindow(HOUR),
        "time_s",
        ["word"],
        RECORD_ORDER,
        build_total_and_balance_fold(),
        output_path,
        StreamRun.inside(output_path),
    )
    return state_table.read().select(
        "window_start", "word", "state.total", "state.first.dt", "state.balance"
    )


HOURLY_BALANCES_SQL = f"""
SELECT {sql_timestamp_seconds("time_s // 3600 * 3600")} AS window_start, word, sum(cnt)::BIGINT AS total,
    first({sql_utc("dt")} ORDER BY received_at, record_id) AS dt, (sum(cnt) - least(0, min(so_far)))::BIGINT AS balance
FROM (
    SELECT *, sum(cnt) OVER (PARTITION BY word, time_s // 3600 ORDER BY received_at, record_id) AS so_far
    FROM {TIMESTAMPED_EVENTS}
)
GROUP BY window_start, word
"""


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly word totals into a table, including updates from late records, and read it back."""
    events_df = filter_valid_timestamped_counts(
        stream_table(spark, data_dir, "word_events")
    )
    updates_df = events_df.withColumnsRenamed(
        {"cnt": "total", "received_at": "last_received_at"}
    )
    output_path = new_location(spark, "hours")
    merge_functions = {"total": F.sum, "last_received_at": F.max}
    run = StreamRun.inside(output_path)
    hourly_table = upsert_window_aggregates(
        updates_df,
        TumblingWindow(HOUR),
        "time_s",
        ["word"],
        merge_functions,
        output_path,
        run,
    )
    return hourly_table.read()


HOURLY_TOTALS_SQL = f"""
SELECT {sql_timestamp_seconds("time_s // 3600 * 3600")} AS window_start, word, sum(cnt)::BIGINT AS total,
    max({sql_utc("received_at")}) AS last_received_at
FROM {TIMESTAMPED_EVENTS}
GROUP BY ALL
"""


def stream_site_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals per site and local calendar day, using each feed's UTC offset."""
    feeds_df = broadcast_if_small(
        read_table(spark, data_dir, "feeds").select("feed_id", "site", "utc_offset_s")
    )
    events_df = filter_valid_timestamped_counts(
        stream_table(spark, data_dir, "word_events")
    ).join(feeds_df, "feed_id", "left")
    enriched_df = events_df.fillna({"site": "unknown", "utc_offset_s": 0})
    local_time = F.timestamp_seconds(F.col("time_s") + F.col("utc_offset_s"))
    daily_df = _run_window_aggregation(
        enriched_df,
        TumblingWindow(DAY),
        local_time,
        ["site", "word"],
        total=F.sum("cnt"),
    )
    return daily_df.select(
        "site",
        utc_date(epoch_seconds("window_start")).alias("local_day"),
        "word",
        "total",
    )


LOCAL_DAY_TOTALS_SQL = f"""
SELECT coalesce(site, 'unknown') AS site, {sql_timestamp_seconds("time_s + coalesce(utc_offset_s, 0)")}::DATE AS local_day, word,
    sum(cnt)::BIGINT AS total
FROM {TIMESTAMPED_EVENTS} LEFT JOIN feeds USING (feed_id)
GROUP BY ALL
"""
