"""Event-time watermarks and late data detection, evaluated per record in arrival order.

Spark advances its own watermark between micro-batches, so which records count as late depends on
how the input was batched. Here the watermark is the maximum event time of all earlier arrivals,
minus a delay. A replay or backfill therefore produces the same results as the live run.

Times are non-null epoch seconds and ``order`` is unique. Pass ``watermark`` to resume from earlier input.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.columns import min_order_key, sort_key
from tallywick.operators.running import running_aggregate
from tallywick.operators.windows import TumblingWindow
from tallywick.workspace import (
    MaterializedFrame,
    broadcast_if_small,
    checkpoint_with_metrics,
)


def with_max_prior_time(
    rows: DataFrame,
    time: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    *,
    into: str = "seen_s",
    row_count: int | None = None,
) -> DataFrame:
    """Add the maximum ``time`` over preceding rows with the same key, or null for the key's first row."""
    return running_aggregate(
        rows,
        keys,
        order,
        {into: F.col(time)},
        F.max,
        inclusive=False,
        row_count=row_count,
    )


def find_watermark_advances(
    rows: DataFrame,
    time: str,
    order: Sequence[str],
    delay: int,
    watermark: int | None = None,
) -> DataFrame:
    """Return the ``order`` columns and new ``watermark_s`` for each record that advances the watermark."""
    first_records = checkpoint_with_metrics(
        _get_first_record_per_second(rows, time, order)
    )
    prior_max_df = with_max_prior_time(
        first_records.rows, time, order, row_count=first_records.count
    )
    previous_watermark = F.greatest(
        F.col("seen_s") - delay, F.lit(watermark).cast("long")
    )
    new_watermark = F.col(time) - delay
    return prior_max_df.filter(
        previous_watermark.isNull() | (new_watermark > previous_watermark)
    ).select(*order, new_watermark.alias("watermark_s"))


def flag_late(
    rows: DataFrame,
    time: str,
    order: Sequence[str],
    window: TumblingWindow,
    delay: int,
    watermark: int | None = None,
    *,
    closings: MaterializedFrame | None = None,
) -> DataFrame:
    """Add a ``late`` flag for records that arrived after the watermark reached the end of their window.

    The records are not shuffled. A single aggregation, ``find_window_closings``, finds the arrival
    that closed each window, and any record of that window arriving after it is late.
    """
    window_start = window.start(time)
    closings = closings or find_window_closings(rows, time, order, window, delay)
    # A record that closes a window also closes all earlier windows.
    direct_closings = closings.rows.select("_window", "_closed_by")
    agg_values = {"_closed_by": F.col("_closed_by")}
    earliest_closings = running_aggregate(
        direct_closings,
        [],
        [-F.col("_window")],
        agg_values,
        F.min,
        row_count=closings.count,
    )
    joined_df = rows.join(
        broadcast_if_small(earliest_closings, closings.size),
        window_start == F.col("_window"),
        "left",
    )
    closed_in_batch = sort_key(order) > F.col("_closed_by")
    closed_before_batch = window_start + window.size <= F.lit(watermark).cast("long")
    is_late = F.coalesce(closed_in_batch | closed_before_batch, F.lit(False))
    return joined_df.select(*rows.columns, is_late.alias("late"))


def find_window_closings(
    rows: DataFrame,
    time: str,
    order: Sequence[str],
    window: TumblingWindow,
    delay: int,
    **figures: Column,
) -> MaterializedFrame:
    """Return one row per ``_window`` start, with the arrival that directly closed it as ``_closed_by``.

    ``_closed_by`` is the first arrival whose latest closed window is this one, or null if there is none.
    The minimum ``first_clock`` and maximum ``last_clock`` give the range of the first order column,
    for use in the ``figures`` metrics.
    """
    # Every window with records gets a row, even if no arrival closed it directly.
    window_arrivals = get_first_arrivals(rows, time, order, window, delay).withColumn(
        "_window", F.explode(F.array("own", "closed"))
    )
    closing_arrival = F.min(
        F.when(F.col("_window") == F.col("closed"), F.col("arrival"))
    ).alias("_closed_by")
    arrival_bounds = F.min(F.col("arrival")[order[0]]).alias("first_clock"), F.max(
        "last_clock"
    ).alias("last_clock")
    return checkpoint_with_metrics(
        window_arrivals.groupBy("_window").agg(closing_arrival, *arrival_bounds),
        **figures,
    )


def get_first_arrivals(
    rows: DataFrame, time: str, order: Sequence[str], window: TumblingWindow, delay: int
) -> DataFrame:
    """Return the first ``arrival`` and the ``last_clock`` per record window (``own``) and latest ``closed`` window."""
    latest_closed_window = window.start(F.col(time) - delay) - window.size
    grouped = rows.groupBy(
        window.start(time).alias("own"), latest_closed_window.alias("closed")
    )
    return grouped.agg(
        min_order_key(rows, order).alias("arrival"), F.max(order[0]).alias("last_clock")
    )


def get_late_records(
    flagged_df: DataFrame,
    time: str,
    order: Sequence[str],
    delay: int,
    watermark: int | None = None,
) -> DataFrame:
    """Return the records flagged by ``flag_late``, each with the ``watermark_s`` in effect on arrival."""
    # Only the first record per event-time second can advance the watermark, so the rest need not be sorted.
    first_records = _get_first_record_per_second(flagged_df, time, order)
    checkpoint = checkpoint_with_metrics(
        flagged_df.filter("late").unionByName(first_records, allowMissingColumns=True)
    )
    prior_max_df = with_max_prior_time(
        checkpoint.rows, time, order, row_count=checkpoint.count
    )
    arrival_watermark = F.greatest(
        F.col("seen_s") - delay, F.lit(watermark).cast("long")
    )
    return (
        prior_max_df.filter("late")
        .withColumn("watermark_s", arrival_watermark)
        .drop("late", "seen_s")
    )


def count_dropped_records(
    rows: DataFrame,
    time: str,
    order: Sequence[str],
    window_sizes: Sequence[int],
    delays: Sequence[int],
) -> DataFrame:
    """Count all ``records`` and those that would be ``dropped`` per ``window_s`` and ``delay_s``, in one pass."""
    scenario_aggs = (
        F.struct(
            F.lit(size).alias("window_s"),
            F.lit(delay).alias("delay_s"),
            F.count("*").alias("records"),
            F.count_if(
                TumblingWindow(size).start(time) + (size + delay) <= F.col("seen_s")
            ).alias("dropped"),
        )
        for size, delay in product(window_sizes, delays)
    )
    counts_df = with_max_prior_time(rows, time, order).agg(
        F.array(*scenario_aggs).alias("outcomes")
    )
    return counts_df.select(F.inline("outcomes"))


def profile_out_of_order_records(
    rows: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], delay: int
) -> DataFrame:
    """Return ``records``, ``out_of_order`` and ``beyond_delay`` counts and the maximum lag (``max_behind_s``) per key."""
    lag_seconds = F.greatest(F.col("seen_s") - F.col(time), F.lit(0))
    grouped = with_max_prior_time(rows, time, order, keys).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("records"),
        F.count_if(lag_seconds > 0).alias("out_of_order"),
        F.count_if(lag_seconds > delay).alias("beyond_delay"),
        F.max(lag_seconds).alias("max_behind_s"),
    )


def _get_first_record_per_second(
    rows: DataFrame, time: str, order: Sequence[str]
) -> DataFrame:
    return (
        rows.groupBy(time)
        .agg(min_order_key(rows, order).alias("_first"))
        .select(time, "_first.*")
    )
