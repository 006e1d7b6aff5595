"""Sessionization: a session ends when its key is inactive for longer than a given gap.

A time bin that is one gap wide cannot contain a session boundary. Rows are therefore first
pre-aggregated into such bins on the map side. Only the bins, a few per hour and key regardless
of skew, are then sorted to find where sessions start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.times import MICROS_PER_SECOND, floor_to
from tallywick.operators.running import running_total
from tallywick.workspace import checkpoint_with_metrics

_TIME_BIN = "_cell"


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    gap: int,
    *,
    sums: Sequence[str] = (),
    carried: DataFrame | None = None,
) -> DataFrame:
    """Return one row per session: the keys, 1-based ``spell_no``, ``first_at``, ``last_at``, ``records`` and the ``sums``.

    ``carried`` holds sessions from earlier input, without session numbers, which ``df`` may extend.
    """
    agg_exprs = [F.sum(name).alias(name) for name in ("records", *sums)]
    bins = _aggregate_time_bins(
        _with_time_bin(df.withColumn("records", F.lit(1)), timestamp_col, gap),
        keys,
        timestamp_col,
        *agg_exprs,
    )
    session_bins = _assign_session_numbers(
        bins if carried is None else _union_previous_sessions(bins, carried), keys, gap
    )
    session_bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias(
        "last_at"
    )
    return session_bins.groupBy(*keys, "spell_no").agg(*session_bounds, *agg_exprs)


def expiring_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    gap: int,
    *,
    carried: DataFrame | None = None,
    row_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``running_total`` per key that resets after more than ``gap`` seconds of inactivity.

    The first ``order`` column is the timestamp. Also returns each key's final state (``last_at``
    and ``total``), which can be passed as ``carried`` with the next batch.
    """
    binned_df = _with_time_bin(df, order[0], gap)
    bins = _aggregate_time_bins(binned_df, keys, order[0], F.sum(value).alias("total"))
    if carried is not None:
        bins = _union_previous_sessions(
            bins, carried.withColumn("first_at", F.col("last_at"))
        )
    preceding_window = (
        Window.partitionBy(*keys, "spell_no")
        .orderBy(_TIME_BIN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # There are few bins and they are used twice, so checkpoint them to avoid repeating the aggregation.
    session_bins = checkpoint_with_metrics(
        _assign_session_numbers(bins, keys, gap)
    ).rows
    initial_totals = session_bins.withColumn(
        "running_total", F.sum("total").over(preceding_window)
    ).dropna(subset="running_total")
    totals_df = running_total(
        binned_df,
        [*keys, _TIME_BIN],
        order,
        value,
        openings=initial_totals,
        row_count=row_count,
    )

    session_totals = session_bins.groupBy(*keys, "spell_no").agg(
        F.max("last_at").alias("last_at"), F.sum("total").alias("total")
    )
    final_state = session_totals.groupBy(*keys).agg(
        F.max("last_at").alias("last_at"), F.max_by("total", "spell_no").alias("total")
    )
    return totals_df.drop(_TIME_BIN), final_state


def _with_time_bin(df: DataFrame, timestamp_col: str, gap: int) -> DataFrame:
    if gap <= 0:
        raise ValueError(f"the gap must be at least a second, not {gap}")
    return df.withColumn(
        _TIME_BIN, floor_to(F.unix_micros(timestamp_col), gap * MICROS_PER_SECOND)
    )


def _aggregate_time_bins(
    binned_df: DataFrame, keys: Sequence[str], timestamp_col: str, *agg_exprs: Column
) -> DataFrame:
    return binned_df.groupBy(*keys, _TIME_BIN).agg(
        F.min(timestamp_col).alias("first_at"),
        F.max(timestamp_col).alias("last_at"),
        *agg_exprs,
    )


def _union_previous_sessions(bins: DataFrame, carried: DataFrame) -> DataFrame:
    """Union the bins with previous sessions, whose null time bin sorts before all others."""
    return bins.unionByName(carried, allowMissingColumns=True)


def _assign_session_numbers(
    bins: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy("first_at", _TIME_BIN)
    last_activity = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("first_at") - F.unix_micros(last_activity)
    flagged_bins = bins.withColumn(
        "_begins", F.when(idle_micros <= gap * MICROS_PER_SECOND, 0).otherwise(1)
    )
    session_number = F.sum("_begins").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged_bins.withColumn("spell_no", session_number.cast("int")).drop(
        "_begins"
    )
