"""Time windows for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName
from tallywick.functions.times import floor_to


@dataclass(frozen=True)
class TumblingWindow:
    """Contiguous, non-overlapping windows of ``size`` seconds, shifted from the epoch by ``offset`` seconds."""

    size: int = 3
    offset: int = 0

    def __post_init__(self) -> None:
        if self.size <= 0:
            raise ValueError(f"a window must last at least a second, not {self.size}")

    def start(self, time_col: ColumnOrName) -> Column:
        """Return the start of the window containing ``time_col``. Both are in epoch seconds."""
        return floor_to(time_col, self.size, self.offset)

    def bounds(self, timestamp_col: ColumnOrName) -> Column:
        """Return the window containing ``timestamp_col`` as a grouping key with ``start`` and ``end``."""
        return SlidingWindow(self.size, self.size, self.offset).bounds(timestamp_col)


@dataclass(frozen=True)
class SlidingWindow:
    """Windows of ``size`` seconds that start every ``slide`` seconds."""

    size: int
    slide: int
    offset: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"the slide must lie between 1 and the size {self.size}, not {self.slide}"
            )

    def bounds(self, timestamp_col: ColumnOrName) -> Column:
        """Return the windows containing ``timestamp_col`` as a grouping key with ``start`` and ``end``."""
        durations = (
            f"{seconds} seconds"
            for seconds in (self.size, self.slide, self.offset % self.slide)
        )
        return F.window(timestamp_col, *durations)


def window_aggregate(
    rows: DataFrame,
    window: TumblingWindow | SlidingWindow,
    timestamp_col: ColumnOrName,
    keys: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Aggregate by window and key, returning ``window_start``, ``window_end``, the keys and the aggregates.

    ``keys`` may be empty. Partial aggregation keeps non-keyed windows parallel too.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated = rows.groupBy(window.bounds(timestamp_col), *keys).agg(*agg_exprs)
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return aggregated.select(*bounds, *aggregated.columns[1:])
