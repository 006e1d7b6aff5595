"""Streaming window aggregations, either upserted continuously or emitted once when a window closes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName, column, with_keys
from tallywick.operators.custom import WindowFunction, apply_per_window
from tallywick.operators.lateness import find_window_closings, flag_late
from tallywick.operators.windows import SlidingWindow, TumblingWindow, window_aggregate
from tallywick.sinks import Sink
from tallywick.sinks.routing import through
from tallywick.sinks.table import KeyedTable, Table
from tallywick.streaming.order import BatchOrderValidator
from tallywick.streaming.run import StreamRun
from tallywick.workspace import attach_observation


def maintain_window_aggregates(
    stream: DataFrame,
    window: TumblingWindow | SlidingWindow,
    timestamp_col: ColumnOrName,
    keys: Sequence[ColumnOrName],
    output: str,
    run: StreamRun,
    *,
    forget_after: str | None = None,
    **aggregates: Column,
) -> KeyedTable:
    """Upsert the aggregates for each window and key into a table at ``output``, including open windows.

    By default, late records are always accepted, so window state is never evicted. ``forget_after``
    (e.g. ``"3 days"``) sets Spark's watermark delay, which bounds the state and drops older records.
    """
    stream, keys = with_keys(stream.withColumn("_instant", column(timestamp_col)), keys)
    if forget_after is not None:
        stream = stream.withWatermark("_instant", forget_after)
    table = KeyedTable(
        stream.sparkSession, output, ["window_start", "window_end", *keys]
    )
    run.process_stateful(
        window_aggregate(stream, window, "_instant", keys, **aggregates), table
    )
    return table


def maintain_processing_time_aggregates(
    stream: DataFrame,
    window: TumblingWindow,
    keys: Sequence[ColumnOrName],
    output: str,
    run: StreamRun,
    **aggregates: Column,
) -> KeyedTable:
    """Run ``maintain_window_aggregates`` on processing time, for records without a usable event time.

    Each record gets the start time of its micro-batch, which Spark preserves across retries. A
    window's state is evicted as soon as processing time passes the window end.
    """
    now = F.current_timestamp()
    return maintain_window_aggregates(
        stream, window, now, keys, output, run, forget_after="0 seconds", **aggregates
    )


def append_closed_windows(
    stream: DataFrame,
    window: TumblingWindow | SlidingWindow,
    timestamp_col: str,
    keys: Sequence[ColumnOrName],
    watermark_delay: str,
    sink: Sink,
    run: StreamRun,
    **aggregates: Column,
) -> None:
    """Write arbitrary aggregates for each window to ``sink`` once Spark's built-in watermark passes it.

    That watermark only advances between micro-batches, so lateness depends on batch boundaries
    and the final windows stay open. ``emit_closed_windows`` has neither limitation.
    """
    windowed_df = window_aggregate(
        stream.withWatermark(timestamp_col, watermark_delay),
        window,
        timestamp_col,
        keys,
        **aggregates,
    )
    run.process_stateful(windowed_df, sink, "append")


class Aggregate(NamedTuple):
    """A per-record ``value`` and a ``merge`` function, such as ``F.min``, valid for both raw values and partial aggregates."""

    value: Column
    merge: Callable[[ColumnOrName], Column]

    @classmethod
    def of(cls, agg_type: str, value: ColumnOrName | None = None) -> Aggregate:
        """Build a ``count`` of records, or a ``sum``, ``min`` or ``max`` of ``value``."""
        if agg_type == "count":
            return cls(F.lit(1), F.sum)
        return cls(column(value), {"sum": F.sum, "min": F.min, "max": F.max}[agg_type])


class AcceptedBatch(NamedTuple):
    """The accepted ``rows`` of a batch and the metadata (``notes``) to commit with them."""

    rows: DataFrame
    notes: Mapping[str, object]


@dataclass(frozen=True)
class WatermarkClosePolicy:
    """Close a window ``delay`` seconds of event time after its end, and drop late records."""

    order: Sequence[str]
    delay: int = 3600

    def admit(
        self,
        df: DataFrame,
        time: str,
        window: TumblingWindow,
        state_table: Table,
        run: StreamRun,
    ) -> AcceptedBatch:
        validator = BatchOrderValidator(df, self.order[0], state_table, run)
        lateness_args = time, self.order, window, self.delay
        closings = find_window_closings(
            df, *lateness_args, **validator.figures("first_clock", "last_clock")
        )
        flagged_df = flag_late(
            df, *lateness_args, state_table.notes.get("watermark"), closings=closings
        )
        return AcceptedBatch(
            flagged_df.filter(~F.col("late")), validator.notes(closings.figures)
        )

    def watermark(self, max_time: int) -> int | None:
        return max_time - self.delay


@dataclass(frozen=True)
class ClockClosePolicy:
    """Close a window when the clock passes its end, so no record is ever late.

    Recorded clock times must not decrease between batches. With ``wall_clock``, times are clamped to
    the watermark if the clock moves backwards, and windows close even when the stream is idle.
    """

    wall_clock: bool = False

    def admit(
        self,
        df: DataFrame,
        time: str,
        window: TumblingWindow,
        state_table: Table,
        run: StreamRun,
    ) -> AcceptedBatch:
        validator = BatchOrderValidator(df, time, state_table, run)
        clamped_df = df.withColumn(
            time,
            F.greatest(time, F.lit(state_table.notes.get("watermark")).cast("long")),
        )
        return AcceptedBatch(
            clamped_df, {} if self.wall_clock else validator.notes(validator.measure())
        )

    def watermark(self, max_time: int) -> int | None:
        return max_time


@dataclass(frozen=True)
class ByEndOfInput:
    """Keep all windows open until the input ends, so each is complete no matter how late records arrive."""

    def admit(
        self,
        df: DataFrame,
        time: str,
        window: TumblingWindow,
        state_table: Table,
        run: StreamRun,
    ) -> AcceptedBatch:
        if state_table.notes.get("watermark") is not None:
            raise ValueError("more input arrived after the end of input was declared")
        return AcceptedBatch(df, {})

    def watermark(self, max_time: int) -> int | None:
        return None


WindowClosePolicy = WatermarkClosePolicy | ClockClosePolicy | ByEndOfInput


def emit_closed_windows(
    stream: DataFrame,
    window: TumblingWindow,
    time: str,
    keys: Sequence[ColumnOrName],
    close_policy: WindowClosePolicy,
    sink: Sink,
    run: StreamRun,
    *,
    aggregates: Mapping[str, Aggregate] | None = None,
    expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    end_of_input: bool = False,
) -> None:
    """Emit each window to ``sink`` once, with ``window_start``, ``window_end``, the keys and the ``aggregates``.

    The ``time`` column must hold non-null epoch seconds. The default aggregate is a record count named
    ``total``. ``close_policy`` determines when a window closes and how late rows are handled. ``expand``
    runs after the policy and turns rows into records, e.g. by exploding lines into words. When the run
    stops, open windows are kept for the next run, unless ``end_of_input`` is set to flush them.
    """
    stream, keys = with_keys(stream, keys)
    state_table = run.state_table(stream.sparkSession, "open-windows")
    open_windows = _OpenWindowState(
        state_table,
        window,
        time,
        keys,
        aggregates or {"total": Aggregate.of("count")},
        close_policy,
        sink,
    )
    state_lock = Lock()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state_lock:
            open_windows.emit()
            if not state_table.has_batch(batch_id):
                accepted_df, metadata = close_policy.admit(
                    batch_df, time, window, state_table, run
                )
                open_windows.add(expand(accepted_df), batch_id, metadata)
            # A run that drains its input defers this, so one emit covers both the last batch and the end of input.
            if run.every is not None:
                open_windows.emit()

    def on_clock_tick(now: float) -> None:
        with state_lock:
            open_windows.emit(until=int(now))

    with run.writing(stream.sparkSession):
        run.process(
            stream,
            process_batch,
            (
                on_clock_tick
                if close_policy == ClockClosePolicy(wall_clock=True)
                else None
            ),
        )
        if end_of_input:
            open_windows.emit_all()
        else:
            open_windows.emit()


def apply_to_closed_windows(
    stream: DataFrame,
    window: TumblingWindow,
    time: str,
    keys: Sequence[str],
    window_fn: WindowFunction,
    close_policy: WindowClosePolicy,
    sink: Sink,
    run: StreamRun,
    *,
    end_of_input: bool = False,
) -> None:
    """Call ``window_fn`` once per key and window with all of its records, and write the results to ``sink``."""
    wrapped_sink = through(
        lambda counts_df: apply_per_window(counts_df, keys, window_fn), sink
    )
    emit_closed_windows(
        stream,
        window,
        time,
        [*keys, *window_fn.fields],
        close_policy,
        wrapped_sink,
        run,
        end_of_input=end_of_input,
    )


@dataclass(frozen=True)
class _OpenWindowState:
    """Partial aggregates of windows not yet emitted, appended per batch and rewritten only when a window closes.

    The table's commit metadata (``notes``) holds the ``watermark``, the ``first_end`` and ``last_end``
    of the open windows, and an ``emitting`` flag that is set while an emit is in progress.
    """

    table: Table
    window: TumblingWindow
    time: str
    keys: Sequence[str]
    aggregates: Mapping[str, Aggregate]
    closing: WindowClosePolicy
    sink: Sink

    def add(
        self, df: DataFrame, batch_id: int, extra_metadata: Mapping[str, object]
    ) -> None:
        metadata = self.table.notes
        agg_exprs = (
            merge(value).alias(name) for name, (value, merge) in self.aggregates.items()
        )
        window_end = (self.window.start(self.time) + self.window.size).alias("_end")
        partials_df = df.groupBy(window_end, *self.keys).agg(
            *agg_exprs, F.max(self.time).alias("_time")
        )
        observed_df, observation = attach_observation(
            partials_df, first=F.min("_end"), last=F.max("_end"), time=F.max("_time")
        )
        staged_folders = self.table.stage(observed_df.drop("_time"))
        metrics = observation.get
        batch_watermark = (
            None if metrics["time"] is None else self.closing.watermark(metrics["time"])
        )
        self.table.commit(
            self.table.folders + staged_folders,
            batch_id=batch_id,
            watermark=_min_or_max(max, metadata.get("watermark"), batch_watermark),
            first_end=_min_or_max(min, metadata.get("first_end"), metrics["first"]),
            last_end=_min_or_max(max, metadata.get("last_end"), metrics["last"]),
            **extra_metadata,
        )

    def emit(self, until: int | None = None) -> None:
        """Emit the windows that end at or before the watermark, advancing it to ``until`` if that is later."""
        if self.table.notes.get("emitting"):
            self._finish_emitting()
        metadata = self.table.notes
        watermark = _min_or_max(max, metadata.get("watermark"), until)
        first_end = metadata.get("first_end")
        if watermark is not None and first_end is not None and first_end <= watermark:
            self._start_emitting(watermark)

    def emit_all(self) -> None:
        self.emit(until=self.table.notes.get("last_end"))
        # Send the sink one batch even for empty input, so that its output is created.
        if self.table.version >= 0 and "emitting" not in self.table.notes:
            self._start_emitting(None)

    def _start_emitting(self, watermark: int | None) -> None:
        # Commit the intent first, so a restart replays the same rows with the same batch ID.
        self.table.commit(self.table.folders, watermark=watermark, emitting=True)
        self._finish_emitting()

    def _finish_emitting(self) -> None:
        metadata = self.table.notes
        partials_df = self.table.read()
        is_closed = F.col("_end") <= F.lit(metadata["watermark"])
        closed_df = partials_df.filter(is_closed)
        if len(self.table.folders) > 1:
            agg_exprs = (
                merge(name).alias(name) for name, (_, merge) in self.aggregates.items()
            )
            closed_df = closed_df.groupBy("_end", *self.keys).agg(*agg_exprs)
        window_start = F.timestamp_seconds(F.col("_end") - self.window.size)
        window_end = F.timestamp_seconds("_end")
        result_df = closed_df.select(
            window_start.alias("window_start"),
            window_end.alias("window_end"),
            *self.keys,
            *self.aggregates,
        )
        self.sink(result_df, self.table.version)

        if (
            metadata["last_end"] is None
            or metadata["last_end"] <= metadata["watermark"]
        ):
            self.table.commit([], emitting=False, first_end=None)
        else:
            open_df, observation = attach_observation(
                partials_df.filter(~is_closed), first=F.min("_end")
            )
            self.table.commit(
                self.table.stage(open_df),
                emitting=False,
                first_end=observation.get["first"],
            )


def _min_or_max(agg_fn: Callable[..., int | None], *values: int | None) -> int | None:
    return agg_fn((value for value in values if value is not None), default=None)
