"""Track a watermark that advances per record and persists across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.operators.lateness import (
    flag_late,
    get_late_records,
    find_watermark_advances,
)
from tallywick.operators.windows import TumblingWindow
from tallywick.sinks import Sink
from tallywick.streaming.order import BatchOrderValidator
from tallywick.streaming.run import StreamRun


def log_watermark(
    stream: DataFrame,
    time_col: str,
    order: Sequence[str],
    delay: int,
    sink: Sink,
    run: StreamRun,
) -> None:
    """Write the ``order`` columns and ``watermark_s`` to ``sink`` for each record that advances the watermark."""

    def write_batch(batch: DataFrame, batch_id: int, watermark: int | None) -> None:
        sink(
            find_watermark_advances(batch, time_col, order, delay, watermark), batch_id
        )

    _foreach_batch_with_watermark(
        stream.select(time_col, *order), time_col, order[0], delay, write_batch, run
    )


def route_late_records(
    stream: DataFrame,
    time_col: str,
    order: Sequence[str],
    window: TumblingWindow,
    delay: int,
    late_sink: Sink,
    run: StreamRun,
    *,
    on_time_sink: Sink | None = None,
) -> None:
    """Write records that arrive after their window closes to ``late_sink``, with the ``watermark_s`` at arrival."""

    def route_batch(batch: DataFrame, batch_id: int, watermark: int | None) -> None:
        flagged = flag_late(batch, time_col, order, window, delay, watermark)
        late_sink(
            get_late_records(flagged, time_col, order, delay, watermark), batch_id
        )
        if on_time_sink is not None:
            on_time_sink(flagged.filter(~F.col("late")).drop("late"), batch_id)

    _foreach_batch_with_watermark(stream, time_col, order[0], delay, route_batch, run)


def _foreach_batch_with_watermark(
    stream: DataFrame,
    time_col: str,
    order_col: str,
    delay: int,
    write_batch: Callable[[DataFrame, int, int | None], None],
    run: StreamRun,
) -> None:
    """Call ``write_batch`` with each batch, its ID and the previous watermark, then advance the watermark."""
    state = run.state_table(stream.sparkSession, "watermark")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state.has_batch(batch_id):
            return
        watermark = state.notes.get("watermark")
        validator = BatchOrderValidator(batch, order_col, state, run)
        metrics = validator.measure(
            watermark=F.greatest(F.max(time_col) - delay, F.lit(watermark).cast("long"))
        )
        metadata = validator.notes(metrics)
        write_batch(batch, batch_id, watermark)
        state.commit([], batch_id=batch_id, watermark=metrics["watermark"], **metadata)

    run.process(stream, process_batch)
