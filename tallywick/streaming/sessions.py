"""Streaming operators whose per-key state expires after an inactivity gap.

The state holds one row per key that was active within the gap. Timestamps must not decrease from
one batch to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.times import MICROS_PER_SECOND
from tallywick.operators.sessions import sessionize, expiring_running_total
from tallywick.sinks import Sink
from tallywick.streaming.order import BatchOrderValidator
from tallywick.streaming.run import StreamRun
from tallywick.workspace import cached


def stream_sessions(
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sum_cols: Sequence[str],
    gap: int,
    sink: Sink,
    run: StreamRun,
) -> DataFrame:
    """Write each session to ``sink`` once its key has been inactive for more than ``gap`` seconds.

    A session has the keys, ``first_at``, ``last_at``, a ``records`` count and the totals of ``sum_cols``.
    Returns the sessions that are still open when the run stops, which ``session_window`` would not
    emit. They remain in the state so that the next run can resume them.
    """
    state = run.state_table(stream.sparkSession, "open-sessions")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state.has_batch(batch_id):
            return
        validator = BatchOrderValidator(batch, time_col, state, run)
        metadata = validator.notes(validator.measure())
        sessionized = sessionize(
            batch,
            keys,
            time_col,
            gap,
            sums=sum_cols,
            carried=state.read() if state.folders else None,
        )
        with cached(sessionized.drop("spell_no")) as sessions:
            is_open = _is_active(
                sessions.agg(F.unix_micros(F.max("last_at"))).first()[0], gap
            )
            sink(sessions.filter(~is_open), batch_id)
            state.replace(sessions.filter(is_open), batch_id=batch_id, **metadata)

    run.process(stream, process_batch)
    return state.read()


def stream_expiring_total(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    gap: int,
    sink: Sink,
    run: StreamRun,
) -> None:
    """Write every record to ``sink`` with a ``running_total`` that resets after ``gap`` seconds of inactivity.

    The first ``order`` column is the timestamp.
    """
    state = run.state_table(stream.sparkSession, "active-keys")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state.has_batch(batch_id):
            return
        validator = BatchOrderValidator(batch, order[0], state, run)
        metrics = validator.measure(
            count=F.count("*"), now=F.unix_micros(F.max(order[0]))
        )
        metadata = validator.notes(metrics)
        row_count = metrics["count"]
        now_micros = metrics["now"]
        previous_state = state.read() if state.folders else None
        totals, updated_state = expiring_running_total(
            batch,
            keys,
            order,
            value_col,
            gap,
            carried=previous_state,
            row_count=row_count,
        )
        sink(totals, batch_id)
        state.replace(
            updated_state.filter(_is_active(now_micros, gap)),
            batch_id=batch_id,
            **metadata,
        )

    run.process(stream, process_batch)


def _is_active(now_micros: int | None, gap: int) -> Column:
    """Check whether ``last_at`` is at most ``gap`` seconds before ``now_micros``. Always true if that is None."""
    return (
        F.lit(True)
        if now_micros is None
        else F.unix_micros("last_at") >= now_micros - gap * MICROS_PER_SECOND
    )
