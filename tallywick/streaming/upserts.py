"""Streaming upserts into tables that serve as both output and state.

Each batch appends only the rows it changes. A late record can therefore update a window of any age
without keeping that window's state in memory or rewriting other windows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.operators.folds import Fold, PythonFold, fold_in_order
from tallywick.operators.windows import TumblingWindow
from tallywick.sinks.routing import through
from tallywick.sinks.table import KeyedTable
from tallywick.streaming.order import BatchOrderValidator
from tallywick.streaming.run import StreamRun
from tallywick.workspace import broadcast_if_small


def upsert_window_aggregates(
    stream: DataFrame,
    window: TumblingWindow,
    time_col: str,
    keys: Sequence[str],
    merge_funcs: Mapping[str, Callable[[str], Column]],
    output_path: str,
    run: StreamRun,
) -> KeyedTable:
    """Upsert one aggregated row per ``window_start`` and key.

    ``merge_funcs`` maps each value column to an aggregate function, such as ``F.sum`` or ``F.max``,
    that combines the stored value with new ones.
    """
    group_cols = ["window_start", *keys]
    table = KeyedTable(
        stream.sparkSession,
        output_path,
        group_cols,
        lambda name: merge_funcs[name](name),
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*group_cols).agg(
            *(merge(name).alias(name) for name, merge in merge_funcs.items())
        )

    run.process(
        _with_window_start(stream, window, time_col).select(*group_cols, *merge_funcs),
        through(aggregate_batch, table),
    )
    return table


def upsert_window_folds(
    stream: DataFrame,
    window: TumblingWindow,
    time_col: str,
    keys: Sequence[str],
    order: Sequence[str],
    fold: Fold | PythonFold,
    output_path: str,
    run: StreamRun,
) -> KeyedTable:
    """Apply ``fold`` in order to the records of each ``window_start`` and key, and upsert the resulting ``state``."""
    group_cols = ["window_start", *keys]
    table = KeyedTable(stream.sparkSession, output_path, group_cols)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.changes.has_batch(batch_id):
            return
        validator = BatchOrderValidator(batch, order[0], table.changes, run)
        metrics = validator.measure(count=F.count("*"))
        metadata = validator.notes(metrics)
        previous_states = (
            table.look_up(broadcast_if_small(batch.select(group_cols).distinct()))
            if table.changes.folders
            else None
        )
        updated_states = fold_in_order(
            batch,
            group_cols,
            order,
            fold,
            states=previous_states,
            row_count=metrics["count"],
        )
        table.apply(updated_states, batch_id=batch_id, **metadata)

    run.process(_with_window_start(stream, window, time_col), process_batch)
    return table


def _with_window_start(
    stream: DataFrame, window: TumblingWindow, time_col: str
) -> DataFrame:
    return stream.withColumn(
        "window_start", F.timestamp_seconds(window.start(time_col))
    )
