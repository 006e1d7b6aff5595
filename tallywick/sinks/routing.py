"""Sink wrappers for materialization, fan-out, transformation, quarantine and metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.monitor import Monitor
from tallywick.session import run_concurrently
from tallywick.sinks import Sink
from tallywick.sinks.files import are_mirror_sinks, prepare_shared_batch
from tallywick.sinks.table import Table
from tallywick.workspace import attach_observation, scratch_tables


def with_materialized_batch(
    sink: Sink,
    build_aggregates: Callable[[DataFrame], Mapping[str, Column]] = lambda rows: {},
) -> Sink:
    """Wrap ``sink`` so that each batch is materialized once, however often it is read.

    The batch is written to shared storage, so it does not fill executor disks and survives executor loss.
    The aggregates from ``build_aggregates`` are computed in the same pass and passed to ``sink`` as keyword arguments.
    """

    def write(rows: DataFrame, batch_id: int = 0) -> object:
        with scratch_tables(rows.sparkSession) as materialize:
            materialized = materialize(rows, **build_aggregates(rows))
            return sink(materialized.rows, batch_id, **materialized.figures)

    return write


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that materializes each batch once and writes it to all ``sinks``.

    If the job stops between writes, each sink is responsible for handling the replay idempotently.
    Mirrored file sinks also share the batch's statistics, slicing and shuffle.
    """

    def write(rows: DataFrame, batch_id: int = 0, **sink_kwargs: object) -> None:
        run_concurrently(
            rows.sparkSession,
            [partial(sink, rows, batch_id, **sink_kwargs) for sink in sinks],
        )

    def write_mirrors(rows: DataFrame, batch_id: int = 0, **stats: Any) -> None:
        write(rows, batch_id, batch=prepare_shared_batch(sinks, rows, batch_id, stats))

    return (
        with_materialized_batch(write_mirrors, sinks[0].figures)
        if are_mirror_sinks(sinks)
        else with_materialized_batch(write)
    )


def through(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Return a sink that applies ``transform``, such as a custom encoding, before writing to ``sink``."""
    return lambda rows, batch_id=0: sink(transform(rows), batch_id)


def make_preview_sink(table: Table, monitor: Monitor) -> MetricsSink:
    """Return a sink that appends to ``table``, then reports the batch's record count and previews its first rows."""
    return MetricsSink(table, monitor, {"records": Metric(F.count("*"), sum)})


def get_quarantine_table(spark: SparkSession, output_path: str) -> Table:
    """Return the table of rejected rows, stored in a subdirectory of ``output_path`` that is hidden from readers."""
    return Table(spark, f"{output_path.rstrip('/')}/_quarantine")


def quarantine_invalid_rows(
    rows: DataFrame, reason: Column, quarantine: Sink, batch_id: int = 0
) -> DataFrame:
    """Write rows with a non-null ``reason`` to ``quarantine``, tagged with that reason, and return the valid rows."""
    quarantine(rows.filter(reason.isNotNull()).withColumn("reason", reason), batch_id)
    return rows.filter(reason.isNull())


@dataclass(frozen=True)
class Metric:
    """A per-batch aggregate and the function that merges its values across batches, such as ``sum`` or ``min``."""

    aggregate: Column
    combine: Callable[[list], Any]


@dataclass(frozen=True)
class MetricsSink:
    """A sink that appends rows unchanged to ``table`` and collects metrics in the same pass.

    Cumulative metrics are committed with the rows, so a restart neither loses nor double-counts them.
    """

    table: Table
    monitor: Monitor
    figures: Mapping[str, Metric]

    @property
    def totals(self) -> dict[str, Any]:
        """The cumulative value of each metric, or None where no batch has produced a value."""
        return self.table.notes.get("figures", dict.fromkeys(self.figures))

    def __call__(self, rows: DataFrame, batch_id: int = 0) -> None:
        if self.table.has_batch(batch_id):
            return
        observed_df, observation = attach_observation(
            rows, **{name: metric.aggregate for name, metric in self.figures.items()}
        )
        staged_dirs = self.table.stage(observed_df)
        batch_metrics = observation.get
        totals = {}
        for name, metric in self.figures.items():
            non_null_values = [
                value
                for value in (self.totals[name], batch_metrics[name])
                if value is not None
            ]
            totals[name] = metric.combine(non_null_values) if non_null_values else None
        self.table.commit(
            self.table.folders + staged_dirs, batch_id=batch_id, figures=totals
        )
        self.monitor.progress(batch_id, **batch_metrics)
        self.monitor.preview(self.table.read(staged_dirs))
