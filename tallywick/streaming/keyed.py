"""Streaming operators that compute per-record results from non-expiring keyed state.

A stateful function would process all of a key's records in one task, and a plain aggregation emits
only one row per key per batch. These operators store just one total per key, using map-side
aggregation. Records depend only on the total before their batch, so the rest is a batch computation
that can split hot keys. Operators that emit every record keep their totals in a table alongside the
checkpoint, so records are scanned from the source and never cached. The others use Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName, column, sort_key, with_keys
from tallywick.functions.records import estimate_memory_bytes
from tallywick.operators.occurrences import text_size_aggregates, with_running_counts
from tallywick.operators.running import explode_ranges, running_total
from tallywick.operators.tokens import tokenize
from tallywick.sinks import Sink
from tallywick.sinks.routing import through
from tallywick.streaming.order import BatchOrderValidator
from tallywick.streaming.run import StreamRun
from tallywick.workspace import fits_broadcast, attach_observation

# Column names for a key's total before and after a batch.
TOTAL_BEFORE = "_before"
TOTAL_AFTER = "_after"

_INCREMENT = "_step"


def stream_running_total(
    stream: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[str],
    sink: Sink,
    run: StreamRun,
    *,
    value: ColumnOrName | None = None,
    into: str = "running_total",
) -> None:
    """Write every record to ``sink`` with its key's running total of ``value``, or a running count by default.

    Records are processed in batch order, then by ``order`` within a batch. Null values count as 0.
    """
    stream, keys = with_keys(stream, keys)
    increment = F.lit(1) if value is None else F.coalesce(column(value), F.lit(0))

    def write_batch(
        batch: DataFrame,
        batch_id: int,
        previous_totals: DataFrame | None,
        row_count: int,
    ) -> None:
        initial_totals = (
            None
            if previous_totals is None
            else previous_totals.withColumnRenamed(_INCREMENT, into)
        )
        sink(
            running_total(
                batch,
                keys,
                order,
                increment,
                into=into,
                openings=initial_totals,
                row_count=row_count,
            ),
            batch_id,
        )

    _foreach_batch_with_totals(
        stream,
        keys,
        order[0],
        lambda batch: batch.withColumn(_INCREMENT, increment.cast("long")),
        write_batch,
        run,
    )


def stream_running_counts(
    stream: DataFrame, text: str, order: Sequence[str], sink: Sink, run: StreamRun
) -> None:
    """Write every row to ``sink`` with the ``words`` in its ``text`` and their running ``counts`` across the stream."""

    def write_batch(
        batch: DataFrame,
        batch_id: int,
        previous_totals: DataFrame | None,
        _: int,
        **size_metrics: int,
    ) -> None:
        initial_totals = (
            None
            if previous_totals is None
            else previous_totals.withColumnRenamed(_INCREMENT, "total")
        )
        sink(
            with_running_counts(
                batch, text, order, openings=initial_totals, extent=size_metrics
            ),
            batch_id,
        )

    def tokenize_batch(batch: DataFrame) -> DataFrame:
        return tokenize(batch, text, [order[0], F.lit(1).alias(_INCREMENT)])

    _foreach_batch_with_totals(
        stream,
        ["word"],
        order[0],
        tokenize_batch,
        write_batch,
        run,
        **text_size_aggregates(text),
    )


def stream_count_ranges(
    stream: DataFrame, keys: Sequence[str], sink: Sink, run: StreamRun
) -> None:
    """Write each key in a batch to ``sink`` with its cumulative counts, ``TOTAL_BEFORE`` and ``TOTAL_AFTER``."""

    def compute_ranges(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(
            _total_before().alias(TOTAL_BEFORE), F.max(TOTAL_AFTER).alias(TOTAL_AFTER)
        )

    run.process_stateful(
        _stream_records_and_totals(stream.select(*keys), keys, F.lit(1)),
        sink,
        summarise=compute_ranges,
    )


def stream_occurrence_numbers(
    stream: DataFrame,
    keys: Sequence[str],
    sink: Sink,
    run: StreamRun,
    *,
    into: str = "running_count",
) -> None:
    """Write one row per record to ``sink``, containing only its keys and their running count.

    Output rows are not tied to specific input records, so no order columns or sort are needed.
    """
    stream_count_ranges(
        stream,
        keys,
        through(
            lambda ranges: explode_ranges(ranges, TOTAL_BEFORE, TOTAL_AFTER, into=into),
            sink,
        ),
        run,
    )


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sink: Sink,
    run: StreamRun,
) -> None:
    """Write the first record for each key to ``sink``, with the number of dropped duplicates in ``repeats``.

    Each output batch has one row per key in the batch. ``first`` holds the record as a struct, or null if
    the key appeared in an earlier batch. Records with a null in any key column are never duplicates.
    Unlike ``dropDuplicates``, this uses ``order`` to choose which record to keep within a batch.
    """
    has_complete_key = reduce(and_, (F.col(key).isNotNull() for key in keys))
    # Records with a null key column have no state; their unique sort key puts each in its own group.
    null_key_group = F.when(~has_complete_key, sort_key(order))
    is_new = F.coalesce(_total_before(), F.lit(0)) == 0
    first_record = F.min_by(
        F.struct(*stream.columns),
        F.when(F.col(_INCREMENT).isNotNull(), sort_key(order)),
    )
    agg_exprs = F.when(is_new, first_record).alias("first"), (
        F.sum(_INCREMENT) - is_new.cast("long")
    ).alias("repeats")

    def deduplicate_batch(batch: DataFrame) -> DataFrame:
        return (
            batch.groupBy(*keys, null_key_group)
            .agg(*agg_exprs)
            .select("first", "repeats")
        )

    run.process_stateful(
        _stream_records_and_totals(stream, keys, F.lit(1), tracked=has_complete_key),
        sink,
        summarise=deduplicate_batch,
    )


def extract_first_records(batch: DataFrame) -> DataFrame:
    """Extract the deduplicated records from a ``deduplicate_stream`` output batch."""
    return batch.filter(F.col("first").isNotNull()).select("first.*")


def _foreach_batch_with_totals(
    stream: DataFrame,
    keys: Sequence[str],
    clock: str,
    get_increments: Callable[[DataFrame], DataFrame],
    write_batch: Callable[..., None],
    run: StreamRun,
    **figures: Column,
) -> None:
    """Call ``write_batch`` with each batch, its ID, its keys' previous ``_INCREMENT`` totals and its increment count.

    The pass that sums the increments also computes the ``figures`` aggregates over the batch's rows.
    Their values are passed to ``write_batch`` as keyword arguments, unless the batch has no increments.

    The batch's own totals are committed last, so an interrupted batch is replayed with the same output.
    """
    totals = run.keyed_state(stream.sparkSession, "totals", keys, F.sum)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if totals.changes.has_batch(batch_id):
            return
        validator = BatchOrderValidator(batch, clock, totals.changes, run)
        stats_exprs = (
            F.count("*").alias("_steps"),
            F.min(clock).alias("_first"),
            F.max(clock).alias("_last"),
        )
        observed_batch, batch_observation = (
            attach_observation(batch, **figures) if figures else (batch, None)
        )
        batch_totals = (
            get_increments(observed_batch)
            .groupBy(*keys)
            .agg(F.sum(_INCREMENT).alias(_INCREMENT), *stats_exprs)
        )
        key_bytes = F.sum(estimate_memory_bytes(batch_totals.select(*keys).schema))
        observed_totals, totals_observation = attach_observation(
            batch_totals,
            steps=F.sum("_steps"),
            size=key_bytes,
            **validator.figures("_first", "_last"),
        )
        staged = totals.stage(observed_totals.select(*keys, _INCREMENT))
        metrics = totals_observation.get
        metadata = validator.notes(metrics)
        batch_keys = totals.changes.read(staged).select(*keys)
        if fits_broadcast(batch.sparkSession, metrics["size"] or 0):
            batch_keys = F.broadcast(batch_keys)
        # AQE prunes the plan below an empty shuffle, including any observations in it.
        extra_metrics = batch_observation.get if figures and metrics["steps"] else {}
        write_batch(
            batch,
            batch_id,
            totals.look_up(batch_keys),
            metrics["steps"] or 0,
            **extra_metrics,
        )
        totals.commit(staged, batch_id=batch_id, **metadata)

    run.process(stream, process_batch)


def _stream_records_and_totals(
    stream: DataFrame,
    keys: Sequence[str],
    increment: Column,
    tracked: Column | None = None,
) -> DataFrame:
    """Union each batch's records (with ``_INCREMENT``) and one ``TOTAL_AFTER`` row per updated key."""
    records = stream.withColumn(_INCREMENT, increment.cast("long"))
    tracked_records = records if tracked is None else records.filter(tracked)
    return records.unionByName(
        tracked_records.groupBy(*keys).agg(F.sum(_INCREMENT).alias(TOTAL_AFTER)),
        allowMissingColumns=True,
    )


def _total_before() -> Column:
    return F.max(TOTAL_AFTER) - F.sum(_INCREMENT)
