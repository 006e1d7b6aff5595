"""Ordered per-key folds from an initial state."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallywick.functions.columns import ColumnOrName, sort_key
from tallywick.operators.custom import OUTPUT_BATCH_ROWS
from tallywick.operators.slices import SLICE, TURN, plan_slices
from tallywick.session import get_shuffle_partitions

# Maximum number of records per key held in memory at once.
CHUNK_RECORDS = 65_536


@dataclass(frozen=True)
class Fold:
    """A user-defined fold built from column expressions.

    ``record`` selects the fold's input from each row. ``step(state, record)`` returns the next state,
    which must have the same type as ``start``. ``combine(earlier, later)`` merges two consecutive
    records into one equivalent record, which lets multiple tasks fold a hot key in parallel.
    """

    record: Column
    start: Column
    step: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def reducing(
        cls,
        record: Column,
        record_type: str,
        combine: Callable[[Column, Column], Column],
    ) -> Fold:
        """Create a fold that reduces each key's records with ``combine``, starting from the first record."""

        def step(state: Column, next_record: Column) -> Column:
            return F.when(state.isNull(), next_record).otherwise(
                combine(state, next_record)
            )

        return cls(
            record.cast(record_type), F.lit(None).cast(record_type), step, combine
        )


@dataclass(frozen=True)
class PythonFold:
    """A fold defined in plain Python by a ``start`` value and a ``step(state, record)`` function.

    It is inherently sequential: each key's records stream through one task in a single ordered pass,
    keeping only the state (of type ``state_type``) in memory. Structs are represented as dicts.
    """

    record: Column
    start: Any
    step: Callable[[Any, Any], Any]
    state_type: str


def fold_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    fold: Fold | PythonFold,
    *,
    states: DataFrame | None = None,
    row_count: int | None = None,
    chunk_records: int = CHUNK_RECORDS,
) -> DataFrame:
    """Fold each key's records in order and return its final ``state``. Records are shuffled once.

    ``states`` holds the result for earlier records. Keys present in it resume from their saved state.
    """
    records_df = rows.withColumn("_record", fold.record)
    if isinstance(fold, PythonFold):
        return _fold_sequentially(records_df, keys, order, fold, states)
    return _update_states(
        _combine_slices(records_df, keys, order, fold, row_count, chunk_records),
        keys,
        fold,
        states,
    )


def _fold_sequentially(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    fold: PythonFold,
    states: DataFrame | None,
) -> DataFrame:
    key = F.struct(*keys).alias("key")
    saved_type = f"struct<state: {fold.state_type}>"
    input_df = df.select(
        key,
        "_record",
        F.lit(None).cast(saved_type).alias("saved"),
        sort_key(order).alias("place"),
    )
    if states is not None:
        input_df = input_df.unionByName(
            states.select(key, F.struct("state").alias("saved")),
            allowMissingColumns=True,
        )
    schema = input_df.select("key", "saved.state").schema
    initial_state = fold.start
    step = fold.step
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for group_key, rows in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("key"),
        ):
            state = deepcopy(initial_state)
            for row in rows:
                state = (
                    step(state, row["_record"])
                    if row["saved"] is None
                    else row["saved"]["state"]
                )
            results.append({"key": group_key, "state": state})
            if len(results) == OUTPUT_BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results = []
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    sorted_df = input_df.repartition(
        get_shuffle_partitions(df.sparkSession), "key"
    ).sortWithinPartitions("key", "place")
    return (
        sorted_df.drop("place")
        .mapInArrow(fold_partition, schema)
        .select("key.*", "state")
    )


def _combine_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    fold: Fold,
    row_count: int | None,
    chunk_records: int,
) -> DataFrame:
    """Reduce each slice of a key to one record, chunk by chunk, using a single shuffle."""
    slice_plan = plan_slices(df, keys, order, row_count=row_count)
    slice_keys = [TURN, *keys, SLICE]
    sliced_df = slice_plan.deal(slice_plan.assign(df))
    numbered_df = sliced_df.withColumn(
        "_place", F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*order))
    )
    records = F.col("_records")
    combined = F.aggregate(
        F.slice(records, 2, F.size(records)), records[0], fold.combine
    ).alias("_record")

    chunk_id = F.floor(F.col("_place") / chunk_records).alias("_chunk")
    chunks_df = numbered_df.groupBy(*slice_keys, chunk_id).agg(
        _collect_sorted_records()
    )
    reduced_chunks_df = chunks_df.select(
        *slice_keys, F.col("_chunk").alias("_place"), combined
    )
    slices_df = reduced_chunks_df.groupBy(*slice_keys).agg(_collect_sorted_records())
    return slices_df.select(*keys, F.col(SLICE).alias("_place"), combined)


def _update_states(
    df: DataFrame, keys: Sequence[str], fold: Fold, states: DataFrame | None
) -> DataFrame:
    """Fold a bounded number of records per key into that key's state."""
    if states is None:
        grouped_df = df.groupBy(*keys).agg(_collect_sorted_records())
        initial_state = fold.start
    else:
        # Wrap the state in a struct to distinguish a null state from a missing one.
        input_df = df.unionByName(
            states.select(*keys, F.struct("state").alias("_saved")),
            allowMissingColumns=True,
        )
        grouped_df = input_df.groupBy(*keys).agg(
            _collect_sorted_records(), F.any_value("_saved", True).alias("_saved")
        )
        initial_state = F.when(F.col("_saved").isNull(), fold.start).otherwise(
            F.col("_saved.state")
        )
    return grouped_df.select(
        *keys, F.aggregate("_records", initial_state, fold.step).alias("state")
    )


def _collect_sorted_records() -> Column:
    indexed_record = F.when(F.col("_place").isNotNull(), F.struct("_place", "_record"))
    return F.sort_array(F.collect_list(indexed_record))["_record"].alias("_records")
