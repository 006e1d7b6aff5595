"""Apply user-defined Python functions to batch and streaming DataFrames using Arrow batches."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tallywick.functions.columns import ColumnOrName
from tallywick.session import get_shuffle_partitions

OUTPUT_BATCH_ROWS = 10_000


class WindowBounds(NamedTuple):
    """A window's start (inclusive) and end (exclusive), in epoch seconds."""

    start: int
    end: int


@dataclass(frozen=True)
class WindowFunction:
    """A user-defined ``function(key, bounds, records)`` that yields tuples matching ``schema``.

    ``records`` lazily yields ``(record, count)`` pairs, where each record is a named tuple of ``fields``.
    """

    function: Callable[
        [tuple, WindowBounds, Iterator[tuple[Any, int]]], Iterable[tuple]
    ]
    fields: Sequence[str]
    schema: str


def map_values(
    col: ColumnOrName, func: Callable[[Any], Any], result_type: str
) -> Column:
    """Apply ``func`` to each value of a column. Pass a struct to receive whole records as dicts.

    Null inputs return null without calling ``func``. ``func`` must be pure, because repeated
    scalar values within a batch are evaluated only once.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_elementwise(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if item is None else func(item) for item in _to_list(values)],
            arrow_type,
        )

    def apply(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return apply_elementwise(values)
        encoded = values.dictionary_encode()
        return apply_elementwise(encoded.dictionary).take(encoded.indices)

    return F.arrow_udf(apply, spark_type)(col)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func(*column_values)`` on each row and flatten the resulting tuples, which must match ``schema``."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (result for row in _to_rows(batches) for result in func(*row)), arrow_schema
        )

    return df.mapInArrow(map_partition, spark_schema)


def map_with_resource(
    df: DataFrame,
    setup: Callable[[TaskContext], Any],
    func: Callable[..., tuple],
    teardown: Callable[[Any], object],
    schema: str,
) -> DataFrame:
    """Map each row to one tuple matching ``schema``, using a per-task resource.

    Each task calls ``setup(task_context)`` once, then ``func(resource, *column_values)`` for
    each row, and finally ``teardown(resource)``, even if ``func`` raises.
    """
    spark_schema, arrow_schema = _parse_schemas(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resource = setup(TaskContext.get())
        try:
            yield from _to_record_batches(
                (func(resource, *row) for row in _to_rows(batches)), arrow_schema
            )
        finally:
            teardown(resource)

    return df.mapInArrow(map_partition, spark_schema)


def apply_per_window(
    counts_df: DataFrame, keys: Sequence[str], window_func: WindowFunction
) -> DataFrame:
    """Call ``window_func`` once per key and window, prefixing each output tuple with the keys and ``window_start``.

    ``counts_df`` contains ``window_start``, ``window_end``, the keys, the record fields and each
    record's ``total`` count, as returned by ``window_aggregate``. Duplicates are aggregated before
    the shuffle, so a hot window has only one row per distinct record. Windows are never held in
    memory in full.
    """
    bounds = F.unix_seconds("window_start").alias("_start"), F.unix_seconds(
        "window_end"
    ).alias("_end")
    group_keys = [*keys, "_start"]
    input_df = counts_df.select(*keys, *bounds, *window_func.fields, "total")
    output_schema = StructType(
        [*input_df.select(*group_keys).schema, *StructType.fromDDL(window_func.schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)
    field_offset = len(keys) + 2

    def process_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        make_record = namedtuple("Record", window_func.fields)._make
        for window_key, window_rows in groupby(
            _to_rows(batches), lambda row: row[:field_offset]
        ):
            records = (
                (make_record(row[field_offset:-1]), row[-1]) for row in window_rows
            )
            for result in window_func.function(
                window_key[:-2], WindowBounds(*window_key[-2:]), records
            ):
                yield window_key[:-1] + tuple(result)

    sorted_df = input_df.repartition(
        get_shuffle_partitions(counts_df.sparkSession), *group_keys
    ).sortWithinPartitions("_start", *keys)
    result_df = sorted_df.mapInArrow(
        lambda batches: _to_record_batches(process_windows(batches), arrow_schema),
        output_schema,
    )
    return result_df.withColumn(
        "_start", F.timestamp_seconds("_start")
    ).withColumnRenamed("_start", "window_start")


def _parse_schemas(ddl: str) -> tuple[StructType, pa.Schema]:
    schema = StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


def _to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(_to_list, batch.columns))


def _to_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path when it is lossless."""
    if pa.types.is_string(values.type) or (
        pa.types.is_integer(values.type) and values.null_count == 0
    ):
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, OUTPUT_BATCH_ROWS)):
        columns = zip(zip(*chunk, strict=True), schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(values, arrow_type) for values, arrow_type in columns],
            schema=schema,
        )
