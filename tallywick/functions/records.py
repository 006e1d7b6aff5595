"""Column expressions for formatting and parsing count records and estimating row sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tallywick.functions.columns import ColumnOrName, column

# Type names that prefix formatted records, as in WordCount(zuv,3).
COUNT_RECORD = "WordCount"
TIMED_COUNT_RECORD = "WordCountWithTime"

# Per-row overhead in a hash table: the null bitmap, the row length and the hash table entry.
_ROW_OVERHEAD_BYTES = 32

_COUNT_LINE_REGEX = rf"\A(?:{COUNT_RECORD})?\([a-z0-9_]+,\d{{1,18}}\)\z"
_TIMED_COUNT_LINE_REGEX = (
    rf"\A{TIMED_COUNT_RECORD}\([^,]*,\d{{1,9}},\d{{1,18}},[^,]*\)\z"
)


def format_record(*fields: ColumnOrName, name: str = "") -> Column:
    """Format fields as a string such as ``(zuv,3)``, or ``WordCount(zuv,3)`` if ``name`` is given."""
    field_strings = (
        F.coalesce(column(field).cast("string"), F.lit("null")) for field in fields
    )
    return F.concat(F.lit(f"{name}("), F.concat_ws(",", *field_strings), F.lit(")"))


def format_counts(
    words: ColumnOrName = "words", counts: ColumnOrName = "counts", *, name: str = ""
) -> Column:
    """Format parallel arrays of words and counts as one record per line, without a trailing newline."""
    return F.array_join(
        F.zip_with(
            words, counts, lambda word, count: format_record(word, count, name=name)
        ),
        "\n",
    )


def parse_count(line: ColumnOrName) -> Column:
    """Parse ``(zuv,3)`` or ``WordCount(zuv,3)`` into a ``(word, cnt)`` struct. Return null for malformed lines."""
    payload = F.substring_index(F.substring_index(line, "(", -1), ")", 1)
    record = F.struct(
        F.substring_index(payload, ",", 1).alias("word"),
        F.substring_index(payload, ",", -1).cast("long").alias("cnt"),
    )
    return F.when(column(line).rlike(_COUNT_LINE_REGEX), record)


def parse_timed_count(line: ColumnOrName) -> Column:
    """Parse a timed count into a ``(word, count, time, dt)`` struct. Return null for malformed lines."""
    payload_start = len(TIMED_COUNT_RECORD) + 2
    fields = F.split(
        F.substring(line, payload_start, F.length(line) - payload_start), ","
    )
    record = F.struct(
        fields[0].alias("word"),
        fields[1].cast("int").alias("count"),
        fields[2].cast("long").alias("time"),
        fields[3].alias("dt"),
    )
    return F.when(column(line).rlike(_TIMED_COUNT_LINE_REGEX), record)


def estimate_serialized_bytes(
    values: Sequence[ColumnOrName], schema: StructType
) -> Column:
    """Estimate the size in bytes of ``values``, typed by ``schema``, in a compact, uncompressed binary format."""
    size = F.lit(0).cast("long")
    for value, field in zip(map(column, values), schema):
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += F.coalesce(F.octet_length(F.to_json(value)), F.lit(1))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(value), F.lit(0)) + 1
        else:
            size += 4 if isinstance(field.dataType, IntegralType) else 8
    return size


def estimate_memory_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a row with ``schema`` in a join's hash table."""
    size = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(schema)).cast("long")
    for field in schema:
        value = F.col(f"`{field.name}`")
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size += F.coalesce(8 * F.array_size(value) + 16, F.lit(0))
        elif isinstance(data_type, (ArrayType, MapType, StructType)):
            size += F.coalesce(2 * F.octet_length(F.to_json(value)), F.lit(0))
        elif isinstance(data_type, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(value) + 7, F.lit(0))
    return size
