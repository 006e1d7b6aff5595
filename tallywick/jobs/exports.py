"""Avro export jobs. Rows that violate the schema go to the output's quarantine table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.formats import AvroFormat
from tallywick.functions.buckets import COMMITTED_PREFIX, HOUR_PATTERN, time_bucket
from tallywick.functions.columns import ColumnOrName
from tallywick.functions.times import event_time
from tallywick.sinks.files import DEFAULT_FILE_BYTES, BatchManifest, FileSink
from tallywick.sinks.routing import get_quarantine_table, quarantine_invalid_rows


def write_avro(rows: DataFrame, output: str, avro: AvroFormat = AvroFormat()) -> None:
    """Write ``rows`` to the new directory ``output``, keeping their partitioning to avoid a shuffle."""
    avro.save(rows.sparkSession, rows.select(*avro.columns(rows)).write, output)


def export_avro(rows: DataFrame, output: str, avro: AvroFormat = AvroFormat()) -> None:
    """Write ``rows`` with ``write_avro``, quarantining those with nulls in non-nullable fields."""
    avro.check(rows)
    reason = _describe_null_violations(avro)
    write_avro(rows.filter(reason.isNull()), output, avro)
    quarantine_invalid_rows(
        rows, reason, get_quarantine_table(rows.sparkSession, output)
    )


def export_avro_by_time(
    rows: DataFrame,
    output: str,
    order: Sequence[ColumnOrName],
    avro: AvroFormat = AvroFormat(),
    *,
    time: ColumnOrName = "time",
    pattern: str = HOUR_PATTERN,
    prefix: str = COMMITTED_PREFIX,
    suffix: str | None = None,
    max_file_bytes: int = DEFAULT_FILE_BYTES,
    batch_id: int = 0,
) -> BatchManifest:
    """Write ``rows`` partitioned by event time and sorted by ``order`` within each partition."""
    avro.check(rows)
    event_ts = event_time(rows, time)
    sink = FileSink(
        output,
        avro,
        order,
        time_bucket(event_ts, pattern),
        max_file_bytes,
        prefix=prefix,
        suffix=suffix,
    )
    reason = F.coalesce(
        _describe_null_violations(avro), F.when(event_ts.isNull(), "time out of range")
    )
    return sink.write_valid(
        rows, reason, get_quarantine_table(rows.sparkSession, output), batch_id
    )


def _describe_null_violations(avro: AvroFormat) -> Column:
    """Text such as ``null in word, dt``, or null for a row that the schema allows."""
    null_fields = F.concat_ws(
        ", ", *(F.when(F.col(name).isNull(), name) for name in avro.required_fields)
    )
    return F.when(null_fields != "", F.concat(F.lit("null in "), null_fields))
