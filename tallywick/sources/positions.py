"""Capture each record's position in its source file as columns, since DataFrames are unordered."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.operators.running import running_total
from tallywick.workspace import broadcast_if_small, checkpoint_with_metrics, materialize

ROW_ID_COLUMNS = ("source_file_hash", "source_row")


def with_row_id(scan: DataFrame) -> DataFrame:
    """Add ``ROW_ID_COLUMNS`` to a Parquet scan to uniquely identify each row, including duplicates.

    Using them as the final sort keys lets a large group of duplicates be range-partitioned like any other rows.
    """
    row_id_exprs = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    return scan.withColumns(dict(zip(ROW_ID_COLUMNS, row_id_exprs)))


def position_in_file() -> Column:
    """Return a sort key that increases with a row's position in its file, in batch or streaming queries.

    Streaming does not support ``monotonically_increasing_id``, so each task numbers its rows in Python.
    """

    def count_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for batch in batches:
            yield pa.array(np.arange(offset, offset + len(batch)))
            offset += len(batch)

    split_start = F.col("_metadata.file_block_start")
    return F.struct(
        split_start.alias("split"),
        F.arrow_udf(count_rows, "bigint")
        .asNondeterministic()(split_start)
        .alias("row"),
    )


def with_row_number(
    scan: DataFrame, group_cols: Sequence[str], *, into: str
) -> DataFrame:
    """Add a 1-based row number per group to a file scan, ordered by file name and then position in the file.

    Files may be any size. Rows are numbered within each split and joined to a table of per-split
    offsets, which avoids sorting them. The scan is materialized first, because a second scan may
    use different split boundaries.
    """
    split_keys = [*group_cols, "_file", "_split"]
    with_metadata = materialize(
        scan.select(
            "*",
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    splits = checkpoint_with_metrics(
        with_metadata.groupBy(*split_keys).agg(
            F.count("*").alias("rows"), F.min("_row").alias("first_row")
        )
    )
    cumulative = running_total(
        splits.rows,
        group_cols,
        ["_file", "_split"],
        "rows",
        into="through",
        row_count=splits.count,
    )
    offsets = cumulative.select(
        *split_keys,
        (F.col("through") - F.col("rows") - F.col("first_row") + 1).alias("_shift"),
    )
    with_offsets = with_metadata.join(
        broadcast_if_small(offsets, splits.size), split_keys
    )
    return with_offsets.select(
        *scan.columns, (F.col("_row") + F.col("_shift")).alias(into)
    )
