"""Readers for data partitioned into bucket directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywick.formats import FileFormat
from tallywick.functions.buckets import bucket_from_path, input_file_path
from tallywick.operators.running import running_total
from tallywick.session import limit_listing_parallelism
from tallywick.sources.positions import with_row_number
from tallywick.storage import Folder
from tallywick.workspace import broadcast_if_small

# Maximum key length allowed by object stores.
MAX_PATH_BYTES = 1024


def read_buckets(
    spark: SparkSession, root: str, file_format: FileFormat, depth: int = 4
) -> DataFrame:
    """Read the records under ``root``, adding a ``bucket`` column from each file's ``depth`` parent directories."""
    with limit_listing_parallelism(spark):
        records = file_format.load(spark, root, recursiveFileLookup=True)
    return records.select(
        bucket_from_path(input_file_path(), depth).alias("bucket"), "*"
    )


def read_buckets_in_order(
    spark: SparkSession, root: str, file_format: FileFormat, depth: int = 4
) -> DataFrame:
    """Read like ``read_buckets``, adding each record's 0-based ``pos`` in its bucket, with files ordered by name.

    Intended for files of bounded size, such as sink output. Each file is numbered by a single task
    and offset by the row count of the preceding files, which avoids materializing the records.
    """
    records = read_buckets(spark, root, file_format, depth)
    with_metadata = records.withColumn("_file", F.col("_metadata.file_name"))
    row_counts = with_metadata.groupBy("bucket", "_file").agg(
        F.count("*").alias("_rows")
    )
    file_count = len(records._jdf.inputFiles())
    cumulative = running_total(
        row_counts,
        ["bucket"],
        ["_file"],
        "_rows",
        into="_through",
        row_count=file_count,
    )
    offsets = cumulative.select(
        "bucket", "_file", (F.col("_through") - F.col("_rows") - 1).alias("_shift")
    )

    position_cols = {
        "_split": F.col("_metadata.file_block_start"),
        "_row": F.monotonically_increasing_id(),
    }
    file_row_number = F.row_number().over(
        Window.partitionBy("bucket", "_file").orderBy("_split", "_row")
    )
    numbered = with_metadata.withColumns(position_cols).withColumn(
        "_row", file_row_number
    )
    with_offsets = numbered.join(
        broadcast_if_small(offsets, file_count * MAX_PATH_BYTES), ["bucket", "_file"]
    )
    return with_offsets.select(
        "bucket", (F.col("_row") + F.col("_shift")).alias("pos"), *records.columns[1:]
    )


def read_in_order(spark: SparkSession, root: str, file_format: FileFormat) -> DataFrame:
    """Read the files in ``root``, adding a 1-based ``line_no`` across files in name order. Files may be any size."""
    records = file_format.load(spark, root)
    return with_row_number(records, [], into="line_no").select(
        "line_no", *records.columns
    )


def list_visible_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path`` and ``length`` of non-hidden files under ``root`` in parallel, without opening them."""
    with limit_listing_parallelism(spark):
        return spark.read.load(
            root, format="binaryFile", recursiveFileLookup=True
        ).select("path", "length")


def list_buckets_between(
    spark: SparkSession, root: str, first: str, last: str
) -> list[str]:
    """The existing buckets from ``first`` to ``last``, such as ``2024/12/31/12``.

    Bare folder names give Spark nothing to prune by. This descends only into the years, months and
    days that overlap the range, so the cost does not depend on the size of the rest of the tree.
    """
    folder = Folder(spark, root)
    lower_bound = first.split("/")
    upper_bound = last.split("/")
    if len(lower_bound) != len(upper_bound):
        raise ValueError(f"{first} and {last} are not buckets of the same layout")
    matches: list[list[str]] = [[]]
    for depth in range(1, len(lower_bound) + 1):
        children = (
            [*parent, name]
            for parent in matches
            for name in folder.names("/".join(parent))
        )
        matches = [
            path
            for path in children
            if lower_bound[:depth] <= path <= upper_bound[:depth]
        ]
    return ["/".join(path) for path in matches]
