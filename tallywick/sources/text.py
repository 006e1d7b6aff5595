"""Read text files as DataFrames of numbered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.buckets import input_file_path
from tallywick.functions.text import strip_trailing_cr
from tallywick.operators.tokens import explode_lines
from tallywick.session import limit_listing_parallelism
from tallywick.sources.positions import with_row_number, position_in_file
from tallywick.sources.tables import BatchLimit, coalesce_small_files, stream_files
from tallywick.storage import glob_escape
from tallywick.workspace import broadcast_if_small

WHOLE_FILE_BYTES = 8 * 1024 * 1024

BYTE_ORDER_MARK = "\ufeff"

_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    *,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Recursively read the UTF-8 files at ``path`` into ``file_path``, ``line_no`` (1-based) and ``line``.

    Lines are split on LF, and one preceding CR is stripped. Other CRs are preserved, as is a byte order
    mark (BOM) unless the file is compressed. Small files are read whole and split without a shuffle.
    Files larger than ``whole_file_bytes`` are split across tasks, with identical results.
    """
    is_compressed = _is_compressed()
    is_small = _is_small(whole_file_bytes)
    file_path = input_file_path().alias("file_path")
    with limit_listing_parallelism(spark):
        binary_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
        text_df = spark.read.schema("line string").text(
            path, lineSep="\n", recursiveFileLookup=True
        )
    small_files = coalesce_small_files(
        binary_df.filter(is_small).select(file_path, F.col("content").cast("string")),
        binary_df,
    )
    lines = explode_lines(small_files, "content", ["file_path"]).drop("ended")
    file_size = F.when(~is_compressed, F.col("_metadata.file_size")).alias("size")
    large_file_lines = text_df.filter(~is_small).select(file_path, file_size, "line")
    if not large_file_lines.isEmpty():
        lines = lines.unionByName(
            _restore_byte_order_marks(
                with_row_number(large_file_lines, ["file_path"], into="line_no")
            )
        )
    return lines.withColumn("line", strip_trailing_cr("line"))


def stream_new_files(
    spark: SparkSession, path: str, limit: BatchLimit = BatchLimit()
) -> DataFrame:
    """Stream the ``file_path`` of each new file. Use ``lines_of`` to read the lines of a micro-batch.

    Small files include their ``content``, which avoids a second lookup per file.
    """
    files = stream_files(
        spark, path, _FILE_SCHEMA, "binaryFile", limit=limit, recursiveFileLookup=True
    )
    file_path = input_file_path().alias("file_path")
    is_small = _is_small(WHOLE_FILE_BYTES)
    small_files = files.filter(is_small).select(
        file_path, F.col("content").cast("string")
    )
    return small_files.unionByName(
        files.filter(~is_small).select(file_path), allowMissingColumns=True
    )


def lines_of(files: DataFrame) -> DataFrame:
    """Read a ``stream_new_files`` batch like ``read_lines``. Only paths of large or compressed files are collected."""
    lines = explode_lines(
        files.dropna(subset="content"), "content", ["file_path"]
    ).drop("ended")
    lines = lines.withColumn("line", strip_trailing_cr("line"))
    unread_paths = [
        glob_escape(path)
        for (path,) in files.filter(F.isnull("content")).select("file_path").collect()
    ]
    return (
        lines.unionByName(read_lines(files.sparkSession, unread_paths))
        if unread_paths
        else lines
    )


def stream_lines_for_words(
    spark: SparkSession, path: str, limit: BatchLimit = BatchLimit()
) -> DataFrame:
    """Stream text files of any size as ``file_path``, ``ingested_at``, ``place`` and ``line``.

    Unlike ``lines_of``, this returns a streaming DataFrame, so it can feed Spark's stateful operators.
    There are no line numbers; ``place`` is a sort key within each file. BOMs are dropped, since they are
    never part of a word. ``ingested_at`` is the file's modification time, so replays are deterministic.
    """
    options = {"limit": limit, "lineSep": "\n", "recursiveFileLookup": True}
    return stream_files(spark, path, "value string", "text", **options).select(
        input_file_path().alias("file_path"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
        position_in_file().alias("place"),
        strip_trailing_cr("value").alias("line"),
    )


def _is_compressed() -> Column:
    return F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)


def _is_small(whole_file_bytes: int) -> Column:
    return (
        F.col("_metadata.file_size")
        <= max(whole_file_bytes, len(BYTE_ORDER_MARK.encode()))
    ) & ~_is_compressed()


def _restore_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Restore the BOMs that Spark's line reader strips. A file had one if it is larger than its lines plus LFs."""
    bom_flags = lines.groupBy("file_path").agg(
        (F.max("size") > F.sum(F.octet_length("line") + 1)).alias("is_marked")
    )
    flagged_lines = lines.join(
        broadcast_if_small(bom_flags.filter("is_marked")), "file_path", "left"
    )
    bom_prefix = F.when(
        F.col("is_marked") & (F.col("line_no") == 1), BYTE_ORDER_MARK
    ).otherwise("")
    return flagged_lines.select(
        "file_path", "line_no", F.concat(bom_prefix, "line").alias("line")
    )
