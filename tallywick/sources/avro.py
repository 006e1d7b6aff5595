"""Read and validate directory trees of potentially corrupt Avro files.

Regardless of how Spark splits a file, only the records before its first truncated or unreadable
block are returned. Spark decodes the records, and the file's block framing determines which
of them are valid.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywick.formats import TIMED_COUNT_SCHEMA, AvroFormat
from tallywick.functions.buckets import (
    COMMITTED_PREFIX,
    bucket_from_path,
    is_committed_in_hour,
    input_file_path,
)
from tallywick.operators.custom import flat_map
from tallywick.session import limit_listing_parallelism, disable_parallel_listing
from tallywick.sources.buckets import list_buckets_between
from tallywick.sources.files import (
    join_on_file_path,
    list_files,
    relative_path,
    scan_files,
)
from tallywick.sources.tables import coalesce_small_files
from tallywick.storage import glob_escape
from tallywick.workspace import (
    MaterializedFrame,
    broadcast_if_small,
    materialize,
    store,
)

AVRO_MAGIC = b"Obj\x01"
SYNC_MARKER_BYTES = 16

# Up to this many files, looking up each path is faster than listing the parent directories.
FILE_COUNT_THRESHOLD = 32

_LAYOUT_SCHEMA = (
    "file_path string, size bigint, codec string, blocks array<struct<start: bigint, through: bigint>>, "
    "records bigint, payload_bytes bigint, problem string"
)


class AvroLayout(NamedTuple):
    """Metadata parsed from an Avro file's header and block framing, covering complete blocks only.

    Each entry in ``blocks`` holds the offset of the preceding sync marker and the cumulative record
    count up to and including that block.
    """

    codec: str | None
    blocks: list[tuple[int, int]]
    records: int
    payload_bytes: int
    problem: str | None


class AvroTree(NamedTuple):
    """Materialized ``records`` and a report of their source ``files``, with ``records_read`` and any ``problem``.

    Each record has its relative ``file_path``, its ``bucket``, the reader schema's fields (resolved
    by name) and a unique ``record_no`` that distinguishes duplicates.
    """

    records: DataFrame
    files: DataFrame

    @property
    def damaged(self) -> DataFrame:
        return self.files.dropna(subset="problem")


class _FileSelection(NamedTuple):
    """Whole ``folders``, individual ``files``, and files in ``grown`` folders newer than ``after`` (epoch millis)."""

    folders: Sequence[str] = ()
    files: Sequence[str] = ()
    grown: Sequence[str] = ()
    after: int | None = None

    def scan(
        self,
        spark: SparkSession,
        read: Callable[[Sequence[str], int | None], DataFrame],
    ) -> DataFrame:
        """Call ``read`` on each group of paths and union the results.

        Only individual files use parallel listing, because each one needs its own file system call.
        """
        with disable_parallel_listing(spark):
            scans = [
                read(paths, after)
                for paths, after in ((self.folders, None), (self.grown, self.after))
                if paths
            ]
        if self.files or not scans:
            scans.append(read(self.files, None))
        return reduce(DataFrame.union, scans)


def read_avro_tree(
    spark: SparkSession,
    root: str,
    schema: str = TIMED_COUNT_SCHEMA,
    *,
    hours: tuple[str, str] | None = None,
) -> AvroTree:
    """Read the committed Avro files in the hourly buckets under ``root``.

    ``hours`` is an optional inclusive range of buckets. Files outside it are neither listed nor opened.
    """
    folders = [""] if hours is None else list_buckets_between(spark, root, *hours)
    listing = list_files(spark, root, folders).filter(is_committed_in_hour("file_path"))
    return _read_and_verify(listing, root, _FileSelection(folders), schema)


def read_avro_files(
    listing: DataFrame, root: str, schema: str = TIMED_COUNT_SCHEMA
) -> AvroTree:
    """Read only the committed Avro files under ``root`` that appear in ``listing``.

    A bucket with no other committed files is read in full. In the remaining buckets, files newer
    than every unlisted file are selected by modification time. Only the remaining paths are
    collected to the driver and looked up individually.
    """
    buckets = _collect_buckets(listing)
    committed_files = list_files(listing.sparkSession, root, sorted(buckets)).filter(
        is_committed_in_hour("file_path")
    )
    unlisted_files = join_on_file_path(committed_files, listing, "anti")
    partial_buckets = _collect_buckets(unlisted_files)
    if not partial_buckets:
        return _read_and_verify(listing, root, _FileSelection(sorted(buckets)), schema)
    in_partial_bucket = bucket_from_path("file_path").isin(sorted(partial_buckets))
    lookup_files = listing.filter(in_partial_bucket)
    updated_buckets = set()
    cutoff_ms = None
    if lookup_files.count() > FILE_COUNT_THRESHOLD:
        cutoff_ms = unlisted_files.agg(F.max(F.unix_millis("modified_at"))).first()[0]
        newer_files = committed_files.filter(
            in_partial_bucket & _is_modified_after("modified_at", cutoff_ms)
        )
        lookup_files = join_on_file_path(lookup_files, newer_files, "anti")
        updated_buckets = _collect_buckets(newer_files)
    return _read_and_verify(
        listing,
        root,
        _FileSelection(
            sorted(buckets - partial_buckets),
            _collect_file_paths(lookup_files),
            sorted(updated_buckets),
            cutoff_ms,
        ),
        schema,
    )


def read_avro_layouts(files: DataFrame) -> DataFrame:
    """Parse each file's ``body`` and return its ``file_path``, ``size`` and ``AvroLayout`` fields."""

    def parse_layout(file_path: str, body: bytes) -> Iterator[tuple]:
        yield file_path, len(body), *read_layout(io.BytesIO(body), len(body))

    return flat_map(files.select("file_path", "body"), parse_layout, _LAYOUT_SCHEMA)


def read_layout(file: BinaryIO, size: int) -> AvroLayout:
    """Parse the header and block framing of an Avro file without decoding its records."""
    if file.read(len(AVRO_MAGIC)) != AVRO_MAGIC:
        return AvroLayout(None, [], 0, 0, "not Avro" if size else "empty")

    def read_length() -> int:
        length = _read_long(file)
        if not 0 <= length <= size - file.tell():
            raise EOFError
        return length

    codec = None
    blocks = []
    record_count = 0
    payload_bytes = 0
    try:
        metadata = {}
        while entry_count := _read_long(file):
            if entry_count < 0:
                read_length()
            metadata.update(
                (file.read(read_length()), file.read(read_length()))
                for _ in range(abs(entry_count))
            )
        sync_marker = file.read(SYNC_MARKER_BYTES)
        if len(sync_marker) < SYNC_MARKER_BYTES:
            raise EOFError
        header_codec = metadata.get(b"avro.codec", b"null").decode(errors="replace")
        codec = "uncompressed" if header_codec == "null" else header_codec
        while file.tell() < size:
            start, block_records, block_bytes = (
                file.tell() - SYNC_MARKER_BYTES,
                _read_long(file),
                read_length(),
            )
            file.seek(block_bytes, io.SEEK_CUR)
            if (
                file.read(SYNC_MARKER_BYTES) != sync_marker
                or not 0 <= block_records < 1 << 31
            ):
                raise EOFError
            record_count, payload_bytes = (
                record_count + block_records,
                payload_bytes + block_bytes,
            )
            blocks.append((start, record_count))
    except EOFError:
        return AvroLayout(
            codec,
            blocks,
            record_count,
            payload_bytes,
            "broken header" if codec is None else "broken block",
        )
    return AvroLayout(codec, blocks, record_count, payload_bytes, None)


def _read_and_verify(
    listing: DataFrame, root: str, selection: _FileSelection, schema: str
) -> AvroTree:
    """Read the selected files and validate their record counts.

    Spark ignores transient read errors just as it ignores corruption, so files with missing records
    are read again and must return the same count.
    """
    spark = listing.sparkSession
    records, file_stats = _decode(spark, root, selection, schema)
    if file_stats.figures["short"]:
        incomplete_files = file_stats.rows.filter(_has_missing_records()).select(
            "file_path", "records_read"
        )
        _, retry_stats = _decode(
            spark,
            root,
            _FileSelection(files=_collect_file_paths(incomplete_files)),
            schema,
        )
        if mismatch := incomplete_files.subtract(
            retry_stats.rows.select(incomplete_files.columns)
        ).first():
            raise OSError(
                f"two reads of {root}/{mismatch.file_path} gave different records; try again"
            )
    if file_stats.figures["overread"]:
        splits = file_stats.rows.filter(_has_excess_records()).select(
            "*", F.inline("splits")
        )
        end_record_no = (
            F.col("first_no") + F.col("records_read") - F.col("before")
        ).alias("_end")
        split_bounds = broadcast_if_small(
            splits.select("file_path", "_split", end_record_no)
        )
        records = records.join(split_bounds, ["file_path", "_split"], "left").filter(
            "_end IS NULL OR record_no < _end"
        )
    late_files = join_on_file_path(file_stats.rows.select("file_path"), listing, "anti")
    if not late_files.isEmpty():
        records = records.join(broadcast_if_small(late_files), "file_path", "anti")
    listed_stats = join_on_file_path(
        listing.select("file_path"), file_stats.rows, "left"
    ).fillna(0, "records_read")
    problem = F.coalesce(
        "problem",
        F.when(F.isnull("records"), "empty").when(
            _has_missing_records(), "records not decoded"
        ),
    )
    report = listed_stats.select("file_path", problem.alias("problem"), "records_read")
    return AvroTree(records.drop("_split", "_end"), report)


def _decode(
    spark: SparkSession, root: str, selection: _FileSelection, schema: str
) -> tuple[DataFrame, MaterializedFrame]:
    """Return all decoded records, and per-file counts of decoded (``scanned``) and valid (``records_read``) records.

    A split stops at corrupt data, but the next split is decoded independently. Records are therefore
    contiguous only up to the first split preceded by fewer decoded records than the block framing declares.
    """
    committed_glob = f"{COMMITTED_PREFIX}*"
    file_path = F.substring_index(input_file_path(), "/", -5)
    split_start = F.col("_metadata.file_block_start").alias("_split")

    def read_records(relative_paths: Sequence[str], cutoff_ms: int | None) -> DataFrame:
        paths = [glob_escape(f"{root.rstrip('/')}/{path}") for path in relative_paths]
        with limit_listing_parallelism(spark):
            scan = AvroFormat(schema).load(
                spark,
                paths,
                recursiveFileLookup=True,
                pathGlobFilter=committed_glob,
                ignoreCorruptFiles=True,
            )
        is_new = _is_modified_after("_metadata.file_modification_time", cutoff_ms)
        filtered = scan.filter(
            is_committed_in_hour(relative_path(spark, root)) & is_new
        )
        with_metadata = filtered.select(
            file_path.alias("file_path"),
            bucket_from_path(file_path).alias("bucket"),
            split_start,
            "*",
        )
        return coalesce_small_files(with_metadata, scan)

    def read_binary_files(
        relative_paths: Sequence[str], cutoff_ms: int | None
    ) -> DataFrame:
        predicate = is_committed_in_hour("file_path") & _is_modified_after(
            "modified_at", cutoff_ms
        )
        return scan_files(
            spark, root, relative_paths, predicate, pathGlobFilter=committed_glob
        )

    records = materialize(
        selection.scan(spark, read_records).withColumn(
            "record_no", F.monotonically_increasing_id()
        )
    )

    agg_exprs = F.count("*").alias("rows"), F.min("record_no").alias("first_no")
    split_counts = records.groupBy("file_path", "_split").agg(*agg_exprs)
    rows_before = F.sum("rows").over(
        Window.partitionBy("file_path").orderBy("_split")
    ) - F.col("rows")
    splits = F.sort_array(
        F.collect_list(F.struct("_split", "before", "first_no"))
    ).alias("splits")
    scan_stats = (
        split_counts.withColumn("before", rows_before)
        .groupBy("file_path")
        .agg(splits, F.sum("rows").alias("scanned"))
    )
    layouts = read_avro_layouts(selection.scan(spark, read_binary_files))

    def has_gap_before(split: Column) -> Column:
        return split["before"] != _count_block_records(
            F.filter("blocks", lambda block: block["start"] < split["_split"])
        )

    contiguous_count = F.coalesce(
        F.get(F.filter("splits", has_gap_before), 0)["before"], "scanned", F.lit(0)
    )
    valid_counts = F.transform(
        F.array(contiguous_count),
        lambda limit: _count_block_records(
            F.filter("blocks", lambda block: block["through"] <= limit)
        ),
    )
    file_stats = (
        join_on_file_path(layouts, scan_stats, "left")
        .withColumn("records_read", valid_counts[0])
        .drop("blocks")
    )
    return records, store(
        file_stats,
        short=F.count_if(_has_missing_records()),
        overread=F.count_if(_has_excess_records()),
    )


def _is_modified_after(timestamp_col: str, cutoff_ms: int | None) -> Column:
    return (
        F.lit(True) if cutoff_ms is None else F.unix_millis(timestamp_col) > cutoff_ms
    )


def _has_missing_records() -> Column:
    return F.col("records_read") < F.col("records")


def _has_excess_records() -> Column:
    return F.col("records_read") < F.col("scanned")


def _count_block_records(leading_blocks: Column) -> Column:
    return F.coalesce(F.array_max(leading_blocks["through"]), F.lit(0))


def _collect_file_paths(files: DataFrame) -> list[str]:
    return files.select("file_path").toArrow()["file_path"].to_pylist()


def _collect_buckets(files: DataFrame) -> set[str]:
    return {
        bucket
        for (bucket,) in files.select(bucket_from_path("file_path"))
        .distinct()
        .collect()
    }


def _read_long(file: BinaryIO) -> int:
    """Read an Avro long, a zigzag-encoded varint of up to ten bytes."""
    zigzag = 0
    for shift in range(0, 70, 7):
        byte = file.read(1)
        if not byte:
            break
        zigzag |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise EOFError
