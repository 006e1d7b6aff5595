"""A file sink that writes ordered, size-limited part files to bucket directories."""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, fields, is_dataclass, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.formats import FileFormat
from tallywick.functions.buckets import COMMITTED_PREFIX
from tallywick.functions.columns import ColumnOrName, column
from tallywick.functions.records import estimate_serialized_bytes
from tallywick.monitor import Monitor
from tallywick.operators.running import running_total
from tallywick.operators.slices import SLICE, plan_slices, choose_slice_count
from tallywick.session import get_current_stream_id, get_task_slots
from tallywick.sinks import Sink
from tallywick.sinks.table import Table
from tallywick.sources.buckets import list_visible_files
from tallywick.storage import Folder, glob_escape
from tallywick.workspace import attach_observation, reuse_shuffle

MIB = 1024 * 1024
DEFAULT_FILE_BYTES = 400 * MIB

# Target number of files per slice of a large bucket. Only the last file of a slice is undersized.
FILES_PER_SLICE = 4

# Target sort size per task. Each record costs its serialized size plus its bucket, sort keys and row header.
TASK_SORT_BYTES = 64 * MIB
SORT_BYTES_PER_RECORD = 128

# Cap on the slices created below the target sort size to use idle task slots, regardless of cluster size.
MAX_SMALL_SLICES = 32

MAX_RENAME_THREADS = 128
FILES_PER_RENAME_THREAD = 16

_BUCKET = "_bucket"
_PART = "_part"
_TARGET = "bucket_part"
_WRITER_FILE = "_commits/writer.json"


@dataclass(frozen=True)
class BatchManifest:
    """Commit metadata for one batch. ``files`` maps each final path to its staging path.

    ``digest`` is an order-independent checksum of the records.
    """

    records: int
    record_bytes: int
    files: dict[str, str]
    digest: str | None = None


@dataclass(frozen=True)
class _Batch:
    """A batch's ``records`` and statistics, with sort columns (``order``), payload columns (``stored``) and row ``size``.

    ``parts`` holds the already partitioned records when several sinks share the batch.
    """

    records: DataFrame
    order: list[str]
    stored: list[str]
    size: Column
    count: int
    total_bytes: int
    digest: str
    parts: tuple[DataFrame, int] | None = None

    @property
    def sort_tasks(self) -> int:
        """The number of tasks needed to sort the records in bounded memory."""
        return math.ceil(
            (self.total_bytes + self.count * SORT_BYTES_PER_RECORD) / TASK_SORT_BYTES
        )


@dataclass(frozen=True)
class FileSink:
    """Writes batches as ``root/<bucket>/<prefix><series>part-<batch>-<number><suffix>``.

    ``bucket`` is a string expression in which slashes create subdirectories. If omitted, files are
    written directly to ``root``. Reading a directory's files in name order yields records sorted by
    batch and then by ``order``. ``order`` should be unique, since rows with equal sort keys go to the
    same task. With neither a bucket nor an order, rows keep their partitioning and are not shuffled.

    Files roll over at ``max_file_bytes``, measured before compression. A bucket that is too large for
    one task is split across several, each ending with an undersized file. ``fill_files`` adds a
    second shuffle so that only the last file in each directory is undersized.

    Rows with different values of the string expression ``series`` never share a file. ``counting``
    names a payload column and an end column that define an inclusive range. Each row is exploded into
    one record per value in that range, but only in the task that writes it.

    Each batch is staged, committed with a manifest under ``_commits`` and then renamed into place, so
    readers never see partial files and idle directories have no in-progress files. Replaying a committed
    batch only completes its pending renames. Published files are never overwritten. An error is raised
    if a batch ID is reused with different records, the output belongs to another stream, or a committed
    file is missing.

    The input is evaluated more than once; use ``routing.with_materialized_batch`` if it is expensive to compute.
    """

    root: str
    file_format: FileFormat
    order: Sequence[ColumnOrName] = ()
    bucket: ColumnOrName | None = None
    max_file_bytes: int = DEFAULT_FILE_BYTES
    fill_files: bool = False
    prefix: str = COMMITTED_PREFIX
    suffix: str | None = None
    series: ColumnOrName | None = None
    counting: tuple[str, str] | None = None
    monitor: Monitor | None = None

    def __post_init__(self) -> None:
        if self.max_file_bytes < 1:
            raise ValueError(
                f"the file size limit must be positive, not {self.max_file_bytes}"
            )
        if not self.order and (
            self.bucket is not None or self.series is not None or self.fill_files
        ):
            raise ValueError("dividing rows into buckets or full files needs an order")
        if self.prefix.startswith(("_", ".")) or "/" in self.prefix + (
            self.suffix or ""
        ):
            raise ValueError(
                "the prefix and suffix must give a plain, visible file name"
            )

    def as_single_file(self) -> FileSink:
        """Return a copy of this sink that writes one file per directory and batch, each from a single task."""
        return replace(self, max_file_bytes=sys.maxsize, fill_files=True)

    def file_name(self, batch_id: int, file_index: int = 0, series: str = "") -> str:
        suffix = self.file_format.suffix if self.suffix is None else self.suffix
        return f"{self.prefix}{series}part-{batch_id:010d}-{file_index:07d}{suffix}"

    def figures(self, rows: DataFrame) -> dict[str, Column]:
        """Return aggregate expressions for the statistics required before writing ``rows``."""
        return self._figures(rows, F.lit(True))

    def __call__(
        self, rows: DataFrame, batch_id: int = 0, *, batch: _Batch | None = None
    ) -> BatchManifest:
        """Write ``rows``, computing statistics first unless given a ``batch`` from ``prepare_shared_batch``."""
        if batch is None:
            aggregates = (expr.alias(name) for name, expr in self.figures(rows).items())
            batch = self._batch(rows, rows.agg(*aggregates).first().asDict())
        return self._deliver(batch, batch_id)

    def write_valid(
        self, rows: DataFrame, reason: Column, quarantine: Table, batch_id: int = 0
    ) -> BatchManifest:
        """Write rows whose ``reason`` is null and quarantine the rest, collecting statistics in the quarantine pass."""
        valid_df = rows.filter(reason.isNull())
        if quarantine.has_batch(batch_id):
            return self(valid_df, batch_id)
        observed_df, observation = attach_observation(
            rows.withColumn("reason", reason), **self._figures(rows, F.isnull("reason"))
        )
        quarantine(observed_df.dropna(subset="reason"), batch_id)
        return self._deliver(self._batch(valid_df, observation.get), batch_id)

    def _deliver(self, batch: _Batch, batch_id: int) -> BatchManifest:
        spark = batch.records.sparkSession
        folder = Folder(spark, self.root)
        _claim_output(folder, get_current_stream_id(spark))
        manifest_path = _manifest_path(batch_id)
        if folder.exists(manifest_path):
            return _publish_staged_files(
                folder,
                BatchManifest(**folder.read_json(manifest_path)),
                batch,
                batch_id,
            )

        staging_dir = folder.fresh_name("_staging-")
        staged_paths = (
            self._stage(batch, folder.child(f"{staging_dir}/parts"))
            if batch.count > 0
            else []
        )
        manifest = BatchManifest(
            batch.count,
            batch.total_bytes,
            self._final_names(staged_paths, batch_id),
            batch.digest,
        )
        folder.create_json(manifest_path, asdict(manifest))
        _publish(folder, manifest.files)
        folder.discard(staging_dir)
        if self.monitor is not None:
            self.monitor.progress(
                batch_id,
                records=manifest.records,
                files=len(manifest.files),
                output=self.root,
            )
            if manifest.files:
                first_file = glob_escape(folder.child(min(manifest.files)))
                self.monitor.preview(self.file_format.load(spark, first_file))
        return manifest

    def _figures(self, rows: DataFrame, is_valid: Column) -> dict[str, Column]:
        """Build aggregates over the valid rows: record count, byte size and two order-independent checksums."""
        payload = self.file_format.columns(rows)
        record_bytes = estimate_serialized_bytes(payload, rows.select(*payload).schema)
        records_per_row = self._records_per_row()
        row_hash = F.when(is_valid, F.xxhash64(*payload, records_per_row))
        return {
            "records": F.sum(F.when(is_valid, records_per_row)),
            "bytes": F.sum(F.when(is_valid, record_bytes * records_per_row)),
            "parity": F.bit_xor(row_hash),
            # Duplicate rows cancel out under XOR. Summing the top 24 bits of each hash counts them without overflow.
            "sum": F.sum(F.shiftright(row_hash, 40)),
        }

    def _batch(self, rows: DataFrame, stats: dict[str, Any]) -> _Batch:
        payload = self.file_format.columns(rows)
        payload_schema = rows.select(*payload).schema
        sort_keys = {
            f"_order{index}": column(expr) for index, expr in enumerate(self.order)
        }
        sort_cols = (expr.alias(name) for name, expr in sort_keys.items())
        records_df = rows.select(
            self._bucket(), *sort_cols, *payload, *(self.counting or ())[1:]
        )
        row_bytes = (
            estimate_serialized_bytes(payload_schema.names, payload_schema)
            * self._records_per_row()
        )
        batch_stats = (
            stats["records"] or 0,
            stats["bytes"] or 0,
            f"{stats['parity']}/{stats['sum']}",
        )
        return _Batch(
            records_df, list(sort_keys), payload_schema.names, row_bytes, *batch_stats
        )

    def _records_per_row(self) -> Column:
        return (
            F.col(self.counting[1]).cast("long") - F.col(self.counting[0]) + 1
            if self.counting
            else F.lit(1)
        )

    def _bucket(self) -> Column:
        """Build each row's partition key as ``<bucket>/<series>``."""
        null_bucket_error = F.raise_error(
            "a record has no bucket; set records without a time aside before writing"
        )
        bucket_dir = (
            F.lit("")
            if self.bucket is None
            else F.coalesce(column(self.bucket), null_bucket_error)
        )
        series = (
            F.lit("")
            if self.series is None
            else F.coalesce(F.url_encode(self.series), F.lit(""))
        )
        return F.concat(bucket_dir, F.lit("/"), series).alias(_BUCKET)

    def _stage(self, batch: _Batch, path: str) -> list[str]:
        """Write staging files partitioned by bucket and part, and return their paths relative to the root."""
        spark = batch.records.sparkSession
        if batch.order:
            parts_df, records_per_file = batch.parts or self._parts(batch)
            output_df = self._counted_out(
                parts_df.withColumn(_TARGET, F.concat_ws("/", _BUCKET, _PART))
            )
            sort_cols = [*batch.order, *(self.counting or ())[:1]]
            output_df = output_df.sortWithinPartitions(_TARGET, *sort_cols)
        else:
            output_df = self._counted_out(
                batch.records.withColumn(_TARGET, F.lit("//0"))
            )
            records_per_file = math.ceil(
                self.max_file_bytes * batch.count / batch.total_bytes
            )
        writer = output_df.select(_TARGET, *batch.stored).write.partitionBy(_TARGET)
        self.file_format.save(
            spark, writer.option("maxRecordsPerFile", records_per_file), path
        )
        return [
            "/".join(unquote(uri).split("/")[-4:])
            for uri in list_visible_files(spark, glob_escape(path)).inputFiles()
        ]

    def _counted_out(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(self.counting[0], F.explode(F.sequence(*self.counting)))
            if self.counting
            else rows
        )

    def _parts(self, batch: _Batch) -> tuple[DataFrame, int]:
        return (
            (self._full_parts(batch), 0)
            if self.fill_files
            else self._balanced_parts(batch)
        )

    def _balanced_parts(self, batch: _Batch) -> tuple[DataFrame, int]:
        """Return the records with part numbers, and a per-file record limit (0 if the parts already bound file size)."""
        spark = batch.records.sparkSession
        slices_by_size = math.ceil(
            batch.total_bytes / (FILES_PER_SLICE * self.max_file_bytes)
        )
        slices_by_slots = min(
            MAX_SMALL_SLICES,
            choose_slice_count(spark, batch.count, get_task_slots(spark)),
        )
        num_slices = max(slices_by_size, batch.sort_tasks, slices_by_slots)
        slice_plan = plan_slices(
            batch.records,
            [_BUCKET],
            batch.order,
            row_count=batch.count,
            slices=num_slices,
        )
        if batch.sort_tasks > 1 and num_slices >= get_task_slots(spark):
            sliced_df = slice_plan.number_shares(batch.records)
            partitioned_df = slice_plan.share_out(batch.records)
        else:
            # In a small batch, opening files costs more than sorting, so spread the buckets across all task slots.
            sliced_df = slice_plan.assign(batch.records)
            partitioned_df = sliced_df.repartition(
                max(num_slices, get_task_slots(spark)), _BUCKET, SLICE
            )
        part_number = F.shiftleft(F.col(SLICE).cast("long"), 32)
        if batch.total_bytes > self.max_file_bytes:
            # Splitting by size makes each task buffer its rows three times, so first check whether any slice needs it.
            max_bytes, max_records = self._largest_slice(batch, sliced_df)
            if max_bytes <= self.max_file_bytes:
                # Keep a record limit: processing-time buckets can change on re-evaluation, which would merge slices.
                return partitioned_df.withColumn(_PART, part_number), max_records
            cumulative_window = (
                Window.partitionBy(_BUCKET, SLICE)
                .orderBy(*batch.order)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            part_number += self._file_number(
                F.sum(batch.size).over(cumulative_window) - batch.size
            )
        return partitioned_df.withColumn(_PART, part_number), 0

    def _largest_slice(self, batch: _Batch, sliced_df: DataFrame) -> tuple[int, int]:
        """Return the maximum byte size and maximum record count across all bucket slices."""
        aggregates = F.sum(batch.size).alias("bytes"), F.sum(
            self._records_per_row()
        ).alias("records")
        return (
            sliced_df.groupBy(_BUCKET, SLICE)
            .agg(*aggregates)
            .agg(F.max("bytes"), F.max("records"))
            .first()
        )

    def _full_parts(self, batch: _Batch) -> DataFrame:
        parts_df = batch.records.withColumn(_PART, F.lit(0))
        if batch.total_bytes > self.max_file_bytes:
            cumulative_df = running_total(
                parts_df,
                [_BUCKET],
                batch.order,
                batch.size,
                into="_bytes",
                row_count=batch.count,
            )
            parts_df = cumulative_df.withColumn(
                _PART, self._file_number(F.col("_bytes") - batch.size)
            )
        partitions_by_size = batch.total_bytes // max(
            self.max_file_bytes, DEFAULT_FILE_BYTES
        )
        return parts_df.repartition(
            max(
                partitions_by_size,
                batch.sort_tasks,
                get_task_slots(parts_df.sparkSession),
            ),
            _BUCKET,
            _PART,
        )

    def _file_number(self, byte_offset: Column) -> Column:
        return F.call_function("div", byte_offset, F.lit(self.max_file_bytes))

    def _final_names(self, staged_paths: list[str], batch_id: int) -> dict[str, str]:
        """Map final paths to staging paths, numbering each bucket's files from 0 in part order."""
        file_counts: Counter[str] = Counter()
        files = {}
        for bucket, series, _, staged_path in sorted(
            (*_parse_target(path), path) for path in staged_paths
        ):
            files[
                f"{bucket}/{self.file_name(batch_id, file_counts[bucket], series)}".lstrip(
                    "/"
                )
            ] = staged_path
            file_counts[bucket] += 1
        return files


def are_mirror_sinks(sinks: Sequence[Sink]) -> bool:
    """Return whether all ``sinks`` are file sinks that differ only in root, file naming and monitor."""
    if not sinks or any(type(sink) is not FileSink for sink in sinks):
        return False
    first_key, *other_keys = (
        _comparison_key(replace(sink, root="", prefix="", suffix=None, monitor=None))
        for sink in sinks
    )
    return all(key == first_key for key in other_keys)


def prepare_shared_batch(
    sinks: Sequence[FileSink], rows: DataFrame, batch_id: int, stats: dict[str, Any]
) -> _Batch:
    """Build a batch from ``rows`` and their ``stats``, sharing one shuffle among the ``sinks`` yet to commit it."""
    batch = sinks[0]._batch(rows, stats)
    num_pending = sum(
        not Folder(rows.sparkSession, sink.root).exists(_manifest_path(batch_id))
        for sink in sinks
    )
    if num_pending < 2 or not batch.order or batch.count == 0:
        return batch
    parts_df, records_per_file = sinks[0]._parts(batch)
    return replace(batch, parts=(reuse_shuffle(parts_df), records_per_file))


def _comparison_key(setting: object) -> object:
    """Return an equality key for a setting. Columns compare by identity because ``==`` builds an expression."""
    if isinstance(setting, Column):
        return id(setting)
    if is_dataclass(setting):
        return type(setting), [
            _comparison_key(getattr(setting, field.name)) for field in fields(setting)
        ]
    return (
        [_comparison_key(item) for item in setting]
        if isinstance(setting, (list, tuple))
        else setting
    )


def _manifest_path(batch_id: int) -> str:
    return f"_commits/{batch_id}.json"


def _parse_target(staged_path: str) -> tuple[str, str, int]:
    """Parse the bucket, series and part from a staging path. The bucket is validated because it comes from data."""
    bucket, series, part_number = unquote(
        staged_path.split("/")[-2].removeprefix(f"{_TARGET}=")
    ).rsplit("/", 2)
    if bucket and any(
        not segment or segment.startswith(("_", ".")) or ":" in segment
        for segment in bucket.split("/")
    ):
        raise ValueError(
            f"the bucket {bucket!r} is not a visible folder inside the output"
        )
    return bucket, series, int(part_number)


def _claim_output(folder: Folder, stream_id: str | None) -> None:
    """Reserve the output for the first stream that writes to it, since batch IDs restart with each new checkpoint."""
    if not folder.exists(_WRITER_FILE):
        folder.create_json(_WRITER_FILE, stream_id)
    elif folder.read_json(_WRITER_FILE) != stream_id:
        raise FileExistsError(
            f"{folder.uri} holds the batches of another stream or checkpoint"
        )


def _publish_staged_files(
    folder: Folder, manifest: BatchManifest, batch: _Batch, batch_id: int
) -> BatchManifest:
    """Validate a replayed batch against its manifest and publish any files that are still staged."""
    committed_stats = (
        manifest.records,
        manifest.record_bytes,
        manifest.digest or batch.digest,
    )
    if committed_stats != (batch.count, batch.total_bytes, batch.digest):
        raise FileExistsError(
            f"{folder.uri} already holds other records as batch {batch_id}"
        )
    pending_files = {
        final_path: staged_path
        for final_path, staged_path in manifest.files.items()
        if not folder.exists(final_path)
    }
    if missing_files := [
        final_path
        for final_path, staged_path in pending_files.items()
        if not folder.exists(staged_path)
    ]:
        raise FileNotFoundError(
            f"{len(missing_files)} files of batch {batch_id}, such as {folder.child(missing_files[0])}, are missing"
        )
    _publish(folder, pending_files)
    return manifest


def _publish(folder: Folder, files: dict[str, str]) -> None:
    with ThreadPoolExecutor(
        min(MAX_RENAME_THREADS, 1 + len(files) // FILES_PER_RENAME_THREAD)
    ) as pool:
        list(
            pool.map(
                folder.make_folder,
                {final_path.rpartition("/")[0] for final_path in files},
            )
        )
        list(pool.map(folder.move, files.values(), files.keys()))
