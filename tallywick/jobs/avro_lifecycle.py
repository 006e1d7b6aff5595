"""Recurring maintenance of a growing Avro dataset: incremental compaction and retention rollups.

Both jobs track the files they have processed, and complete an interrupted run before starting the
next. Neither deletes files from earlier runs; they only mark the ones that are safe to delete.
"""

from __future__ import annotations

from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.formats import TIMED_COUNT_FORMAT
from tallywick.functions.buckets import (
    COMMITTED_PREFIX,
    bucket_from_path,
    is_committed_in_hour,
    is_unfinished,
    input_file_path,
)
from tallywick.jobs.avro_archive import bucket_by_event_hour, build_compaction_sink
from tallywick.monitor import Monitor
from tallywick.operators.counts import keyed_totals
from tallywick.session import limit_listing_parallelism
from tallywick.sinks.files import DEFAULT_FILE_BYTES
from tallywick.sinks.routing import make_preview_sink
from tallywick.sinks.table import Table
from tallywick.sources.avro import read_avro_files
from tallywick.sources.buckets import list_buckets_between
from tallywick.sources.files import join_on_file_path, list_files
from tallywick.storage import Folder, glob_escape
from tallywick.workspace import materialize, store

REPLACED_DIR = "_replaced"

# A file is considered full at this fraction of the size limit, because the limit is based on size estimates.
FULL_FILE_RATIO = 0.8


@dataclass(frozen=True)
class IncrementalCompaction:
    """Maintain a compacted copy of the dataset ``root`` at ``output``, partitioned by event hour.

    When a partition receives new records, its last file is rewritten with them if it is undersized.
    The old file then moves to ``_replaced``, which may be emptied between runs; until the move, readers
    see duplicates. Records with implausible times are quarantined, and corrupt files are listed in ``_damaged``.
    """

    spark: SparkSession
    root: str
    output: str
    max_file_bytes: int = DEFAULT_FILE_BYTES
    monitor: Monitor = Monitor("compact-new-avro")

    def run(self) -> None:
        """Compact the committed files that have not been processed yet. A no-op if there are none."""
        processed_table = Table(
            self.spark, f"{self.output}/_taken", schema="file_path string"
        )
        self._finish(processed_table)
        committed_files = list_files(self.spark, self.root).filter(
            is_committed_in_hour("file_path")
        )
        new_files = store(
            join_on_file_path(committed_files, processed_table.read(), "anti").select(
                "file_path"
            )
        )
        if new_files.count:
            processed_table.append(
                new_files.rows, run=len(processed_table.folders), step="write"
            )
            self._finish(processed_table)

    def history(self) -> Table:
        """Return the counts of ``added`` records and their ``source_files`` per zero-based ``run`` and ``bucket``."""
        return Table(
            self.spark,
            f"{self.output}/_runs",
            schema="run int, bucket string, added long, source_files long",
        )

    def _finish(self, processed_table: Table) -> None:
        """Run any pending steps. Each is idempotent and is marked complete only after it succeeds."""
        if processed_table.notes.get("step") == "write":
            replaced_files = self._write(
                processed_table.read(processed_table.folders[-1:]),
                processed_table.notes["run"],
            )
            processed_table.commit(
                processed_table.folders, step="tidy", replaced=replaced_files
            )
        if processed_table.notes.get("step") == "tidy":
            output_dir = Folder(self.spark, self.output)
            output_dir.make_folder(REPLACED_DIR)
            for name in filter(output_dir.exists, processed_table.notes["replaced"]):
                output_dir.move(name, f"{REPLACED_DIR}/{name.replace('/', '-')}")
            processed_table.commit(processed_table.folders, step=None, replaced=[])

    def _write(self, files: DataFrame, run_id: int) -> list[str]:
        """Write the records in ``files`` and return the existing files that were superseded."""
        dataset = read_avro_files(files, self.root)
        make_preview_sink(Table(self.spark, f"{self.output}/_damaged"), self.monitor)(
            dataset.damaged, run_id
        )
        new_records = bucket_by_event_hour(dataset.records, self.output, run_id)
        metrics = F.count("*").alias("added"), F.count_distinct("file_path").alias(
            "source_files"
        )
        history = self.history()
        history(
            new_records.groupBy(F.lit(run_id).alias("run"), "bucket").agg(*metrics),
            run_id,
        )

        buckets = history.read(history.folders[-1:]).toArrow()["bucket"].to_pylist()
        sink = build_compaction_sink(self.output, self.max_file_bytes)
        replaced_files = self._short_files(buckets, before=sink.file_name(run_id))
        with limit_listing_parallelism(self.spark):
            replaced_records = TIMED_COUNT_FORMAT.load(
                self.spark,
                [glob_escape(f"{self.output}/{name}") for name in replaced_files],
            )
        metadata_cols = {
            "bucket": bucket_from_path(input_file_path()),
            "record_no": F.monotonically_increasing_id(),
        }
        existing_records = materialize(replaced_records.withColumns(metadata_cols))
        sink(
            new_records.select(existing_records.columns).union(existing_records), run_id
        )
        return replaced_files

    def _short_files(self, buckets: list[str], before: str) -> list[str]:
        """Return each bucket's last file whose name sorts below ``before``, if that file is undersized."""
        output_dir = Folder(self.spark, self.output)
        small_files = []
        for bucket in buckets:
            files = [
                entry
                for entry in output_dir.files(bucket)
                if COMMITTED_PREFIX < basename(entry.name) < before
            ]
            if files and max(files).size < FULL_FILE_RATIO * self.max_file_bytes:
                small_files.append(max(files).name)
        return small_files


@dataclass(frozen=True)
class RetentionRollup:
    """Roll up expired files of the dataset ``root`` into daily word totals at ``output``, partitioned by day.

    A file is marked as retired in the same commit that adds its records. This job never reads it
    again, so its owner can delete it at any time.
    """

    spark: SparkSession
    root: str
    output: str

    def run(self, cutoff_day: str) -> DataFrame:
        """Retire the valid committed files dated before ``cutoff_day`` (e.g. ``2025/01/01``) without opening newer ones.

        Returns the ``file_path`` and ``problem`` of the skipped expired files, which are also written to ``_staying``.
        """
        expired_days = sorted(
            set(list_buckets_between(self.spark, self.root, "0000/00/00", cutoff_day))
            - {cutoff_day}
        )
        expired_files = materialize(
            join_on_file_path(
                list_files(self.spark, self.root, expired_days),
                self.retired_files(),
                "anti",
            )
        )
        dataset = read_avro_files(
            expired_files.filter(is_committed_in_hour("file_path")), self.root
        )
        valid_files = store(
            dataset.files.filter(F.isnull("problem")).select("file_path")
        )
        if valid_files.count:
            totals = self._totals()
            staged_dirs = totals.stage(
                _compute_daily_totals(
                    dataset.records.join(valid_files.join_side, "file_path", "semi")
                )
            )
            manifest_dirs = totals.notes.get("retired", []) + self._file_lists().stage(
                valid_files.rows
            )
            totals.commit(totals.folders + staged_dirs, retired=manifest_dirs)

        unfinished_files = expired_files.filter(is_unfinished("file_path")).select(
            "file_path", F.lit("unfinished")
        )
        skipped_table = Table(self.spark, f"{self.output}/_staying")
        skipped_table.replace(
            dataset.damaged.select("file_path", "problem").union(unfinished_files)
        )
        return skipped_table.read()

    def retired_files(self) -> DataFrame:
        """Return the ``file_path`` of every file included in the summary."""
        return self._file_lists().read(self._totals().notes.get("retired", []))

    def summary(self) -> DataFrame:
        """Return the ``records`` count and ``total`` per day ``bucket`` and ``word`` for the retired files."""
        agg_exprs = (F.sum(name).alias(name) for name in ("records", "total"))
        return self._totals().read().groupBy("bucket", "word").agg(*agg_exprs)

    def remainder(self) -> DataFrame:
        """Return the same aggregates as ``summary`` for the committed files not yet retired."""
        committed_files = list_files(self.spark, self.root).filter(
            is_committed_in_hour("file_path")
        )
        remaining_files = join_on_file_path(
            committed_files, self.retired_files(), "anti"
        )
        return _compute_daily_totals(
            read_avro_files(remaining_files, self.root).records
        )

    def _totals(self) -> Table:
        return Table(
            self.spark,
            self.output,
            "bucket",
            schema="bucket string, word string, records long, total long",
        )

    def _file_lists(self) -> Table:
        return Table(self.spark, f"{self.output}/_retired", schema="file_path string")


def _compute_daily_totals(records: DataFrame) -> DataFrame:
    return keyed_totals(
        records.withColumn("bucket", F.substring_index("bucket", "/", 3)),
        ["bucket", "word"],
        "count",
    )
