"""Maintenance jobs for Avro datasets partitioned by hour. Each writes a new dataset and leaves the source unchanged.

``files_df`` has a binary ``body`` per ``file_path``, as returned by ``sources.files.read_files``.
Jobs are idempotent: rerunning with the same output completes the earlier run without writing duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.formats import TIMED_COUNT_FORMAT, TIMED_COUNT_SCHEMA
from tallywick.functions.buckets import (
    COMMITTED_PREFIX,
    bucket_from_path,
    is_in_dataset,
    is_committed,
    is_unfinished,
    time_bucket,
)
from tallywick.functions.records import parse_timed_count
from tallywick.functions.times import from_epoch_seconds, is_valid_epoch_seconds
from tallywick.monitor import Monitor
from tallywick.operators.tokens import explode_lines
from tallywick.sinks.files import DEFAULT_FILE_BYTES, FileSink
from tallywick.sinks.routing import (
    make_preview_sink,
    get_quarantine_table,
    quarantine_invalid_rows,
)
from tallywick.sinks.table import Table
from tallywick.sinks.unpack import unpack_files
from tallywick.sources.avro import AVRO_MAGIC, read_avro_tree
from tallywick.workspace import materialize, new_location


def load_avro_dataset(
    spark: SparkSession,
    root: str,
    report_path: str,
    schema: str = TIMED_COUNT_SCHEMA,
    *,
    hours: tuple[str, str] | None = None,
    monitor: Monitor = Monitor("damaged-avro-files"),
) -> DataFrame:
    """Return the records from ``read_avro_tree`` and list any corrupt files in a table at ``report_path``."""
    dataset = read_avro_tree(spark, root, schema, hours=hours)
    make_preview_sink(Table(spark, report_path), monitor)(dataset.damaged, 0)
    return dataset.records


def bucket_by_event_hour(
    records_df: DataFrame, output_path: str, batch_id: int = 0
) -> DataFrame:
    """Set ``bucket`` to each record's event hour. Quarantine records with out-of-range times under ``output_path``."""
    reason = F.when(~is_valid_epoch_seconds("time"), "time out of range")
    quarantine_table = get_quarantine_table(records_df.sparkSession, output_path)
    valid_df = quarantine_invalid_rows(
        records_df.withColumnRenamed("bucket", "found_in"),
        reason,
        quarantine_table,
        batch_id,
    )
    return valid_df.withColumn("bucket", time_bucket(from_epoch_seconds("time")))


def build_compaction_sink(output_path: str, max_file_bytes: int) -> FileSink:
    """Build a sink that partitions decoded records by ``bucket`` and writes as few files as the size limit allows."""
    return FileSink(
        output_path,
        TIMED_COUNT_FORMAT,
        ["time", "record_no"],
        "bucket",
        max_file_bytes,
        fill_files=True,
    )


def compact_dataset(
    spark: SparkSession,
    root: str,
    output_path: str,
    *,
    max_file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact the dataset at ``root`` into fewer, larger files partitioned by event hour.

    Records with an out-of-range time are quarantined, and corrupt files are listed under
    ``_damaged``. Returns one row per output ``bucket`` with the number of ``records``, their ``total``
    count, the number ``moved`` from another partition, and the number of ``source_files``.
    """
    bucketed_df = bucket_by_event_hour(
        load_avro_dataset(spark, root, f"{output_path}/_damaged"), output_path
    )
    build_compaction_sink(output_path, max_file_bytes)(bucketed_df)
    return bucketed_df.groupBy("bucket").agg(
        F.count("*").alias("records"),
        F.sum("count").alias("total"),
        F.count_if(F.col("found_in") != F.col("bucket")).alias("moved"),
        F.count_distinct("file_path").alias("source_files"),
    )


def recover_in_progress_files(
    files_df: DataFrame, dataset_name: str, output_path: str
) -> DataFrame:
    """Recover and commit the complete Avro blocks from in-progress files left in the dataset by a killed job.

    Returns each in-progress ``file_path`` with its ``bucket``, the number of ``records`` recovered and their ``total``.
    """
    spark = files_df.sparkSession
    # Spark's readers skip files whose names start with an underscore, so stage copies under different names.
    staged_path = F.concat(
        bucket_from_path("file_path"),
        F.lit(f"/{COMMITTED_PREFIX}"),
        F.sha2("file_path", 256),
    )
    in_progress_df = files_df.filter(
        is_in_dataset("file_path", dataset_name) & is_unfinished("file_path")
    ).withColumn("copy", staged_path)
    records_df = read_avro_tree(
        spark, unpack_files(in_progress_df, new_location(spark, "unfinished"), "copy")
    ).records
    FileSink(output_path, TIMED_COUNT_FORMAT, ["record_no"], "bucket")(records_df)

    grouped_by_file = records_df.groupBy(F.col("file_path").alias("copy"))
    file_stats_df = grouped_by_file.agg(
        F.count("*").alias("records"), F.sum("count").alias("total")
    )
    report_df = in_progress_df.join(file_stats_df, "copy", "left").fillna(
        0, ["records", "total"]
    )
    return report_df.select(
        "file_path", bucket_from_path("file_path").alias("bucket"), "records", "total"
    )


def repair_mislabelled_files(
    files_df: DataFrame, dataset_name: str, output_path: str
) -> None:
    """Convert the dataset's committed files that contain text records to Avro, preserving hourly partitions.

    Truncated and malformed lines are quarantined with their file path and line number.
    """
    is_text = F.substring("body", 1, len(AVRO_MAGIC)) != F.lit(AVRO_MAGIC)
    mislabelled_df = files_df.filter(
        is_in_dataset("file_path", dataset_name) & is_committed("file_path") & is_text
    )
    lines_df = explode_lines(
        mislabelled_df, F.make_valid_utf8(F.col("body").cast("string")), ["file_path"]
    )
    reason = F.when(~F.col("ended"), "torn line").when(
        parse_timed_count("line").isNull(), "malformed line"
    )
    valid_df = quarantine_invalid_rows(
        materialize(lines_df),
        reason,
        get_quarantine_table(files_df.sparkSession, output_path),
    )
    records_df = valid_df.withColumn("record", parse_timed_count("line")).select(
        "file_path", "line_no", "record.*"
    )
    FileSink(
        output_path,
        TIMED_COUNT_FORMAT,
        ["file_path", "line_no"],
        bucket_from_path("file_path"),
    )(records_df)
