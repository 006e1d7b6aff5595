"""Batch and streaming readers for Parquet tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.session import get_task_slots
from tallywick.storage import Folder, glob_escape

# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

TASKS_PER_SLOT = 4
PACKED_TASK_BYTES = 64 * 1024 * 1024

# By default Spark silently skips an arriving file that is a week older than the newest one.
MAX_FILE_AGE = "36500d"

SCHEMAS = {
    "feed_lines": "line_id bigint, received_at timestamp, feed_id bigint, msg_id bigint, sent_iso string, line string",
    "text_files": "file_id bigint, file_path string, modified_at timestamp, body string",
    "word_events": (
        "record_id bigint, received_at timestamp, feed_id bigint, word string, cnt int, time_s bigint, dt timestamp"
    ),
    "word_tallies": "seq bigint, load_no int, word string, cnt int",
    "export_records": "seq bigint, word string, cnt int, time_s bigint, dt string",
    "text_archive": "file_path string, run_id bigint, modified_at timestamp, body string",
    "avro_archive": "file_path string, modified_at timestamp, body binary",
    "feeds": "feed_id bigint, host string, port int, site string, utc_offset_s int",
    "watch_words": "watch_id bigint, word string, threshold int",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Sort keys that put lines and timestamped records in arrival order.
LINE_ORDER = ("received_at", "line_id")
RECORD_ORDER = ("received_at", "record_id")


@dataclass(frozen=True)
class BatchLimit:
    """A micro-batch limit, as either a number of ``files`` or a ``size`` in bytes. A batch has at least one file.

    Without a limit, a batch includes all new files, so their rows may be in any order. With a limit,
    older files must contain the earlier records, which order-dependent streams validate.
    """

    files: int | None = None
    size: int | None = None

    def __post_init__(self) -> None:
        if self.files is not None and self.size is not None:
            raise ValueError(
                "a batch can be limited by files or by bytes, but not by both"
            )

    @property
    def options(self) -> dict[str, int]:
        limits = {"maxFilesPerTrigger": self.files, "maxBytesPerTrigger": self.size}
        return {name: value for name, value in limits.items() if value is not None}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, limit: BatchLimit = BatchLimit()
) -> DataFrame:
    """Read a table as a stream."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name], limit=limit)


def read_balanced_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning if needed so that expensive work such as tokenization uses all task slots."""
    return spread(read_table(spark, data_dir, name), table_path(data_dir, name))


def stream_balanced_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, repartitioning as in ``read_balanced_table``."""
    return spread(stream_table(spark, data_dir, name), table_path(data_dir, name))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    *,
    limit: BatchLimit = BatchLimit(),
    **options: object,
) -> DataFrame:
    """Stream records from the files at ``path``, processing each file once, oldest first."""
    reader = spark.readStream.schema(schema).options(
        maxFileAge=MAX_FILE_AGE, **limit.options, **options
    )
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or a glob, so build a glob that matches only this file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{glob_escape(name)}}}"
    return reader.load(path, format=file_format)


def spread(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Repartition ``df`` evenly if scanning its source would leave at least half of the task slots idle.

    If the source has enough files or splits, ``df`` is returned unchanged.
    """
    spark = df.sparkSession
    slots = get_task_slots(spark)
    file_sizes = [entry.size for entry in islice(Folder(spark, path).files(), slots)]
    if not 0 < len(file_sizes) < slots:
        return df
    scan_parallelism = max(len(file_sizes), sum(file_sizes) // MIN_SPLIT_BYTES)
    if file_format == "parquet" and 2 * scan_parallelism > slots:
        # Only splits in which a row group starts produce rows. Counting them reads no column data.
        scan_parallelism = (
            spark.read.parquet(path).select(F.spark_partition_id()).distinct().count()
        )
    return df if 2 * scan_parallelism > slots else df.repartition(slots)


def coalesce_small_files(df: DataFrame, scan: DataFrame) -> DataFrame:
    """Coalesce ``df`` based on the byte size of its file ``scan``. Spark otherwise starts one task per 32 files."""
    scan_bytes = int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return df.coalesce(
        max(
            TASKS_PER_SLOT * get_task_slots(df.sparkSession),
            scan_bytes // PACKED_TASK_BYTES,
        )
    )
