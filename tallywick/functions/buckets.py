"""Column expressions for building and parsing time bucket partition paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName, column
from tallywick.functions.times import format_utc

# Datetime patterns for the partition layouts. A slash starts a subdirectory.
FLAT_HOUR_PATTERN = "yyyy-MM-dd--HH"
DAY_PATTERN = "yyyy/MM/dd"
HOUR_PATTERN = "yyyy/MM/dd/HH"
MINUTE_PATTERN = "yyyy/MM/dd/HH/mm"

# Naming conventions for committed and in-progress files in a partition.
COMMITTED_PREFIX = "file-"
IN_PROGRESS_PREFIX = "_"
IN_PROGRESS_SUFFIX = ".in-progress"

_HOUR_PARTITION_REGEX = r"\d{4}/\d\d/\d\d/\d\d"


def time_bucket(timestamp: ColumnOrName, pattern: str = HOUR_PATTERN) -> Column:
    """Return the UTC partition path for ``timestamp``, such as ``2024/12/30/07``."""
    return format_utc(timestamp, pattern.rstrip("/"))


def processing_time_bucket(
    clock: ColumnOrName | None = None, pattern: str = FLAT_HOUR_PATTERN
) -> Column:
    """Return the processing-time partition path. ``clock`` overrides the wall clock for replays."""
    return time_bucket(F.current_timestamp() if clock is None else clock, pattern)


def bucket_path(
    base_path: str, timestamp: ColumnOrName, pattern: str = HOUR_PATTERN
) -> Column:
    """Return the full partition path for ``timestamp`` under ``base_path``."""
    return F.concat(F.lit(base_path.rstrip("/") + "/"), time_bucket(timestamp, pattern))


def explode_time_grains(hour_col: str) -> Column:
    """Explode an hour in epoch seconds into three ``(grain, bucket)`` rows: hourly, daily and all-time."""
    timestamp = F.timestamp_seconds(hour_col)
    buckets = {
        "hour": time_bucket(timestamp, HOUR_PATTERN),
        "day": time_bucket(timestamp, DAY_PATTERN),
        "all": F.lit("all"),
    }
    grain_structs = (
        F.struct(F.lit(grain), bucket) for grain, bucket in buckets.items()
    )
    return F.inline(F.array(*grain_structs)).alias("grain", "bucket")


def file_name(path: ColumnOrName) -> Column:
    """Return the basename of ``path``."""
    return F.substring_index(path, "/", -1)


def bucket_from_path(path: ColumnOrName, depth: int = 4) -> Column:
    """Extract the partition path as the last ``depth`` directories of a file path."""
    return F.substring_index(F.substring_index(path, "/", -depth - 1), "/", depth)


def is_in_hour_partition(path: ColumnOrName) -> Column:
    """Whether ``path`` is exactly ``root/yyyy/MM/dd/HH/name``."""
    return column(path).rlike(rf"\A[^/]+/{_HOUR_PARTITION_REGEX}/[^/]+\z")


def is_committed(path: ColumnOrName) -> Column:
    """Check whether ``path`` is a committed file."""
    return file_name(path).startswith(COMMITTED_PREFIX)


def is_committed_in_hour(path: ColumnOrName) -> Column:
    """Check whether ``path``, relative to the dataset root, is a committed file directly in an hourly partition."""
    return column(path).rlike(rf"\A{_HOUR_PARTITION_REGEX}/{COMMITTED_PREFIX}[^/]*\z")


def is_unfinished(path: ColumnOrName) -> Column:
    """Check whether ``path`` is an in-progress file that its writer has not closed."""
    return file_name(path).startswith(IN_PROGRESS_PREFIX) & column(path).endswith(
        IN_PROGRESS_SUFFIX
    )


def is_in_dataset(path: ColumnOrName, dataset_name: str) -> Column:
    """Check whether ``path`` is in an hourly partition of the given dataset."""
    return column(path).startswith(f"{dataset_name}/") & is_in_hour_partition(path)


def input_file_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    uri = F.col("_metadata.file_path")
    return F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
