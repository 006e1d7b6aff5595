"""Filters and readers shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.formats import TIMED_COUNT_FORMAT, TextFormat
from tallywick.functions.times import is_valid_epoch_seconds
from tallywick.sources.buckets import read_buckets

# Two fields of a timestamped count have different names in the Avro and table schemas.
AVRO_TO_TABLE_COLUMNS = {"count": "cnt", "time": "time_s"}
TABLE_TO_AVRO_COLUMNS = {"cnt": "count", "time_s": "time"}


def filter_valid_counts(records: DataFrame) -> DataFrame:
    """Keep records with non-null ``word`` and ``cnt``."""
    return records.filter(F.col("word").isNotNull() & F.col("cnt").isNotNull())


def filter_valid_timestamped_counts(records: DataFrame) -> DataFrame:
    """Keep records with non-null ``word`` and ``cnt`` and an event time in the valid range."""
    return filter_valid_counts(records).filter(is_valid_epoch_seconds("time_s"))


def read_text_sinks(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``rendered`` line under ``root``, with its ``sink`` and hourly ``bucket``."""
    lines = read_buckets(spark, root, TextFormat(), depth=5)
    sink_name = F.substring_index("bucket", "/", 1)
    hour_bucket = F.substring_index("bucket", "/", -4)
    return lines.select(
        sink_name.alias("sink"), hour_bucket.alias("bucket"), "rendered"
    )


def read_timestamped_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read an Avro dataset of timestamped counts, renaming columns to match the table schema."""
    return read_buckets(spark, root, TIMED_COUNT_FORMAT).withColumnsRenamed(
        AVRO_TO_TABLE_COLUMNS
    )
