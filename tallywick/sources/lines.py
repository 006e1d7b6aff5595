"""Input source for the word count jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.sources.tables import SCHEMAS, BatchLimit, spread, stream_files
from tallywick.sources.text import read_lines, stream_lines_for_words

LINE_FORMATS = ("parquet", "json", "text")


@dataclass(frozen=True)
class LineSource:
    """A source of lines on any file system, with columns ``line_id``, ``received_at``, ``sent_iso`` and ``line``.

    Parquet and JSON files use the ``feed_lines`` schema. Plain text files have no event time, and
    their lines are identified by file path and position. ``limit`` caps the micro-batch size when streaming.
    """

    path: str
    file_format: str = "parquet"
    limit: BatchLimit = BatchLimit()

    def __post_init__(self) -> None:
        if self.file_format not in LINE_FORMATS:
            raise ValueError(
                f"unknown input format {self.file_format!r}; choose one of {', '.join(LINE_FORMATS)}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the existing lines as a batch. Text files all share one ``received_at``, so they sort by path."""
        if self.file_format == "text":
            lines = _as_feed_lines(
                read_lines(spark, self.path), "line_no", F.timestamp_seconds(F.lit(0))
            )
        else:
            lines = spark.read.schema(SCHEMAS["feed_lines"]).load(
                self.path, format=self.file_format
            )
        return spread(lines, self.path, self.file_format)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream lines as their files arrive."""
        if self.file_format == "text":
            lines = _as_feed_lines(
                stream_lines_for_words(spark, self.path, self.limit),
                "place",
                F.col("ingested_at"),
            )
        else:
            lines = stream_files(
                spark,
                self.path,
                SCHEMAS["feed_lines"],
                self.file_format,
                limit=self.limit,
            )
        return spread(lines, self.path, self.file_format)


def _as_feed_lines(
    lines: DataFrame, position_col: str, received_at: Column
) -> DataFrame:
    return lines.select(
        F.struct("file_path", position_col).alias("line_id"),
        received_at.alias("received_at"),
        F.lit(None).cast("string").alias("sent_iso"),
        "line",
    )
