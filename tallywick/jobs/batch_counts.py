"""Word counting jobs over bounded input."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.formats import TextFormat
from tallywick.functions.buckets import processing_time_bucket
from tallywick.functions.columns import ColumnOrName, column
from tallywick.functions.records import format_counts, format_record
from tallywick.monitor import Monitor
from tallywick.operators.counts import word_totals
from tallywick.operators.occurrences import explode_running_counts, with_running_counts
from tallywick.sinks.files import DEFAULT_FILE_BYTES, FileSink
from tallywick.sinks.routing import with_materialized_batch
from tallywick.sources.lines import LineSource
from tallywick.sources.tables import LINE_ORDER
from tallywick.sources.text import read_lines
from tallywick.workspace import materialize, new_location, scratch_tables


class WrittenCounts(NamedTuple):
    """The location of a job's text output, and the same counts as a DataFrame."""

    location: str
    counts: DataFrame


def rendered_lines(counted: DataFrame, name: str = "") -> DataFrame:
    """Format each input line's counts as one multiline ``rendered`` string, dropping lines without words.

    The sink then shuffles and sorts one row per input line instead of one per word.
    """
    return (
        counted.filter(F.size("words") > 0)
        .withColumn("rendered", format_counts(name=name))
        .drop("words", "counts")
    )


def count_words(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    *,
    monitor: Monitor = Monitor("count-words"),
) -> DataFrame:
    """Materialize and preview the ``total`` for each ``word``.

    This job also counts the empty token, once for each line that is empty or starts with punctuation.
    """
    totals = materialize(
        word_totals(source.read(spark), "line", keep_empty=True), output
    )
    monitor.preview(totals)
    return totals


def lines_to_text(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    *,
    monitor: Monitor = Monitor("lines-to-text"),
) -> WrittenCounts:
    """Write ``(word,n)`` for every token, unordered. ``output`` defaults to a new location for each run."""
    output = output or new_location(spark, "text")
    counted_lines = materialize(
        with_running_counts(
            source.read(spark).select(*LINE_ORDER, "line"), "line", LINE_ORDER
        )
    )
    counts = explode_running_counts(counted_lines).withColumn(
        "rendered", format_record("word", "running_count")
    )
    FileSink(output, TextFormat(), monitor=monitor)(counts)
    return WrittenCounts(output, counts)


def lines_to_buckets(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    clock: ColumnOrName | None = None,
    max_file_bytes: int = DEFAULT_FILE_BYTES,
    batch_id: int = 0,
    monitor: Monitor = Monitor("lines-to-buckets"),
) -> None:
    """Write ``(word,n)`` for every token to the ``yyyy-MM-dd--HH`` partition of ``clock`` (default: processing time).

    Runs that share an output must each use a unique ``batch_id``.
    """
    lines = source.read(spark).select(
        *LINE_ORDER, processing_time_bucket(clock).alias("bucket"), "line"
    )
    file_sink = FileSink(
        output, TextFormat(), LINE_ORDER, "bucket", max_file_bytes, monitor=monitor
    )
    with_materialized_batch(file_sink)(
        rendered_lines(with_running_counts(lines, "line", LINE_ORDER)), batch_id
    )


def files_to_text(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    *,
    file_order: ColumnOrName = "file_path",
    single_file: bool = False,
    monitor: Monitor = Monitor("files-to-text"),
) -> str:
    """Write ``(word,n)`` for every token of the text files in ``input_dir``, in input order.

    Files are sorted by ``file_order``, an expression over ``file_path``, and running counts continue
    across files. Returns the output path, which defaults to a new location for each run.
    """
    output = output or new_location(spark, "text")
    order_cols = ["file", "line_no"]
    file_sink = FileSink(output, TextFormat(), order_cols, monitor=monitor)
    sink = with_materialized_batch(
        file_sink.as_single_file() if single_file else file_sink
    )
    # Opening many files dominates the read cost, so materialize the lines to scan the input only once.
    with scratch_tables(spark) as store_temp:
        lines = store_temp(
            read_lines(spark, input_dir).select(
                column(file_order).alias("file"), "line_no", "line"
            )
        ).rows
        sink(rendered_lines(with_running_counts(lines, "line", order_cols)))
    return output
