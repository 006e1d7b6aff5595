"""Counting jobs over a stream of lines or timestamped records.

Each job takes an optional ``run``. By default it processes the available input and stores its
checkpoint under its output, so a later call with the same output resumes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.formats import TIMED_COUNT_FORMAT, AvroFormat, FileFormat, TextFormat
from tallywick.functions.buckets import (
    COMMITTED_PREFIX,
    FLAT_HOUR_PATTERN,
    HOUR_PATTERN,
    processing_time_bucket,
    time_bucket,
)
from tallywick.functions.columns import ColumnOrName
from tallywick.functions.records import COUNT_RECORD, TIMED_COUNT_RECORD, format_record
from tallywick.functions.text import has_token
from tallywick.functions.times import (
    DAY,
    HOUR,
    epoch_seconds,
    format_iso,
    parse_iso,
    is_valid_epoch_seconds,
)
from tallywick.jobs.batch_counts import rendered_lines
from tallywick.jobs.timed_lines import timed_words, get_invalid_timed_lines
from tallywick.monitor import Monitor
from tallywick.operators.running import split_ranges
from tallywick.operators.tokens import tokenize
from tallywick.operators.windows import TumblingWindow
from tallywick.sinks import Sink
from tallywick.sinks.files import DEFAULT_FILE_BYTES, MIB, FileSink
from tallywick.sinks.routing import (
    with_materialized_batch,
    fan_out,
    make_preview_sink,
    get_quarantine_table,
    through,
)
from tallywick.sinks.table import Table
from tallywick.sources.buckets import read_in_order
from tallywick.sources.lines import LineSource
from tallywick.sources.tables import (
    LINE_ORDER,
    RECORD_ORDER,
    SCHEMAS,
    BatchLimit,
    stream_files,
)
from tallywick.streaming.keyed import (
    TOTAL_AFTER,
    TOTAL_BEFORE,
    stream_count_ranges,
    stream_occurrence_numbers,
    stream_running_counts,
)
from tallywick.streaming.run import StreamRun
from tallywick.streaming.windows import (
    Aggregate,
    ClockClosePolicy,
    WatermarkClosePolicy,
    emit_closed_windows,
)
from tallywick.workspace import new_location


@dataclass(frozen=True)
class OutputLayout:
    """An output's partition date ``pattern``, file naming and maximum file size."""

    pattern: str = HOUR_PATTERN
    prefix: str = COMMITTED_PREFIX
    suffix: str | None = None
    max_file_bytes: int = DEFAULT_FILE_BYTES

    def sink(
        self,
        root: str,
        file_format: FileFormat,
        order: Sequence[str],
        bucket: ColumnOrName,
        **options: object,
    ) -> FileSink:
        naming_options = {"prefix": self.prefix, "suffix": self.suffix}
        return FileSink(
            root,
            file_format,
            order,
            bucket,
            self.max_file_bytes,
            **naming_options,
            **options,
        )

    def bucket(self, timestamp: ColumnOrName) -> Column:
        return time_bucket(timestamp, self.pattern)


PROCESSING_TIME_LAYOUT = OutputLayout(max_file_bytes=128 * MIB)
FLAT_LAYOUT = OutputLayout(FLAT_HOUR_PATTERN)

WINDOW_FIELDS = {"count": "records", "sum": "total", "min": "min_cnt", "max": "max_cnt"}


def stream_word_counts(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    *,
    run: StreamRun | None = None,
    monitor: Monitor = Monitor("stream-word-counts"),
) -> Table:
    """Append every token's ``word`` and ``running_count`` to a table, and preview each batch."""
    output = output or new_location(spark, "counts")
    table = Table(spark, output)
    words = tokenize(source.stream(spark), "line")
    stream_occurrence_numbers(
        words,
        ["word"],
        make_preview_sink(table, monitor),
        run or StreamRun.inside(output),
    )
    return table


def named_records(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    *,
    single_file_at: str | None = None,
    run: StreamRun | None = None,
    monitor: Monitor = Monitor("named-records"),
) -> str:
    """Append ``WordCount(word,n)`` for every token to text files whose names sort in arrival order.

    Committed files are immutable, so a single merged file is written to the new directory ``single_file_at``,
    if set, after the run stops. Returns the output path, which defaults to a new location for each run.
    """
    output = output or new_location(spark, "text")
    file_sink = with_materialized_batch(
        FileSink(output, TextFormat(), LINE_ORDER, monitor=monitor)
    )
    sink = through(partial(rendered_lines, name=COUNT_RECORD), file_sink)
    lines = source.stream(spark).select(*LINE_ORDER, "line")
    stream_running_counts(
        lines, "line", LINE_ORDER, sink, run or StreamRun.inside(output)
    )
    if single_file_at is not None:
        FileSink(single_file_at, TextFormat(), ["line_no"]).as_single_file()(
            read_in_order(spark, output, TextFormat())
        )
    return output


def clock_buckets(
    spark: SparkSession,
    source: LineSource,
    outputs: Sequence[str],
    *,
    clock: ColumnOrName | None = None,
    layout: OutputLayout = PROCESSING_TIME_LAYOUT,
    run: StreamRun | None = None,
    monitor: Monitor = Monitor("clock-buckets"),
) -> None:
    """Compute running counts once, and write ``(word,n)`` for every token to each output.

    Outputs are partitioned by each line's ``clock``, which defaults to processing time.
    """
    file_sinks = (
        layout.sink(output, TextFormat(), LINE_ORDER, "bucket", monitor=monitor)
        for output in outputs
    )
    sink = through(rendered_lines, fan_out(*file_sinks))
    lines = source.stream(spark).select(
        *LINE_ORDER,
        processing_time_bucket(clock, layout.pattern).alias("bucket"),
        "line",
    )
    stream_running_counts(
        lines, "line", LINE_ORDER, sink, run or StreamRun.inside(outputs[0])
    )


def second_windows(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    clock: ColumnOrName | None = None,
    window: TumblingWindow = TumblingWindow(1),
    layout: OutputLayout = FLAT_LAYOUT,
    also_to: Sink | None = None,
    end_of_input: bool = False,
    run: StreamRun | None = None,
    monitor: Monitor = Monitor("second-windows"),
) -> None:
    """Write ``(word,total)`` per word and one-second window of ``clock``, which defaults to processing time.

    Output is partitioned by window end, since that is when a window is emitted.
    The text output does not identify the window, so pass ``also_to`` to receive the structured rows.
    """
    text_format = TextFormat(format_record("word", "total"))
    file_sink = layout.sink(
        output, text_format, ["window_start", "word"], "bucket", monitor=monitor
    )
    sink = through(
        lambda totals: totals.withColumn("bucket", layout.bucket("window_end")).drop(
            "window_end"
        ),
        file_sink if also_to is None else fan_out(file_sink, also_to),
    )
    clock_seconds = epoch_seconds(F.current_timestamp() if clock is None else clock)
    lines = source.stream(spark).select(clock_seconds.alias("clock_s"), "line")
    close_policy = ClockClosePolicy(wall_clock=clock is None)
    options = {
        "expand": partial(tokenize, text="line", keep=["clock_s"]),
        "end_of_input": end_of_input,
    }
    emit_closed_windows(
        lines,
        window,
        "clock_s",
        ["word"],
        close_policy,
        sink,
        run or StreamRun.inside(output),
        **options,
    )


def event_hour_avro(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    avro: AvroFormat = TIMED_COUNT_FORMAT,
    layout: OutputLayout = OutputLayout(),
    run: StreamRun | None = None,
    monitor: Monitor = Monitor("event-hour-avro"),
) -> None:
    """Write the running count per word and event second as Avro, partitioned by event hour.

    Late data is never dropped. Lines without a valid event time go to the output's quarantine table.
    """
    event_ts = F.timestamp_seconds("time")
    order_cols = ["time", "word", "count"]
    file_sink = layout.sink(
        output,
        avro,
        order_cols,
        layout.bucket(event_ts),
        counting=("count", "last"),
        monitor=monitor,
    )

    def to_records(ranges: DataFrame) -> DataFrame:
        count_cols = {name: F.col(name).cast("int") for name in file_sink.counting}
        # The sink repartitions the subranges by bucket before exploding them.
        subranges = split_ranges(
            ranges, TOTAL_BEFORE, TOTAL_AFTER, first="count", last="last", spread=False
        )
        return subranges.withColumns({**count_cols, "dt": format_iso(event_ts)})

    lines = source.stream(spark)
    words = timed_words(lines).withColumnRenamed("time_s", "time")
    run = run or StreamRun.inside(output)
    with run.alongside(
        "quarantine",
        get_invalid_timed_lines(lines),
        get_quarantine_table(spark, output),
    ):
        stream_count_ranges(
            words, ["word", "time"], through(to_records, file_sink), run
        )


def daily_windows(
    spark: SparkSession,
    source: LineSource,
    outputs: Sequence[str],
    *,
    window: TumblingWindow = TumblingWindow(DAY),
    delay: int = HOUR,
    layout: OutputLayout = OutputLayout(),
    end_of_input: bool = False,
    run: StreamRun | None = None,
    monitor: Monitor = Monitor("daily-windows"),
) -> None:
    """Write each closed daily window's counts per word and event second to every output, partitioned by event hour.

    A window closes ``delay`` seconds of event time after its end, and tokens that arrive later are
    dropped. Lines without a valid event time go to the first output's quarantine table.
    """
    event_ts = F.timestamp_seconds("time_s")
    record_text = format_record(
        "word", "total", "time_s", format_iso(event_ts), name=TIMED_COUNT_RECORD
    )
    output_cols = (
        "time_s",
        "word",
        layout.bucket(event_ts).alias("bucket"),
        record_text.alias("rendered"),
    )
    file_sinks = (
        layout.sink(output, TextFormat(), ["time_s", "word"], "bucket", monitor=monitor)
        for output in outputs
    )
    sink = through(lambda totals: totals.select(*output_cols), fan_out(*file_sinks))
    lines = source.stream(spark)
    # Only tokens advance the watermark. A line's tokens share its event time, so check lateness before tokenizing.
    event_seconds = epoch_seconds(parse_iso("sent_iso")).alias("time_s")
    valid_lines = (
        lines.filter(has_token("line"))
        .select(*LINE_ORDER, event_seconds, "line")
        .dropna(subset="time_s")
    )
    options = {
        "expand": partial(tokenize, text="line", keep=["time_s"]),
        "end_of_input": end_of_input,
    }
    close_policy = WatermarkClosePolicy(LINE_ORDER, delay)
    run = run or StreamRun.inside(outputs[0])
    with run.alongside(
        "quarantine",
        get_invalid_timed_lines(lines),
        get_quarantine_table(spark, outputs[0]),
    ):
        emit_closed_windows(
            valid_lines,
            window,
            "time_s",
            ["word", "time_s"],
            close_policy,
            sink,
            run,
            **options,
        )


def closed_windows_to_avro(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    keys: Sequence[str] = ("word",),
    aggregates: Sequence[str] = ("count", "min", "max"),
    window: TumblingWindow = TumblingWindow(DAY),
    delay: int = HOUR,
    layout: OutputLayout = OutputLayout(),
    limit: BatchLimit = BatchLimit(),
    end_of_input: bool = False,
    run: StreamRun | None = None,
    monitor: Monitor = Monitor("closed-windows"),
) -> None:
    """When a window closes, write one Avro record per key with the ``aggregates`` of its ``cnt``.

    ``source`` holds timestamped Parquet records; those with a null ``word`` or ``cnt``, or an invalid time,
    are skipped. Field names follow ``WINDOW_FIELDS``, and output is partitioned by window start.
    """
    stream = stream_files(spark, source, SCHEMAS["word_events"], limit=limit)
    records = stream.dropna(subset=["word", "cnt"]).filter(
        is_valid_epoch_seconds("time_s")
    )
    file_sink = layout.sink(
        output,
        AvroFormat(),
        ["window_start", *keys],
        layout.bucket("window_start"),
        monitor=monitor,
    )
    emit_closed_windows(
        records.select(*dict.fromkeys([*RECORD_ORDER, *keys, "cnt", "time_s"])),
        window,
        "time_s",
        keys,
        WatermarkClosePolicy(RECORD_ORDER, delay),
        with_materialized_batch(file_sink),
        run or StreamRun.inside(output),
        aggregates={
            WINDOW_FIELDS[agg_name]: Aggregate.of(agg_name, "cnt")
            for agg_name in aggregates
        },
        end_of_input=end_of_input,
    )
