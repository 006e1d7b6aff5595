"""Command-line entry points for the jobs. Paths may be on any file system that Spark can access."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.formats import AVRO_CODECS, TIMED_COUNT_FORMAT
from tallywick.functions.buckets import is_committed, is_unfinished
from tallywick.functions.times import DAY, HOUR
from tallywick.jobs import avro_archive, batch_counts, stream_counts, text_archive
from tallywick.jobs.avro_lifecycle import IncrementalCompaction, RetentionRollup
from tallywick.jobs.stream_counts import (
    PROCESSING_TIME_LAYOUT,
    FLAT_LAYOUT,
    WINDOW_FIELDS,
    OutputLayout,
)
from tallywick.monitor import Monitor, logger
from tallywick.operators.windows import TumblingWindow
from tallywick.plans.catalog import all_queries
from tallywick.session import build_session
from tallywick.sinks.table import Table
from tallywick.sources.files import list_files, read_files
from tallywick.sources.lines import LINE_FORMATS, LineSource
from tallywick.sources.tables import BatchLimit
from tallywick.streaming.run import StreamRun
from tallywick.workspace import new_location

_DATASET_NAME = "tree"

_ARGUMENTS = {
    "input": {"help": "the file or folder to read"},
    "output": {
        "nargs": "?",
        "help": "the folder to write (default: a new one under spark.checkpoint.dir)",
    },
    "--format": {
        "choices": LINE_FORMATS,
        "default": "parquet",
        "help": "the input's format (default: parquet)",
    },
    "--clock": {
        "metavar": "COLUMN",
        "help": "a column that stands in for the wall clock, such as received_at",
    },
    "--batch-id": {
        "type": int,
        "default": 0,
        "metavar": "N",
        "help": "tells apart runs that share an output",
    },
    "--mirror": {
        "action": "append",
        "default": [],
        "metavar": "FOLDER",
        "help": "a further copy of the output",
    },
    "--pattern": {
        "help": "the date pattern of the folders, such as yyyy/MM/dd (default: the job's own hour folders)"
    },
    "--prefix": {"help": "the start of the file names (default: file-)"},
    "--max-file-bytes": {
        "type": int,
        "metavar": "N",
        "help": "the size at which a new file starts",
    },
    "--suffix": {"help": "the end of the file names (default: that of the format)"},
    "--single-file": {"action": "store_true", "help": "write one file, with one task"},
    "--single-file-at": {
        "metavar": "FOLDER",
        "help": "when the run stops, also write all output as one file there",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch per interval such as '10 seconds'",
    },
    "--files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "the most input files in one batch",
    },
    "--bytes-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "or else the most input bytes in one batch",
    },
    "--allow-overlap": {
        "action": "store_true",
        "help": "accept a batch with records from before the last one's end",
    },
    "--checkpoint": {
        "metavar": "FOLDER",
        "help": "where progress and state are kept (default: inside the output)",
    },
    "--end-of-input": {
        "action": "store_true",
        "help": "no more input will come, so emit the open windows too",
    },
    "--window": {
        "type": int,
        "metavar": "SECONDS",
        "help": "another window size than the job's own",
    },
    "--delay": {
        "type": int,
        "default": HOUR,
        "metavar": "SECONDS",
        "help": "the watermark's delay (default: 3600)",
    },
    "--codec": {
        "choices": list(AVRO_CODECS),
        "default": "uncompressed",
        "help": "the Avro codec",
    },
    "--level": {"type": int, "help": "the codec's compression level"},
    "--keys": {
        "nargs": "+",
        "default": ["word"],
        "metavar": "COLUMN",
        "help": "what to group by (default: word)",
    },
    "--aggregates": {
        "nargs": "+",
        "choices": list(WINDOW_FIELDS),
        "default": ["count", "min", "max"],
    },
    "--keep-from": {
        "required": True,
        "metavar": "DAY",
        "help": "the first day that stays raw, such as 2025/01/01",
    },
    "--run-pattern": {
        "default": "()",
        "help": "a regex whose first group finds the run in a file's path",
    },
}
_RUN_OPTIONS = (
    "--every",
    "--files-per-batch",
    "--bytes-per-batch",
    "--allow-overlap",
    "--checkpoint",
)
_STREAM_OPTIONS = ("--format", *_RUN_OPTIONS)
_LAYOUT_OPTIONS = ("--pattern", "--prefix", "--suffix", "--max-file-bytes")
_WINDOW_OPTIONS = ("--window", "--end-of-input", *_LAYOUT_OPTIONS)


# Handler docstrings are used as CLI help text and must complete the sentence "Write ..." (see build_parser).
def _count_words(spark: SparkSession, args: Namespace) -> None:
    """the total of every word"""
    batch_counts.count_words(spark, _build_line_source(args), args.output)


def _lines_to_text(spark: SparkSession, args: Namespace) -> None:
    """every token's running count as text"""
    batch_counts.lines_to_text(spark, _build_line_source(args), args.output)


def _lines_to_buckets(spark: SparkSession, args: Namespace) -> None:
    """every token's running count as text in hour folders"""
    batch_counts.lines_to_buckets(
        spark,
        _build_line_source(args),
        args.output,
        clock=args.clock,
        batch_id=args.batch_id,
    )


def _files_to_text(spark: SparkSession, args: Namespace) -> None:
    """the running counts of text files, in input order"""
    batch_counts.files_to_text(
        spark, args.input, args.output, single_file=args.single_file
    )


def _stream_word_counts(spark: SparkSession, args: Namespace) -> None:
    """a stream's running counts as a table"""
    stream_counts.stream_word_counts(
        spark, _build_line_source(args), args.output, run=_run(args)
    )


def _stream_named_records(spark: SparkSession, args: Namespace) -> None:
    """a stream's running counts as named records, in arrival order"""
    stream_counts.named_records(
        spark,
        _build_line_source(args),
        args.output,
        single_file_at=args.single_file_at,
        run=_run(args),
    )


def _stream_processing_time_buckets(spark: SparkSession, args: Namespace) -> None:
    """a stream's running counts in the clock-hour folders of one or more outputs"""
    outputs = [args.output, *args.mirror]
    layout = _build_layout(args, PROCESSING_TIME_LAYOUT)
    stream_counts.clock_buckets(
        spark,
        _build_line_source(args),
        outputs,
        clock=args.clock,
        layout=layout,
        run=_run(args),
    )


def _stream_per_second_counts(spark: SparkSession, args: Namespace) -> None:
    """a stream's counts per second of the clock, in hour folders"""
    options = {
        "clock": args.clock,
        "window": TumblingWindow(args.window or 1),
        "end_of_input": args.end_of_input,
    }
    layout = _build_layout(args, FLAT_LAYOUT)
    stream_counts.second_windows(
        spark,
        _build_line_source(args),
        args.output,
        layout=layout,
        run=_run(args),
        **options,
    )


def _stream_event_hour_avro(spark: SparkSession, args: Namespace) -> None:
    """a stream's running counts per word and event second, as Avro in event-hour folders"""
    avro_format = replace(TIMED_COUNT_FORMAT, codec=args.codec, level=args.level)
    stream_counts.event_hour_avro(
        spark,
        _build_line_source(args),
        args.output,
        avro=avro_format,
        layout=_build_layout(args),
        run=_run(args),
    )


def _stream_daily_windows(spark: SparkSession, args: Namespace) -> None:
    """a stream's counts per word and event second, written when their day closes"""
    options = {
        "window": TumblingWindow(args.window or DAY),
        "delay": args.delay,
        "end_of_input": args.end_of_input,
    }
    outputs = [args.output, *args.mirror]
    stream_counts.daily_windows(
        spark,
        _build_line_source(args),
        outputs,
        layout=_build_layout(args),
        run=_run(args),
        **options,
    )


def _stream_closed_windows(spark: SparkSession, args: Namespace) -> None:
    """a record stream's count, sum, minimum or maximum per key as Avro, each window once when it closes"""
    agg_options = {
        name: getattr(args, name)
        for name in ("keys", "aggregates", "delay", "end_of_input")
    }
    stream_options = {
        "window": TumblingWindow(args.window or DAY),
        "layout": _build_layout(args),
        "limit": _build_batch_limit(args),
    }
    stream_counts.closed_windows_to_avro(
        spark, args.input, args.output, run=_run(args), **stream_options, **agg_options
    )


def _compact_avro(spark: SparkSession, args: Namespace) -> None:
    """a tree of Avro files rewritten as few large ones, by true event hour"""
    avro_archive.compact_dataset(spark, args.input, args.output)


def _compact_avro_incremental(spark: SparkSession, args: Namespace) -> None:
    """the Avro files that came since the last run, merged into a compacted tree"""
    IncrementalCompaction(
        spark, args.input, args.output, _build_layout(args).max_file_bytes
    ).run()


def _retire_avro(spark: SparkSession, args: Namespace) -> None:
    """daily word totals of a tree's old Avro files, and a list of the files that may now be deleted"""
    rollup = RetentionRollup(spark, args.input, args.output)
    Monitor("staying").preview(rollup.run(args.keep_from))
    Table(spark, f"{args.output}/_deletable").replace(rollup.retired_files())


def _recover_avro(spark: SparkSession, args: Namespace) -> None:
    """the complete records of a tree's unfinished Avro files"""
    files_df = read_files(spark, args.input, is_unfinished("file_path"))
    avro_archive.recover_in_progress_files(
        _prefix_dataset_name(files_df), _DATASET_NAME, args.output
    )


def _repair_avro(spark: SparkSession, args: Namespace) -> None:
    """real Avro for a tree's files that are named as Avro but hold text"""
    files_df = read_files(spark, args.input, is_committed("file_path"))
    avro_archive.repair_mislabelled_files(
        _prefix_dataset_name(files_df), _DATASET_NAME, args.output
    )


def _load_text(spark: SparkSession, args: Namespace) -> None:
    """a tree of counts in text, loaded as a table"""
    files_df = read_files(spark, args.input, is_committed("file_path")).withColumn(
        "body", F.col("body").cast("string")
    )
    text_archive.load_counts(_prefix_dataset_name(files_df), _DATASET_NAME, args.output)


def _compute_hourly_counts(spark: SparkSession, args: Namespace) -> None:
    """a table of each word's occurrences per hour, from the running counts in a text tree and its mirrors"""
    is_data_file = is_committed("file_path") | is_unfinished("file_path")
    dataset_dfs = (
        read_files(spark, root, is_data_file) for root in (args.input, *args.mirror)
    )
    files_df = reduce(lambda acc, df: acc.union(df), dataset_dfs)
    columns = {
        "body": F.col("body").cast("string"),
        "run_id": F.regexp_extract("file_path", args.run_pattern, 1),
    }
    text_archive.hourly_counts(
        _prefix_dataset_name(files_df.withColumns(columns)),
        [_DATASET_NAME],
        args.output,
    )


def _build_manifest(spark: SparkSession, args: Namespace) -> None:
    """a table of a tree's hour folders and whether they are ready to read"""
    manifest_df = text_archive.build_partition_manifest(
        _prefix_dataset_name(list_files(spark, args.input))
    )
    manifest_df.drop("sink_root").write.parquet(args.output)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """the result of a ready-made query, as Parquet"""
    all_queries()[args.name](spark, args.input).write.parquet(args.output)


_JOBS: dict[str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]] = {
    "count-words": (_count_words, ["--format"]),
    "lines-to-text": (_lines_to_text, ["--format"]),
    "lines-to-buckets": (_lines_to_buckets, ["--format", "--clock", "--batch-id"]),
    "files-to-text": (_files_to_text, ["--single-file"]),
    "stream-word-counts": (_stream_word_counts, _STREAM_OPTIONS),
    "named-records": (_stream_named_records, [*_STREAM_OPTIONS, "--single-file-at"]),
    "clock-buckets": (
        _stream_processing_time_buckets,
        [*_STREAM_OPTIONS, "--clock", "--mirror", *_LAYOUT_OPTIONS],
    ),
    "second-windows": (
        _stream_per_second_counts,
        [*_STREAM_OPTIONS, "--clock", *_WINDOW_OPTIONS],
    ),
    "event-hour-avro": (
        _stream_event_hour_avro,
        [*_STREAM_OPTIONS, "--codec", "--level", *_LAYOUT_OPTIONS],
    ),
    "daily-windows": (
        _stream_daily_windows,
        [*_STREAM_OPTIONS, "--mirror", "--delay", *_WINDOW_OPTIONS],
    ),
    "closed-windows": (
        _stream_closed_windows,
        [*_RUN_OPTIONS, "--keys", "--aggregates", "--delay", *_WINDOW_OPTIONS],
    ),
    "compact-avro": (_compact_avro, []),
    "compact-new-avro": (_compact_avro_incremental, ["--max-file-bytes"]),
    "retire-avro": (_retire_avro, ["--keep-from"]),
    "salvage-avro": (_recover_avro, []),
    "repair-avro": (_repair_avro, []),
    "load-text": (_load_text, []),
    "hourly-counts": (_compute_hourly_counts, ["--mirror", "--run-pattern"]),
    "manifest": (_build_manifest, []),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallywick",
        description="Count words and write time-bucketed files with Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (handler, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=f"Write {handler.__doc__}."
        )
        for argument in ("input", "output", *options):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(handler=handler)

    queries = all_queries()
    query_help = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in sorted(queries.items())
    )
    subparser = subparsers.add_parser(
        "query",
        help=_run_query.__doc__,
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "name", choices=sorted(queries), metavar="name", help="one of the queries below"
    )
    subparser.add_argument("input", help="the folder that holds the tables")
    subparser.add_argument("output", **_ARGUMENTS["output"])
    subparser.set_defaults(handler=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its output path. Progress and previews are logged to stderr."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if conflict := _find_option_conflict(args):
        parser.error(conflict)
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"tallywick {args.job}")
    args.output = args.output or new_location(spark, args.job)
    logger.info("%s: writing to %s", args.job, args.output)
    args.handler(spark, args)
    print(args.output)


def _find_option_conflict(args: Namespace) -> str | None:
    """Return an error message if the options are incompatible, otherwise None."""
    options = vars(args)
    if options.get("files_per_batch") and options.get("bytes_per_batch"):
        return "give either --files-per-batch or --bytes-per-batch"
    if options.get("format") == "text" and args.job in (
        "event-hour-avro",
        "daily-windows",
    ):
        return (
            f"{args.job} needs each line's sent_iso, which --format text does not have"
        )
    if (
        options.get("format") == "text"
        and args.job == "lines-to-buckets"
        and args.clock
    ):
        return "text files that are read as a batch have no column to serve as --clock"
    return None


def _build_batch_limit(args: Namespace) -> BatchLimit:
    return BatchLimit(
        getattr(args, "files_per_batch", None), getattr(args, "bytes_per_batch", None)
    )


def _build_line_source(args: Namespace) -> LineSource:
    return LineSource(args.input, args.format, _build_batch_limit(args))


def _run(args: Namespace) -> StreamRun:
    checkpoint = args.checkpoint or StreamRun.inside(args.output).checkpoint
    return StreamRun(checkpoint, args.every, check_order=not args.allow_overlap)


def _build_layout(
    args: Namespace, default: OutputLayout = OutputLayout()
) -> OutputLayout:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(OutputLayout)
    }
    return replace(
        default,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _prefix_dataset_name(files_df: DataFrame) -> DataFrame:
    """Prefix ``file_path`` with the dataset name, as the archive jobs expect."""
    return files_df.withColumn(
        "file_path", F.concat(F.lit(f"{_DATASET_NAME}/"), "file_path")
    )
