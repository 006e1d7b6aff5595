"""Load, audit and repair the text that running-count jobs wrote to their time-partitioned sinks.

``files`` is a DataFrame with a text ``body`` per ``file_path``, such as ``sources.files.read_files``
returns for a directory tree. Paths have the form ``<sink>/yyyy/MM/dd/HH/<name>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.formats import TextFormat
from tallywick.functions.buckets import (
    bucket_from_path,
    is_in_hour_partition,
    is_in_dataset,
    is_committed,
    is_unfinished,
)
from tallywick.functions.records import parse_count
from tallywick.operators.running import running_aggregate
from tallywick.operators.tokens import explode_lines
from tallywick.sinks.files import FileSink
from tallywick.sinks.routing import get_quarantine_table
from tallywick.sinks.table import Table
from tallywick.workspace import checkpoint_with_metrics, scratch_tables

TIME_PARTITION_COLUMNS = ("year", "month", "day", "hour")


def load_counts(files: DataFrame, sink: str, output: str) -> DataFrame:
    """Parse the committed files of ``sink`` into a new table at ``output``, partitioned by year, month, day and hour.

    Malformed and truncated lines are quarantined. Returns the stored ``file_path``, ``line_no``,
    ``word`` and ``cnt``.
    """
    spark = files.sparkSession
    committed_files = files.filter(
        is_in_dataset("file_path", sink) & is_committed("file_path")
    )
    record = F.when(F.col("ended"), parse_count("line"))
    lines = explode_lines(committed_files, "body", ["file_path"]).withColumn(
        "record", record
    )
    partition_cols = {
        name: F.split(bucket_from_path("file_path"), "/")[index]
        for index, name in enumerate(TIME_PARTITION_COLUMNS)
    }
    records = (
        lines.dropna(subset="record")
        .select("file_path", "line_no", "record.*")
        .withColumns(partition_cols)
    )
    # Rebalance to write few files per hour while still splitting skewed hours across tasks.
    records.hint("rebalance", *TIME_PARTITION_COLUMNS).write.partitionBy(
        *TIME_PARTITION_COLUMNS
    ).parquet(output)

    reason = (
        F.when(F.col("ended"), "garbled line").otherwise("torn line").alias("reason")
    )
    get_quarantine_table(spark, output)(
        lines.filter(F.col("record").isNull()).select(
            "file_path", "line_no", "line", reason
        )
    )
    return (
        spark.read.schema(records.schema).parquet(output).drop(*TIME_PARTITION_COLUMNS)
    )


def recover_totals(files: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Return each ``word`` with its ``total`` across all runs and the number of ``runs`` it appears in.

    Every run counts from zero, so a word's total for a run is its maximum count in any of that
    run's files, committed or not.
    """
    run_totals = (
        _parse_valid_records(files, run_col)
        .groupBy("word", run_col)
        .agg(F.max("cnt").alias("total"))
    )
    return run_totals.groupBy("word").agg(
        F.sum("total").alias("total"), F.count("*").alias("runs")
    )


def hourly_counts(
    files: DataFrame, sinks: Sequence[str], output: str, run_col: str = "run_id"
) -> DataFrame:
    """Write the occurrence count and number of ``runs`` per ``word`` and hour ``bucket``, partitioned by ``day``.

    Counts increase monotonically within a run, so an hour's ``total`` is the delta from the maximum of all earlier
    hours, across the committed and unfinished files of ``sinks``. A word's window has one row per run and hour.
    """
    is_in_sinks = F.array_contains(
        F.array(*(is_in_dataset("file_path", sink) for sink in sinks)), True
    )
    data_files = files.filter(
        is_in_sinks & (is_committed("file_path") | is_unfinished("file_path"))
    )
    records = _parse_valid_records(
        data_files, run_col, bucket_from_path("file_path").alias("bucket")
    )
    max_counts = records.groupBy(run_col, "word", "bucket").agg(
        F.max("cnt").alias("cnt")
    )
    preceding_window = (
        Window.partitionBy(run_col, "word")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = max_counts.withColumn(
        "rise", F.col("cnt") - F.coalesce(F.max("cnt").over(preceding_window), F.lit(0))
    )
    agg_exprs = F.sum("rise").alias("total"), F.count("*").alias("runs")
    hourly_totals = (
        deltas.filter(F.col("rise") > 0).groupBy("bucket", "word").agg(*agg_exprs)
    )
    table = Table(files.sparkSession, output, partition_by="day")
    table.replace(
        hourly_totals.withColumn(
            "day", F.translate(F.substring_index("bucket", "/", 3), "/", "-")
        )
    )
    return table.read()


def find_count_gaps(files: DataFrame, sink: str, run_col: str = "run_id") -> DataFrame:
    """Return the count ranges (``first_missing`` to ``last_missing``) that ``sink`` never committed, per run and ``word``.

    A run writes every count from 1 up to the maximum in any of its files. A range is
    ``recoverable`` if it appears in the run's other files, such as unfinished files or a mirror's.
    """
    is_committed_in_sink = (
        is_in_dataset("file_path", sink) & is_committed("file_path")
    ).alias("is_safe")
    by_count = (
        _parse_valid_records(files, run_col, is_committed_in_sink)
        .filter(F.col("cnt") > 0)
        .groupBy(run_col, "word", "cnt")
    )
    observed_counts = checkpoint_with_metrics(
        by_count.agg(F.bool_or("is_safe").alias("is_safe"))
    )
    agg_inputs = {"previous": F.col("cnt"), "strays": (~F.col("is_safe")).cast("long")}

    def build_agg_expr(name: str) -> Column:
        return F.max(name) if name == "previous" else F.sum(name)

    running_stats = running_aggregate(
        observed_counts.rows,
        [run_col, "word"],
        ["cnt"],
        agg_inputs,
        build_agg_expr,
        inclusive=False,
        row_count=observed_counts.count,
    ).fillna(0, list(agg_inputs))
    count = F.col("cnt")
    missing_range = F.when(
        F.col("previous") + 1 < count,
        F.struct(F.lit(False), count, F.col("previous") + 1, count - 1),
    )
    # Gaps and islands: across consecutive recoverable counts, the count minus the number of earlier ones is constant.
    recoverable_range = F.when(
        ~F.col("is_safe"), F.struct(F.lit(True), count - F.col("strays"), count, count)
    )
    range_schema = (
        "struct<recoverable: boolean, stretch: long, first: long, last: long>"
    )
    ranges = running_stats.select(
        run_col,
        "word",
        F.inline(
            F.array_compact(
                F.array(
                    missing_range.cast(range_schema),
                    recoverable_range.cast(range_schema),
                )
            )
        ),
    )
    bounds = F.min("first").alias("first_missing"), F.max("last").alias("last_missing")
    gaps = ranges.groupBy(run_col, "word", "recoverable", "stretch").agg(*bounds)
    return gaps.select(run_col, "word", "first_missing", "last_missing", "recoverable")


def compare_sinks(
    files: DataFrame, main: str, mirror: str, run_col: str = "run_id"
) -> DataFrame:
    """Count each sink's committed lines, and those missing from the other sink, per run and ``bucket``."""
    matched_count = F.least("main", "mirror")
    by_run_and_bucket = _count_lines_per_sink(files, main, mirror, run_col).groupBy(
        run_col, "bucket"
    )
    return by_run_and_bucket.agg(
        F.sum("main").alias("main_lines"),
        F.sum("mirror").alias("mirror_lines"),
        F.sum(F.col("main") - matched_count).alias("only_main"),
        F.sum(F.col("mirror") - matched_count).alias("only_mirror"),
    )


def reconcile_sinks(
    files: DataFrame, main: str, mirror: str, output: str, run_col: str = "run_id"
) -> None:
    """Backfill records found in only one sink into ``output/<other sink>/<bucket>``, in separate files per run.

    The files are named ``file-mended-run-<run>-part-*``, so ``output`` can be the parent directory of
    the two sinks. A run writes each count once, so malformed and duplicate lines are not copied: those
    unmatched in the other sink are quarantined with their number of ``copies``.
    """
    main_has_more = F.col("main") > F.col("mirror")
    is_valid = parse_count("line").isNotNull()
    needs_backfill = is_valid & (F.least("main", "mirror") == 0)
    target_dir = F.concat_ws(
        "/", F.when(main_has_more, mirror).otherwise(main), "bucket"
    )
    run_prefix = F.concat(
        F.lit("mended-run-"), F.col(run_col).cast("string"), F.lit("-")
    )
    quarantine_cols = {
        "sink": F.when(main_has_more, main).otherwise(mirror),
        "copies": F.abs(F.col("main") - F.col("mirror")) - needs_backfill.cast("int"),
        "reason": F.when(is_valid, "repeated line").otherwise("garbled line"),
    }
    with scratch_tables(files.sparkSession) as store_temp:
        mismatches = store_temp(
            _count_lines_per_sink(files, main, mirror, run_col).filter(
                F.col("main") != F.col("mirror")
            )
        ).rows
        rejected_lines = (
            mismatches.withColumns(quarantine_cols)
            .filter(F.col("copies") > 0)
            .drop("main", "mirror")
        )
        get_quarantine_table(files.sparkSession, output)(rejected_lines)
        FileSink(output, TextFormat("line"), ["line"], target_dir, series=run_prefix)(
            mismatches.filter(needs_backfill)
        )


def build_partition_manifest(files: DataFrame) -> DataFrame:
    """Aggregate each file's ``file_path``, ``size`` and ``modified_at`` into one row per hour partition.

    A partition is ``ready`` for readers once it has a committed file and no unfinished ones.
    """
    committed = is_committed("file_path")
    unfinished = is_unfinished("file_path")
    partition_keys = F.substring_index("file_path", "/", 1).alias(
        "sink_root"
    ), bucket_from_path("file_path").alias("bucket")
    by_partition = files.filter(is_in_hour_partition("file_path")).groupBy(
        *partition_keys
    )
    partition_stats = by_partition.agg(
        F.count_if(committed).alias("committed"),
        F.count_if(unfinished).alias("unfinished"),
        F.count_if(~committed & ~unfinished).alias("other_files"),
        F.coalesce(F.sum(F.when(committed, F.col("size"))), F.lit(0)).alias(
            "committed_bytes"
        ),
        F.max("modified_at").alias("last_modified"),
    )
    return partition_stats.withColumn(
        "ready", (F.col("committed") > 0) & (F.col("unfinished") == 0)
    )


def _parse_valid_records(
    files: DataFrame, run_col: str, *extra_cols: Column
) -> DataFrame:
    """Return the run, ``word`` and ``cnt`` of each well-formed line. Skip truncated lines, which may be missing digits."""
    lines = explode_lines(files, "body", [run_col, *extra_cols]).filter("ended")
    records = lines.withColumn("record", parse_count("line")).dropna(subset="record")
    return records.select(*lines.columns[: 1 + len(extra_cols)], "record.*")


def _count_lines_per_sink(
    files: DataFrame, main: str, mirror: str, run_col: str
) -> DataFrame:
    """Count the occurrences of each committed ``line`` in ``main`` and ``mirror``, per run and ``bucket``.

    Aggregating matches identical lines one-to-one without a join.
    """
    committed_files = files.filter(
        (is_in_dataset("file_path", main) | is_in_dataset("file_path", mirror))
        & is_committed("file_path")
    )
    tagged_files = committed_files.select(
        run_col,
        bucket_from_path("file_path").alias("bucket"),
        is_in_dataset("file_path", main).alias("in_main"),
        F.split("body", "\n").alias("pieces"),
    )
    # A file with no complete lines yields one null line, which keeps its partition in the result.
    complete_lines = F.explode_outer(F.slice("pieces", 1, F.array_size("pieces") - 1))
    lines = tagged_files.select(
        run_col, "bucket", "in_main", complete_lines.alias("line")
    )
    return lines.groupBy(run_col, "bucket", "line").agg(
        F.count(F.when(F.col("in_main"), F.col("line"))).alias("main"),
        F.count(F.when(~F.col("in_main"), F.col("line"))).alias("mirror"),
    )
