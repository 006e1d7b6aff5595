"""Queries that write to a sink and read the output back."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.formats import TIMED_COUNT_FORMAT, AvroFormat, ParquetFormat, TextFormat
from tallywick.functions.buckets import (
    DAY_PATTERN,
    FLAT_HOUR_PATTERN,
    bucket_from_path,
    processing_time_bucket,
    time_bucket,
)
from tallywick.functions.columns import ColumnOrName
from tallywick.functions.records import TIMED_COUNT_RECORD, format_record
from tallywick.functions.times import format_iso
from tallywick.jobs.exports import export_avro, export_avro_by_time, write_avro
from tallywick.jobs.timed_lines import timed_words
from tallywick.monitor import Monitor
from tallywick.operators.counts import word_totals
from tallywick.operators.tokens import tokenize
from tallywick.plans.common import TABLE_TO_AVRO_COLUMNS, AVRO_TO_TABLE_COLUMNS
from tallywick.plans.sql import (
    FEED_TOKENS,
    sql_hour_bucket,
    sql_timestamp_seconds,
    sql_iso,
    sql_utc,
)
from tallywick.session import run_concurrently
from tallywick.sinks.delimited import DelimitedFormat
from tallywick.sinks.files import FileSink
from tallywick.sinks.routing import (
    Metric,
    MetricsSink,
    with_materialized_batch,
    fan_out,
    through,
)
from tallywick.sinks.table import Table
from tallywick.sources.avro import read_avro_layouts
from tallywick.sources.buckets import (
    read_buckets,
    read_buckets_in_order,
    read_in_order,
    list_visible_files,
)
from tallywick.sources.files import scan_files
from tallywick.sources.positions import ROW_ID_COLUMNS, with_row_id
from tallywick.sources.tables import (
    LINE_ORDER,
    read_balanced_table,
    read_table,
    stream_table,
)
from tallywick.streaming.run import StreamRun
from tallywick.workspace import new_location

_LINE_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Line",
        "fields": [
            {"name": "line_id", "type": "long"},
            {"name": "line", "type": ["null", "string"]},
        ],
    }
)

_FEED_TOTALS = f"(SELECT word, count(*) AS total FROM {FEED_TOKENS} GROUP BY word)"

_COMPLETE_EXPORTS = """(
    SELECT * FROM export_records WHERE word IS NOT NULL AND cnt IS NOT NULL AND time_s IS NOT NULL AND dt IS NOT NULL
)"""


def _write_feed_totals(spark: SparkSession, data_dir: str, *order: ColumnOrName) -> str:
    sink = FileSink(
        new_location(spark, "text"), TextFormat(format_record("word", "total")), order
    )
    with_materialized_batch(sink)(
        word_totals(read_balanced_table(spark, data_dir, "feed_lines"), "line")
    )
    return sink.root


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts of ``feed_lines`` as text, one line per word, and read them back."""
    return TextFormat().load(spark, _write_feed_totals(spark, data_dir))


RENDERED_TOTALS_SQL = (
    f"SELECT '(' || word || ',' || total || ')' AS rendered FROM {_FEED_TOTALS}"
)


def sink_text_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts as text, sorted by descending frequency, and read them back with line numbers."""
    return read_in_order(
        spark,
        _write_feed_totals(spark, data_dir, -F.col("total"), "word"),
        TextFormat(),
    )


RENDERED_TOTALS_IN_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY total DESC, word) AS line_no, '(' || word || ',' || total || ')' AS rendered
FROM {_FEED_TOTALS}
"""


def _write_totals_by_arrival_time(
    spark: SparkSession, data_dir: str, pattern: str, **naming: str
) -> DataFrame:
    """Count words per arrival-time bucket, write one directory per bucket, and read the output back."""
    bucket = processing_time_bucket("received_at", pattern).alias("bucket")
    totals = (
        tokenize(read_balanced_table(spark, data_dir, "feed_lines"), "line", [bucket])
        .groupBy("bucket", "word")
        .count()
    )
    text_format = TextFormat(format_record("word", "count"))
    sink = FileSink(
        new_location(spark, "periods"), text_format, ["word"], "bucket", **naming
    )
    with_materialized_batch(sink)(totals)
    return read_buckets(spark, sink.root, text_format, depth=len(pattern.split("/")))


def _sql_totals_by_arrival_time(strftime_pattern: str) -> str:
    return f"""
SELECT strftime(received_at, '{strftime_pattern}') AS bucket, '(' || word || ',' || count(*) || ')' AS rendered
FROM {FEED_TOKENS}
GROUP BY bucket, word
"""


def sink_bucketed_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts per arrival hour to the default ``yyyy-MM-dd--HH`` buckets and read them back."""
    return _write_totals_by_arrival_time(spark, data_dir, FLAT_HOUR_PATTERN)


TOTALS_BY_FLAT_HOUR_SQL = _sql_totals_by_arrival_time("%Y-%m-%d--%H")


def sink_bucketed_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts per arrival date to custom ``yyyy/MM/dd`` buckets and read them back."""
    return _write_totals_by_arrival_time(spark, data_dir, DAY_PATTERN)


TOTALS_BY_DAY_SQL = _sql_totals_by_arrival_time("%Y/%m/%d")


def sink_named_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily counts with a custom file prefix and suffix; return them with file names, numbers masked as N."""
    lines = _write_totals_by_arrival_time(
        spark, data_dir, DAY_PATTERN, prefix="totals-", suffix=".log"
    )
    return lines.select(
        "bucket",
        "rendered",
        F.regexp_replace("_metadata.file_name", r"\d+", "N").alias("part_name"),
    )


TOTALS_WITH_PART_NAME_SQL = (
    f"SELECT *, 'totals-part-N-N.log' AS part_name FROM ({TOTALS_BY_DAY_SQL})"
)


def sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line stream once, fan it out to daily Avro and Parquet buckets, and union both outputs."""
    root = new_location(spark, "sinks")
    lines = stream_table(spark, data_dir, "feed_lines")
    formats = {
        "avro": AvroFormat(_LINE_AVRO_SCHEMA),
        "parquet": ParquetFormat(lines.select("line_id", "line").schema),
    }
    day_bucket = processing_time_bucket("received_at", DAY_PATTERN)
    sinks = (
        FileSink(f"{root}/{name}", file_format, LINE_ORDER, day_bucket)
        for name, file_format in formats.items()
    )
    StreamRun.inside(root).process(lines.select(*LINE_ORDER, "line"), fan_out(*sinks))
    avro_df, parquet_df = (
        read_buckets(spark, f"{root}/{name}", file_format, depth=3).select(
            F.lit(name).alias("sink"), "*"
        )
        for name, file_format in formats.items()
    )
    return avro_df.unionByName(parquet_df)


LINES_IN_BOTH_FORMATS_SQL = f"""
SELECT unnest(['avro', 'parquet']) AS sink, strftime({sql_utc("received_at")}, '%Y/%m/%d') AS bucket, line_id, line
FROM feed_lines
"""


def sink_bucketed_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write timestamped unit counts as text, bucketed by event hour regardless of lateness, and read them back."""
    text_format = TextFormat(
        format_record(
            "word", "cnt", "time_s", format_iso("dt"), name=TIMED_COUNT_RECORD
        )
    )
    sink = FileSink(
        new_location(spark, "hours"),
        text_format,
        [*LINE_ORDER, "pos"],
        time_bucket("dt"),
    )
    sink(timed_words(read_balanced_table(spark, data_dir, "feed_lines"), LINE_ORDER))
    return read_buckets(spark, sink.root, text_format)


TIMESTAMPED_WORDS_BY_EVENT_HOUR_SQL = f"""
SELECT {sql_hour_bucket("time_s")} AS bucket,
    'WordCountWithTime(' || concat_ws(',', word, 1, time_s, {sql_iso(sql_timestamp_seconds("time_s"))}) || ')' AS rendered
FROM {FEED_TOKENS}
WHERE time_s IS NOT NULL
"""


def sink_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines in daily buckets, rolling files at 1/50 of the total size, and return file stats per bucket."""
    lines = read_table(spark, data_dir, "feed_lines").filter(F.col("line").isNotNull())
    total_bytes = lines.agg(F.sum(F.octet_length("line") + 1)).first()[0] or 1
    day_bucket = time_bucket("received_at", DAY_PATTERN)
    output = new_location(spark, "archive")
    FileSink(
        output,
        TextFormat("line"),
        LINE_ORDER,
        day_bucket,
        math.ceil(total_bytes / 50),
        fill_files=True,
    )(lines)
    files_by_bucket = list_visible_files(spark, output).groupBy(
        bucket_from_path("path", depth=3).alias("bucket")
    )
    return files_by_bucket.agg(
        F.sum("length").alias("stored_bytes"),
        F.count("*").alias("files"),
        F.max("length").alias("largest_file"),
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``word_tallies`` as semicolon-delimited text and read it back."""
    tallies = read_table(spark, data_dir, "word_tallies").select("seq", "word", "cnt")
    output = new_location(spark, "delimited")
    csv_format = DelimitedFormat(field_separator=";", row_separator="\n")
    csv_format.write(tallies, output)
    return csv_format.read(spark, output, tallies.schema)


TALLIES_SQL = "SELECT seq, word, cnt FROM word_tallies"


def encode_tallies(tallies: DataFrame) -> DataFrame:
    """Serialize rows in a custom tab-delimited format, with hex-encoded words and ``NULL`` for nulls."""
    fields = F.col("seq").cast("string"), F.hex("word"), F.col("cnt").cast("string")
    return tallies.withColumn(
        "rendered",
        F.concat_ws("\t", *(F.coalesce(field, F.lit("NULL")) for field in fields)),
    )


def sink_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``word_tallies`` through a custom encoder to a file sink and read the output back."""
    sink = FileSink(new_location(spark, "encoded"), TextFormat())
    StreamRun.inside(sink.root).process(
        stream_table(spark, data_dir, "word_tallies"), through(encode_tallies, sink)
    )
    return sink.file_format.load(spark, sink.root).toDF("encoded")


ENCODED_TALLIES_SQL = """
SELECT concat_ws(chr(9), seq, coalesce(hex(encode(word)), 'NULL'), coalesce(cnt::VARCHAR, 'NULL')) AS encoded
FROM word_tallies
"""


def sink_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``word_events`` into a table and return the observed metrics with the table's row count."""
    output = new_location(spark, "records")
    metrics = {
        "records": Metric(F.count("*"), sum),
        "null_words": Metric(F.count_if(F.col("word").isNull()), sum),
        "total": Metric(F.sum("cnt"), sum),
        "min_time_s": Metric(F.min("time_s"), min),
        "max_time_s": Metric(F.max("time_s"), max),
    }
    metrics_sink = MetricsSink(
        Table(spark, output), Monitor("word-events", preview_rows=0), metrics
    )
    StreamRun.inside(output).process(
        stream_table(spark, data_dir, "word_events"), metrics_sink
    )
    metric_columns = (
        F.lit(value).cast("long").alias(name)
        for name, value in metrics_sink.totals.items()
    )
    return (
        metrics_sink.table.read()
        .agg(F.count("*").alias("written"))
        .select(*metric_columns, "written")
    )


STREAM_METRICS_SQL = """
SELECT count(*) AS records, count(*) - count(word) AS null_words, sum(cnt)::BIGINT AS total,
    min(time_s) AS min_time_s, max(time_s) AS max_time_s, count(*) AS written
FROM word_events
"""


def sink_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export records that conform to the Avro schema and read them back."""
    output = new_location(spark, "avro")
    export_avro(
        read_table(spark, data_dir, "export_records").withColumnsRenamed(
            TABLE_TO_AVRO_COLUMNS
        ),
        output,
        TIMED_COUNT_FORMAT,
    )
    return TIMED_COUNT_FORMAT.load(spark, output).withColumnsRenamed(
        AVRO_TO_TABLE_COLUMNS
    )


COMPLETE_EXPORTS_SQL = f"SELECT word, cnt, time_s, dt FROM {_COMPLETE_EXPORTS}"


def sink_avro_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write export records as Avro, bucketed by event hour, and return each with its position in its bucket."""
    records = with_row_id(
        read_table(spark, data_dir, "export_records")
    ).withColumnsRenamed(TABLE_TO_AVRO_COLUMNS)
    output = new_location(spark, "avro")
    export_avro_by_time(records, output, ["seq", *ROW_ID_COLUMNS], TIMED_COUNT_FORMAT)
    return read_buckets_in_order(spark, output, TIMED_COUNT_FORMAT).withColumnsRenamed(
        AVRO_TO_TABLE_COLUMNS
    )


EXPORTS_BY_EVENT_HOUR_SQL = f"""
SELECT {sql_hour_bucket("time_s")} AS bucket, row_number() OVER (PARTITION BY time_s // 3600 ORDER BY seq) - 1 AS pos,
    word, cnt, time_s, dt
FROM {_COMPLETE_EXPORTS}
WHERE time_s BETWEEN 0 AND 9999999999
"""


def _export_variants(
    spark: SparkSession, data_dir: str, variants: Mapping[object, AvroFormat]
) -> str:
    """Write the export records with no null fields once per variant, to a subdirectory named after it."""
    records = (
        read_balanced_table(spark, data_dir, "export_records")
        .withColumnsRenamed(TABLE_TO_AVRO_COLUMNS)
        .dropna()
    )
    root = new_location(spark, "avro")
    run_concurrently(
        spark,
        [
            partial(write_avro, records, f"{root}/{name}", avro_format)
            for name, avro_format in variants.items()
        ],
    )
    return root


def _aggregate_variant_layouts(
    spark: SparkSession, root: str, *figures: Column
) -> DataFrame:
    layouts = read_avro_layouts(scan_files(spark, root)).withColumn(
        "blocks", F.size("blocks")
    )
    return layouts.groupBy(
        bucket_from_path("file_path", depth=1).alias("bucket"), "codec"
    ).agg(*figures)


def sink_avro_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the same records with five Avro codecs and return each output's size and summary statistics."""
    codec_levels = {
        "uncompressed": None,
        "deflate": 9,
        "snappy": None,
        "bzip2": None,
        "xz": 6,
    }
    variants = {
        codec: replace(TIMED_COUNT_FORMAT, codec=codec, level=level)
        for codec, level in codec_levels.items()
    }
    root = _export_variants(spark, data_dir, variants)
    sizes = _aggregate_variant_layouts(spark, root, F.sum("size").alias("stored_bytes"))
    records_by_codec = read_buckets(spark, root, TIMED_COUNT_FORMAT, depth=1).groupBy(
        "bucket"
    )
    record_stats = records_by_codec.agg(
        F.count("*").alias("records"),
        F.count_distinct("word").alias("words"),
        F.sum("count").alias("total"),
    )
    return (
        sizes.join(record_stats, "bucket", "left")
        .fillna(0)
        .select("codec", "records", "words", "total", "stored_bytes")
    )


def sink_avro_block_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the block counts of the same Avro export at a small block size and at the default."""
    block_sizes = (4096, TIMED_COUNT_FORMAT.block_bytes)
    root = _export_variants(
        spark,
        data_dir,
        {size: replace(TIMED_COUNT_FORMAT, block_bytes=size) for size in block_sizes},
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("records", "payload_bytes", "blocks")
    )
    layout_stats = _aggregate_variant_layouts(
        spark, root, F.count("*").alias("files"), *sum_exprs
    )
    block_bytes = F.col("bucket").cast("int").alias("block_bytes")
    return layout_stats.select(
        block_bytes, "records", "payload_bytes", "files", "blocks"
    )
