"""Queries that read, tokenize and format text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions import records
from tallywick.functions.buckets import file_name
from tallywick.functions.text import (
    lower_case,
    drop_empty_strings,
    split_text,
    drop_trailing_empty_strings,
)
from tallywick.operators.tokens import tokenize, with_unit_count
from tallywick.plans.sql import FEED_TOKENS
from tallywick.sinks.routing import through
from tallywick.sinks.table import Table
from tallywick.sinks.unpack import unpack_files
from tallywick.sources.tables import read_balanced_table, read_table
from tallywick.sources.text import stream_new_files, lines_of, read_lines
from tallywick.streaming.run import StreamRun
from tallywick.workspace import new_location


def unpack_text_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack ``text_files`` into a directory. Files are named by ID because their paths may not be unique."""
    filename_expr = F.concat(F.col("file_id").cast("string"), F.lit(".txt"))
    return unpack_files(
        read_balanced_table(spark, data_dir, "text_files"),
        new_location(spark, "inbox"),
        filename_expr,
    )


def unpacked_file_id() -> Column:
    """Extract the file ID from the ``file_path`` of an unpacked text file."""
    return (
        F.substring_index(file_name("file_path"), ".", 1).cast("long").alias("file_id")
    )


def source_text_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of text files and return each line with its file ID and line number."""
    return read_lines(spark, unpack_text_files(spark, data_dir)).select(
        unpacked_file_id(), "line_no", "line"
    )


FILE_LINES_SQL = r"""
SELECT file_id, line_no, regexp_replace(piece, '\r$', '') AS line
FROM (
    SELECT file_id, len(pieces) AS last_no, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT file_id, string_split(body, chr(10)) AS pieces FROM text_files)
)
WHERE line_no < last_no OR piece <> ''
"""


def source_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from a monitored directory, append their numbered lines to a table, and read it back."""
    output = new_location(spark, "lines")
    table = Table(spark, output, schema="file_path string, line_no bigint, line string")
    files = stream_new_files(spark, unpack_text_files(spark, data_dir))
    StreamRun.inside(output).process(files, through(lines_of, table))
    return table.read().select(unpacked_file_id(), "line_no", "line")


def text_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feed line to lowercase."""
    return read_table(spark, data_dir, "feed_lines").select(
        "line_id", lower_case("line").alias("lowered")
    )


LOWERED_LINES_SQL = "SELECT line_id, lower(line) AS lowered FROM feed_lines"


def text_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on delimiters, preserving case and any leading empty token."""
    lines = read_balanced_table(spark, data_dir, "feed_lines").withColumn(
        "pieces", split_text("line")
    )
    return lines.select(
        "line_id",
        F.posexplode(drop_trailing_empty_strings("pieces")).alias("pos", "piece"),
    )


def _sql_split_text(text: str, name: str) -> str:
    return rf"""
SELECT line_id, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS {name}
FROM (
    SELECT line_id, regexp_split_to_array(regexp_replace({text}, '\W+$', ''), '\W+') AS pieces
    FROM feed_lines
    WHERE line = '' OR regexp_matches({text}, '\w')
)
"""


LINE_PIECES_SQL = _sql_split_text("line", "piece")


def tokenize_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line, keeping the empty token when a line is empty or starts with punctuation."""
    return tokenize(
        read_balanced_table(spark, data_dir, "feed_lines"),
        "line",
        ["line_id"],
        keep_empty=True,
    )


RAW_TOKENS_SQL = _sql_split_text("lower(line)", "word")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into one row per word, with its position."""
    return tokenize(
        read_balanced_table(spark, data_dir, "feed_lines"), "line", ["line_id"]
    )


WORD_TOKENS_SQL = f"SELECT line_id, pos, word FROM {FEED_TOKENS}"


def filter_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each line before and after filtering out empty strings."""
    lines = read_balanced_table(spark, data_dir, "feed_lines").dropna(subset="line")
    split_lines = lines.select("line_id", split_text("line").alias("split"))
    return split_lines.select(
        "line_id",
        F.size("split").alias("pieces"),
        F.size(drop_empty_strings("split")).alias("kept"),
    )


PIECE_COUNTS_SQL = r"""
SELECT line_id, len(regexp_split_to_array(line, '\W+'))::INT AS pieces,
    len(regexp_extract_all(line, '\w+'))::INT AS kept
FROM feed_lines
WHERE line IS NOT NULL
"""


def project_unit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word occurrence to a record with a count of 1."""
    return with_unit_count(tokenize_words(spark, data_dir))


UNIT_COUNTS_SQL = f"SELECT line_id, pos, word, 1 AS cnt FROM {FEED_TOKENS}"


def render_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each ``word_tallies`` row in the plain and named text formats used by the sinks."""
    return read_table(spark, data_dir, "word_tallies").select(
        "seq",
        records.format_record("word", "cnt").alias("plain"),
        records.format_record("word", "cnt", name=records.COUNT_RECORD).alias("named"),
    )


RENDERED_TALLIES_SQL = """
SELECT seq, '(' || coalesce(word, 'null') || ',' || coalesce(cnt::VARCHAR, 'null') || ')' AS plain,
    'WordCount' || plain AS named
FROM word_tallies
"""
