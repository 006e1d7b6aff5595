"""Queries over the archived output files of previous jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.buckets import (
    bucket_from_path,
    is_in_dataset,
    is_committed,
    is_unfinished,
)
from tallywick.functions.times import epoch_seconds, utc_date
from tallywick.jobs import avro_archive, text_archive
from tallywick.jobs.avro_lifecycle import IncrementalCompaction, RetentionRollup
from tallywick.operators.counts import keyed_totals
from tallywick.plans.common import (
    AVRO_TO_TABLE_COLUMNS,
    read_text_sinks,
    read_timestamped_counts,
)
from tallywick.plans.sql import sql_utc
from tallywick.sinks.routing import get_quarantine_table
from tallywick.sinks.table import Table
from tallywick.sinks.unpack import unpack_files
from tallywick.sources.tables import read_balanced_table, read_table
from tallywick.workspace import materialize, new_location

AVRO_TREE = "avro"
NEW_YEAR_HOURS = ("2024/12/31/12", "2025/01/01/11")
RETENTION_START_DAY = "2025/01/01"

_HOUR = r"\d{4}/\d\d/\d\d/\d\d"

_ARCHIVE_LINES = rf"""(
    SELECT *, line_no < last_no AS ended,
        nullif(regexp_extract(if(ended, line, ''), '^(?:WordCount)?\(([a-z0-9_]+),\d{{1,18}}\)$', 1), '') AS word,
        CASE WHEN word IS NOT NULL THEN try_cast(regexp_extract(line, ',(\d+)', 1) AS BIGINT) END AS cnt
    FROM (
        SELECT file_path, run_id, regexp_extract(file_path, '{_HOUR}') AS bucket, len(pieces) AS last_no,
            unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
        FROM (SELECT *, string_split(coalesce(body, ''), chr(10)) AS pieces FROM text_archive)
    )
)"""

_SINK_LINE_COUNTS = f"""(
    SELECT run_id, bucket, line, count(*) FILTER (ended AND file_path LIKE 'main/%') AS here,
        count(*) FILTER (ended AND file_path LIKE 'mirror/%') AS there, count(word) > 0 AS is_record
    FROM {_ARCHIVE_LINES}
    WHERE regexp_full_match(file_path, '(main|mirror)/{_HOUR}/file-[^/]*')
    GROUP BY ALL
)"""


def _read_committed_avro_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_balanced_table(spark, data_dir, "avro_archive")
    return files.filter(
        is_in_dataset("file_path", AVRO_TREE) & is_committed("file_path")
    )


def _unpack_avro_tree(files: DataFrame, root: str | None = None) -> str:
    """Unpack Avro files into a new dataset, or append them to the dataset at ``root``."""
    output_path = root or new_location(files.sparkSession, AVRO_TREE)
    return unpack_files(
        files, output_path, F.substring_index("file_path", "/", -5), add=True
    )


def source_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from committed Avro files, regardless of codec or field order, and report corrupt files."""
    root = _unpack_avro_tree(_read_committed_avro_files(spark, data_dir))
    records = avro_archive.load_avro_dataset(
        spark, root, new_location(spark, "damaged")
    ).drop("record_no")
    archive_path = F.concat(F.lit(f"{AVRO_TREE}/"), "file_path")
    return records.withColumn("file_path", archive_path).withColumnsRenamed(
        AVRO_TO_TABLE_COLUMNS
    )


def bucket_range_totals(
    spark: SparkSession, data_dir: str, hours: tuple[str, str] = NEW_YEAR_HOURS
) -> DataFrame:
    """Compute word totals for a range of hourly buckets. Avro files outside it are never unpacked or opened."""
    files_in_range = _read_committed_avro_files(spark, data_dir).filter(
        bucket_from_path("file_path").between(*hours)
    )
    records = avro_archive.load_avro_dataset(
        spark,
        _unpack_avro_tree(files_in_range),
        new_location(spark, "damaged"),
        hours=hours,
    )
    return keyed_totals(records, ["word"], "count")


def compact_avro_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the Avro dataset, repartitioning by actual event hour, and return the resulting buckets."""
    root = _unpack_avro_tree(_read_committed_avro_files(spark, data_dir))
    return avro_archive.compact_dataset(spark, root, new_location(spark, "compacted"))


def compact_avro_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each day's new Avro files and report each run's additions and cumulative totals per bucket."""
    files = _read_committed_avro_files(spark, data_dir).withColumn(
        "run_day", utc_date(epoch_seconds("modified_at"))
    )
    compaction = IncrementalCompaction(
        spark, new_location(spark, AVRO_TREE), new_location(spark, "compacted")
    )
    report_schema = "run_day date, bucket string, added bigint, source_files bigint, records bigint, total bigint"
    report = Table(spark, new_location(spark, "compactions"), schema=report_schema)
    for run_index, (run_day,) in enumerate(
        sorted(files.select("run_day").distinct().collect())
    ):
        _unpack_avro_tree(files.filter(F.col("run_day") == run_day), compaction.root)
        compaction.run()
        run_stats = (
            compaction.history().read().filter(F.col("run") == run_index).drop("run")
        )
        bucket_totals = keyed_totals(
            read_timestamped_counts(spark, compaction.output), ["bucket"], "cnt"
        )
        report.append(
            run_stats.join(bucket_totals, "bucket").select(
                F.lit(run_day).alias("run_day"), "*"
            )
        )
    return report.read()


def retire_old_buckets(
    spark: SparkSession, data_dir: str, first_day_kept: str = RETENTION_START_DAY
) -> DataFrame:
    """Roll up expired Avro files and return daily word totals from the ``summary`` and ``raw`` tiers."""
    files = read_balanced_table(spark, data_dir, "avro_archive").filter(
        is_in_dataset("file_path", AVRO_TREE)
    )
    root = _unpack_avro_tree(
        files.filter(is_committed("file_path") | is_unfinished("file_path"))
    )
    rollup = RetentionRollup(spark, root, new_location(spark, "daily-totals"))
    rollup.run(first_day_kept)
    summary = rollup.summary().select(F.lit("summary").alias("tier"), "*")
    return summary.union(rollup.remainder().select(F.lit("raw"), "*"))


def salvage_unfinished_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover in-progress Avro files left by a killed job and report the result for each file."""
    files = read_balanced_table(spark, data_dir, "avro_archive")
    return avro_archive.recover_in_progress_files(
        files, AVRO_TREE, new_location(spark, "salvaged")
    )


def repair_mislabelled_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert text files mislabelled as Avro to valid Avro and read the records back."""
    output_path = new_location(spark, "repaired")
    avro_archive.repair_mislabelled_files(
        read_table(spark, data_dir, "avro_archive"), AVRO_TREE, output_path
    )
    return read_timestamped_counts(spark, output_path)


REPAIRED_RECORDS_SQL = rf"""
WITH texts AS (
    SELECT regexp_extract(file_path, '{_HOUR}') AS bucket, try(decode(body)) AS body
    FROM avro_archive
    WHERE regexp_full_match(file_path, 'avro/{_HOUR}/file-[^/]*') AND NOT starts_with(hex(body), '4F626A01')
)
SELECT bucket, fields[1] AS word, fields[2]::INT AS cnt, fields[3]::BIGINT AS time_s, fields[4] AS dt
FROM (
    SELECT bucket, string_split(line[19:-2], ',') AS fields
    FROM (SELECT bucket, unnest(string_split(body, chr(10))[:-2]) AS line FROM texts)
    WHERE regexp_full_match(line, 'WordCountWithTime\([^,]*,\d{{1,9}},\d{{1,18}},[^,]*\)')
)
"""


def load_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed record for every committed line of the main sink, with nulls for quarantined lines."""
    output_path = new_location(spark, "counts")
    loaded = text_archive.load_counts(
        read_balanced_table(spark, data_dir, "text_archive"), "main", output_path
    )
    lines = loaded.unionByName(
        get_quarantine_table(spark, output_path).read(), allowMissingColumns=True
    )
    return lines.select(
        "file_path",
        "line_no",
        bucket_from_path("file_path").alias("bucket"),
        "word",
        "cnt",
    )


LOADED_LINES_SQL = f"""
SELECT file_path, line_no, bucket, word, cnt
FROM {_ARCHIVE_LINES}
WHERE regexp_full_match(file_path, 'main/{_HOUR}/file-[^/]*') AND (ended OR line <> '')
"""


def recover_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and materialize word totals from the output of all runs, to bootstrap a new run."""
    return materialize(
        text_archive.recover_totals(
            read_balanced_table(spark, data_dir, "text_archive")
        )
    )


RECOVERED_TOTALS_SQL = f"""
SELECT word, sum(total)::BIGINT AS total, count(*) AS runs
FROM (SELECT word, run_id, max(cnt) AS total FROM {_ARCHIVE_LINES} WHERE word IS NOT NULL GROUP BY ALL)
GROUP BY word
"""


def hourly_counts_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hourly word counts from the running counts in both text sinks."""
    files = read_balanced_table(spark, data_dir, "text_archive")
    return text_archive.hourly_counts(
        files, ["main", "mirror"], new_location(spark, "hourly")
    ).drop("day")


HOURLY_INCREMENTS_SQL = rf"""
SELECT bucket, word, sum(rise)::BIGINT AS total, count(*) AS runs
FROM (
    SELECT bucket, word, max(cnt) - coalesce(max(max(cnt)) OVER earlier, 0) AS rise
    FROM {_ARCHIVE_LINES}
    WHERE word IS NOT NULL AND regexp_full_match(file_path, '(main|mirror)/{_HOUR}/(file-[^/]*|_[^/]*\.in-progress)')
    GROUP BY run_id, word, bucket
    WINDOW earlier AS (PARTITION BY run_id, word ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE rise > 0
GROUP BY bucket, word
"""


def running_count_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the counts each run committed to the main sink, flagging those recoverable from other files."""
    return text_archive.find_count_gaps(
        read_balanced_table(spark, data_dir, "text_archive"), "main"
    )


MISSING_COUNTS_SQL = f"""
WITH seen AS (
    SELECT run_id, word, cnt, bool_or(regexp_full_match(file_path, 'main/{_HOUR}/file-[^/]*')) AS is_safe
    FROM {_ARCHIVE_LINES}
    WHERE cnt > 0
    GROUP BY ALL
)
SELECT run_id, word, lag(cnt, 1, 0) OVER (PARTITION BY run_id, word ORDER BY cnt) + 1 AS first_missing,
    cnt - 1 AS last_missing, false AS recoverable
FROM seen
QUALIFY first_missing <= last_missing
UNION ALL
SELECT run_id, word, min(cnt), max(cnt), true
FROM (SELECT *, cnt - row_number() OVER (PARTITION BY run_id, word ORDER BY cnt) AS stretch FROM seen WHERE NOT is_safe)
GROUP BY run_id, word, stretch
"""


def reconcile_fanout_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines found only in the main sink or only in its mirror, per run and hourly bucket."""
    return text_archive.compare_sinks(
        read_balanced_table(spark, data_dir, "text_archive"), "main", "mirror"
    )


SINK_DIFFERENCES_SQL = f"""
SELECT run_id, bucket, sum(here)::BIGINT AS main_lines, sum(there)::BIGINT AS mirror_lines,
    sum(greatest(here - there, 0))::BIGINT AS only_main, sum(greatest(there - here, 0))::BIGINT AS only_mirror
FROM {_SINK_LINE_COUNTS}
GROUP BY run_id, bucket
"""


def mend_fanout_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write backfill files for the records missing from the main sink or its mirror, and read them back."""
    output_path = new_location(spark, "mended")
    text_archive.reconcile_sinks(
        read_balanced_table(spark, data_dir, "text_archive"),
        "main",
        "mirror",
        output_path,
    )
    return read_text_sinks(spark, output_path)


MISSING_LINES_SQL = f"""
SELECT if(here < there, 'main', 'mirror') AS sink, bucket, line AS rendered
FROM {_SINK_LINE_COUNTS}
WHERE is_record AND least(here, there) = 0
"""


def bucket_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every hourly bucket in the text and Avro archives, with file statistics and a readiness flag."""
    text_files, avro_files = (
        read_table(spark, data_dir, table_name).select(
            "file_path", "modified_at", F.octet_length("body").alias("size")
        )
        for table_name in ("text_archive", "avro_archive")
    )
    return text_archive.build_partition_manifest(text_files.unionByName(avro_files))


FOLDER_MANIFEST_SQL = f"""
WITH files AS (
    SELECT file_path, modified_at, strlen(body) AS size FROM text_archive
    UNION ALL
    SELECT file_path, modified_at, octet_length(body) FROM avro_archive
), named AS (
    SELECT *, string_split(file_path, '/') AS pieces, starts_with(pieces[6], 'file-') AS is_committed,
        starts_with(pieces[6], '_') AND ends_with(file_path, '.in-progress') AS is_unfinished
    FROM files
    WHERE regexp_full_match(file_path, '[^/]+/{_HOUR}/[^/]+')
)
SELECT pieces[1] AS sink_root, array_to_string(pieces[2:5], '/') AS bucket,
    count(*) FILTER (is_committed) AS committed, count(*) FILTER (is_unfinished) AS unfinished,
    count(*) FILTER (NOT is_committed AND NOT is_unfinished) AS other_files,
    coalesce(sum(size) FILTER (is_committed), 0)::BIGINT AS committed_bytes,
    max({sql_utc("modified_at")}) AS last_modified, bool_or(is_committed) AND NOT bool_or(is_unfinished) AS ready
FROM named
GROUP BY sink_root, bucket
"""
