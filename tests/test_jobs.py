"""End-to-end job tests, run through the command-line interface."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallywick.cli import main
from tallywick.formats import AvroFormat, TextFormat
from tallywick.jobs import stream_counts
from tallywick.monitor import Monitor
from tallywick.operators.running import NUMBERS_PER_CHUNK
from tallywick.plans import whole_jobs
from tallywick.sinks.routing import get_quarantine_table
from tallywick.sinks.table import Table
from tallywick.sources.buckets import read_buckets
from tallywick.sources.lines import LineSource
from tallywick.sources.tables import BatchLimit
from tallywick.storage import Folder
from tests import avro_files, odd_tables
from tests.support import (
    Crash,
    assert_matches_sql,
    at,
    uncommit_last_batch,
    list_visible_files,
    write_rows,
    read_output_lines,
)

SENTENCE = "To be, or not to be,--that is the question:--"
SENTENCE_COUNTS = "(to,1) (be,1) (or,1) (not,1) (to,2) (be,2) (that,1) (is,1) (the,1) (question,1)".split()


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command and returns the output path it prints."""

    def run_cli(*args):
        main([str(arg) for arg in args])
        return Path(capsys.readouterr().out.splitlines()[-1].removeprefix("file:"))

    return run_cli


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.txt").write_text(SENTENCE)
    return tmp_path / "inbox"


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "stream-word-counts",
        "count-words in --format xml",
        "event-hour-avro in --format text",
        "daily-windows in --format text",
        "lines-to-buckets in --format text --clock received_at",
        "named-records in --files-per-batch 1 --bytes-per-batch 1",
    ],
)
def test_invalid_arguments_print_usage(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2 and capsys.readouterr().err.startswith(
        "usage: tallywick"
    )


def test_batch_count_keeps_empty_token_and_logs_preview(spark, command, inbox, caplog):
    (inbox / "2.txt").write_text("\n> to a b c d\n==\n")
    totals = dict(
        spark.read.parquet(
            str(command("count-words", inbox, "--format", "text"))
        ).collect()
    )
    assert (totals[""], totals["to"], len(totals)) == (2, 3, 13)
    assert sum(message.startswith("count-words>") for message in caplog.messages) == 10


def test_default_output_path_is_unique_per_run(command, inbox):
    first_output, second_output = (
        command("lines-to-text", inbox / "1.txt", "--format", "text") for _ in range(2)
    )
    assert first_output != second_output
    assert (
        sorted(read_output_lines(first_output))
        == sorted(read_output_lines(second_output))
        == sorted(SENTENCE_COUNTS)
    )


def test_counts_accumulate_across_input_files_into_single_file(
    command, inbox, tiny_slices
):
    (inbox / "2.txt").write_text("question\r\nquestion")
    output = command("files-to-text", inbox, "--single-file")
    assert len(list_visible_files(output)) == 1
    assert read_output_lines(output) == [
        *SENTENCE_COUNTS,
        "(question,2)",
        "(question,3)",
    ]


@pytest.mark.parametrize(
    ("job", "layout"),
    [("lines-to-buckets", "%Y-%m-%d--%H"), ("clock-buckets", "%Y/%m/%d/%H")],
)
def test_buckets_default_to_processing_time(command, inbox, job, layout):
    start_time = datetime.now(timezone.utc)
    output = command(job, inbox, "--format", "text")
    (name,) = list_visible_files(output)
    assert name.rpartition("/")[0] in {
        now.strftime(layout) for now in (start_time, datetime.now(timezone.utc))
    }
    assert read_output_lines(output) == SENTENCE_COUNTS


def test_processing_time_second_windows_count_every_token(command, inbox):
    output = command("second-windows", inbox, "--format", "text", "--end-of-input")
    assert set(read_output_lines(output)) == set(SENTENCE_COUNTS) - {"(to,1)", "(be,1)"}


def test_stream_accumulates_counts_across_batches_and_reports_progress(
    spark, inbox, tmp_path
):
    (inbox / "2.txt").write_text("question question")
    messages = []
    source = LineSource(str(inbox), "text", limit=BatchLimit(size=20))
    table = stream_counts.stream_word_counts(
        spark, source, monitor=Monitor("job", 1, messages.append)
    )
    assert sorted(table.read().filter("word = 'question'").collect()) == [
        ("question", n) for n in (1, 2, 3)
    ]
    assert [message.split()[0] for message in messages] == [
        "job:",
        "job>",
        "job:",
        "job>",
    ]


def test_named_records_resume_in_order_and_merge_into_single_file(
    command, inbox, tmp_path
):
    args = "named-records", inbox, tmp_path / "out", "--format", "text"
    command(*args)
    (inbox / "2.txt").write_text("question")
    command(*args, "--single-file-at", tmp_path / "one")
    expected = [f"WordCount{line}" for line in [*SENTENCE_COUNTS, "(question,2)"]]
    assert (
        read_output_lines(tmp_path / "out")
        == read_output_lines(tmp_path / "one")
        == expected
    )
    assert len(list_visible_files(tmp_path / "one")) == 1


def test_restart_after_crash_between_sinks_writes_lines_exactly_once(
    command, inbox, tmp_path, monkeypatch
):
    args = (
        "clock-buckets",
        inbox,
        tmp_path / "main",
        "--format",
        "text",
        "--mirror",
        tmp_path / "mirror",
    )
    original_create_json = Folder.create_json

    def crash_in_mirror(folder, name, content):
        if folder.uri.endswith("mirror"):
            raise Crash
        original_create_json(folder, name, content)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_json", crash_in_mirror)
        command(*args)
    assert (
        read_output_lines(tmp_path / "main"),
        read_output_lines(tmp_path / "mirror"),
    ) == (SENTENCE_COUNTS, [])
    (inbox / "2.txt").write_text("be")
    command(*args)
    assert (
        read_output_lines(tmp_path / "main")
        == read_output_lines(tmp_path / "mirror")
        == [*SENTENCE_COUNTS, "(be,3)"]
    )


def test_avro_job_groups_equivalent_timestamps_and_quarantines_invalid_or_missing_ones(
    spark, command, tmp_path
):
    timestamps = [
        "2017-04-27T1:1:05Z",
        "2017-04-27T06:31:05+05:30",
        "2017-02-30T01:01:05Z",
        None,
    ]
    write_rows(
        tmp_path / "in.parquet",
        "feed_lines",
        [(i, at(0), 1, i, sent_at, "Zuv") for i, sent_at in enumerate(timestamps)],
    )
    output = command(
        "event-hour-avro", tmp_path / "in.parquet", "--codec", "deflate", "--level", "9"
    )
    (name,) = list_visible_files(output)
    assert name == "2017/04/27/01/file-part-0000000000-0000000.avro"
    records = avro_files.read_records((output / name).read_bytes())
    assert records == [
        ("zuv", n, 1493254865, "2017-04-27T01:01:05.000Z") for n in (1, 2)
    ]
    rejected_df = (
        get_quarantine_table(spark, str(output)).read().select("line_id", "reason")
    )
    assert dict(rejected_df.collect()) == {2: "invalid event time", 3: "no event time"}


def test_avro_job_scans_counts_once_even_with_hot_key(command, tmp_path, monkeypatch):
    scan_counts, original_save = [], AvroFormat.save

    def count_scans_and_save(file_format, session, writer, path):
        scan_counts.append(
            writer._df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        )
        original_save(file_format, session, writer, path)

    monkeypatch.setattr(AvroFormat, "save", count_scans_and_save)
    # Synthetic rows with the same id: a hot word spanning several chunks, plus null and empty text.
    texts = ["zuv " * NUMBERS_PER_CHUNK, "zuv " * NUMBERS_PER_CHUNK, "a zuv", None, ""]
    write_rows(
        tmp_path / "in.parquet",
        "feed_lines",
        [(1, at(0), 1, 1, "1970-01-01T0:0:05Z", text) for text in texts],
    )
    output = command("event-hour-avro", tmp_path / "in.parquet")
    records_per_file = [
        avro_files.read_records((output / name).read_bytes())
        for name in list_visible_files(output)
    ]
    counts = [record[:2] for records in records_per_file for record in records]
    assert counts == [
        ("a", 1),
        *(("zuv", n + 1) for n in range(2 * NUMBERS_PER_CHUNK + 1)),
    ]
    assert scan_counts == [1]


def run_incrementally_with_replay(tmp_path, job):
    """Deliver the edge-case lines in three parts, running ``job(source, end_of_input)`` after each.

    The final run also replays one batch.
    """
    for part in range(3):
        if part == 2:
            uncommit_last_batch(tmp_path)
        odd_tables.deliver(tmp_path, "feed_lines", part)
        job(LineSource(f"{tmp_path}/feed_lines.parquet"), part == 2)


def test_daily_windows_restore_watermark_on_resume(spark, command, tmp_path):
    def run_job(source, end_of_input):
        options = [
            "--mirror",
            tmp_path / "out/mirror",
            "--suffix",
            ".log",
            *["--end-of-input"] * end_of_input,
        ]
        command("daily-windows", source.path, tmp_path / "out/main", *options)

    run_incrementally_with_replay(tmp_path, run_job)
    main_df, mirror_df = (
        read_buckets(spark, f"{tmp_path}/out/{sink}", TextFormat()).select(
            F.lit(sink).alias("sink"), "*"
        )
        for sink in whole_jobs.SINK_NAMES
    )
    assert_matches_sql(
        main_df.union(mirror_df).toArrow(),
        whole_jobs.ON_TIME_COUNTS_IN_BOTH_SINKS_SQL,
        tmp_path,
    )
    assert all(name.endswith(".log") for name in list_visible_files(tmp_path / "out"))
    invalid_timestamp_count = sum(
        line[4] in odd_tables.INVALID_TIMESTAMPS for line in odd_tables.feed_lines()
    )
    assert (
        get_quarantine_table(spark, f"{tmp_path}/out/main").read().count()
        == invalid_timestamp_count
    )


def test_second_windows_resume_and_write_one_line_per_row(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/typed")

    def run_job(source, end_of_input):
        options = {
            "clock": "received_at",
            "also_to": table,
            "end_of_input": end_of_input,
        }
        stream_counts.second_windows(spark, source, f"{tmp_path}/out", **options)

    run_incrementally_with_replay(tmp_path, run_job)
    assert_matches_sql(
        table.read().toArrow(), whole_jobs.TOTALS_PER_SECOND_SQL, tmp_path
    )
    written_rows = Counter(
        map(
            tuple,
            read_buckets(spark, f"{tmp_path}/out", TextFormat(), depth=1).collect(),
        )
    )
    assert written_rows == Counter(
        (row.bucket, f"({row.word},{row.total})") for row in table.read().collect()
    )


@pytest.fixture
def left_behind(tmp_path):
    """Create an hourly bucket with synthetic files left by killed and misconfigured jobs."""
    files = {
        "file-0.avro": avro_files.build_avro_container([("done", 1, 5, "x")]),
        "_part-1.in-progress": avro_files.build_avro_container(
            [("open", 1, 5, "x")], [("lost", 1, 5, "x")]
        )[:-1],
        "file-2.avro": b"WordCountWithTime(text,1,5,x)\n",
        "file-3.txt": b"(zuv,3)\n",
    }
    (tmp_path / "tree/1970/01/01/00").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "tree/1970/01/01/00" / name).write_bytes(content)
    return tmp_path / "tree"


@pytest.mark.parametrize(
    ("job", "word"),
    [("compact-avro", "done"), ("salvage-avro", "open"), ("repair-avro", "text")],
)
def test_avro_maintenance_jobs_process_directory_tree(command, left_behind, job, word):
    output = command(job, left_behind)
    (name,) = list_visible_files(output)
    assert name.startswith("1970/01/01/00/file-")
    assert avro_files.read_records((output / name).read_bytes()) == [(word, 1, 5, "x")]


def test_text_maintenance_jobs_process_directory_tree(spark, command, left_behind):
    assert spark.read.parquet(str(command("load-text", left_behind))).select(
        "word", "cnt"
    ).collect() == [("zuv", 3)]
    manifest_df = spark.read.parquet(str(command("manifest", left_behind)))
    assert manifest_df.select(
        "bucket", "committed", "unfinished", "ready"
    ).collect() == [("1970/01/01/00", 3, 1, False)]


@pytest.fixture
def elsewhere(spark, tmp_path):
    """Return a ViewFS URI for ``tmp_path`` that resolves only through the Hadoop configuration."""
    mount_table = uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def test_job_runs_on_non_default_hadoop_filesystem(spark, inbox, tmp_path, elsewhere):
    source = LineSource(f"{elsewhere}/inbox", "text")
    stream_counts.second_windows(spark, source, f"{elsewhere}/out", end_of_input=True)
    assert len(read_output_lines(tmp_path / "out")) == 8


def test_maintenance_jobs_run_on_non_default_hadoop_filesystem(
    spark, command, left_behind, tmp_path, elsewhere
):
    for job in ("compact-avro", "manifest", "load-text"):
        command(job, f"{elsewhere}/tree", f"{elsewhere}/{job}")
    command(
        "retire-avro",
        f"{elsewhere}/tree",
        f"{elsewhere}/totals",
        "--keep-from",
        "1970/01/02",
    )
    (name,) = list_visible_files(tmp_path / "compact-avro")
    assert avro_files.read_records((tmp_path / "compact-avro" / name).read_bytes()) == [
        ("done", 1, 5, "x")
    ]
    assert spark.read.parquet(f"{tmp_path}/manifest").select(
        "committed", "unfinished"
    ).collect() == [(3, 1)]
    assert spark.read.parquet(f"{tmp_path}/load-text").count() == 1
    assert Table(spark, f"{tmp_path}/totals/_deletable").read().collect() == [
        ("1970/01/01/00/file-0.avro",)
    ]


def test_hourly_counts_job_reads_directory_tree(spark, command, left_behind):
    hourly_df = Table(
        spark, str(command("hourly-counts", left_behind, "--mirror", left_behind))
    ).read()
    assert hourly_df.collect() == [("1970/01/01/00", "zuv", 3, 1, "1970-01-01")]


def test_closed_windows_resume_with_custom_layout(spark, command, tmp_path):
    options = "--pattern", "yyyy/MM/dd", "--prefix", "day-", "--max-file-bytes", 100
    for part in range(3):
        odd_tables.deliver(tmp_path, "word_events", part)
        end_of_input_args = ["--end-of-input"] * (part == 2)
        command(
            "closed-windows",
            tmp_path / "word_events.parquet",
            tmp_path / "out",
            *options,
            *end_of_input_args,
        )
    written_df = read_buckets(spark, f"{tmp_path}/out", AvroFormat(), depth=3).drop(
        "window_start", "window_end"
    )
    assert_matches_sql(
        written_df.toArrow(), whole_jobs.ON_TIME_DAILY_MIN_MAX_SQL, tmp_path
    )
    bucket_dirs = [
        name.partition("/day-part-")[0] for name in list_visible_files(tmp_path / "out")
    ]
    assert len(bucket_dirs) > len(set(bucket_dirs))


def test_runs_builtin_query_by_name(spark, command, odd_dir):
    totals = dict(
        spark.read.parquet(str(command("query", "word_count", odd_dir))).collect()
    )
    assert totals["kelvin"] == 2
