import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallywick.formats import ParquetFormat, TextFormat
from tallywick.functions.buckets import processing_time_bucket
from tallywick.monitor import Monitor
from tallywick.operators.occurrences import with_running_counts
from tallywick.operators.slices import plan_slices
from tallywick.plans.extensions import udf_bucketer
from tallywick.plans.outputs import sink_rolling
from tallywick.sinks.files import FileSink
from tallywick.sinks.routing import fan_out
from tallywick.storage import Folder
from tests.support import (
    Crash,
    at,
    collect_multiset,
    read_table_rows,
    list_visible_files,
    measure_max_stage_tasks,
    write_rows,
    read_output_lines,
)

ID_TEXT_FORMAT = TextFormat("id")


def make_id_lines(start, stop):
    return [str(number) for number in range(start, stop)]


def test_file_name_order_matches_record_order_across_batches(
    spark, tiny_slices, tmp_path
):
    sink = FileSink(str(tmp_path), ID_TEXT_FORMAT, ["id"], max_file_bytes=40)
    sink(spark.range(500).repartition(5), 2)
    sink(spark.range(500, 600), 10)
    assert read_output_lines(tmp_path) == make_id_lines(0, 600)
    assert (
        max((tmp_path / name).stat().st_size for name in list_visible_files(tmp_path))
        <= 40 + 3
    )


def test_only_hot_bucket_is_split_across_tasks(spark, tmp_path):
    bucket = F.when(F.col("id") < 20, "cold").otherwise("hot")
    FileSink(str(tmp_path), ID_TEXT_FORMAT, ["id"], bucket)(spark.range(200_000))
    file_counts = Counter(
        name.partition("/")[0] for name in list_visible_files(tmp_path)
    )
    assert file_counts["cold"] == 1 and file_counts["hot"] > 1
    assert read_output_lines(tmp_path) == make_id_lines(0, 200_000)


def test_unordered_sink_rolls_files_per_partition_by_mean_record_size(spark, tmp_path):
    FileSink(str(tmp_path), ID_TEXT_FORMAT, max_file_bytes=100)(
        spark.range(100, 220, 1, 2)
    )
    assert [
        (tmp_path / name).stat().st_size for name in list_visible_files(tmp_path)
    ] == [100, 100, 40] * 2
    assert sorted(read_output_lines(tmp_path)) == make_id_lines(100, 220)


@pytest.mark.parametrize("others", [[1, 1, 2, 3], [1, 1, 3], [3, 3, 2]])
def test_rejects_reused_batch_id_with_different_records(spark, tmp_path, others):
    def write_batch(ids):
        FileSink(str(tmp_path), ID_TEXT_FORMAT, ["id"])(
            spark.range(1).select(F.explode(F.lit(ids)).alias("id"))
        )

    write_batch([1, 1, 2])
    write_batch([2, 1, 1])
    with pytest.raises(FileExistsError, match="other records"):
        write_batch(others)
    assert read_output_lines(tmp_path) == ["1", "1", "2"]


def test_committed_batch_with_missing_staged_files_raises(spark, tmp_path, monkeypatch):
    sink = FileSink(str(tmp_path), ID_TEXT_FORMAT, ["id"])
    with monkeypatch.context() as patch:
        patch.setattr("tallywick.sinks.files._publish", lambda folder, files: None)
        sink(spark.range(3))
    assert not list(tmp_path.glob("_staging-*"))
    with pytest.raises(FileNotFoundError, match="missing"):
        sink(spark.range(3))


def test_ranges_are_expanded_in_order_on_write(spark, tmp_path):
    ranges_df = spark.createDataFrame(
        [(4, 6), (1, 3), (7, 7)], "id bigint, last bigint"
    )
    sink = FileSink(
        str(tmp_path),
        ParquetFormat(ranges_df.drop("last").schema),
        ["id"],
        counting=("id", "last"),
    )
    assert sink(ranges_df).records == 7
    assert [row.id for row in spark.read.parquet(str(tmp_path)).collect()] == list(
        range(1, 8)
    )


def test_as_single_file_writes_one_file(spark, tiny_slices, tmp_path):
    FileSink(
        str(tmp_path), ID_TEXT_FORMAT, ["id"], prefix="all-", suffix=".log"
    ).as_single_file()(spark.range(300))
    assert list_visible_files(tmp_path) == ["all-part-0000000000-0000000.log"]
    assert read_output_lines(tmp_path) == make_id_lines(0, 300)


def test_fill_files_minimizes_file_count(spark, tiny_slices, tmp_path):
    FileSink(
        str(tmp_path), ID_TEXT_FORMAT, ["id"], max_file_bytes=100, fill_files=True
    )(spark.range(100, 330))
    assert [
        (tmp_path / name).stat().st_size for name in list_visible_files(tmp_path)
    ] == [100] * 9 + [20]


def test_rolled_files_respect_size_limit_with_skewed_line_lengths(spark, data_dir):
    sizes_by_day = defaultdict(list)
    for row in read_table_rows(data_dir, "feed_lines"):
        if row["line"] is not None:
            sizes_by_day[f"{row['received_at']:%Y/%m/%d}"].append(
                len(row["line"].encode()) + 1
            )
    max_file_bytes = math.ceil(sum(map(sum, sizes_by_day.values())) / 50)
    bucket_stats = sink_rolling(spark, data_dir).collect()
    assert {stats.bucket: stats.stored_bytes for stats in bucket_stats} == {
        day: sum(sizes_by_day[day]) for day in sizes_by_day
    }
    for stats in bucket_stats:
        assert stats.largest_file <= max_file_bytes + max(sizes_by_day[stats.bucket])
        assert stats.files <= math.ceil(stats.stored_bytes / max_file_bytes)


def test_processing_time_bucket_defaults_to_current_hour(spark, tmp_path):
    start_time = datetime.now(timezone.utc)
    FileSink(str(tmp_path), ID_TEXT_FORMAT, ["id"], processing_time_bucket())(
        spark.range(3)
    )
    (name,) = list_visible_files(tmp_path)
    assert name.partition("/")[0] in {
        f"{now:%Y-%m-%d--%H}" for now in (start_time, datetime.now(timezone.utc))
    }


def test_bucket_names_allow_special_characters(spark, tmp_path):
    FileSink(
        str(tmp_path),
        ID_TEXT_FORMAT,
        ["id"],
        F.lit("a b/100%/k=v/[x]"),
        monitor=Monitor("job"),
    )(spark.range(1))
    assert list_visible_files(tmp_path) == [
        "a b/100%/k=v/[x]/file-part-0000000000-0000000.txt"
    ]


@pytest.mark.parametrize("bucket", ["../outside", "/absolute", "a/_hidden", None])
def test_rejects_invalid_bucket_paths(spark, tmp_path, bucket):
    with pytest.raises((ValueError, PySparkException), match="bucket"):
        FileSink(
            f"{tmp_path}/out", ID_TEXT_FORMAT, ["id"], F.lit(bucket).cast("string")
        )(spark.range(1))
    assert list_visible_files(tmp_path) == []


@pytest.mark.parametrize(
    "options",
    [{"max_file_bytes": 0}, {"prefix": "_"}, {"suffix": "/x"}, {"bucket": "unordered"}],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        FileSink("anywhere", ID_TEXT_FORMAT, **options)


@pytest.mark.parametrize("failing_target", ["_commits/0", "b1/"])
def test_retry_after_crash_writes_records_exactly_once(
    spark, tmp_path, monkeypatch, failing_target
):
    sink = FileSink(
        str(tmp_path),
        ID_TEXT_FORMAT,
        ["id"],
        F.concat(F.lit("b"), F.floor(F.col("id") / 10)),
    )
    original_move = Folder.move

    def crash_at_target(folder, source, target):
        if target.startswith(failing_target):
            raise Crash
        original_move(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Folder, "move", crash_at_target)
        sink(spark.range(30))
    assert "15" not in read_output_lines(tmp_path)
    for _ in range(2):
        sink(spark.range(30))
        assert read_output_lines(tmp_path) == make_id_lines(0, 30)


def test_fan_out_computes_once_for_all_sinks(spark, tmp_path):
    nondeterministic_df = spark.range(20).withColumn(
        "rendered", F.reflect(F.lit("java.lang.System"), F.lit("nanoTime"))
    )
    fan_out(*(FileSink(f"{tmp_path}/{name}", TextFormat(), ["id"]) for name in "ab"))(
        nondeterministic_df
    )
    assert len(read_output_lines(tmp_path / "a")) == 20
    assert read_output_lines(tmp_path / "a") == read_output_lines(tmp_path / "b")


def test_reports_progress_and_bounded_preview(spark, tmp_path):
    messages = []
    FileSink(
        str(tmp_path),
        ID_TEXT_FORMAT,
        ["id"],
        monitor=Monitor("job", 2, messages.append),
    )(spark.range(50), 3)
    assert messages == [
        f"job: batch 3: records=50 files=1 output={tmp_path}",
        "job> 0",
        "job> 1",
    ]
    assert read_output_lines(tmp_path) == make_id_lines(0, 50)


@pytest.fixture
def small_tasks(monkeypatch):
    """Limit each task's sort to about 100 records."""
    monkeypatch.setattr("tallywick.sinks.files.TASK_SORT_BYTES", 13_000)


@pytest.mark.parametrize("fill_files", [False, True])
def test_sort_parallelism_scales_with_batch_size(
    spark, small_tasks, tmp_path, fill_files
):
    bucket = F.floor(F.col("id") / 100).cast("string")
    sink = FileSink(
        str(tmp_path), ID_TEXT_FORMAT, ["id"], bucket, fill_files=fill_files
    )
    assert measure_max_stage_tasks(spark, lambda: sink(spark.range(1000, 7000))) > 50
    assert read_output_lines(tmp_path) == make_id_lines(1000, 7000)


def test_partitions_are_balanced_without_splitting_small_buckets(spark):
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    )
    partitioned_df = plan_slices(df, ["key"], ["id"], slices=60).share_out(df)
    partitions = (
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("size"), F.collect_set("key"))
        .collect()
    )
    assert (
        sum(partition.size for partition in partitions) == 60_000
        and max(partition.size for partition in partitions) < 2000
    )
    assert [
        key
        for key, count in Counter(
            key for *_, keys in partitions for key in keys
        ).items()
        if count > 1
    ] == [-1]


def test_globally_ordered_output_is_counted_and_sorted_in_bounded_partitions(
    spark, small_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallywick.operators.occurrences.SLICE_TEXT_BYTES", 600)
    counts_df = with_running_counts(
        spark.range(6000).withColumn("line", F.lit("zuv")), "line", ["id"]
    )
    assert counts_df.rdd.getNumPartitions() == 30
    sink = FileSink(
        str(tmp_path), TextFormat(F.col("counts")[0]), ["id"], max_file_bytes=1000
    )
    assert measure_max_stage_tasks(spark, lambda: sink(counts_df)) > 50
    assert read_output_lines(tmp_path) == make_id_lines(1, 6001)


def test_udf_bucketer_sorts_hot_bucket_in_bounded_partitions(
    spark, small_tasks, tmp_path
):
    feed_by_id = {
        record_id: 1 if record_id % 10 else record_id % 7 for record_id in range(5000)
    }
    records = [
        (record_id, at(0), feed, "zuv", 1, 0, at(0))
        for record_id, feed in feed_by_id.items()
    ]
    write_rows(tmp_path / "word_events.parquet", "word_events", records)
    actual = Counter()
    assert (
        measure_max_stage_tasks(
            spark,
            lambda: actual.update(collect_multiset(udf_bucketer(spark, str(tmp_path)))),
        )
        > 50
    )
    assert actual == Counter(
        (record_id, f"feed-{feed}/1970-W01") for record_id, feed in feed_by_id.items()
    )


def test_partitions_within_file_size_limit_are_sorted_once(
    spark, small_tasks, tmp_path, monkeypatch
):
    plans, original_save = [], TextFormat.save

    def capture_plan_and_save(file_format, session, writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(file_format, session, writer, path)

    monkeypatch.setattr(TextFormat, "save", capture_plan_and_save)
    FileSink(str(tmp_path), ID_TEXT_FORMAT, ["id"], max_file_bytes=2000)(
        spark.range(1000, 3000)
    )
    assert [(plan.count("Sort ["), plan.count("Window [")) for plan in plans] == [
        (1, 0)
    ]
    assert read_output_lines(tmp_path) == make_id_lines(1000, 3000)


def test_partition_with_long_records_is_split_at_file_size_limit(
    spark, small_tasks, tmp_path
):
    line = F.rpad(
        F.col("id").cast("string"),
        F.when(F.col("id") < 1020, 499).otherwise(4),
        F.lit("x"),
    )
    FileSink(str(tmp_path), TextFormat(line), ["id"], max_file_bytes=2000)(
        spark.range(1000, 3000)
    )
    file_sizes = [
        (tmp_path / name).stat().st_size for name in list_visible_files(tmp_path)
    ]
    assert file_sizes[:5] == [2000] * 5 and max(file_sizes) == 2000
    assert [line[:4] for line in read_output_lines(tmp_path)] == make_id_lines(
        1000, 3000
    )


def test_file_size_limit_holds_when_hour_changes_before_write(
    spark, small_tasks, tmp_path, monkeypatch
):
    set_property = spark._jvm.System.setProperty
    original_save = TextFormat.save

    def advance_clock_and_save(*args):
        set_property("tests.hour", "01")
        original_save(*args)

    set_property("tests.hour", "00")
    monkeypatch.setattr(TextFormat, "save", advance_clock_and_save)
    hour = F.expr("reflect('java.lang.System', 'getProperty', 'tests.hour')")
    FileSink(str(tmp_path), ID_TEXT_FORMAT, ["id"], hour, max_file_bytes=2000)(
        spark.range(1000, 3000)
    )
    assert (
        max((tmp_path / name).stat().st_size for name in list_visible_files(tmp_path))
        <= 2000
    )
    assert read_output_lines(tmp_path / "01") == make_id_lines(1000, 3000)
