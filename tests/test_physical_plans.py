"""Check that physical plans scale to large inputs."""

import os
import re
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tallywick.jobs.live_words import get_first_occurrences
from tallywick.operators.lateness import get_first_arrivals, flag_late
from tallywick.operators.running import running_total
from tallywick.operators.windows import TumblingWindow
from tallywick.plans import archives, counts, lateness, text, times, vocabulary
from tallywick.session import settings, get_task_slots
from tallywick.sources.tables import (
    MIN_SPLIT_BYTES,
    RECORD_ORDER,
    read_balanced_table,
    read_table,
)
from tallywick.workspace import (
    BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    new_location,
    get_shared_dir,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize(
    "query",
    [
        counts.word_count,
        counts.running_count,
        counts.merge_counts,
        counts.key_by,
        text.tokenize_raw,
        times.time_parse_iso,
        times.time_bucket_path,
        lateness.feed_disorder_profile,
        lateness.bucket_idle_spells,
        archives.reconcile_fanout_sinks,
        vocabulary.top_words_per_hour,
        vocabulary.trending_words,
        vocabulary.word_pair_counts,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, large_dir, plan_of, query
):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        plan_of(query(spark, large_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, large_dir, plan_of):
    plan = plan_of(vocabulary.top_words_per_hour(spark, large_dir))
    assert "ReadSchema: struct<word:string,cnt:int,time_s:bigint>" in plan
    assert "LessThanOrEqual(time_s,9999999999)" in plan
    assert "WindowGroupLimit" in plan


def test_utc_session_formats_timestamps_without_json_conversion(
    spark, large_dir, plan_of
):
    assert "json" not in plan_of(times.time_format_iso(spark, large_dir)).lower()


def test_running_total_shuffles_rows_once_without_skew(spark, plan_of):
    df = spark.range(800_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    )
    totals_df = running_total(df, ["key"], ["id"])
    # Only one exchange shuffles the full dataset; the other two shuffle one row per slice.
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(totals_df), re.MULTILINE)) == 3
    partitions = (
        totals_df.groupBy(F.spark_partition_id())
        .agg(F.count("running_total").alias("size"))
        .collect()
    )
    assert max(partition.size for partition in partitions) < 1.5 * 800_000 / 8


def test_flag_late_does_not_shuffle_records(spark, large_dir, plan_of):
    events_df = read_table(spark, large_dir, "word_events").dropna(subset="time_s")
    plan = plan_of(
        flag_late(events_df, "time_s", RECORD_ORDER, TumblingWindow(86400), 3600)
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_first_arrivals_do_not_require_sort(spark, large_dir, plan_of):
    events_df = read_table(spark, large_dir, "word_events")
    first_arrivals_df = get_first_arrivals(
        events_df, "time_s", RECORD_ORDER, TumblingWindow(86400), 3600
    )
    assert "Sort" not in plan_of(first_arrivals_df) + plan_of(
        get_first_occurrences(read_table(spark, large_dir, "feed_lines"))
    )


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcasts_only_below_size_threshold(spark, plan_of, rows, is_broadcast):
    with settings(
        spark,
        {BROADCAST_BYTES_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        lookup_df = broadcast_if_small(
            spark.range(rows).withColumn("word", F.lit("zuv"))
        )
        assert (
            "BroadcastHashJoin" in plan_of(spark.range(5).join(lookup_df, "id"))
        ) == is_broadcast


@pytest.mark.parametrize(("group_rows", "is_shuffled"), [(None, True), (1, False)])
def test_large_file_is_repartitioned_only_if_unsplittable(
    spark, tmp_path, plan_of, group_rows, is_shuffled
):
    payloads = [os.urandom(MIN_SPLIT_BYTES) for _ in range(get_task_slots(spark))]
    parquet.write_table(
        pa.table({"body": payloads}),
        tmp_path / "avro_archive.parquet",
        row_group_size=group_rows,
    )
    assert (
        "Exchange" in plan_of(read_balanced_table(spark, str(tmp_path), "avro_archive"))
    ) == is_shuffled


def test_scratch_space_and_checkpoints_use_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir).rstrip("/")
    assert new_location(spark, "rows").startswith(f"{get_shared_dir(spark)}/rows-")
    assert shared_dir.removeprefix("file://") in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
