from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallywick.jobs.totals import (
    merge_incremental_loads,
    merge_late_records,
    publish_on_time_totals,
)
from tallywick.sinks.table import SNAPSHOT_INTERVAL, RETAINED_COMMITS, KeyedTable, Table
from tallywick.storage import Folder
from tests.support import Crash, collect_multiset


def test_staged_changes_are_not_visible_until_committed(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2), source="first")
    staged = table.stage(spark.range(10, 13))
    assert Table(spark, str(tmp_path)).read().count() == 2
    table.commit(staged, step=2)
    reopened = Table(spark, str(tmp_path))
    assert (reopened.read().count(), reopened.notes) == (
        3,
        {"source": "first", "step": 2},
    )


def test_commit_files_stay_small_across_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    folders = [f"data/{number}" for number in range(SNAPSHOT_INTERVAL + 20)]
    for folder in folders:
        table.commit([*table.folders, folder])
    assert Table(spark, str(tmp_path)).folders == folders
    assert (
        sum(path.stat().st_size > 200 for path in tmp_path.glob("_commits/*.json")) == 1
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(1))


def test_reading_table_without_commits_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_only_affected_partitions_are_read_and_overwritten(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.append(
        spark.createDataFrame(
            [("a/b=c", 1), (None, 2), ("007", 3)], "key string, value int"
        )
    )
    updates_df = spark.createDataFrame(
        [("a/b=c", 10), (None, 20)], "key string, value int"
    )
    assert collect_multiset(table.read_partitions_of(updates_df)) == Counter(
        [("a/b=c", 1), (None, 2)]
    )
    table.replace_partitions(updates_df)
    assert collect_multiset(Table(spark, str(tmp_path)).read()) == Counter(
        [("a/b=c", 10), (None, 20), ("007", 3)]
    )


def test_table_deletes_only_expired_files_from_current_run(spark, tmp_path):
    previous_writer = Table(spark, str(tmp_path))
    previous_writer.append(spark.range(1))
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    replaced_folder = tmp_path / table.folders[0]
    table.replace(spark.range(3))
    for _ in range(RETAINED_COMMITS):
        assert replaced_folder.exists()
        table.commit(table.folders)
    assert not replaced_folder.exists()
    assert (previous_writer.read().count(), table.read().count()) == (1, 3)


def test_replaced_folders_from_previous_runs_are_listed_as_expired_after_retention(
    spark, tmp_path
):
    Table(spark, str(tmp_path)).append(spark.range(1))
    table = Table(spark, str(tmp_path))
    (replaced_folder,) = table.folders
    table.replace(spark.range(2))
    for _ in range(RETAINED_COMMITS):
        assert table.expired_folders() == []
        table.commit(table.folders)
    assert table.expired_folders() == [f"{tmp_path}/{replaced_folder}"]


def test_keyed_table_compaction_does_not_rewrite_large_base_for_small_updates(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], F.sum, compact_after=3)
    oldest_folders = []
    for batch_id in range(8):
        table(
            spark.range(2, numPartitions=1).withColumn("total", F.lit(1).cast("long")),
            batch_id,
        )
        oldest_folders.append(table.changes.folders[0])
    assert len(set(oldest_folders[5:])) == 1 and table.look_up(
        spark.range(1)
    ).collect() == [(0, 8)]


def test_folder_discard_rejects_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(ValueError):
        Folder(spark, str(tmp_path)).discard("theirs")
    assert (tmp_path / "theirs").exists()


@pytest.mark.parametrize(("merge", "merged"), [(None, 4), (F.sum, 10)])
def test_keyed_table_upserts_each_batch_once_across_compactions(
    spark, tmp_path, merge, merged
):
    for batch_id in (1, 2, 2, 3, 4):
        table = KeyedTable(spark, str(tmp_path), ["key"], merge, compact_after=2)
        table(
            spark.createDataFrame(
                [(None, batch_id), (batch_id, 0)], "key int, value bigint"
            ),
            batch_id,
        )
    assert dict(table.read().collect()) == {None: merged, 1: 0, 2: 0, 3: 0, 4: 0}
    assert len(table.changes.folders) == 2


def test_failed_incremental_load_preserves_totals_and_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    rows = [
        (1, 1, "a", 2),
        (1, 1, "a", 2),
        (2, 2, "a", -2),
        (3, 2, "b", 1),
        (4, 2, None, 1),
    ]
    increments_df = spark.createDataFrame(
        rows, "seq bigint, load_no int, word string, cnt int"
    )
    original_commit = Table.commit

    def open_tables():
        return Table(spark, f"{tmp_path}/totals"), Table(
            spark, f"{tmp_path}/quarantine"
        )

    def crash_on_second_load(table, folders, **metadata):
        if table.notes.get("loads") == [1]:
            raise Crash
        original_commit(table, folders, **metadata)

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Table, "commit", crash_on_second_load)
        merge_incremental_loads(increments_df, *open_tables())
    assert open_tables()[0].read().collect() == [("a", 2, 1, 1)]
    for _ in range(2):
        totals, quarantine = open_tables()
        merge_incremental_loads(increments_df, totals, quarantine)
        assert collect_multiset(totals.read()) == Counter(
            [("a", 0, 1, 2), ("b", 1, 2, 2)]
        )
        assert quarantine.read().collect() == [(4, 2, None, 1)]


def test_backfill_is_idempotent_and_rewrites_only_partitions_with_late_records(
    spark, tmp_path
):
    rows = [(1, "a", 1, 10), (2, "a", 2, 90_000), (3, "a", 4, 20), (4, "b", 8, 30)]
    records_df = spark.createDataFrame(
        rows, "seq int, word string, cnt int, time_s bigint"
    )
    totals = Table(spark, f"{tmp_path}/totals", partition_by="event_day")
    late_table = Table(spark, f"{tmp_path}/late")
    publish_on_time_totals(records_df, ["seq"], totals, late_table)
    day1_partition, day2_partition = totals.folders
    for _ in range(2):
        merge_late_records(totals, late_table)
    day1, day2 = date(1970, 1, 1), date(1970, 1, 2)
    assert collect_multiset(totals.read()) == Counter(
        [(day1, "a", 1, 5), (day1, "b", None, 8), (day2, "a", 2, 2)]
    )
    assert day2_partition in totals.folders and day1_partition not in totals.folders
