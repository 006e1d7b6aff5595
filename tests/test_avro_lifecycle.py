import io
import os
from collections import Counter, defaultdict

import pytest

from tallywick.jobs.avro_lifecycle import (
    REPLACED_DIR,
    IncrementalCompaction,
    RetentionRollup,
)
from tallywick.plans import archives
from tallywick.sinks.routing import get_quarantine_table
from tallywick.sources.avro import read_avro_files, read_layout
from tallywick.sources.files import list_files
from tallywick.storage import Folder
from tests import avro_files
from tests.support import (
    Crash,
    at,
    collect_multiset,
    count_broadcast_jobs,
    read_table_rows,
    list_visible_files,
)
from tests.test_archives import (
    read_archive_files,
    read_committed_records,
    count_records_by_bucket,
)


def write_avro_file(root, name, *records, cut=0):
    content = avro_files.build_avro_container(
        [(word, 1, time, "") for word, time in records]
    )
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    (root / name).write_bytes(content + b"\x02" * cut)


def snapshot_mtimes(root):
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def test_daily_compaction_reports_added_and_cumulative_stats_per_bucket(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    arrival_dates = {
        row["file_path"]: row["modified_at"].date()
        for row in read_table_rows(data_dir, "avro_archive")
    }
    records_by_bucket = defaultdict(list)
    for path, _, _, count, time, _ in read_committed_records(data_dir):
        if 0 <= time < 10**10:
            records_by_bucket[f"{at(time):%Y/%m/%d/%H}"].append(
                (arrival_dates[path], path, count)
            )
    expected = Counter()
    for bucket, records in records_by_bucket.items():
        for day in {day for day, _, _ in records}:
            added = [path for arrival, path, _ in records if arrival == day]
            cumulative = [n for arrival, _, n in records if arrival <= day]
            expected[
                day,
                bucket,
                len(added),
                len(set(added)),
                len(cumulative),
                sum(cumulative),
            ] += 1
    assert (
        collect_multiset(archives.compact_avro_incrementally(spark, data_dir))
        == expected
    )


def test_compaction_processes_only_new_files_and_recovers_from_crashes(
    spark, tmp_path, monkeypatch
):
    source, output = tmp_path / "in", tmp_path / "out"
    compaction = IncrementalCompaction(spark, str(source), str(output))
    write_avro_file(source, "1970/01/01/05/file-0", ("a", 0), ("b", 3600))
    compaction.run()
    initial_mtimes = snapshot_mtimes(output / "1970/01/01/01")
    write_avro_file(source, "1970/01/01/05/file-0", ("not read again", 0))
    write_avro_file(
        source, "1970/01/01/00/file-1", ("a", 0), ("c", 7200), ("rejected", -1)
    )

    original_move = Folder.move
    for crash_prefix in ("1970/01/01/02", REPLACED_DIR):

        def crash_at_target(folder, name, target):
            if target.startswith(crash_prefix):
                raise Crash
            original_move(folder, name, target)

        with monkeypatch.context() as patch, pytest.raises(Crash):
            patch.setattr(Folder, "move", crash_at_target)
            compaction.run()
    compaction.run()

    expected = [("00", "a", 0), ("00", "a", 0), ("01", "b", 3600), ("02", "c", 7200)]
    assert count_records_by_bucket(output) == Counter(
        (f"1970/01/01/{hour}", word, 1, time, "") for hour, word, time in expected
    )
    assert (
        len(list_visible_files(output)) == 3
        and snapshot_mtimes(output / "1970/01/01/01") == initial_mtimes
    )
    assert get_quarantine_table(spark, str(output)).read().select("word").collect() == [
        ("rejected",)
    ]
    before = snapshot_mtimes(tmp_path)
    compaction.run()
    assert snapshot_mtimes(tmp_path) == before


def test_summary_and_raw_tiers_cover_entire_archive(spark, data_dir):
    bodies = {
        row["file_path"]: row["body"] or b""
        for row in read_table_rows(data_dir, "avro_archive")
    }
    counts = defaultdict(list)
    for path, bucket, records in read_archive_files(data_dir, "file-.*"):
        is_retired = (
            bucket < "2025"
            and read_layout(io.BytesIO(bodies[path]), len(bodies[path])).problem is None
        )
        for word, count, _, _ in records:
            counts["summary" if is_retired else "raw", bucket[:10], word].append(count)
    expected = Counter(
        (*key, len(values), sum(values)) for key, values in counts.items()
    )
    assert collect_multiset(archives.retire_old_buckets(spark, data_dir)) == expected


def test_rollup_rerun_with_later_cutoff_does_not_double_count(spark, tmp_path):
    source = tmp_path / "in"
    rollup = RetentionRollup(spark, str(source), f"{tmp_path}/out")
    for name in (
        "01/00/file-old",
        "01/00/file-cut",
        "01/00/_open.in-progress",
        "02/00/file-newer",
        "03/00/file-kept",
    ):
        write_avro_file(source, f"1970/01/{name}", ("a", 0), cut=name.endswith("cut"))
    skipped_files = {
        "1970/01/01/00/file-cut": "broken block",
        "1970/01/01/00/_open.in-progress": "unfinished",
    }
    assert dict(rollup.run("1970/01/02").collect()) == skipped_files
    assert rollup.retired_files().collect() == [("1970/01/01/00/file-old",)]
    write_avro_file(source, "1970/01/01/09/file-straggler", ("a", 0))
    rollup.run("1970/01/03")
    assert sorted(rollup.summary().collect()) == [
        ("1970/01/01", "a", 2, 2),
        ("1970/01/02", "a", 1, 1),
    ]
    assert sorted(rollup.remainder().collect()) == [
        ("1970/01/01", "a", 1, 1),
        ("1970/01/03", "a", 1, 1),
    ]


def test_rollup_loads_individual_files_only_in_partially_retired_directories(
    spark, tmp_path, loaded_paths
):
    source = tmp_path / "in"
    for name in (
        "01/00/file-a",
        "01/00/file-cut",
        "01/01/file-b",
        "02/00/file-c",
        "02/00/file-d",
    ):
        write_avro_file(source, f"1970/01/{name}", ("a", 0), cut=name.endswith("cut"))
    rollup = RetentionRollup(spark, str(source), f"{tmp_path}/out")
    rollup.run("1970/01/02")
    assert set(loaded_paths) == {f"{source}/1970/01/01/00", f"{source}/1970/01/01/01"}
    loaded_paths.clear()
    assert sorted(rollup.remainder().collect()) == [
        ("1970/01/01", "a", 1, 1),
        ("1970/01/02", "a", 2, 2),
    ]
    assert set(loaded_paths) == {
        f"{source}/1970/01/01/00/file-cut",
        f"{source}/1970/01/02/00",
    }


def test_read_skips_files_added_after_listing(spark, tmp_path, monkeypatch):
    write_avro_file(tmp_path, "1970/01/01/00/file-0", ("listed", 0))

    def list_then_add_file(*args):
        listing_df = list_files(*args)
        write_avro_file(tmp_path, "1970/01/01/00/file-1", ("later", 0))
        return listing_df

    monkeypatch.setattr("tallywick.sources.avro.list_files", list_then_add_file)
    tree = read_avro_files(list_files(spark, str(tmp_path)), str(tmp_path))
    assert tree.records.select("word").collect() == [("listed",)]
    assert tree.files.collect() == [("1970/01/01/00/file-0", None, 1)]


def test_compaction_loads_individual_files_only_in_partially_processed_directories(
    spark, tmp_path, loaded_paths
):
    source, output = tmp_path / "in", tmp_path / "out"
    for names in (
        ["00/file-0", "00/file-1"],
        ["00/file-late", "01/file-0", "01/file-1"],
    ):
        for name in names:
            write_avro_file(source, f"1970/01/01/{name}", ("a", 0))
        IncrementalCompaction(spark, str(source), str(output)).run()
    loaded_source_paths = {
        path for path in loaded_paths if path.startswith(str(source))
    }
    assert loaded_source_paths == {
        f"{source}/1970/01/01/{name}" for name in ("00", "00/file-late", "01")
    }
    assert count_records_by_bucket(output) == {("1970/01/01/00", "a", 1, 0, ""): 5}


def test_large_partial_read_filters_by_mtime_and_loads_only_backdated_files_by_path(
    spark, tmp_path, loaded_paths
):
    recent = {f"1970/01/01/0{i % 2}/file-{i}": 1_000_002 + i for i in range(40)}
    backdated = {"1970/01/01/00/file-older": 5, "1970/01/01/01/file-tied": 1_000_001}
    excluded = {
        "1970/01/01/00/file-other": 1_000_000,
        "1970/01/01/01/file-other": 1_000_001,
    }
    requested = {**recent, **backdated, "1970/01/01/02/file-alone": 5}
    for name, mtime_ms in {**requested, **excluded}.items():
        write_avro_file(tmp_path, name, (name, 0))
        os.utime(tmp_path / name, ns=(0, mtime_ms * 1_000_000))
    for name in excluded:
        # Write an invalid checksum so that opening an excluded file fails.
        (tmp_path / name).with_name(".file-other.crc").write_bytes(
            b"crc\0\0\0\2\0" + bytes(4)
        )
    tree = read_avro_files(
        spark.createDataFrame([(name,) for name in requested], "file_path string"),
        str(tmp_path),
    )
    assert collect_multiset(tree.records.select("file_path", "word")) == Counter(
        (name, name) for name in requested
    )
    assert collect_multiset(tree.files) == Counter(
        (name, None, 1) for name in requested
    )
    bucket_dirs = [f"1970/01/01/0{hour}" for hour in range(3)]
    assert set(loaded_paths) == {
        f"{tmp_path}/{name}" for name in (*bucket_dirs, *backdated)
    }


def test_compaction_does_not_broadcast_file_lists(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    for name in ("00/file-0", "01/file-0"):
        write_avro_file(source, f"1970/01/01/{name}", ("a", 0))
        assert (
            count_broadcast_jobs(
                spark, IncrementalCompaction(spark, str(source), str(output)).run
            )
            == 0
        )
    assert count_records_by_bucket(output) == {("1970/01/01/00", "a", 1, 0, ""): 2}
