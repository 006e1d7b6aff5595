import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallywick.jobs import avro_archive, text_archive
from tallywick.plans import archives
from tallywick.sinks.routing import get_quarantine_table
from tallywick.sinks.table import Table
from tallywick.sources.avro import read_avro_tree
from tallywick.sources.files import read_files
from tallywick.sources.tables import read_table
from tests import avro_files, odd_tables
from tests.support import (
    at,
    collect_multiset,
    read_table_rows,
    list_visible_files,
    write_rows,
)


def read_archive_files(data_dir, name_pattern):
    """Yield (file_path, bucket, records) for each Avro file whose name matches the pattern."""
    for row in read_table_rows(data_dir, "avro_archive"):
        if match := re.fullmatch(
            rf"avro/(\d{{4}}/\d\d/\d\d/\d\d)/{name_pattern}", row["file_path"]
        ):
            yield row["file_path"], match[1], avro_files.read_records(row["body"])


def read_committed_records(data_dir):
    return [
        (path, bucket, *record)
        for path, bucket, records in read_archive_files(data_dir, "file-.*")
        for record in records
    ]


def count_records_by_bucket(root):
    files = {
        name: avro_files.read_records((root / name).read_bytes())
        for name in list_visible_files(root)
    }
    return Counter(
        (name.rpartition("/")[0], *record)
        for name, records in files.items()
        for record in records
    )


@pytest.fixture
def tree(tmp_path):
    for path, _, body in odd_tables.avro_archive():
        if not path.endswith(".crc"):
            (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / path).write_bytes(body or b"")
    return tmp_path / "avro"


def test_reads_all_complete_blocks_from_committed_files(spark, data_dir):
    assert collect_multiset(archives.source_avro(spark, data_dir)) == Counter(
        read_committed_records(data_dir)
    )


def test_range_totals_filter_by_bucket_directory(spark, data_dir):
    counts = defaultdict(list)
    for _, bucket, word, count, _, _ in read_committed_records(data_dir):
        if "2024/12/31/12" <= bucket <= "2025/01/01/11":
            counts[word].append(count)
    expected = Counter(
        (word, len(values), sum(values)) for word, values in counts.items()
    )
    assert collect_multiset(archives.bucket_range_totals(spark, data_dir)) == expected


def test_prunes_files_outside_hour_range(spark, tree):
    pruned_tree = read_avro_tree(
        spark, str(tree), hours=("2024/12/31/13", "2025/01/01/11")
    )
    assert {row.file_path for df in pruned_tree for row in df.collect()} == {
        "2025/01/01/11/file-xz.avro"
    }
    assert (
        read_avro_tree(
            spark, str(tree), hours=("1999/01/01/00", "1999/01/01/01")
        ).records.count()
        == 0
    )


def test_compaction_reports_stats_per_output_bucket(spark, data_dir):
    records_by_bucket = defaultdict(list)
    for path, bucket, _, count, time, _ in read_committed_records(data_dir):
        if 0 <= time < 10**10:
            target_bucket = f"{at(time):%Y/%m/%d/%H}"
            records_by_bucket[target_bucket].append(
                (count, bucket != target_bucket, path)
            )
    expected = Counter()
    for target_bucket, records in records_by_bucket.items():
        counts, moved, paths = zip(*records)
        expected[
            target_bucket, len(records), sum(counts), sum(moved), len(set(paths))
        ] += 1
    assert collect_multiset(archives.compact_avro_buckets(spark, data_dir)) == expected


def test_compaction_idempotently_writes_one_file_per_hour_and_preserves_source(
    spark, odd_dir, tree, tmp_path
):
    def snapshot_source_files():
        return {path: path.read_bytes() for path in tree.rglob("*") if path.is_file()}

    before = snapshot_source_files()
    output = tmp_path / "out"
    for _ in range(2):
        avro_archive.compact_dataset(spark, str(tree), str(output))
    valid_records = [
        record[2:] for record in read_committed_records(odd_dir) if record[2] != "ms"
    ]
    assert count_records_by_bucket(output) == Counter(
        (f"{at(record[2]):%Y/%m/%d/%H}", *record) for record in valid_records
    )
    assert len(list_visible_files(output)) == 2
    assert snapshot_source_files() == before
    assert get_quarantine_table(spark, str(output)).read().select("word").collect() == [
        ("ms",)
    ]
    corrupt_files_df = (
        Table(spark, f"{output}/_damaged")
        .read()
        .select(F.substring_index("file_path", "/", -1), "problem")
    )
    assert dict(corrupt_files_df.collect()) == {
        "file-cut.avro": "broken block",
        "file-header.avro": "broken header",
        "file-no-time.avro": "records not decoded",
        "file-empty.avro": "empty",
        "file-null.avro": "empty",
        "file-text.avro": "not Avro",
    }


def test_recovery_reports_every_in_progress_file(spark, data_dir):
    files = read_archive_files(data_dir, r"_.*\.in-progress")
    expected = Counter(
        (path, bucket, len(records), sum(r[1] for r in records))
        for path, bucket, records in files
    )
    assert (
        collect_multiset(archives.salvage_unfinished_avro(spark, data_dir)) == expected
    )


def test_recovery_writes_each_record_exactly_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        avro_archive.recover_in_progress_files(
            read_table(spark, odd_dir, "avro_archive"), "avro", str(tmp_path)
        )
    files = read_archive_files(odd_dir, r"_.*\.in-progress")
    assert count_records_by_bucket(tmp_path) == Counter(
        (bucket, *record) for _, bucket, records in files for record in records
    )


def test_repair_quarantines_truncated_and_malformed_lines(spark, odd_dir, tmp_path):
    avro_archive.repair_mislabelled_files(
        read_table(spark, odd_dir, "avro_archive"), "avro", str(tmp_path)
    )
    assert count_records_by_bucket(tmp_path) == Counter(
        [("2024/12/31/12", "zuv", 2, 7, "é(x"), ("2024/12/31/12", "", 1, 1, "")]
    )
    rejected_df = (
        get_quarantine_table(spark, str(tmp_path)).read().select("line_no", "reason")
    )
    assert dict(rejected_df.collect()) == {
        3: "malformed line",
        4: "malformed line",
        5: "torn line",
    }


def test_load_counts_partitions_by_hour_and_quarantines_invalid_lines(
    spark, odd_dir, tmp_path
):
    text_archive.load_counts(
        read_table(spark, odd_dir, "text_archive"), "main", f"{tmp_path}/out"
    )
    assert {name.rpartition("/")[0] for name in list_visible_files(tmp_path)} == {
        "out/year=2024/month=12/day=31/hour=00"
    }
    rejected_rows = collect_multiset(
        get_quarantine_table(spark, f"{tmp_path}/out").read()
    )
    assert (
        rejected_rows["main/2024/12/31/00/file-1.txt", 4, "(zuv,40)", "torn line"] == 1
    )
    assert rejected_rows.total() == 6


def write_text_archive(data_dir, files):
    write_rows(
        data_dir / "text_archive.parquet",
        "text_archive",
        [(path, run_id, at(0), body) for path, run_id, body in files],
    )
    return str(data_dir)


def test_detects_count_gaps_and_uncommitted_tail_of_killed_run(spark, tmp_path):
    files = [
        ("main/1970/01/01/00/file-0", 1, "(a,2)\n(a,3)\n(a,3)\n(a,7)\n(b,1)\n"),
        ("main/1970/01/01/01/_1.in-progress", 1, "(a,8)\n(a,9)\n(a,11)\n(c,1)\n(a,90"),
        ("mirror/1970/01/01/00/file-0", 1, "(a,3)\n(a,4)\n"),
        ("main/1970/01/01/00/file-1", 2, "(a,1)\n"),
    ]
    lost = [("a", 1, 1), ("a", 5, 6), ("a", 10, 10)]
    recoverable = [("a", 4, 4), ("a", 8, 9), ("a", 11, 11), ("c", 1, 1)]
    expected = Counter((1, *gap, gap in recoverable) for gap in lost + recoverable)
    assert (
        collect_multiset(
            archives.running_count_gaps(spark, write_text_archive(tmp_path, files))
        )
        == expected
    )


def test_hourly_counts_sum_running_count_deltas_of_each_run(spark, tmp_path):
    files = [
        ("main/1970/01/01/00/file-0", 1, "(a,5)\n"),
        ("main/1970/01/01/01/file-0", 1, "(a,4)\n"),
        ("mirror/1970/01/01/02/_0.in-progress", 1, "(a,7)\n(a,80"),
        ("main/1970/01/01/02/file-1", 2, "WordCount(a,1)\n"),
    ]
    hourly_df = archives.hourly_counts_from_archive(
        spark, write_text_archive(tmp_path, files)
    )
    assert collect_multiset(hourly_df) == Counter(
        [("1970/01/01/00", "a", 5, 1), ("1970/01/01/02", "a", 3, 2)]
    )


def test_in_place_reconciliation_syncs_sinks_with_two_runs_in_one_bucket(
    spark, tmp_path
):
    bodies = {
        ("main", 1): "(a,1)\n(a,2)\n",
        ("mirror", 1): "(a,1)\n(b,1)\n",
        ("main", 2): "(a,1)\n(a,2)\n",
    }
    for (sink, run_id), body in bodies.items():
        (tmp_path / sink / "1970/01/01/00").mkdir(parents=True, exist_ok=True)
        (tmp_path / sink / f"1970/01/01/00/file-run-{run_id}-0.txt").write_text(body)
    columns = {
        "run_id": F.regexp_extract("file_path", r"run-(\d+)", 1),
        "body": F.col("body").cast("string"),
    }
    text_archive.reconcile_sinks(
        read_files(spark, str(tmp_path)).withColumns(columns),
        "main",
        "mirror",
        str(tmp_path),
    )
    comparison_df = text_archive.compare_sinks(
        read_files(spark, str(tmp_path)).withColumns(columns), "main", "mirror"
    )
    assert sorted(comparison_df.collect()) == [
        ("1", "1970/01/01/00", 3, 3, 0, 0),
        ("2", "1970/01/01/00", 2, 2, 0, 0),
    ]


def test_reconciliation_does_not_copy_malformed_or_duplicate_lines(spark, tmp_path):
    bodies = {"main": "(a,1)\n(a,1)\n(a,2)\n(a,2)\n(a,\n", "mirror": "(a,1)\n"}
    archive_dir = write_text_archive(
        tmp_path,
        [(f"{sink}/1970/01/01/00/file-0", 1, body) for sink, body in bodies.items()],
    )
    assert archives.mend_fanout_sinks(spark, archive_dir).collect() == [
        ("mirror", "1970/01/01/00", "(a,2)")
    ]
    text_archive.reconcile_sinks(
        read_table(spark, archive_dir, "text_archive"),
        "main",
        "mirror",
        f"{archive_dir}/out",
    )
    rejected_df = (
        get_quarantine_table(spark, f"{archive_dir}/out")
        .read()
        .select("line", "copies", "reason")
    )
    assert sorted(rejected_df.collect()) == [
        ("(a,", 1, "garbled line"),
        *((f"(a,{n})", 1, "repeated line") for n in (1, 2)),
    ]
