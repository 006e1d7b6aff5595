import gzip
import io
import json
import os
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallywick.formats import AvroFormat
from tallywick.functions.buckets import file_name
from tallywick.session import settings
from tallywick.sinks.routing import through
from tallywick.sinks.table import Table
from tallywick.sinks.unpack import unpack_files
from tallywick.sources.avro import read_avro_tree, read_layout
from tallywick.sources.buckets import list_buckets_between
from tallywick.sources.files import read_files
from tallywick.sources.lines import LineSource
from tallywick.sources.text import (
    stream_new_files,
    lines_of,
    read_lines,
    stream_lines_for_words,
)
from tallywick.streaming.run import StreamRun
from tests import avro_files
from tests.support import at, collect_multiset


@pytest.mark.parametrize("whole_file_bytes", [0, 100, 10**6])
def test_line_numbers_are_independent_of_file_splits(spark, tmp_path, whole_file_bytes):
    long_file_lines = [f"é{number}" if number % 7 else "" for number in range(1, 2000)]
    files = {
        "long+%20.txt": "\r\n".join(long_file_lines),
        "b.txt": "a\rb\r\r\n\nlast\r",
        "empty.txt": "",
        "_hidden": "x",
    }
    for name, body in files.items():
        (tmp_path / name).write_bytes(body.encode())
    expected = [("long+%20.txt", *line) for line in enumerate(long_file_lines, 1)]
    expected += [("b.txt", 1, "a\rb\r"), ("b.txt", 2, ""), ("b.txt", 3, "last")]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_lines(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
        assert collect_multiset(
            lines_df.withColumn("file_path", file_name("file_path"))
        ) == Counter(expected)


def test_bom_is_preserved_at_any_file_size_in_batch_and_streaming(spark, tmp_path):
    padding = ["x" * 1024 * 1024] * 9
    files = {
        "small": ["\ufeffab", "\ufeffc"],
        "bare": ["\ufeff"],
        "large": ["\ufeffab", *padding],
        "plain": padding,
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        for ending in ("", "\n"):
            (tmp_path / "in" / f"{name}[{len(ending)}]").write_text(
                "\n".join(lines) + ending, encoding="utf-8"
            )
    expected = [
        (f"{name}[{n}]", *line)
        for name in files
        for n in (0, 1)
        for line in enumerate(files[name], 1)
    ]
    stream_sink = Table(spark, f"{tmp_path}/out")
    StreamRun(f"{tmp_path}/checkpoint").process(
        stream_new_files(spark, f"{tmp_path}/in"), through(lines_of, stream_sink)
    )
    for lines in (
        stream_sink.read(),
        read_lines(spark, f"{tmp_path}/in", whole_file_bytes=0),
    ):
        assert collect_multiset(
            lines.withColumn("file_path", file_name("file_path"))
        ) == Counter(expected)


def test_read_lines_decompresses_gzip_files(spark, tmp_path):
    (tmp_path / "lines.txt.gz").write_bytes(gzip.compress(b"a\nb\n"))
    assert collect_multiset(
        read_lines(spark, str(tmp_path)).drop("file_path")
    ) == Counter([(1, "a"), (2, "b")])


def test_stream_ingests_each_file_once_with_its_mtime_regardless_of_age(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    for name, mtime in (("a", 1_700_000_000), ("b", 1_600_000_000)):
        (tmp_path / "in" / name).write_text(f"{name}\n")
        os.utime(tmp_path / "in" / name, (mtime, mtime))
        table = Table(spark, f"{tmp_path}/out")
        StreamRun(f"{tmp_path}/checkpoint").process(
            stream_lines_for_words(spark, f"{tmp_path}/in"), table
        )
    ingested_df = table.read().select("ingested_at", "line")
    assert collect_multiset(ingested_df) == Counter(
        [(at(1_700_000_000), "a"), (at(1_600_000_000), "b")]
    )


def test_stream_splits_large_file_across_tasks_and_preserves_order(spark, tmp_path):
    lines = [str(number) for number in range(60_000)]
    (tmp_path / "large.txt").write_text("\n".join(lines))
    table = Table(spark, f"{tmp_path}/out")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        StreamRun(f"{tmp_path}/checkpoint").process(
            stream_lines_for_words(spark, f"{tmp_path}/large.txt"), table
        )
    assert table.read().select("place.split").distinct().count() == 4
    assert table.read().orderBy("place").toArrow()["line"].to_pylist() == lines


def test_line_source_reads_json(spark, tmp_path):
    record = {
        "line_id": 7,
        "received_at": "1970-01-01T00:00:09Z",
        "line": "zuv",
        "surplus": 1,
    }
    (tmp_path / "lines.json").write_text(json.dumps(record))
    lines_df = (
        LineSource(str(tmp_path), "json")
        .read(spark)
        .select("line_id", "received_at", "sent_iso", "line")
    )
    assert collect_multiset(lines_df) == Counter([(7, at(9), None, "zuv")])


def test_line_source_rejects_unknown_format():
    with pytest.raises(ValueError, match="xml"):
        LineSource("anywhere", "xml")


def test_unpack_files_and_read_files_round_trip(spark, tmp_path):
    files = {
        "top": b"1",
        "a/_open": b"\xff\0",
        "a/b/c/d/e/.deep": b"",
        "a/b/c/ä %41.gz": b"not compressed",
    }
    files_df = spark.createDataFrame(
        list(files.items()), "file_path string, body binary"
    )
    root = unpack_files(files_df, f"file:{tmp_path}/a tree")
    assert collect_multiset(
        read_files(spark, root).select("file_path", "body")
    ) == Counter(files.items())
    assert read_files(spark, root, F.col("size") == 1).select(
        "file_path"
    ).collect() == [("top",)]
    with pytest.raises(FileExistsError):
        unpack_files(files_df, root)


@pytest.mark.parametrize("path", ["../outside", "/absolute"])
def test_unpack_files_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PythonException, match="not a relative path"):
        unpack_files(
            spark.createDataFrame([(path, "x")], "file_path string, body string"),
            f"{tmp_path}/tree",
        )


def test_bucket_range_spans_year_boundary(spark, tmp_path):
    expected = ["2024/12/31/12", "2024/12/31/23", "2025/01/01/00"]
    for bucket in [
        *expected,
        "2024/11/30/13",
        "2024/12/31/11",
        "2025/01/01/12",
        "2025/02/01/00",
    ]:
        (tmp_path / bucket).mkdir(parents=True)
    actual = list_buckets_between(
        spark, str(tmp_path), "2024/12/31/12", "2025/01/01/11"
    )
    assert actual == expected


def test_read_layout_counts_only_complete_blocks_at_any_truncation_point():
    blocks = [[("a", 1, 2, "x")] * 3, [("b" * 200, -1, 2**40, "")]]
    content = avro_files.build_avro_container(*blocks)
    block_boundaries = {
        len(avro_files.build_avro_container(*blocks[:count])) for count in range(3)
    }
    for size in range(len(content) + 1):
        layout = read_layout(io.BytesIO(content[:size]), size)
        assert layout.records == len(avro_files.read_records(content[:size]))
        assert (layout.problem is None) == (size in block_boundaries)


@pytest.fixture
def damaged_tree(tmp_path):
    """Write synthetic ten-block Avro files: one valid and two with a corrupt third block."""
    blocks = [[(f"word{number}", number, 0, "x" * 30)] * 20 for number in range(10)]
    (tmp_path / "1970/01/01/00").mkdir(parents=True)
    for name, offset_from_end, bad_bytes in (
        ("sound", 0, b""),
        ("marker", 3, b"?"),
        ("payload", 200, b"\x01" * 60),
    ):
        content = avro_files.build_avro_container(*blocks)
        offset = len(avro_files.build_avro_container(*blocks[:3])) - offset_from_end
        (tmp_path / f"1970/01/01/00/file-{name}").write_bytes(
            content[:offset] + bad_bytes + content[offset + len(bad_bytes) :]
        )
    return str(tmp_path)


@pytest.mark.parametrize("split_bytes", [300, 2000, 10**8])
def test_avro_read_stops_at_corrupt_block_at_any_split_size(
    spark, damaged_tree, split_bytes
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        tree = read_avro_tree(spark, damaged_tree)
    readable_blocks = {"file-sound": 10, "file-marker": 2, "file-payload": 2}
    expected = {
        (name, number): 20
        for name in readable_blocks
        for number in range(readable_blocks[name])
    }
    assert (
        collect_multiset(tree.records.select(file_name("file_path"), "count"))
        == expected
    )
    expected_errors = [
        ("file-marker", "broken block", 40),
        ("file-payload", "records not decoded", 40),
    ]
    assert collect_multiset(
        tree.damaged.withColumn("file_path", file_name("file_path"))
    ) == Counter(expected_errors)


def test_incomplete_read_of_valid_avro_file_raises(spark, damaged_tree, monkeypatch):
    original_load = AvroFormat.load

    def drop_records_once(*args, **options):
        monkeypatch.undo()
        return original_load(*args, **options).filter(F.col("count") < 7)

    monkeypatch.setattr(AvroFormat, "load", drop_records_once)
    with pytest.raises(OSError, match="file-sound"):
        read_avro_tree(spark, damaged_tree)


def test_stream_does_not_reload_small_uncompressed_files(spark, tmp_path, loaded_paths):
    (tmp_path / "in").mkdir()
    for name, body in {
        "a.txt": b"a\r\n\nb",
        "empty.txt": b"",
        "c.gz": gzip.compress(b"c\r\r\n"),
    }.items():
        (tmp_path / "in" / name).write_bytes(body)
    table = Table(spark, f"{tmp_path}/out")
    StreamRun(f"{tmp_path}/checkpoint").process(
        stream_new_files(spark, f"{tmp_path}/in"), through(lines_of, table)
    )
    assert [os.path.basename(path) for path in loaded_paths] == ["c.gz"]
    expected = [
        ("a.txt", 1, "a"),
        ("a.txt", 2, ""),
        ("a.txt", 3, "b"),
        ("c.gz", 1, "c\r"),
    ]
    assert collect_multiset(
        table.read().withColumn("file_path", file_name("file_path"))
    ) == Counter(expected)
