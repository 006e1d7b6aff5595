"""Mirrored file sinks share computation and write the same output as standalone sinks."""

import pytest
from pyspark.sql import functions as F

from tallywick.formats import TextFormat
from tallywick.sinks.files import FileSink
from tallywick.sinks.routing import fan_out
from tests.support import (
    capture_job_ids,
    get_stage_row_counts,
    list_visible_files,
    read_output_lines,
)

# Synthetic rows covering null and empty text, a null id, and a duplicate row.
EDGE_CASE_ROWS = [
    (3, "a", None),
    (None, "a", "no id"),
    (1, "b", ""),
    (2, "b", "twice"),
    (2, "b", "twice"),
    (0, "a", "é"),
]
SCHEMA = "id bigint, bucket string, rendered string"


def make_file_sink(root, **options):
    return FileSink(
        str(root),
        **{"file_format": TextFormat(), "order": ["id"], "bucket": "bucket", **options},
    )


def tree(root):
    return {name: (root / name).read_bytes() for name in list_visible_files(root)}


@pytest.mark.parametrize("task_sort_bytes", [13_000, 10**9])
def test_mirrors_share_one_probe_and_one_shuffle(
    spark, tiny_slices, tmp_path, monkeypatch, task_sort_bytes
):
    monkeypatch.setattr("tallywick.sinks.files.TASK_SORT_BYTES", task_sort_bytes)
    bucket = F.when(F.col("id") < 20, "cold").otherwise("hot")
    df = spark.range(3000).withColumns({"bucket": bucket, "rendered": F.col("id")})
    sink = fan_out(*(make_file_sink(tmp_path / name) for name in "abc"))
    rows_read, rows_shuffled = get_stage_row_counts(
        spark, capture_job_ids(spark, lambda: sink(df))
    )
    # Three passes: one to materialize and measure the rows, one to probe them and one to shuffle them.
    assert (sum(rows_read), rows_shuffled.count(3000)) == (3 * 3000, 1)
    assert tree(tmp_path / "a") == tree(tmp_path / "b") == tree(tmp_path / "c")
    assert read_output_lines(tmp_path / "c") == [str(number) for number in range(3000)]
    assert len(list_visible_files(tmp_path / "c/hot")) > 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
@pytest.mark.parametrize(
    "options", [{}, {"max_file_bytes": 6}, {"max_file_bytes": 6, "fill_files": True}]
)
def test_mirrors_match_standalone_sink_files_and_digest(spark, tmp_path, rows, options):
    batch_df = spark.createDataFrame(rows, SCHEMA)
    standalone_sink, *mirrors = (
        make_file_sink(tmp_path / name, **options) for name in ("alone", "a", "b")
    )
    expected = standalone_sink(batch_df)
    fan_out(*mirrors)(batch_df)
    assert tree(tmp_path / "a") == tree(tmp_path / "b") == tree(tmp_path / "alone")
    assert mirrors[1](batch_df).digest == expected.digest


def test_lagging_mirror_catches_up_and_replay_skips_shuffle(spark, tmp_path):
    batch_df = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA)
    make_file_sink(tmp_path / "a")(batch_df)
    mirrored_sink = fan_out(
        make_file_sink(tmp_path / "a"), make_file_sink(tmp_path / "b")
    )
    mirrored_sink(batch_df)
    _, rows_shuffled = get_stage_row_counts(
        spark, capture_job_ids(spark, lambda: mirrored_sink(batch_df))
    )
    assert sum(rows_shuffled) == 0 and tree(tmp_path / "a") == tree(tmp_path / "b")
    with pytest.raises(FileExistsError, match="other records"):
        mirrored_sink(batch_df.limit(2))


def test_fan_out_preserves_per_sink_order_and_format(spark, tmp_path):
    df = spark.range(3).withColumns({"bucket": F.lit("x"), "rendered": F.col("id")})
    fan_out(
        make_file_sink(tmp_path / "a", order=[F.col("id")]),
        make_file_sink(tmp_path / "b", order=[-F.col("id")]),
    )(df)
    fan_out(
        make_file_sink(tmp_path / "c"),
        make_file_sink(tmp_path / "d", file_format=TextFormat(F.col("id") * 2)),
    )(df)
    assert ["".join(read_output_lines(tmp_path / name)) for name in "abcd"] == [
        "012",
        "210",
        "012",
        "024",
    ]
