import unicodedata
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallywick.operators.custom import (
    WindowFunction,
    apply_per_window,
    flat_map,
    map_values,
    map_with_resource,
)
from tallywick.plans.extensions import udf_map
from tallywick.sinks.table import Table
from tallywick.sources.tables import stream_table
from tallywick.streaming.run import StreamRun
from tests.support import at, collect_multiset, read_table_rows


def test_udf_map_normalises_each_word(spark, data_dir):
    expected = Counter()
    for record in read_table_rows(data_dir, "word_events"):
        word = record["word"]
        normalised = word and unicodedata.normalize("NFKC", word).casefold().strip(" ")
        expected[record["record_id"], normalised, normalised != word] += 1
    assert collect_multiset(udf_map(spark, data_dir)) == expected


def test_map_values_supports_struct_input_and_array_output(spark):
    repeated_id = map_values(
        F.struct("id"), lambda record: [record["id"]] * 2, "array<bigint>"
    )
    assert spark.range(2).select(repeated_id).collect() == [([0, 0],), ([1, 1],)]


def test_map_and_flat_map_support_streaming(spark, odd_dir, tmp_path):
    hosts_df = stream_table(spark, odd_dir, "feeds").select(
        map_values("host", str.upper, "string").alias("host")
    )
    table = Table(spark, f"{tmp_path}/labels")
    labels_df = flat_map(hosts_df, lambda host: zip(host.split(".")), "label string")
    StreamRun(f"{tmp_path}/checkpoint").process(labels_df, table)
    assert collect_multiset(table.read()) == Counter(
        {("EXAMPLE",): 4, **{(f"FEED-{n}",): 1 for n in range(1, 5)}}
    )


def test_flat_map_raises_on_schema_mismatch(spark):
    with pytest.raises(PythonException):
        flat_map(
            spark.range(1), lambda number: [(number, "surplus")], "number bigint"
        ).collect()


@pytest.mark.parametrize("divisor", [1, 0])
def test_setup_and_teardown_run_once_per_task_even_if_udf_fails(
    spark, tmp_path, divisor
):
    def setup(task_context):
        log = open(tmp_path / f"task-{task_context.partitionId()}", "a")
        log.write("opened ")
        return log

    def teardown(log):
        log.write("closed")
        log.close()

    num_tasks = 3 if divisor else 1
    result = map_with_resource(
        spark.range(0, 30, 1, num_tasks),
        setup,
        lambda _, n: (n // divisor,),
        teardown,
        "n bigint",
    )
    if divisor:
        assert collect_multiset(result) == Counter(zip(range(30)))
    else:
        with pytest.raises(PythonException, match="ZeroDivisionError"):
            result.collect()
    logs = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert logs == {
        f"task-{partition_id}": "opened closed" for partition_id in range(num_tasks)
    }


def test_window_function_receives_each_record_once(spark):
    # More records than fit in one Arrow batch.
    large_window_df = spark.range(25_000).select(
        F.lit("a"), F.lit(at(0)), F.lit(at(3)), "id", F.lit(2)
    )
    schema = "word string, window_start timestamp, window_end timestamp, cnt bigint, total bigint"
    small_windows_df = spark.createDataFrame(
        [("a", at(3), at(6), 5, 1), (None, at(0), at(3), 7, 3)], schema
    )

    def summarise(key, window, records):
        yield f"{key} {window.end}", sum(
            record.cnt * occurrences for record, occurrences in records
        )

    window_fn = WindowFunction(summarise, ["cnt"], "seen string, total bigint")
    result = apply_per_window(
        small_windows_df.union(large_window_df), ["word"], window_fn
    )
    expected = [
        ("a", at(0), "('a',) 3", 25_000 * 24_999),
        ("a", at(3), "('a',) 6", 5),
        (None, at(0), "(None,) 3", 21),
    ]
    assert collect_multiset(result) == Counter(expected)
