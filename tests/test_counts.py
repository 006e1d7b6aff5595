from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywick.operators.counts import merge_records, with_key_total, word_totals
from tallywick.operators.occurrences import explode_running_counts, with_running_counts
from tallywick.operators.running import (
    NUMBERS_PER_CHUNK,
    explode_ranges,
    running_aggregate,
    running_total,
    split_ranges,
)
from tallywick.operators.slices import SLICE, plan_slices
from tallywick.operators.tokens import explode_lines, explode_bigrams
from tallywick.session import settings
from tallywick.sources.positions import ROW_ID_COLUMNS, with_row_id
from tests.support import at, collect_multiset, tokenize_words

few_examples = hypothesis_settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def test_word_totals_ignore_case_and_punctuation(spark):
    lines_df = spark.createDataFrame(
        [("To be, or not to be,--that is the question:--",), (None,)], "line string"
    )
    single_occurrences = dict.fromkeys(
        ["or", "not", "that", "is", "the", "question"], 1
    )
    assert dict(word_totals(lines_df, "line").collect()) == {
        "to": 2,
        "be": 2,
        **single_occurrences,
    }


def test_bigrams_do_not_span_rows(spark):
    lines_df = spark.createDataFrame(
        [("a a, b",), ("c",), ("",), (None,)], "line string"
    )
    assert collect_multiset(explode_bigrams(lines_df, "line")) == Counter(
        [("a", "a"), ("a", "b"), ("b", None), ("c", None)]
    )


def test_explode_lines_flags_newline_termination(spark):
    bodies_df = spark.createDataFrame([("a\n\nb",), ("",), (None,)], "body string")
    assert collect_multiset(explode_lines(bodies_df, "body")) == Counter(
        [(1, "a", True), (2, "", True), (3, "b", False)]
    )


def test_merge_keeps_first_record_fields_even_if_null(spark):
    records = [(2, "a", 2**31 - 1, "later"), (1, "a", 5, None)]
    df = spark.createDataFrame(records, "seq int, k string, v int, dt string")
    assert merge_records(df, ["k"], ["seq"], "v", ["dt"]).collect() == [
        ("a", 2**31 + 4, None)
    ]


def test_key_totals_are_correct_for_salted_and_unsalted_keys(spark):
    rows = (
        [("hot", member, 2) for member in range(300)]
        + [(f"k{i // 2}", i, i) for i in range(200)]
        + [(None, 1, 4)]
    )
    totals = Counter()
    for key, _, value in rows:
        totals[key] += value
    result = with_key_total(
        spark.createDataFrame(rows, "k string, m int, v int"),
        "k",
        "m",
        "v",
        into="total",
    )
    assert collect_multiset(result) == Counter((*row, totals[row[0]]) for row in rows)


@few_examples
@given(
    increments=st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", "hot", "", None]),
            st.integers(-(2**31), 2**31 - 1),
        ),
        min_size=30,
        max_size=150,
    ),
    partitions=st.integers(1, 5),
)
def test_running_totals_match_python_reference(
    spark, tiny_slices, increments, partitions
):
    totals = Counter({"hot": 10, None: -1, "absent": 3})
    expected = Counter()
    initial_df = spark.createDataFrame(
        list(totals.items()), "key string, running_total bigint"
    )
    for seq, (key, value) in enumerate(increments):
        totals[key] += value
        expected[seq, key, value, totals[key]] += 1
    df = spark.createDataFrame(
        [row[:3] for row in expected], "seq int, key string, value int"
    )
    assert (
        collect_multiset(
            running_total(
                df.repartition(partitions),
                ["key"],
                ["seq"],
                "value",
                openings=initial_df,
            )
        )
        == expected
    )


@few_examples
@given(
    texts=st.lists(
        st.none() | st.text("aab ,", max_size=12), min_size=20, max_size=120
    ),
    batch_rows=st.sampled_from([1, 7, 10_000]),
    earlier=st.sampled_from([None, {"a": 2**40, "absent": 3}]),
)
def test_running_word_counts_match_python_reference(
    spark, tiny_slices, texts, batch_rows, earlier
):
    counts, expected = Counter(earlier), Counter()
    for seq, text in enumerate(texts):
        for pos, word in enumerate(tokenize_words(text)):
            counts[word] += 1
            expected[seq, pos, word, counts[word]] += 1
    df = spark.createDataFrame(list(enumerate(texts))[::-1], "seq int, text string")
    initial_df = earlier and spark.createDataFrame(
        list(earlier.items()), "word string, total bigint"
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert (
            collect_multiset(
                explode_running_counts(
                    with_running_counts(df, "text", ["seq"], openings=initial_df)
                )
            )
            == expected
        )


def test_running_totals_accept_key_expressions(spark, tiny_slices):
    result = running_total(spark.range(40), [(F.col("id") % 2).alias("parity")], ["id"])
    assert collect_multiset(result) == Counter(
        (i, i % 2, i // 2 + 1) for i in range(40)
    )


def test_initial_totals_allow_wider_key_type(spark, tiny_slices):
    initial_df = spark.createDataFrame([(7, 100)], "key bigint, running_total bigint")
    result = running_total(
        spark.range(40).withColumn("key", F.lit(7)),
        ["key"],
        ["id"],
        openings=initial_df,
    )
    assert collect_multiset(result) == Counter((i, 7, 101 + i) for i in range(40))


def test_running_max_can_exclude_current_row(spark, tiny_slices):
    values = [(37 * i) % 101 + i for i in range(120)]
    df = spark.createDataFrame(
        [(at(5, i), value) for i, value in enumerate(values)],
        "clock timestamp, value int",
    )
    result = running_aggregate(
        df, [], ["clock"], {"before": F.col("value")}, F.max, inclusive=False
    )
    assert [row.before for row in result.orderBy("clock").collect()] == [
        None,
        *accumulate(values[:-1], max),
    ]


def test_slices_split_hot_key_evenly_and_preserve_order(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(600_000).select(key.alias("key"), F.lit(7).alias("tie"), "id")
    groups = plan_slices(df, ["key"], ["tie", "id"]).assign(df).groupBy("key", SLICE)
    slices = groups.agg(
        F.count("*").alias("size"), F.min("id").alias("low"), F.max("id").alias("high")
    ).collect()
    hot_slices = sorted(
        (row for row in slices if row.key == -1), key=lambda row: row[SLICE]
    )
    assert max(row.size for row in slices) < 600_000 / 15
    assert all(prev.high < curr.low for prev, curr in zip(hot_slices, hot_slices[1:]))


def test_row_ids_allow_splitting_duplicates_across_slices(spark, tiny_slices, tmp_path):
    spark.range(400).select(F.lit(1).alias("seq")).write.parquet(f"{tmp_path}/copies")
    duplicates_df = with_row_id(spark.read.parquet(f"{tmp_path}/copies"))
    sizes_df = (
        plan_slices(duplicates_df, [], ["seq", *ROW_ID_COLUMNS])
        .assign(duplicates_df)
        .groupBy(SLICE)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 40


@pytest.mark.parametrize("added", [0, 1, NUMBERS_PER_CHUNK, 2 * NUMBERS_PER_CHUNK + 1])
def test_explode_ranges_emits_each_number_once(spark, added):
    ranges_df = spark.createDataFrame(
        [("a", 5, 5 + added)], "word string, before bigint, after bigint"
    )
    assert collect_multiset(
        explode_ranges(ranges_df, "before", "after", into="n")
    ) == Counter(("a", n) for n in range(6, 6 + added))


@pytest.mark.parametrize("spread", [True, False])
def test_split_ranges_covers_edge_case_ranges_exactly(spark, spread):
    # Synthetic edge cases: a null key, a duplicate row, and long, empty, reversed and null-bounded ranges.
    rows = [
        (None, 0, 2),
        ("a", 3, 4),
        ("a", 3, 4),
        ("hot", 7, 3 * NUMBERS_PER_CHUNK),
        ("b", 5, 5),
        ("c", 5, 2),
    ]
    ranges_df = spark.createDataFrame(
        [*rows, ("d", None, 1), ("e", 1, None)],
        "word string, before bigint, after bigint",
    )
    chunks = split_ranges(
        ranges_df, "before", "after", first="first", last="last", spread=spread
    ).collect()
    covered = Counter(
        (word, n) for word, first, last in chunks for n in range(first, last + 1)
    )
    assert covered == Counter(
        (word, n) for word, before, after in rows for n in range(before + 1, after + 1)
    )
    assert all(0 <= last - first < NUMBERS_PER_CHUNK for _, first, last in chunks)


def test_explode_ranges_distributes_long_range_across_partitions(spark):
    total = 5_000_001
    numbers_df = explode_ranges(
        spark.createDataFrame([(0, total)], "before bigint, after bigint"),
        "before",
        "after",
        into="n",
    )
    partition_stats = (
        numbers_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("size"), F.sum("n").alias("sum"))
        .collect()
    )
    assert (
        sum(row.size for row in partition_stats) == total
        and max(row.size for row in partition_stats) < total / 3
    )
    assert sum(row.sum for row in partition_stats) == total * (total + 1) // 2
