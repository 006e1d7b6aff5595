import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallywick.operators.folds import Fold, PythonFold, fold_in_order
from tallywick.operators.lateness import (
    flag_late,
    get_late_records,
    find_watermark_advances,
)
from tallywick.operators.sessions import sessionize, expiring_running_total
from tallywick.operators.windows import SlidingWindow, TumblingWindow, window_aggregate
from tallywick.plans.windows import build_total_and_balance_fold
from tests.support import at, collect_multiset


def count_by_window(spark, window, event_times):
    df = spark.createDataFrame(
        [(at(seconds),) for seconds in event_times], "instant timestamp"
    )
    return collect_multiset(
        window_aggregate(df, window, "instant", [], records=F.count("*"))
    )


@pytest.mark.parametrize("offset", [1, 4, -2])
def test_offsets_are_equivalent_modulo_window_size(spark, offset):
    expected = [(at(-2), at(1), 1), (at(1), at(4), 2), (at(4), at(7), 1)]
    assert count_by_window(spark, TumblingWindow(3, offset), [0, 1, 3, 4]) == Counter(
        expected
    )


def test_offset_equal_to_window_size_is_equivalent_to_zero(spark):
    assert count_by_window(spark, TumblingWindow(3, 3), [2]) == Counter(
        [(at(0), at(3), 1)]
    )


def test_sliding_windows_overlap(spark):
    assert count_by_window(spark, SlidingWindow(4, 2), [4]) == Counter(
        [(at(2), at(6), 1), (at(4), at(8), 1)]
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: TumblingWindow(0),
        lambda: SlidingWindow(2, 3),
        lambda: SlidingWindow(2, 0),
    ],
)
def test_invalid_window_parameters_are_rejected(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize(
    ("window", "delay", "carried"),
    [
        (TumblingWindow(10), 0, None),
        (TumblingWindow(7, 3), 4, 30),
        (TumblingWindow(1), 25, None),
    ],
)
def test_late_record_detection_matches_sequential_reference(
    spark, tiny_slices, window, delay, carried
):
    rng = random.Random(delay)
    event_times = [seq + rng.choice([0, 0, -3, -20, -60, 9]) for seq in range(200)]
    # Move one event time far ahead so the watermark skips over empty windows.
    event_times[170] += 500
    watermark = carried
    expected_late = Counter()
    expected_advances = Counter()
    for seq, event_time in enumerate(event_times):
        window_end = (
            event_time - (event_time - window.offset) % window.size + window.size
        )
        if watermark is not None and window_end <= watermark:
            expected_late[seq, event_time, watermark] += 1
        if watermark is None or event_time - delay > watermark:
            watermark = event_time - delay
            expected_advances[seq, watermark] += 1

    df = spark.createDataFrame(list(enumerate(event_times)), "seq int, time bigint")
    flagged_df = flag_late(df, "time", ["seq"], window, delay, carried)
    assert flagged_df.count() == len(event_times)
    assert (
        expected_late
        and collect_multiset(
            get_late_records(flagged_df, "time", ["seq"], delay, carried)
        )
        == expected_late
    )
    assert (
        collect_multiset(find_watermark_advances(df, "time", ["seq"], delay, carried))
        == expected_advances
    )


@pytest.fixture
def pauses(spark):
    """Return events with one gap of exactly ten seconds, followed by a gap one microsecond longer."""
    timestamps = [at(5), at(5), at(15), at(25, 1), at(26)]
    rows = [("a", timestamp, i, 2) for i, timestamp in enumerate(timestamps)]
    return spark.createDataFrame(rows, "k string, t timestamp, i int, v int")


def test_session_ends_only_when_inactivity_exceeds_gap(pauses):
    expected = [("a", 1, at(5), at(15), 3), ("a", 2, at(25, 1), at(26), 2)]
    assert collect_multiset(sessionize(pauses, ["k"], "t", gap=10)) == Counter(expected)


@pytest.mark.parametrize(("last_at", "opening"), [(at(-5), 100), (at(-5, -1), 0)])
def test_expiring_total_resumes_from_state_only_within_gap(
    spark, pauses, last_at, opening
):
    initial_state_df = spark.createDataFrame(
        [("a", last_at, 100)], "k string, last_at timestamp, total bigint"
    )
    totals_df, final_state_df = expiring_running_total(
        pauses, ["k"], ["t", "i"], "v", gap=10, carried=initial_state_df
    )
    assert [row.running_total for row in totals_df.orderBy("i").collect()] == [
        opening + 2,
        opening + 4,
        opening + 6,
        2,
        4,
    ]
    assert collect_multiset(final_state_df) == Counter([("a", at(26), 4)])


@pytest.mark.parametrize("parallel", [True, False])
def test_chunked_fold_matches_sequential_reference(spark, tiny_slices, parallel):
    rng = random.Random(0)
    rows = [
        (seq, rng.choice("aaab"), rng.randint(-5, 4), at(seq) if seq else None)
        for seq in range(160)
    ]
    expected = {}
    for _, key, count, dt in rows:
        total, first, balance = expected.get(key, (0, dt, 0))
        expected[key] = total + count, first, max(0, balance + count)

    def update_state(state, record):
        first = state["first"] or {"dt": record["dt"]}
        balance = max(0, state["balance"] + record["cnt"])
        return {
            "total": state["total"] + record["cnt"],
            "first": first,
            "balance": balance,
        }

    initial_state = {"total": 0, "first": None, "balance": 0}
    state_type = "struct<total long, first struct<dt timestamp>, balance long>"
    fold = (
        build_total_and_balance_fold()
        if parallel
        else PythonFold(F.struct("cnt", "dt"), initial_state, update_state, state_type)
    )
    records_df = spark.createDataFrame(
        rows, "seq int, key string, cnt int, dt timestamp"
    )
    options = {"chunk_records": 2}
    states_df = fold_in_order(
        records_df.filter("seq < 70"), ["key"], ["seq"], fold, **options
    )
    states_df = fold_in_order(
        records_df.filter("seq >= 70"),
        ["key"],
        ["seq"],
        fold,
        states=states_df,
        **options,
    )
    result_df = states_df.select(
        "key", "state.total", "state.first.dt", "state.balance"
    )
    assert collect_multiset(result_df) == Counter(
        (key, *state) for key, state in expected.items()
    )


def test_fold_accepts_custom_initial_value_and_step_function(spark):
    df = spark.createDataFrame(
        [(2, "k", "b"), (1, "k", "a"), (3, "k", None)],
        "seq int, key string, letter string",
    )
    fold = PythonFold(
        F.col("letter"), ">", lambda acc, letter: acc + (letter or "?"), "string"
    )
    assert fold_in_order(df, ["key"], ["seq"], fold).collect() == [("k", ">ab?")]


def test_python_fold_over_hot_key_uses_single_shuffle(spark):
    fold = PythonFold(
        F.col("id"),
        0,
        lambda expected_id, row_id: expected_id + (row_id == expected_id),
        "long",
    )
    states_df = fold_in_order(
        spark.range(200_000).withColumn("key", F.lit("k")), ["key"], ["id"], fold
    )
    assert (
        states_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert states_df.collect() == [("k", 200_000)]


def test_reduce_processes_records_in_order(spark, tiny_slices):
    df = spark.range(60).withColumn("key", F.lit("k"))
    concat_fold = Fold.reducing(
        F.col("id"), "string", lambda left, right: F.concat_ws("-", left, right)
    )
    assert fold_in_order(df, ["key"], ["id"], concat_fold).collect() == [
        ("k", "-".join(map(str, range(60))))
    ]
