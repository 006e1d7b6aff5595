import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallywick.operators.windows import TumblingWindow
from tallywick.plans.windows import window_processing_time
from tallywick.sinks.table import Table
from tallywick.sources.tables import RECORD_ORDER, stream_table
from tallywick.storage import Folder
from tallywick.streaming.run import StreamRun
from tallywick.streaming.sessions import stream_expiring_total
from tallywick.streaming.windows import (
    ByEndOfInput,
    ClockClosePolicy,
    WatermarkClosePolicy,
    append_closed_windows,
    emit_closed_windows,
    maintain_window_aggregates,
)
from tests.support import (
    Crash,
    at,
    create_isolated_session,
    read_table_rows,
    write_rows,
)


class FileFeed:
    """File-based test stream that adds one file of timestamped records per `deliver` call."""

    def __init__(self, spark, folder, every=None):
        self.spark = create_isolated_session(spark)
        self.folder = folder
        self.ids = count()
        self.run = StreamRun(f"{folder}/checkpoint", every)

    def deliver(self, *event_times, word="a"):
        rows = [
            (next(self.ids), at(0), 1, word, 1, seconds, at(seconds))
            for seconds in event_times
        ]
        staging_path = self.folder / "word_events.parquet" / "_draft"
        write_rows(staging_path, "word_events", rows)
        staging_path.rename(staging_path.with_name(f"{next(self.ids)}.parquet"))

    def stream(self):
        return stream_table(self.spark, str(self.folder), "word_events")

    def close_windows(self, close_policy, **options):
        output = Table(self.spark, f"{self.folder}/out")
        emit_closed_windows(
            self.stream(),
            TumblingWindow(10),
            "time_s",
            [],
            close_policy,
            output,
            self.run,
            **options,
        )
        return self.emitted()

    def emitted(self):
        output = Table(self.spark, f"{self.folder}/out")
        return (
            sorted(
                output.read().select(F.unix_seconds("window_start"), "total").collect()
            )
            if output.folders
            else []
        )


def test_window_is_emitted_once_when_watermark_reaches_window_end(spark, tmp_path):
    feed = FileFeed(spark, tmp_path)
    close_policy = WatermarkClosePolicy(RECORD_ORDER, delay=5)
    feed.deliver(8, 14, 1)
    assert feed.close_windows(close_policy) == []
    feed.deliver(2, 15, 3)
    assert feed.close_windows(close_policy) == [(0, 3)]
    feed.deliver(4, 10, 24)
    assert feed.close_windows(close_policy, end_of_input=True) == [
        (0, 3),
        (10, 3),
        (20, 1),
    ]
    feed.deliver(29, 30)
    assert feed.close_windows(close_policy, end_of_input=True) == [
        (0, 3),
        (10, 3),
        (20, 1),
        (30, 1),
    ]


def test_clock_regression_is_rejected_unless_order_check_is_disabled(spark, tmp_path):
    feed = FileFeed(spark, tmp_path)
    feed.deliver(12, 3)
    assert feed.close_windows(ClockClosePolicy()) == [(0, 1)]
    feed.deliver(4, 12)
    with pytest.raises(StreamingQueryException, match="overlaps"):
        feed.close_windows(ClockClosePolicy())
    feed.run = StreamRun(feed.run.checkpoint, check_order=False)
    assert feed.close_windows(ClockClosePolicy(), end_of_input=True) == [
        (0, 1),
        (10, 3),
    ]


def test_window_emission_can_be_deferred_until_end_of_input(spark, tmp_path):
    feed = FileFeed(spark, tmp_path)
    feed.deliver(1, 500)
    assert feed.close_windows(ByEndOfInput()) == []
    feed.deliver(2)
    assert feed.close_windows(ByEndOfInput(), end_of_input=True) == [(0, 2), (500, 1)]
    feed.deliver(3)
    with pytest.raises(StreamingQueryException, match="after the end of input"):
        feed.close_windows(ByEndOfInput())


@pytest.mark.parametrize("commits_before_crash", range(4))
def test_windows_are_emitted_exactly_once_after_crash_at_any_commit(
    spark, tmp_path, monkeypatch, commits_before_crash
):
    feed = FileFeed(spark, tmp_path)
    close_policy = WatermarkClosePolicy(RECORD_ORDER, delay=0)
    original_create_json = Folder.create_json
    call_counter = count()

    def crash_on_nth_commit(folder, name, content):
        if next(call_counter) == commits_before_crash:
            raise Crash
        original_create_json(folder, name, content)

    feed.deliver(1, 2, 11)
    with monkeypatch.context() as patch, pytest.raises(
        (Crash, StreamingQueryException)
    ):
        patch.setattr(Folder, "create_json", crash_on_nth_commit)
        feed.close_windows(close_policy)
    feed.deliver(3, 12, 25)
    assert feed.close_windows(close_policy, end_of_input=True) == [
        (0, 2),
        (10, 2),
        (20, 1),
    ]


@pytest.mark.parametrize(
    ("closing", "closed"),
    [
        (WatermarkClosePolicy(RECORD_ORDER, delay=0), [(0, 2)]),
        (ClockClosePolicy(wall_clock=True), [(0, 2), (10, 1)]),
    ],
)
def test_running_stream_emits_windows_without_waiting_for_more_input(
    spark, tmp_path, closing, closed
):
    feed = FileFeed(spark, tmp_path, every="700 milliseconds")
    feed.deliver(1, 2, 11)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(feed.close_windows, closing)
        deadline = time.monotonic() + 120
        while (
            feed.emitted() != closed
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.3)
        emitted_while_running = feed.emitted()
        for query in feed.spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert emitted_while_running == future.result() == closed


def test_window_aggregates_stop_updating_expired_windows(spark, tmp_path):
    feed = FileFeed(spark, tmp_path)
    for event_times in ([100, 500], [101, 495]):
        feed.deliver(*event_times)
        table = maintain_window_aggregates(
            feed.stream(),
            TumblingWindow(10),
            "dt",
            [],
            f"{tmp_path}/out",
            feed.run,
            forget_after="1 minute",
            n=F.count("*"),
        )
    assert dict(table.read().select(F.unix_seconds("window_start"), "n").collect()) == {
        100: 1,
        490: 1,
        500: 1,
    }


def test_native_watermark_closes_windows_between_batches(spark, tmp_path):
    feed = FileFeed(spark, tmp_path)
    table = Table(spark, f"{tmp_path}/out")
    for event_times in ([1, 15, 2], [3, 11, 40]):
        feed.deliver(*event_times)
        append_closed_windows(
            feed.stream(),
            TumblingWindow(10),
            "dt",
            [],
            "5 seconds",
            table,
            feed.run,
            last=F.max("time_s"),
        )
    assert dict(
        table.read().select(F.unix_seconds("window_start"), "last").collect()
    ) == {0: 2, 10: 15}


def test_processing_time_windows_use_wall_clock(spark, odd_dir):
    expected = Counter()
    for row in read_table_rows(odd_dir, "word_events"):
        if row["word"] is not None and row["cnt"] is not None:
            expected[row["word"]] += row["cnt"]
    started_at = time.time()
    windows_df = window_processing_time(spark, odd_dir)
    assert dict(windows_df.select("word", "total").collect()) == dict(expected)
    for start, end in windows_df.select(
        F.unix_seconds("window_start"), F.unix_seconds("window_end")
    ).collect():
        assert started_at - 1 <= start <= time.time() and end == start + 1


def test_inactive_keys_are_evicted_from_state(spark, tmp_path):
    feed = FileFeed(spark, tmp_path)
    for word, seconds in {"silent": 89, "just in time": 90, "active": 100}.items():
        feed.deliver(seconds, word=word)
    stream_expiring_total(
        feed.stream(),
        ["word"],
        ["dt"],
        "cnt",
        10,
        Table(spark, f"{tmp_path}/out"),
        feed.run,
    )
    state_df = feed.run.state_table(spark, "active-keys").read()
    assert {row.word for row in state_df.collect()} == {"just in time", "active"}
