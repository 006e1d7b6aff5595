from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallywick.formats import TextFormat
from tallywick.jobs.live_words import count_distinct_messages, resume_counts
from tallywick.monitor import Monitor
from tallywick.operators.tokens import tokenize
from tallywick.operators.windows import TumblingWindow
from tallywick.session import get_task_slots
from tallywick.sinks.files import FileSink
from tallywick.sinks.routing import Metric, MetricsSink, fan_out, make_preview_sink
from tallywick.sinks.table import Table
from tallywick.sources.tables import LINE_ORDER, stream_table
from tallywick.streaming.keyed import (
    stream_occurrence_numbers,
    stream_running_counts,
    stream_running_total,
)
from tallywick.streaming.leaders import maintain_leaderboard
from tallywick.streaming.run import StreamRun, get_state_partitions
from tallywick.streaming.watermarks import route_late_records
from tests.support import (
    Crash,
    at,
    collect_multiset,
    create_isolated_session,
    get_stage_row_counts,
    create_session_without_shuffle_partitions,
    write_rows,
)


def deliver_batches(spark, base_dir, *batches):
    """Write each batch of (line_id, msg_id, line) to a file and yield (stream, output path, run) for a job restart."""
    session = create_isolated_session(spark)
    for batch_index, batch in enumerate(batches):
        rows = [
            (line_id, at(0), 1, msg_id, None, line) for line_id, msg_id, line in batch
        ]
        write_rows(
            base_dir / "feed_lines.parquet" / f"{batch_index}.parquet",
            "feed_lines",
            rows,
        )
        yield stream_table(
            session, str(base_dir), "feed_lines"
        ), f"{base_dir}/out", StreamRun(f"{base_dir}/checkpoint")


def test_state_is_correct_after_mid_batch_cache_eviction(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/out")

    def clear_cache_and_write(batch_df, batch_id):
        spark.catalog.clearCache()
        table(batch_df, batch_id)

    for lines_df, _, run in deliver_batches(
        spark, tmp_path, [(1, 1, "a"), (2, 1, "a")], [(3, 1, "a")]
    ):
        stream_occurrence_numbers(lines_df, ["line"], clear_cache_and_write, run)
    assert sorted(table.read().collect()) == [("a", 1), ("a", 2), ("a", 3)]


def test_running_totals_accumulate_across_batches_without_caching_records(
    spark, tmp_path
):
    table = Table(spark, f"{tmp_path}/out")

    def assert_uncached_and_write(batch_df, batch_id):
        assert (
            "InMemoryRelation"
            not in batch_df._jdf.queryExecution().executedPlan().toString()
        )
        table(batch_df.select("line_id", "running_total"), batch_id)

    for lines_df, _, run in deliver_batches(
        spark, tmp_path, [(1, 5, "a"), (2, None, "a")], [(3, -2, "a")], [(4, 1, "a")]
    ):
        stream_running_total(
            lines_df,
            ["line"],
            LINE_ORDER,
            assert_uncached_and_write,
            run,
            value="msg_id",
        )
    assert dict(table.read().collect()) == {1: 5, 2: 5, 3: 3, 4: 4}


def test_running_counts_size_slices_without_extra_scan(spark, tmp_path):
    sc, job_ids = spark.sparkContext, []

    def check_counts_and_record_job_ids(batch_df, batch_id):
        assert sorted(row.counts for row in batch_df.collect()) == [
            [n, n] for n in range(1, 101)
        ]
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids.extend(
            sc.statusTracker().getJobIdsForGroup(
                sc.getLocalProperty("spark.jobGroup.id")
            )
        )

    ((lines_df, _, run),) = deliver_batches(
        spark, tmp_path, [(line_id, 1, "a b") for line_id in range(100)]
    )
    stream_running_counts(
        lines_df, "line", LINE_ORDER, check_counts_and_record_job_ids, run
    )
    rows_read, _ = get_stage_row_counts(spark, job_ids)
    # An input this small needs no size probe, so it is only scanned for totals, offsets and text.
    assert 100 < sum(rows_read) <= 3 * 100


def test_running_counts_accumulate_across_edge_case_and_empty_batches(spark, tmp_path):
    # Synthetic edge cases: batches with no words or no rows, null text and a duplicate row.
    batches = (
        [(1, 1, "--")],
        [(2, 1, "a"), (2, 1, "a"), (3, 1, None)],
        [],
        [(4, 1, None), (5, 1, "")],
        [(6, 1, "b a")],
    )
    table = Table(spark, f"{tmp_path}/out")
    for lines_df, _, run in deliver_batches(spark, tmp_path, *batches):
        stream_running_counts(lines_df, "line", LINE_ORDER, table, run)
    counts = sorted(table.read().select("line_id", "counts").collect())
    assert counts == [
        (1, []),
        (2, [1]),
        (2, [2]),
        (3, []),
        (4, []),
        (5, []),
        (6, [1, 3]),
    ]


def test_overlapping_batch_is_rejected_before_writing_output(spark, tmp_path):
    with pytest.raises(StreamingQueryException, match="overlaps"):
        for lines_df, output_path, run in deliver_batches(
            spark, tmp_path, [(1, 1, "a"), (5, 1, "b")], [], [(3, 1, "a")]
        ):
            stream_running_total(
                lines_df, ["line"], ["line_id"], Table(spark, output_path), run
            )
    assert Table(spark, f"{tmp_path}/out").read().count() == 2


@pytest.mark.parametrize("kind", ["table", "tap", "files"])
def test_new_checkpoint_with_existing_output_is_rejected(spark, tmp_path, kind):
    ((lines_df, output_path, run),) = deliver_batches(spark, tmp_path, [(1, 1, "a")])
    table = Table(spark, output_path)
    file_sink = FileSink(output_path, TextFormat("line"))
    sink = {
        "table": table,
        "tap": make_preview_sink(table, Monitor("job")),
        "files": file_sink,
    }[kind]
    run.process(lines_df, fan_out(sink))
    with pytest.raises(StreamingQueryException, match="another stream"):
        StreamRun(f"{tmp_path}/other").process(lines_df, fan_out(sink))


def test_state_partitions_use_cluster_default_unless_configured(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tallywick.streaming.run.is_single_machine", lambda spark: False
    )
    session = create_session_without_shuffle_partitions(spark)
    StreamRun(str(tmp_path)).process_stateful(
        stream_table(session, odd_dir, "feeds").groupBy("site").count(), print
    )
    assert len(list(tmp_path.glob("main/state/0/[0-9]*"))) == max(
        64, get_task_slots(spark)
    )
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None
    assert get_state_partitions(create_isolated_session(spark)) == 3


def test_deduplication_keeps_first_message_and_reports_duplicates(spark, tmp_path):
    first_batch = [(2, 7, "second copy"), (1, 7, None), (3, None, "a"), (4, None, "a")]
    messages = []
    for job_args in deliver_batches(
        spark, tmp_path, first_batch, [(5, 7, "third copy"), (6, 8, "a"), (7, 8, "a")]
    ):
        totals = count_distinct_messages(
            *job_args, monitor=Monitor("job", report=messages.append)
        )
    assert totals.read().collect() == [("a", 3)]
    assert messages == [
        "job: batch 0: repeats=1 repeats_so_far=1",
        "job: batch 1: repeats=2 repeats_so_far=3",
    ]


def test_restart_does_not_reprocess_history(spark, tmp_path):
    history_df = spark.createDataFrame(
        [("a", 10), ("old", 4)], "word string, total bigint"
    )
    snapshots = []
    for job_args in deliver_batches(spark, tmp_path, [(1, 1, "a b")], [(2, 2, "a")]):
        snapshots.append(collect_multiset(resume_counts(history_df, *job_args).read()))
        history_df = history_df.filter(
            F.raise_error("the history was read again").isNull()
        )
    assert snapshots == [
        Counter([("a", 10, total), ("b", 0, 1), ("old", 4, 4)]) for total in (11, 12)
    ]


def test_word_enters_leaderboard_with_cumulative_count(spark, tmp_path):
    leaderboards = [
        maintain_leaderboard(tokenize(lines_df, "line"), "word", 2, output_path, run)
        .read()
        .collect()
        for lines_df, output_path, run in deliver_batches(
            spark, tmp_path, [(1, 1, "c c b b a a d")], [(2, 2, "d d")]
        )
    ]
    assert leaderboards == [[(1, "a", 2), (2, "b", 2)], [(1, "d", 3), (2, "a", 2)]]


def test_metrics_sink_reports_each_batch_and_persists_totals_across_restarts(
    spark, tmp_path
):
    messages = []
    for lines_df, output_path, run in deliver_batches(
        spark, tmp_path, [(1, 4, "a"), (2, 9, "b")], [(3, None, "c")]
    ):
        metrics = {
            "records": Metric(F.count("*"), sum),
            "greatest": Metric(F.max("msg_id"), max),
        }
        sink = MetricsSink(
            Table(spark, output_path), Monitor("lines", 0, messages.append), metrics
        )
        run.process(lines_df, sink)
    assert messages == [
        "lines: batch 0: records=2 greatest=9",
        "lines: batch 1: records=1 greatest=None",
    ]
    assert (sink.totals, sink.table.read().count()) == (
        {"records": 3, "greatest": 9},
        3,
    )


def test_late_records_are_routed_to_separate_sink_and_counted(spark, tmp_path):
    on_time_sink = Table(spark, f"{tmp_path}/on-time")
    late_sink = make_preview_sink(Table(spark, f"{tmp_path}/late"), Monitor("late"))
    for lines_df, _, run in deliver_batches(
        spark, tmp_path, [(1, 3, ""), (2, 12, "")], [(3, 9, ""), (4, 10, "")]
    ):
        route_late_records(
            lines_df,
            "msg_id",
            LINE_ORDER,
            TumblingWindow(10),
            2,
            late_sink,
            run,
            on_time_sink=on_time_sink,
        )
    assert sorted(row.line_id for row in on_time_sink.read().collect()) == [1, 2, 4]
    assert late_sink.table.read().select("line_id", "watermark_s").collect() == [
        (3, 10)
    ]
    assert late_sink.totals == {"records": 1}


def test_side_output_failure_stops_running_stream(spark, odd_dir, tmp_path):
    def fail(batch_df, batch_id):
        raise Crash

    feeds_df = stream_table(create_isolated_session(spark), odd_dir, "feeds")
    run = StreamRun(f"{tmp_path}/checkpoint", every="1 second")
    with pytest.raises(StreamingQueryException, match="Crash"), run.alongside(
        "side", feeds_df, fail
    ):
        run.process(feeds_df, Table(spark, f"{tmp_path}/out"))
    assert feeds_df.sparkSession.streams.active == []


def test_large_batch_aggregation_uses_more_tasks_than_slots(spark, tmp_path):
    rows = [(line_id, at(0), 1, 1, None, "a") for line_id in range(20_000)]
    write_rows(tmp_path / "feed_lines.parquet", "feed_lines", rows)
    session = create_session_without_shuffle_partitions(spark)
    task_counts = []
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")

    def count_tasks(batch_df, batch_id):
        task_counts.append(batch_df.groupBy("line_id").count().rdd.getNumPartitions())

    StreamRun(f"{tmp_path}/checkpoint").process(
        stream_table(session, str(tmp_path), "feed_lines"), count_tasks
    )
    assert task_counts == [max(200, get_task_slots(spark))]
