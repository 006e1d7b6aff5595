"""Stream queries give their SQL result when the input comes in pieces, with restarts and a replayed batch."""

import pytest

from tallywick.jobs import stream_counts
from tallywick.plans import lateness, outputs, streams, whole_jobs, windows
from tests import odd_tables
from tests.statements import REFERENCE_SQL
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    uncommit_last_batch,
    create_isolated_session,
    run_cases_concurrently,
)

OUTPUT_SETTING = "tests.output"

STREAMED_TABLES = {
    whole_jobs.stream_word_count_job: "feed_lines",
    whole_jobs.clock_buckets_fanout_job: "feed_lines",
    whole_jobs.event_hour_avro_job: "feed_lines",
    whole_jobs.stream_named_records_job: "feed_lines",
    outputs.sink_fanout: "feed_lines",
    outputs.sink_custom: "word_tallies",
    outputs.sink_tap: "word_events",
    windows.ingestion_time: "text_files",
    windows.window_offset: "word_events",
    windows.window_sliding: "word_events",
    windows.window_all: "word_events",
    windows.window_min_max: "events",
    windows.window_reduce_fold: "word_events",
    windows.stream_hourly_upsert: "word_events",
    windows.stream_site_local_days: "word_events",
    lateness.watermark_bounded: "word_events",
    lateness.late_data_drop: "word_events",
    streams.source_records: "word_events",
    streams.stream_running_count: "word_events",
    streams.stream_expiring_running_count: "word_events",
    streams.stream_resume_from_history: "feed_lines",
    streams.stream_dedup_word_count: "feed_lines",
    streams.stream_top_words: "feed_lines",
    streams.stream_new_words: "feed_lines",
    streams.stream_threshold_alerts: "feed_lines",
    streams.stream_feed_sessions: "feed_lines",
}


def same_location_every_time(spark, label):
    return f"{spark.conf.get(OUTPUT_SETTING)}/{label}"


@pytest.fixture(scope="module")
def resumed_results(request, spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream restarts")

    def run(query):
        tables = base / query.__name__ / "tables"
        output = base / query.__name__ / "output"
        session = create_isolated_session(
            spark, {**LARGE_INPUT_SETTINGS, OUTPUT_SETTING: str(output)}
        )
        odd_tables.write_all_tables(tables, leave_out=STREAMED_TABLES[query])
        for third in range(3):
            if third == 2:
                uncommit_last_batch(output)
            odd_tables.deliver(tables, STREAMED_TABLES[query], third)
            result = query(session, str(tables))
        return result.toArrow(), tables

    with pytest.MonkeyPatch.context() as patch:
        for module in (lateness, outputs, stream_counts, streams, whole_jobs, windows):
            patch.setattr(module, "new_location", same_location_every_time)
        yield from run_cases_concurrently(request, run)


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_restarts_and_batch_boundaries_do_not_change_the_result(
    request, resumed_results, query
):
    result, tables = resumed_results[request.node.nodeid].result()
    assert_matches_sql(result, REFERENCE_SQL[query], tables)
