"""Test that stateful streaming queries run on a cluster without an explicit shuffle partition count."""

import pytest

from tallywick.plans.catalog import all_queries
from tests.statements import REFERENCE_SQL
from tests.support import (
    assert_matches_sql,
    run_cases_concurrently,
    create_session_without_shuffle_partitions,
)

QUERIES = [
    "event_hour_avro_job",
    "stream_dedup_word_count",
    "ingestion_time",
    "stream_site_local_days",
    "stream_top_words",
    "window_all",
    "stream_word_count_job",
    "window_min_max",
    "window_offset",
    "window_sliding",
]


@pytest.fixture(scope="module", autouse=True)
def as_if_on_a_cluster():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tallywick.streaming.run.is_single_machine", lambda spark: False)
        yield


@pytest.fixture(scope="module")
def cluster_results(request, spark, odd_dir):
    queries = all_queries()
    yield from run_cases_concurrently(
        request,
        lambda name: queries[name](
            create_session_without_shuffle_partitions(spark), odd_dir
        ).toArrow(),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_stateful_query_runs_without_shuffle_partition_config(
    request, cluster_results, odd_dir, name
):
    assert_matches_sql(
        cluster_results[request.node.nodeid].result(),
        REFERENCE_SQL[all_queries()[name]],
        odd_dir,
    )


def test_processing_time_windows_run_without_shuffle_partition_config(spark, odd_dir):
    windows_df = all_queries()["window_processing_time"](
        create_session_without_shuffle_partitions(spark), odd_dir
    )
    sql = """
    SELECT word, sum(cnt)::BIGINT AS total FROM word_events WHERE word IS NOT NULL AND cnt IS NOT NULL GROUP BY word
    """
    assert_matches_sql(windows_df.select("word", "total").toArrow(), sql, odd_dir)
