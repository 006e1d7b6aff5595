"""Test that every query handles empty input tables."""

import pytest

from tallywick.plans import (
    archives,
    estimates,
    extensions,
    outputs,
    vocabulary,
    windows,
)
from tallywick.plans.catalog import all_queries
from tallywick.sources.tables import SCHEMAS
from tests.statements import REFERENCE_SQL
from tests.support import (
    assert_matches_sql,
    create_isolated_session,
    run_cases_concurrently,
    write_rows,
)

EXPECTED_COUNTS_WITHOUT_SQL = {
    archives.source_avro: 0,
    archives.bucket_range_totals: 0,
    archives.compact_avro_buckets: 0,
    archives.compact_avro_incrementally: 0,
    archives.retire_old_buckets: 0,
    archives.salvage_unfinished_avro: 0,
    estimates.approx_distinct_words: 0,
    estimates.approx_heavy_hitters: 0,
    estimates.approx_word_frequency: 0,
    estimates.approx_delay_quantiles: 0,
    estimates.word_daytime_clusters: 0,
    estimates.hourly_volume_forecast: 0,
    extensions.udf_map: 0,
    outputs.sink_rolling: 0,
    outputs.sink_avro_compressed: 5,
    outputs.sink_avro_block_size: 2,
    vocabulary.keyword_graph_rank: 0,
    windows.window_processing_time: 0,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(directory / f"{name}.parquet", name, [])
    return str(directory)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    yield from run_cases_concurrently(
        request,
        lambda query: query(create_isolated_session(spark), empty_dir).toArrow(),
    )


@pytest.mark.parametrize("query", list(all_queries().values()))
def test_query_runs_on_empty_tables(request, empty_results, empty_dir, query):
    result = empty_results[request.node.nodeid].result()
    if query in REFERENCE_SQL:
        assert_matches_sql(result, REFERENCE_SQL[query], empty_dir)
    else:
        assert result.num_rows == EXPECTED_COUNTS_WITHOUT_SQL[query]
