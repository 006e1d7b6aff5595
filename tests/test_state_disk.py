"""Test that streaming state stores use only as much executor disk space as their data requires."""

from pathlib import Path

import pytest
from pyspark import SparkFiles

from tallywick.plans.catalog import all_queries
from tallywick.sinks.table import Table
from tests.support import create_isolated_session

QUERIES = [
    "window_all",
    "stream_dedup_word_count",
    "ingestion_time",
    "stream_site_local_days",
    "stream_top_words",
    "stream_word_count_job",
    "window_min_max",
    "window_offset",
    "window_processing_time",
    "window_sliding",
]


@pytest.mark.parametrize("name", QUERIES)
def test_small_state_store_does_not_preallocate_disk_space(
    spark, odd_dir, monkeypatch, name
):
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    existing_stores = set(local_dir.glob("StateStoreId*"))
    allocated_bytes = []
    original_commit = Table.commit

    def measure_and_commit(table, folders, **metadata):
        for store in set(local_dir.glob("StateStoreId*")) - existing_stores:
            allocated_bytes.extend(
                512 * path.stat().st_blocks
                for path in store.glob("workingDir*/MANIFEST-*")
            )
        original_commit(table, folders, **metadata)

    monkeypatch.setattr(Table, "commit", measure_and_commit)
    all_queries()[name](create_isolated_session(spark), odd_dir)
    assert allocated_bytes and max(allocated_bytes) < 1024 * 1024
