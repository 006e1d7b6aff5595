"""Helpers for building inputs and comparing results."""

import re
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet

from tallywick.operators.slices import MIN_SLICE_ROWS_KEY
from tallywick.sources.tables import SCHEMAS
from tallywick.workspace import BROADCAST_BYTES_SETTING

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Force small tables through the large-input code paths, in a time zone with a half-hour UTC offset.
LARGE_INPUT_SETTINGS = {
    MIN_SLICE_ROWS_KEY: "4",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Crash(Exception):
    """Raised to simulate a killed job."""


def at(seconds, micros=0):
    return EPOCH + timedelta(seconds=seconds, microseconds=micros)


def tokenize_words(text):
    return re.findall("[a-z0-9_]+", (text or "").lower())


def write_rows(path, table_name, rows):
    """Write tuples to a Parquet file using the schema registered for ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(pa.table(columns), path)


def read_table_rows(data_dir, name):
    return parquet.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples, with timestamps in UTC."""
    return _to_multiset(df.toArrow())


def list_visible_files(root):
    """Return the sorted relative paths of files under ``root``, skipping hidden (``_`` or ``.``) files and directories."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*") if path.is_file())
    return sorted(
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )


def read_output_lines(root):
    return [
        line
        for name in list_visible_files(root)
        for line in Path(root, name).read_bytes().decode().split("\n")[:-1]
    ]


def assert_matches_sql(result, sql, data_dir):
    """Assert that an Arrow table's column names, types and rows match a DuckDB query over ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        expected = _to_utc(connection.sql(sql).to_arrow_table())
    result = _to_utc(result)
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert _to_multiset(result) == _to_multiset(expected)


def uncommit_last_batch(root):
    """Delete the latest commit from each checkpoint under ``root`` to simulate a crash just before that commit."""
    commit_dirs = list(Path(root).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        latest_commit = max(commit_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        (commit_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)


def create_isolated_session(spark, overrides=None):
    """Create a session with its own configuration, for tests that run concurrently."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": "3",
        **(overrides or {}),
    }.items():
        session.conf.set(key, value)
    return session


def create_session_without_shuffle_partitions(spark):
    """Create a session with ``spark.sql.shuffle.partitions`` unset."""
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    return session


def capture_job_ids(spark, action):
    """Call ``action`` and return the IDs of the Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def measure_max_stage_tasks(spark, action):
    """Call ``action`` and return the maximum task count across its stages."""
    tracker = spark.sparkContext.statusTracker()
    stage_ids = (
        stage_id
        for job_id in capture_job_ids(spark, action)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def get_stage_row_counts(spark, job_ids):
    """Return per-stage input row counts (from files or cache) and shuffle write row counts for ``job_ids``."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return [stage.inputRecords() for stage in stages], [
        stage.shuffleWriteRecords() for stage in stages
    ]


def count_broadcast_jobs(spark, action):
    """Call ``action`` and return the number of broadcast exchange jobs it triggered."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    return sum(
        "broadcast exchange" in status_store.job(job_id).jobTags().mkString(",")
        for job_id in capture_job_ids(spark, action)
    )


def run_cases_concurrently(request, run_case):
    """Submit ``run_case(**params)`` for every selected test that uses the calling fixture.

    Small Spark jobs spend most of their time waiting, so running them concurrently is much faster.
    Yields a dict of futures keyed by test node ID.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            case.nodeid: pool.submit(run_case, **case.callspec.params) for case in cases
        }
        pool.shutdown(cancel_futures=True)


def _to_multiset(table):
    return Counter(zip(*(column.to_pylist() for column in _to_utc(table).columns)))


def _to_utc(table):
    utc_type = _ARROW_TYPES["timestamp"]
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)
