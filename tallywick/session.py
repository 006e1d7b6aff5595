"""SparkSession setup, configuration and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_STREAM_ID_KEY = "tallywick.streamId"


def build_session(
    name: str = "tallywick", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session in UTC without the web UI. Cluster sizing is left to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Let Spark clean up unreferenced checkpoints so they do not accumulate in long-running streams.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing the Python call site costs several JVM calls per expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map={**defaults, **(options or {})})
        .getOrCreate()
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to the number of task slots."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) or get_task_slots(spark))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def writing_as(spark: SparkSession, stream_id: str) -> Iterator[None]:
    """Temporarily set the thread-local stream ID so sinks can tell which stream a batch ID belongs to."""
    previous_stream_id = get_current_stream_id(spark)
    spark.sparkContext.setLocalProperty(_STREAM_ID_KEY, stream_id)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_STREAM_ID_KEY, previous_stream_id)


def get_current_stream_id(spark: SparkSession) -> str | None:
    """Return the stream ID set by ``writing_as`` for this thread, or None in a batch job."""
    return spark.sparkContext.getLocalProperty(_STREAM_ID_KEY)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per slot instead of one per path, unless already configured."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return settings(
        spark, {key: spark.conf.get(key, None) or str(get_task_slots(spark))}
    )


def disable_parallel_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily list directories directly on the driver instead of collecting their entries from tasks."""
    return settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)},
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and wait for all results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
