"""Start checkpointed streaming queries and await their termination."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywick.session import (
    SHUFFLE_PARTITIONS_KEY,
    limit_listing_parallelism,
    is_single_machine,
    settings,
    get_shuffle_partitions,
    writing_as,
)
from tallywick.sinks import Sink
from tallywick.sinks.table import KeyedTable, Table
from tallywick.storage import Folder
from tallywick.workspace import cached

# State cannot be repartitioned later, and a cluster may start with only a few of its executors.
MIN_CLUSTER_STATE_PARTITIONS = 64

# Initial shuffle partition count for a batch when none is configured. AQE coalesces the small partitions.
INITIAL_BATCH_PARTITIONS = 200

_MAIN = "main"
_IDENTITY_FILE = "identity.json"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Spark's default file open cost is 4 MB, which results in one task for every 32 small files.
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Keyed state grows with the vocabulary, so it is stored off-heap unless the session configures a provider.
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every partition preallocates 4 MiB of executor disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def get_state_partitions(spark: SparkSession) -> int:
    """Return a new stream's state partition count: as configured, or else the task slots, with headroom on clusters."""
    if is_single_machine(spark) or spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        return get_shuffle_partitions(spark)
    return max(MIN_CLUSTER_STATE_PARTITIONS, get_shuffle_partitions(spark))


@dataclass(frozen=True)
class StreamRun:
    """Runs streaming queries with a given checkpoint location and trigger.

    By default, a run processes the available input and stops; the next run with the same ``checkpoint``
    resumes from there. With a trigger interval in ``every``, such as ``"10 seconds"``, it runs until stopped.

    Order-dependent operators raise an error if a batch's records start before the previous batch's end.
    With ``check_order`` disabled, those records are treated as having come later.
    """

    checkpoint: str
    every: str | None = None
    check_order: bool = True
    _side_streams: list[StreamingQuery] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @classmethod
    def inside(cls, output_path: str, every: str | None = None) -> StreamRun:
        """Create a run with its checkpoint in a hidden folder under ``output_path``, so the two stay in sync."""
        return cls(f"{output_path.rstrip('/')}/_checkpoint", every)

    def process(
        self,
        stream: DataFrame,
        sink: Sink,
        on_idle: Callable[[float], None] | None = None,
    ) -> None:
        """Write each micro-batch of a non-aggregated stream to ``sink``.

        Between batches, ``on_idle`` is called about once a second with an epoch timestamp that is
        a lower bound on the start time of any later batch.
        """
        self._run(stream, sink, "append", on_idle)

    def process_stateful(
        self,
        stream: DataFrame,
        sink: Sink,
        output_mode: str = "update",
        summarise: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write each micro-batch of an aggregated stream to ``sink``.

        Spark commits state as a side effect of evaluating the batch. Each batch is therefore fully
        materialized once and cached, whether ``sink`` reads it repeatedly, partially or not at all.
        ``summarise`` can reduce the batch before caching, in a single pass over all its rows.

        The state partition count is fixed for the life of the checkpoint; see ``get_state_partitions``.
        """

        def materialize_and_write(batch: DataFrame, batch_id: int) -> None:
            with cached(
                batch if summarise is None else summarise(batch)
            ) as cached_batch:
                cached_batch.write.format("noop").mode("append").save()
                sink(cached_batch, batch_id)

        self._run(
            stream,
            materialize_and_write,
            output_mode,
            width=get_state_partitions(stream.sparkSession),
        )

    @contextmanager
    def alongside(self, name: str, stream: DataFrame, sink: Sink) -> Iterator[None]:
        """Run a secondary stream, such as a side output, within the context and drain its input on exit.

        If it fails, the main stream stops and raises its error.
        """
        query = self._start(name, stream, sink)
        self._side_streams.append(query)
        try:
            yield
            query.processAllAvailable()
        finally:
            self._side_streams.remove(query)
            query.stop()

    def state_table(self, spark: SparkSession, name: str) -> Table:
        """Return a state table stored under the checkpoint location, so it moves with the checkpoint."""
        return Table(spark, self._location(name))

    def keyed_state(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str],
        merge: Callable[[str], Column],
    ) -> KeyedTable:
        """Return a state table like ``state_table``, with one row per key."""
        return KeyedTable(spark, self._location(name), keys, merge)

    def writing(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Return a context in which sinks use this checkpoint's writer ID. Micro-batches always run in it."""
        folder = Folder(spark, self.checkpoint)
        if not folder.exists(_IDENTITY_FILE):
            folder.create_json(_IDENTITY_FILE, uuid.uuid4().hex)
        return writing_as(spark, folder.read_json(_IDENTITY_FILE))

    def _location(self, name: str) -> str:
        return f"{self.checkpoint.rstrip('/')}/{name}"

    def _run(
        self,
        stream: DataFrame,
        sink: Sink,
        output_mode: str,
        on_idle: Callable[[float], None] | None = None,
        width: int | None = None,
    ) -> None:
        with limit_listing_parallelism(stream.sparkSession):
            query = self._start(_MAIN, stream, sink, output_mode, width)
            try:
                while not query.awaitTermination(1):
                    for side_stream in self._side_streams:
                        if (error := side_stream.exception()) is not None:
                            raise error
                    now = time.time()
                    if (
                        on_idle is not None
                        and query.lastProgress
                        and not query.status["isTriggerActive"]
                    ):
                        on_idle(now)
            finally:
                query.stop()

    def _start(
        self,
        name: str,
        stream: DataFrame,
        sink: Sink,
        output_mode: str = "append",
        width: int | None = None,
    ) -> StreamingQuery:
        spark = stream.sparkSession
        width = width or get_shuffle_partitions(spark)
        aqe_conf = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}
        if not (
            spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
            or spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        ):
            aqe_conf[_INITIAL_PARTITIONS_KEY] = str(
                max(INITIAL_BATCH_PARTITIONS, width)
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Stateful streams disable AQE, but sinks run ordinary batch queries, so restore the setting.
            with settings(batch.sparkSession, aqe_conf), self.writing(spark):
                sink(batch, batch_id)

        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": self.every}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        state_conf = (
            {} if spark.conf.get(_STATE_PROVIDER_KEY, None) else _ROCKSDB_STATE_CONF
        )
        partition_conf = {
            SHUFFLE_PARTITIONS_KEY: str(width),
            _OPEN_COST_KEY: spark.conf.get(_OPEN_COST_KEY, "256k"),
        }
        with settings(spark, {**state_conf, **partition_conf}), self.writing(spark):
            return writer.start(checkpointLocation=self._location(name))
