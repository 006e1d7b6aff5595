"""Utilities for persisting intermediate results so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.records import estimate_memory_bytes
from tallywick.session import is_single_machine, settings
from tallywick.storage import Folder

BROADCAST_BYTES_SETTING = "tallywick.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Spark's checkpoints are directed there too. Only a single-machine session falls back to a
    temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_single_machine(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallywick-")
    if not (sc.getCheckpointDir() or "").startswith(
        Folder(spark, shared_dir).qualified()
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default in the shared directory, and read it back."""
    spark = rows.sparkSession
    path = path or new_location(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def attach_observation(
    rows: DataFrame, /, **figures: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are computed during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        ),
        observation,
    )


@dataclass(frozen=True)
class MaterializedFrame:
    """``rows`` saved in the shared directory, with their ``count``, in-memory ``size`` and extra metrics (``figures``)."""

    rows: DataFrame
    count: int
    size: int
    figures: dict[str, Any]

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the broadcast threshold."""
        return (
            F.broadcast(self.rows)
            if fits_broadcast(self.rows.sparkSession, self.size)
            else self.rows
        )


def checkpoint_with_metrics(rows: DataFrame, **figures: Column) -> MaterializedFrame:
    """Checkpoint ``rows`` in the shared directory and collect metrics in the same pass."""
    get_shared_dir(rows.sparkSession)
    return _save_with_metrics(rows, lambda df: df.checkpoint(), figures)


def store(
    rows: DataFrame, path: str | None = None, /, **figures: Column
) -> MaterializedFrame:
    """Save ``rows`` with ``materialize`` and collect metrics in the same pass."""
    return _save_with_metrics(rows, lambda df: materialize(df, path), figures)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., MaterializedFrame]]:
    """Yield a variant of ``store`` whose tables are deleted when the context exits."""
    shared_dir = Folder(spark, get_shared_dir(spark))
    scratch_name = shared_dir.fresh_name("scratch-")
    try:
        yield lambda rows, **figures: store(
            rows, shared_dir.child(f"{scratch_name}/{uuid.uuid4().hex}"), **figures
        )
    finally:
        shared_dir.discard(scratch_name)


def _save_with_metrics(
    rows: DataFrame,
    save_fn: Callable[[DataFrame], DataFrame],
    figures: dict[str, Column],
) -> MaterializedFrame:
    observed_df, observation = attach_observation(
        rows,
        count=F.count("*"),
        size=F.sum(estimate_memory_bytes(rows.schema)),
        **figures,
    )
    saved_df = save_fn(observed_df)
    metrics = dict(observation.get)
    return MaterializedFrame(
        saved_df, metrics.pop("count"), metrics.pop("size") or 0, metrics
    )


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a join side measured at ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a join side only if it is small, measuring it if ``size_bytes`` is not given.

    A larger side is checkpointed and shuffle-joined. Checkpointing makes it a plain shuffle input,
    which adaptive query execution requires in order to split skewed partitions.
    """
    if size_bytes is not None and fits_broadcast(rows.sparkSession, size_bytes):
        return F.broadcast(rows)
    return checkpoint_with_metrics(rows).join_side


def reuse_shuffle(rows: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame that reuses its shuffle files across actions instead of reshuffling.

    Nothing is cached, and lost files are recomputed from lineage.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    # Spark only reuses a shuffle across actions on the same RDD, and ``rows.rdd`` would serialize every row through Python.
    internal_rdd = jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(internal_rdd, jdf.schema(), False),
        spark,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    # By default, Spark does not coalesce the shuffle partitions of a cached plan, however small they are.
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
