"""Parquet tables with atomic commits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywick.session import get_current_stream_id
from tallywick.storage import Folder

# Replaced files are retained for this many commits so that in-flight reads can finish.
RETAINED_COMMITS = 8

# Append commits list only their new folders. A full snapshot is written once per this many commits.
SNAPSHOT_INTERVAL = 100

_WRITE_ID = "write_id"
_VERSION = "_version"


class Table:
    """A table of Parquet folders under ``data``, with a versioned commit log that tracks the active ones.

    Each write stages new folders and then creates a single commit file, so readers never see a
    partial write and a crash leaves the previous version intact. A commit also stores ``notes``,
    small metadata values such as the last applied batch ID, which are updated atomically with the data.

    An instance sees the latest version as of its creation, plus its own commits. Only one writer
    at a time is supported. If ``schema`` is given, the table reads as empty before its first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        *,
        schema: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._last_used: dict[str, int] = {}
        commit_files = self._folder.names("_commits")
        empty_commit = {
            "version": -1,
            "partition_by": partition_by,
            "schema": None,
            "folders": [],
            "notes": {},
        }
        self._commit = (
            self._read_commit(int(commit_files[-1].removesuffix(".json")))
            if commit_files
            else empty_commit
        )
        self._schema = self._commit["schema"] or (
            schema and StructType.fromDDL(schema).jsonValue()
        )
        self._partition_by = self._commit["partition_by"]

    @property
    def version(self) -> int:
        """The current commit version, or -1 before the first commit."""
        return self._commit["version"]

    @property
    def notes(self) -> dict[str, Any]:
        return self._commit["notes"]

    @property
    def folders(self) -> list[str]:
        """The data folders in the current version."""
        return self._commit["folders"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` or a later batch has been committed.

        Batch IDs restart with each new checkpoint, so a batch from another stream raises ``FileExistsError``.
        """
        stream_id = get_current_stream_id(self._spark)
        if self.notes.get("stream", stream_id) != stream_id:
            raise FileExistsError(
                f"{self._folder.uri} holds the batches of another stream or checkpoint"
            )
        return batch_id <= self.notes.get("batch_id", -1)

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current version, or only the given ``folders``."""
        if self._schema is None:
            raise FileNotFoundError(
                f"no rows have been committed to {self._folder.uri}"
            )
        folders = self.folders if folders is None else folders
        schema = StructType.fromJson(self._schema)
        reader = self._spark.read.schema(schema)
        if folders and self._partition_by is not None:
            reader = reader.option("basePath", self._folder.child("data"))
        return reader.parquet(*map(self._folder.child, folders)).select(*schema.names)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions whose partition values appear in ``rows``."""
        partitions_df = rows.select(F.col(self._partition_by).cast("string")).distinct()
        partition_values = {value for (value,) in partitions_df.collect()}
        return self.read(
            [
                folder
                for folder in self.folders
                if _parse_partition_value(folder) in partition_values
            ]
        )

    def __call__(self, rows: DataFrame, batch_id: int = 0) -> None:
        """Act as an idempotent sink: append the batch unless it is already committed."""
        if not self.has_batch(batch_id):
            self.append(rows, batch_id=batch_id)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        self.commit(self.folders + self.stage(rows), **notes)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        self.commit(self.stage(rows), **notes)

    def replace_partitions(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the partitions present in ``rows`` without rewriting any others."""
        staged = self.stage(rows)
        replaced = {_parse_partition_value(folder) for folder in staged}
        self.commit(
            [
                folder
                for folder in self.folders
                if _parse_partition_value(folder) not in replaced
            ]
            + staged,
            **notes,
        )

    def stage(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` without making them visible to readers, and return the folders to ``commit``."""
        write_dir = self._folder.fresh_name(f"data/{_WRITE_ID}=w")
        self._last_used[write_dir] = self.version
        self._schema = rows.schema.jsonValue()
        if self._partition_by is None:
            rows.write.parquet(self._folder.child(write_dir))
            return [write_dir]
        rows.write.partitionBy(self._partition_by).parquet(
            self._folder.child(write_dir)
        )
        return [
            f"{write_dir}/{partition}" for partition in self._folder.names(write_dir)
        ]

    def commit(self, folders: Sequence[str], **notes: Any) -> None:
        """Commit a new version consisting of ``folders``, merging ``notes`` into the existing metadata."""
        if "batch_id" in notes:
            notes["stream"] = get_current_stream_id(self._spark)
        commit = {
            "version": self.version + 1,
            "partition_by": self._partition_by,
            "schema": self._schema,
            "folders": list(folders),
            "notes": {**self.notes, **notes},
        }
        is_append = commit["folders"][: len(self.folders)] == self.folders
        inherited_count = (
            len(self.folders)
            if is_append and commit["version"] % SNAPSHOT_INTERVAL
            else 0
        )
        log_entry = {
            **commit,
            "inherits": inherited_count > 0,
            "folders": commit["folders"][inherited_count:],
        }
        self._folder.create_json(_commit_path(commit["version"]), log_entry)
        self._commit = commit
        self._release_replaced_writes()

    def expired_folders(self) -> list[str]:
        """Return the paths of existing folders that were replaced over ``RETAINED_COMMITS`` commits ago.

        A table never deletes data written by an earlier run. Its owner may delete these folders at any time.
        """
        committed, retained, folders = set(), set(), []
        for version in range(self.version + 1):
            commit = self._folder.read_json(_commit_path(version))
            folders = (
                folders + commit["folders"] if commit["inherits"] else commit["folders"]
            )
            committed.update(commit["folders"])
            if version >= self.version - RETAINED_COMMITS:
                retained.update(folders)
        return [
            self._folder.child(name)
            for name in sorted(committed - retained)
            if self._folder.exists(name)
        ]

    def _read_commit(self, version: int) -> dict[str, Any]:
        commit = self._folder.read_json(_commit_path(version))
        if commit.pop("inherits"):
            commit["folders"] = (
                self._read_commit(version - 1)["folders"] + commit["folders"]
            )
        return commit

    def _release_replaced_writes(self) -> None:
        """Delete this instance's replaced writes once their retention expires. Files from earlier runs are kept."""
        active_dirs = {"/".join(folder.split("/")[:2]) for folder in self.folders}
        for write_dir, last_used_version in list(self._last_used.items()):
            if write_dir in active_dirs:
                self._last_used[write_dir] = self.version
            elif self.version - last_used_version > RETAINED_COMMITS:
                self._folder.discard(write_dir)
                del self._last_used[write_dir]


class KeyedTable:
    """A merge-on-read table with one row per key, where the cost of an upsert depends only on the batch.

    Changes are appended and then merged at read time. ``merge`` aggregates one value column over a
    key's changes, such as ``F.sum`` for increments; the default keeps the latest value. Once there
    are ``compact_after`` folders, size-tiered compaction merges the newest ones, including an older
    folder only if it is not much larger. Each change is therefore rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[str], Column] | None = None,
        *,
        compact_after: int = 16,
    ):
        self.changes = Table(spark, path)
        self._keys = list(keys)
        self._merge = merge or (lambda name: F.max_by(name, _VERSION))
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        return self._combined(self.changes.read(), len(self.changes.folders))

    def look_up(self, keys: DataFrame) -> DataFrame | None:
        """Return the rows matching ``keys``, or None if the table is empty. Only matching rows are shuffled."""
        if not self.changes.folders:
            return None
        changes = self.changes.read()
        matched = changes.join(
            keys,
            [changes[name].eqNullSafe(keys[name]) for name in self._keys] or None,
            "semi",
        )
        return self._combined(matched, len(self.changes.folders))

    def __call__(self, rows: DataFrame, batch_id: int = 0) -> None:
        """Act as an idempotent sink: upsert the batch unless it is already committed."""
        if not self.changes.has_batch(batch_id):
            self.apply(rows, batch_id=batch_id)

    def apply(self, rows: DataFrame, **notes: Any) -> None:
        """Upsert ``rows``, which must contain at most one row per key."""
        self.commit(self.stage(rows), **notes)

    def stage(self, rows: DataFrame) -> list[str]:
        """Write a change batch without making it visible to readers, and return the folders to ``commit``."""
        if len(self.changes.folders) >= self._compact_after:
            self._compact()
        return self.changes.stage(self._stamped(rows))

    def commit(self, staged: list[str], **notes: Any) -> None:
        self.changes.commit(
            self.changes.folders + staged, spans=[*self._spans(), 1], **notes
        )

    def _spans(self) -> list[int]:
        """Return the number of change batches merged into each folder."""
        return self.changes.notes.get("spans", [1] * len(self.changes.folders))

    def _compact(self) -> None:
        folders = self.changes.folders
        spans = self._spans()
        start = max(len(folders) - 2, 0)
        while start and spans[start - 1] <= 2 * sum(spans[start:]):
            start -= 1
        compacted = self._stamped(
            self._combined(self.changes.read(folders[start:]), len(folders) - start)
        )
        self.changes.commit(
            folders[:start] + self.changes.stage(compacted),
            spans=[*spans[:start], sum(spans[start:])],
        )

    def _combined(self, changes: DataFrame, folders: int) -> DataFrame:
        columns = [name for name in changes.columns if name != _VERSION]
        if folders > 1:
            agg_exprs = [
                self._merge(name).alias(name)
                for name in columns
                if name not in self._keys
            ]
            changes = changes.groupBy(*self._keys).agg(*agg_exprs)
        return changes.select(*columns)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_VERSION, F.lit(self.changes.version + 1))


def _commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.rpartition("=")[2])
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value
