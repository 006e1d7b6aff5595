"""File utilities for any file system that Spark can write to."""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any, NamedTuple
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

LISTING_THREADS = 16


class FileStatus(NamedTuple):
    """Metadata for a file or folder, with its modification time in epoch milliseconds."""

    name: str
    size: int
    modified_ms: int
    is_folder: bool


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are paths relative to the folder."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._jvm = spark._jvm
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def child(self, name: str) -> str:
        """Return the full URI of ``name``."""
        return f"{self.uri}/{name}" if name else self.uri

    def qualified(self) -> str:
        """Return the fully qualified URI, so that tasks resolve the same location as the session."""
        return self._fs.makeQualified(self._path("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._path(""))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted non-hidden entries of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._leaves(self._fs.listStatus(self._path(name)))
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def files(self, name: str = "") -> Iterator[FileStatus]:
        """Recursively yield the files at ``name``, including hidden and empty ones. Folders are listed lazily."""
        pending_paths = [name] if self.exists(name) else []
        with ThreadPoolExecutor(LISTING_THREADS) as pool:
            while pending_paths:
                paths, pending_paths = (
                    pending_paths[-LISTING_THREADS:],
                    pending_paths[:-LISTING_THREADS],
                )
                for entries in (pool.map if len(paths) > 1 else map)(
                    self._entries, paths
                ):
                    pending_paths += [
                        entry.name for entry in entries if entry.is_folder
                    ]
                    yield from (entry for entry in entries if not entry.is_folder)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        parent, _, basename = name.rpartition("/")
        temp_name = f"{parent}/_{basename}.{uuid.uuid4().hex}".lstrip("/")
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._path(name))

    def move(self, source: str, target: str) -> None:
        """Move a file into an existing folder. An existing target is never overwritten."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(self.child(target))
        if not self._fs.rename(self._path(source), destination):
            raise OSError(
                f"could not move {self.child(source)} to {self.child(target)}"
            )

    def fresh_name(self, prefix: str) -> str:
        """Reserve a unique name. Only names reserved here can be passed to ``discard``."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a temporary folder that this instance reserved with ``fresh_name``."""
        if name not in self._own:
            raise ValueError(f"{self.child(name)} was not made by this run")
        self._fs.delete(self._path(name), True)
        self._own.remove(name)

    def _entries(self, name: str) -> list[FileStatus]:
        statuses = self._fs.listStatus(self._path(name))
        get_iterator, collect, getters = self._status_getters
        fields = (
            json.loads(collect(get_iterator(statuses), getter).toString())
            for getter in getters
        )
        return [
            FileStatus(f"{name}/{basename}".lstrip("/"), *rest)
            for basename, *rest in zip(self._leaves(statuses), *fields)
        ]

    def _leaves(self, statuses) -> list[str]:
        # Fetching one joined string from the JVM is much faster than a Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined.split("\0") if path]

    @cached_property
    def _status_getters(self):
        """JVM helpers for reading one status field from all entries of a folder in a single call."""
        java_class = self._java("java.lang.Class")
        collections_pkg = "org.apache.commons.collections4"
        status_class, transformer_class = map(
            java_class.forName,
            ("org.apache.hadoop.fs.FileStatus", f"{collections_pkg}.Transformer"),
        )
        find_virtual = (
            self._java("java.lang.invoke.MethodHandles").publicLookup().findVirtual
        )
        method_type = self._java("java.lang.invoke.MethodType").methodType
        create_proxy = self._java(
            "java.lang.invoke.MethodHandleProxies"
        ).asInterfaceInstance
        getters = [
            create_proxy(
                transformer_class,
                find_virtual(
                    status_class,
                    method,
                    method_type(self._java(f"java.lang.{return_type}").TYPE),
                ),
            )
            for method, return_type in (
                ("getLen", "Long"),
                ("getModificationTime", "Long"),
                ("isDirectory", "Boolean"),
            )
        ]
        get_iterator = self._java(f"{collections_pkg}.IteratorUtils").getIterator
        return (
            get_iterator,
            self._java(f"{collections_pkg}.CollectionUtils").collect,
            getters,
        )

    def _path(self, name: str):
        return self._new_path(self.child(name))

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


def glob_escape(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def resolve_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI, for use inside Python tasks."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), os.path.normpath("/" + rest.lstrip("/"))
    arrow_scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return arrow_fs.FileSystem.from_uri(f"{arrow_scheme}:{quote(rest, safe='/:@')}")
