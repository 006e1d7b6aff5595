"""Read a directory tree as a DataFrame of files, on any file system the session is configured for.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, which are exactly
the files a killed writer leaves behind. These readers include them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.buckets import input_file_path
from tallywick.session import limit_listing_parallelism, get_task_slots
from tallywick.sources.tables import coalesce_small_files
from tallywick.storage import Folder, glob_escape, resolve_arrow_filesystem
from tallywick.workspace import new_location

# Listings are written in chunks of this many files, so a full listing never has to fit in memory.
FILES_PER_CHUNK = 200_000

_LISTING_SCHEMA = "file_path string, size bigint, modified_at timestamp"
_HIDDEN_PATH_PATTERN = r"(\A|/)[_.]"


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Snapshot the relative ``file_path``, ``size`` and ``modified_at`` of every file in ``folders`` under ``root``."""
    root_folder = Folder(spark, root)
    listing_dir = new_location(spark, "listing")
    if not root_folder.exists():
        raise FileNotFoundError(root)
    entries = chain.from_iterable(map(root_folder.files, folders))
    chunk_paths = []
    while chunk := list(islice(entries, FILES_PER_CHUNK)):
        paths, sizes, mtimes, _ = zip(*chunk)
        table = pa.table(
            {
                "file_path": paths,
                "size": sizes,
                "modified_at": pa.array(mtimes, pa.timestamp("ms", "UTC")),
            }
        )
        chunk_paths.append(f"{listing_dir}/{len(chunk_paths)}")
        spark.createDataFrame(table, _LISTING_SCHEMA).coalesce(1).write.parquet(
            chunk_paths[-1]
        )
    return spark.read.schema(_LISTING_SCHEMA).parquet(*chunk_paths)


def join_on_file_path(df: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Sort-merge join on ``file_path``. Paths compress so well that Spark would otherwise broadcast huge listings."""
    return df.join(files.hint("merge"), "file_path", how)


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return the path of each row's input file, relative to ``root``."""
    depth = len(Folder(spark, root).qualified().partition(":")[2].strip("/").split("/"))
    return F.regexp_replace(input_file_path(), rf"\A[^:]*:/*([^/]+/){{{depth}}}", "")


def scan_files(
    spark: SparkSession,
    root: str,
    relative_paths: Sequence[str] = ("",),
    where: Column | None = None,
    **options: object,
) -> DataFrame:
    """Read the non-hidden, non-empty files at or under ``relative_paths``.

    The schema matches ``read_files``. Each file is limited to 2 GB.
    """
    paths = [glob_escape(f"{root.rstrip('/')}/{path}") for path in relative_paths]
    with limit_listing_parallelism(spark):
        scan = spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True, **options
        )
    columns = (
        relative_path(spark, root),
        "_metadata.file_size",
        "_metadata.file_modification_time",
        "content",
    )
    files = scan.select(*columns).toDF("file_path", "size", "modified_at", "body")
    return coalesce_small_files(files if where is None else files.filter(where), scan)


def read_files(
    spark: SparkSession, root: str, where: Column | None = None
) -> DataFrame:
    """Return the ``list_files`` columns plus each file's bytes as ``body``, opening only files that match ``where``.

    Spark cannot open hidden files, so executors read those, and only those, through Arrow's file systems.
    """
    predicate = F.lit(True) if where is None else where
    listing = list_files(spark, root).filter(predicate)
    uri = Folder(spark, root).qualified()
    is_hidden = F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)
    is_empty = F.col("size") == 0

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_system, base_path = resolve_arrow_filesystem(uri)
            for index, path in enumerate(batch["file_path"].to_pylist()):
                with file_system.open_input_file(f"{base_path}/{path}") as file:
                    yield batch.slice(index, 1).append_column(
                        "body", pa.array([file.read()], pa.binary())
                    )

    empty = listing.filter(is_empty).withColumn("body", F.lit(b""))
    hidden = listing.filter(is_hidden & ~is_empty).repartition(
        get_task_slots(spark), "file_path"
    )
    visible = scan_files(spark, root, where=predicate & ~is_hidden & ~is_empty)
    return visible.union(empty).union(
        hidden.mapInArrow(read_contents, f"{_LISTING_SCHEMA}, body binary")
    )
