"""Extract a table of files into a directory tree."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName, column
from tallywick.storage import Folder, resolve_arrow_filesystem


def unpack_files(
    files: DataFrame,
    root: str,
    path: ColumnOrName = "file_path",
    body: ColumnOrName = "body",
    *,
    add: bool = False,
) -> str:
    """Write each row's ``body`` to its unique relative ``path`` under ``root``, and return ``root``.

    This lets file readers process an archive stored as a table. A null body produces an empty
    file. Files are written on the executors, and task retries are idempotent. ``root`` must not
    exist unless ``add`` is set, in which case it may already contain files with other names.
    """
    folder = Folder(files.sparkSession, root)
    if folder.exists() and not add:
        raise FileExistsError(root)
    folder.make_folder("")
    file_system, base_path = resolve_arrow_filesystem(folder.qualified())

    def write_file(file_path: str, content: pa.Buffer) -> None:
        if any(segment in ("", ".", "..") for segment in file_path.split("/")):
            raise ValueError(f"{file_path!r} is not a relative path inside the tree")
        parent = f"{base_path}/{file_path}".rpartition("/")[0]
        file_system.create_dir(parent)
        # Write to a temporary file so that a killed task attempt cannot truncate another attempt's output.
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        file_system.move(temp_path, f"{base_path}/{file_path}")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(*batch.columns):
                write_file(file_path.as_py(), content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    contents = files.select(
        path, F.coalesce(column(body).cast("binary"), F.lit(b""))
    ).toDF("path", "body")
    contents.mapInArrow(write_batches, "files bigint").write.format("noop").mode(
        "append"
    ).save()
    return root
