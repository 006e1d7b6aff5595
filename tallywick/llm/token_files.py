"""Read and write a corpus as flat token id files that can be memory-mapped for training.

The corpus is range-partitioned into shards by document id. Each shard has three little-endian files:

- ``NAME.tokens``: the concatenated token ids of all its documents, as ``uint16`` or, if needed, ``uint32``.
- ``NAME.offsets``: the start offset of each document and the end offset of the last, as ``uint64``.
- ``NAME.ids``: the document ids as ``int64``. Documents with a null id come first and have no entry.

The ``manifest`` Parquet table lists the shards, with the number of documents and tokens preceding each.
It is written last. Files it does not list, such as those left by failed tasks, are not part of the corpus.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallywick.llm.arrays import (
    RaggedArray,
    iter_text_chunks,
    sanitize_utf8,
    split_at,
    utf8_bytes,
)
from tallywick.llm.vocabularies import broadcast_vocabulary
from tallywick.operators.running import running_aggregate
from tallywick.session import get_shuffle_partitions
from tallywick.storage import Folder, resolve_arrow_filesystem
from tallywick.workspace import scratch_tables

MANIFEST = "manifest"

_CHUNK_BYTES = 16 * 1024 * 1024
_SPANS_PER_CALL = 1024
_TOKENS_PER_READ = 4 * 1024 * 1024

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_SPLIT_BEFORE_CHARS = " .,!?:;"


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that encodes each distinct word only once per batch.

    The byte-level pre-tokenizer always splits before a space that follows non-whitespace, and before
    punctuation that follows a letter, so the spans between those points can be encoded independently.
    Other tokenizers receive the full text.
    """

    def __init__(self, tokenizer_json: bytes, end_id: int):
        # Each task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._may_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        self.dtype = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        text_bytes = utf8_bytes(texts)
        spans, sequences = split_at(
            text_bytes,
            (
                _find_safe_split_points(text_bytes.values)
                if self._may_cut
                else text_bytes.offsets
            ),
        )
        span_batches = (
            spans[start : start + _SPANS_PER_CALL]
            for start in range(0, len(spans), _SPANS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in span_batches
        )
        ids = sequences.expand(
            RaggedArray.from_lists(
                (encoding.ids for encoding in chain.from_iterable(encodings)),
                self.dtype,
            )
        )
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self._end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shards: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and write in ascending document id order. Return the manifest.

    No other special tokens are added, so a null or empty text yields only ``end_id``. All rows are
    written, including duplicates, with ties on id ordered by text hash. ``shards`` defaults to the number
    of shuffle partitions. Raises ``FileExistsError`` if ``path`` already contains a corpus.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.exists(MANIFEST):
        raise FileExistsError(folder.child(MANIFEST))
    folder.make_folder("")
    encoder = broadcast_vocabulary(
        spark, tokenizer_path, partial(TextEncoder, end_id=end_id)
    )
    input_df = documents.select(
        documents[key].cast("long").alias("id"),
        sanitize_utf8(documents[text]).alias("text"),
    )
    sort_keys = F.col("id"), F.xxhash64("text")
    sorted_df = input_df.repartitionByRange(
        shards or get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_partition = partial(_write_shard, uri=folder.qualified(), encoder=encoder)
    with scratch_tables(spark) as materialize:
        shard_stats = materialize(
            sorted_df.mapInArrow(
                write_partition,
                "shard int, name string, dtype string, documents long, tokens long",
            )
        )
        sizes = {"document_base": F.col("documents"), "token_base": F.col("tokens")}
        manifest = running_aggregate(
            shard_stats.rows,
            [],
            ["shard"],
            sizes,
            inclusive=False,
            row_count=shard_stats.count,
        )
        manifest.fillna(0, list(sizes)).write.parquet(folder.child(MANIFEST))
    return spark.read.parquet(folder.child(MANIFEST))


def read_token_files(
    spark: SparkSession, path: str, *, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is computed over the ids as little-endian ``uint32``, regardless of their stored width.
    If ``with_ids`` is false, tokens are still read and checksummed but are not returned to Spark.
    """
    folder = Folder(spark, path)
    uri = folder.qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(uri, shard, with_ids)

    shards = spark.read.parquet(folder.child(MANIFEST)).repartitionById(
        get_shuffle_partitions(spark), "shard"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return shards.mapInArrow(
        read_partition, f"{schema}, ids array<long>" if with_ids else schema
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    crosses_split_points = any(
        token["rstrip"]
        or token["single_word"]
        or set(_SPLIT_BEFORE_CHARS) & set(token["content"])
        for token in config["added_tokens"]
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or crosses_split_points
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    is_candidate = np.isin(np.arange(256), list(_SPLIT_BEFORE_CHARS.encode()))
    positions = np.flatnonzero(is_candidate[data[2:]])
    prev2_byte = data[positions]
    prev_byte = data[1:][positions]
    current_byte = data[2:][positions]
    after_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    after_non_space = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~np.isin(np.arange(256), _UNICODE_SPACE_BYTES)[prev2_byte]
    )
    return positions[after_letter | (after_non_space & (current_byte == 0x20))] + 2


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: Callable[[], TextEncoder]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to shard files. Each task attempt uses a unique file name to avoid collisions."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    filesystem, stem = resolve_arrow_filesystem(f"{uri}/{name}")
    num_documents = num_tokens = 0
    with (
        filesystem.open_output_stream(f"{stem}.tokens") as token_file,
        filesystem.open_output_stream(f"{stem}.offsets") as offset_file,
        filesystem.open_output_stream(f"{stem}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            id_file.write(np.asarray(batch["id"].drop_null(), "<i8"))
            num_documents += batch.num_rows
            for encoded in map(
                encoder().encode, iter_text_chunks(batch["text"], _CHUNK_BYTES)
            ):
                token_file.write(encoded.values)
                offset_file.write((num_tokens + encoded.offsets[1:]).astype("<u8"))
                num_tokens += len(encoded.values)
    row = {
        "name": [name],
        "dtype": [encoder().dtype.name],
        "documents": [num_documents],
        "tokens": [num_tokens],
    }
    yield pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **row})


def _read_shard(uri: str, shard: dict, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Read a shard in batches, memory-mapping local files and using range reads on other file systems."""
    filesystem, stem = resolve_arrow_filesystem(f"{uri}/{shard['name']}")
    open_file = (
        pa.memory_map
        if isinstance(filesystem, arrow_fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    dtype = np.dtype(shard["dtype"]).newbyteorder("<")
    with (
        open_file(f"{stem}.tokens") as token_file,
        open_file(f"{stem}.offsets") as offset_file,
        open_file(f"{stem}.ids") as id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        if (
            len(offsets) != shard["documents"] + 1
            or token_file.size() != shard["tokens"] * dtype.itemsize
        ):
            raise OSError(
                f"the files of {stem} do not have the sizes that the manifest gives"
            )
        non_null_ids = pa.array(np.frombuffer(id_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [pa.nulls(shard["documents"] - len(non_null_ids), pa.int64()), non_null_ids]
        )
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _TOKENS_PER_READ, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, shard["documents"]]):
            batch_offsets = offsets[start : end + 1]
            tokens = np.frombuffer(
                token_file.read_buffer(
                    int(batch_offsets[-1] - batch_offsets[0]) * dtype.itemsize
                ),
                dtype,
            )
            ids = RaggedArray(tokens.astype("<u4"), batch_offsets - batch_offsets[0])
            columns = {
                "doc_id": doc_ids[start:end],
                "start": shard["token_base"] + batch_offsets[:-1],
                "n_tokens": ids.lengths,
                "ids_crc32": pa.array(
                    [zlib.crc32(ids[row]) for row in range(len(ids))], pa.int64()
                ),
            }
            if with_ids:
                columns["ids"] = ids.to_arrow().cast(pa.list_(pa.int64()))
            yield pa.record_batch(columns)
