"""Flat NumPy representations of text batches for vectorized processing in Python workers."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName, column

# Approximate amount of text processed at a time. Bounds Python worker memory regardless of batch size.
CHUNK_BYTES = 4 * 1024 * 1024

# An odd multiplier for polynomial hashes: 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(
        cls, rows: Iterable[list[int]], dtype: np.dtype | type
    ) -> RaggedArray:
        values, offsets = array("q"), array("q", [0])
        for row in rows:
            values.fromlist(row)
            offsets.append(len(values))
        return cls(np.array(values, dtype), np.array(offsets))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert an Arrow list array, treating null lists as empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls(
            np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        selected = pa.LargeListArray.from_arrays(self.offsets, self.values).take(
            row_indices
        )
        return RaggedArray(np.asarray(selected.values), np.asarray(selected.offsets))

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the elements of ``lookup[value]``, flattened within each row."""
        selected = lookup.take(self.values)
        return RaggedArray(selected.values, selected.offsets[self.offsets])

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights[value]`` over the values in each row."""
        return np.bincount(self.owners, weights[self.values], len(self)).astype(
            np.float64, copy=False
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_distinct(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's sorted distinct values and their counts. Values must fit in 31 bits."""
    pairs, counts = np.unique(
        row_indices.astype(np.int64) << 31 | values, return_counts=True
    )
    offsets = np.searchsorted(pairs, np.arange(num_rows + 1) << 31)
    return RaggedArray((pairs & (1 << 31) - 1).astype(np.int32), offsets), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to ``2 ** bits`` buckets."""
    return (hashes * HASH_BASE >> np.uint64(64 - bits)).astype(np.int32)


class SubstringHashes:
    """Polynomial prefix hashes for hashing any substring in constant time."""

    def __init__(self, symbols: np.ndarray):
        inverse = pow(int(HASH_BASE), -1, 1 << 64)
        terms = np.full(len(symbols) + 1, HASH_BASE).cumprod()
        terms[1:] *= symbols + np.uint32(1)
        self._sums = terms.cumsum(out=terms)
        self._rewind = np.full(len(symbols) + 1, inverse, np.uint64).cumprod()

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._rewind[starts]

    def of_length(self, length: int) -> np.ndarray:
        """Return the rolling hash of ``length`` symbols at each position, or 0 where the window runs past the end."""
        hashes = (self._sums[length:] - self._sums[:-length]) * self._rewind[:-length]
        return np.pad(hashes, (0, len(self._sums) - 1 - len(hashes)))


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(encoded: RaggedArray) -> pa.Array:
    """Convert rows of bytes to an Arrow binary array. This is the inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(encoded.offsets), pa.py_buffer(encoded.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(encoded), buffers)


def code_points(texts: pa.Array) -> RaggedArray:
    utf32 = utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(np.asarray(pc.utf8_length(texts))),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace. Return the vocabulary and a row of vocabulary indices per text."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = words.flatten().dictionary_encode()
    return encoded.dictionary, RaggedArray(
        np.asarray(encoded.indices), np.asarray(words.offsets, np.int64)
    )


def split_at(
    encoded: RaggedArray, split_offsets: np.ndarray
) -> tuple[list[str], RaggedArray]:
    """Split UTF-8 texts at the given byte offsets. Return the distinct spans and a row of span indices per text."""
    is_boundary = np.zeros(len(encoded.values) + 1, bool)
    is_boundary[split_offsets] = is_boundary[encoded.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    spans = to_binary(RaggedArray(encoded.values, boundaries)).dictionary_encode()
    distinct_spans = np.asarray(spans.dictionary.cast(pa.large_string())).tolist()
    return distinct_spans, RaggedArray(
        np.asarray(spans.indices), np.searchsorted(boundaries, encoded.offsets)
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most ``chunk_bytes`` bytes plus one text."""
    starts = np.flatnonzero(
        np.diff(utf8_bytes(texts).offsets[:-1] // chunk_bytes, prepend=-1)
    )
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(column(text).cast("string"), F.lit("")))


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``sanitize_utf8(text)`` in an Arrow UDF. It must return one result per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_chunks(texts, chunk_bytes))
            pa.default_memory_pool().release_unused()

    # The UDF is pure, but marking it nondeterministic stops Spark from re-evaluating it for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(sanitize_utf8(text))
