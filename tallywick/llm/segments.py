"""Join keys for a partition-based string similarity join (Li et al., "Pass-Join", 2011).

Each line is indexed by ``max_edits + 1`` segments. Up to ``max_edits`` edits leave at least one intact, so
a near duplicate can find the line by probing a few of its own substrings. This holds for any segment boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallywick.llm.arrays import (
    RaggedArray,
    SubstringHashes,
    code_points,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Lengths that match in this many leading bits share an index, which roughly halves the number of probes.
_LENGTH_BITS = 4

# A second index with new boundaries is only worthwhile if at most this fraction of pairs still shares a segment.
_MAX_COLLISION_RATE = 0.1

_LINE_END = 2**31 - 1


def segment_keys(
    lines: pa.Array, max_edits: int, min_chars: int, cuts: np.ndarray | None = None
) -> pa.StructArray:
    """Return each line's index keys (``segments``) and lookup keys (``probes``) for lines of equal or shorter length.

    Segments have equal length unless ``cuts`` provides a row of ``max_edits + 2`` boundaries per line.
    If any segment is unedited, then some unedited segment ``i`` has at most ``i`` edits before it
    and ``max_edits - i`` after it. This bounds the shifts that need to be probed.
    """
    num_segments = max_edits + 1
    segment_specs = [(0, segment, 0) for segment in range(num_segments)]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    length_diff, segment, shift = np.array(segment_specs + probe_specs).T

    chars = code_points(lines)
    is_eligible = chars.lengths >= min_chars
    target_length = chars.lengths[is_eligible, None] - length_diff
    if cuts is None:
        dropped_bits = np.maximum(np.frexp(target_length)[1] - _LENGTH_BITS, 0)
        indexed_length = target_length >> dropped_bits << dropped_bits
        start, end = (
            indexed_length // num_segments * boundary + shift
            for boundary in (segment, segment + 1)
        )
    else:
        indexed_length = target_length
        start, end = (
            np.minimum(cuts[is_eligible][:, boundary], indexed_length) + shift
            for boundary in (segment, segment + 1)
        )
    is_valid = (
        (target_length >= min_chars)
        & (start >= 0)
        & (end <= chars.lengths[is_eligible, None])
    )
    start, end = (
        chars.offsets[:-1][is_eligible, None] + boundary * is_valid
        for boundary in (start, end)
    )
    index_hash = mix64((indexed_length * num_segments + segment).astype(np.uint64))
    keys = mix64(SubstringHashes(chars.values).of(start, end) + index_hash).view(
        np.int64
    )

    index_keys = keys[:, :num_segments]
    probe_keys = np.sort(
        np.where(is_valid, keys, keys[:, :1])[:, num_segments:], axis=1
    )
    is_new = (probe_keys[:, :, None] != index_keys[:, None, :]).all(axis=2)
    is_new[:, 1:] &= probe_keys[:, 1:] != probe_keys[:, :-1]
    probe_counts = np.zeros(len(chars), np.int64)
    probe_counts[is_eligible] = is_new.sum(axis=1)
    fields = RaggedArray(
        index_keys.ravel(), lengths_to_offsets(is_eligible * num_segments)
    ), RaggedArray(probe_keys[is_new], lengths_to_offsets(probe_counts))
    return pa.StructArray.from_arrays(
        [field.to_arrow() for field in fields], ["segments", "probes"]
    )


def find_selective_boundaries(lines: pa.Array, max_edits: int) -> np.ndarray | None:
    """Return segment boundaries that split the variation in ``lines`` evenly, or None if too many pairs still collide.

    Lines from the same template differ only in its fields. Each line is compared with the next of equal
    length, so the input should be shuffled. Positions where pairs rarely match are weighted more heavily.
    """
    chars = code_points(lines)
    order = np.argsort(chars.lengths, kind="stable")
    is_pair = np.diff(chars.lengths[order]) == 0
    if not is_pair.any():
        return None
    left = chars.take(order[:-1][is_pair])
    right = chars.take(order[1:][is_pair])
    positions = concat_ranges(np.zeros(len(left), np.int64), left.lengths)
    is_mismatch = left.values != right.values
    information = np.log(
        (np.bincount(positions) + 1) / (np.bincount(positions, ~is_mismatch) + 1)
    )
    num_segments = max_edits + 1
    boundaries = np.searchsorted(
        information.cumsum() - information / 2,
        information.sum() * np.arange(1, num_segments) / num_segments,
    )

    segment_differs = np.zeros((len(left), num_segments), bool)
    segment_differs[
        left.owners[is_mismatch],
        np.searchsorted(boundaries, positions[is_mismatch], "right"),
    ] = True
    collision_rate = 1 - segment_differs.all(axis=1).mean()
    return (
        np.array([0, *boundaries, _LINE_END], np.int32)
        if collision_rate <= _MAX_COLLISION_RATE
        else None
    )
