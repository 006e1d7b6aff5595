"""Banded bit-parallel edit distance, vectorized over string pairs.

This is Myers' bit-vector algorithm on a diagonal band (Hyyrö, "A bit-vector algorithm for computing
Levenshtein and Damerau edit distances", 2003). In column ``j`` of the distance matrix, bit ``r``
represents row ``j - max_edits + r``, so the band fits in one machine word regardless of string length.
As in the paper, ``vp`` and ``vn`` mark positive and negative vertical deltas, ``hp`` marks positive
horizontal deltas, and ``d0`` marks zero diagonal deltas.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import TypeVar

import numpy as np

from tallywick.llm.arrays import RaggedArray

MAX_LIMIT = 31

_STRIPE_CELLS = 1 << 20
_MIN_STRIPE_COLUMNS = 16

# Below this number of pairs, Python integers are faster than NumPy arrays.
_MIN_ARRAY_PAIRS = 16

Bits = TypeVar("Bits", int, np.ndarray)


def within_edit_distance(
    strings: RaggedArray, left: np.ndarray, right: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return whether each pair of rows differs by at most ``max_edits`` insertions, deletions and substitutions."""
    lengths = strings.lengths
    swap = lengths[left] < lengths[right]
    longer = np.where(swap, right, left)
    shorter = np.where(swap, left, right)
    length_diff = lengths[longer] - lengths[shorter]
    distance = length_diff.copy()

    band_mask = (1 << 2 * max_edits + 1) - 1
    dtype = np.min_scalar_type(2 * band_mask)
    vp = np.full(len(left), band_mask >> max_edits << max_edits, dtype)
    vn = np.zeros(len(left), dtype)
    pairs, offset = np.arange(len(left)), 0
    while (
        pairs := pairs[
            (distance[pairs] <= max_edits) & (lengths[shorter[pairs]] > offset)
        ]
    ).size:
        remaining = lengths[shorter[pairs]] - offset
        width = int(
            min(
                remaining.max(),
                max(_MIN_STRIPE_COLUMNS, min(offset, _STRIPE_CELLS // pairs.size)),
            )
        )
        pattern = _gather_symbols(
            strings, longer[pairs], offset - max_edits, width + 2 * max_edits
        )
        text = _gather_symbols(strings, shorter[pairs], offset, width)
        match_masks = sum(
            (pattern[bit : bit + width] == text).astype(dtype) << bit
            for bit in range(2 * max_edits + 1)
        )
        d0, vp[pairs], vn[pairs] = _sweep_pairs(
            match_masks, vp[pairs], vn[pairs], band_mask
        )
        # Follow the diagonal that ends in the final cell. Each nonzero delta on it adds one to the distance.
        increments = d0 >> (max_edits + length_diff[pairs]).astype(dtype) & 1 == 0
        distance[pairs] += (increments & (np.arange(width)[:, None] < remaining)).sum(
            axis=0
        )
        offset += width
    return distance <= max_edits


def _gather_symbols(
    strings: RaggedArray, rows: np.ndarray, start: int, count: int
) -> np.ndarray:
    """Return ``count`` symbols from ``start``, one column per string, with -1 for out-of-bounds positions."""
    positions = strings.offsets[rows] + np.arange(start, start + count)[:, None]
    in_bounds = (positions >= strings.offsets[rows]) & (
        positions < strings.offsets[rows + 1]
    )
    return np.where(
        in_bounds, strings.values.take(positions, mode="clip").astype(np.int32), -1
    )


def _sweep_pairs(
    match_masks: np.ndarray, vp: np.ndarray, vn: np.ndarray, band_mask: int
) -> tuple[np.ndarray, ...]:
    if len(vp) >= _MIN_ARRAY_PAIRS:
        return tuple(np.array(part) for part in _sweep(match_masks, vp, vn, band_mask))
    results = (
        _sweep(*state, band_mask)
        for state in zip(match_masks.T.tolist(), vp.tolist(), vn.tolist())
    )
    return tuple(np.array(part, match_masks.dtype).T for part in zip(*results))


def _sweep(
    match_masks: Iterable[Bits], vp: Bits, vn: Bits, band_mask: int
) -> tuple[list[Bits], Bits, Bits]:
    """Advance the vertical deltas one column per match mask. Return each ``d0`` and the final ``vp`` and ``vn``."""
    d0_columns = []
    for match_mask in match_masks:
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        hp = vn | ((d0 | vp) ^ band_mask)
        d0_shifted = d0 >> 1
        vp = (d0 & vp) | ((d0_shifted | hp) ^ band_mask)
        vn = d0_shifted & hp
        d0_columns.append(d0)
    return d0_columns, vp, vn
