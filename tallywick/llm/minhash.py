"""Compact document fingerprints using one-permutation MinHash, built from native column expressions.

Each shingle is hashed once. The hash's leading bits select a bin, and each bin keeps its minimum hash
(Li et al., "One permutation hashing", 2012). An empty bin copies the first non-empty bin in its own
fixed random probe sequence (Shrivastava, "Optimal densification for fast and accurate minwise
hashing", 2017). Only a few low bits per bin are stored (Li and König, "b-bit minwise hashing", 2010).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallywick.functions.columns import ColumnOrName, column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Most empty bins are filled within a few probes. Only the rest need a scan of the full probe sequence.
_QUICK_PROBES = 24


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``bins`` times ``bits`` bits over shingles of ``shingle_words`` lowercased words."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole 64-bit words, with at most 16 bits"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of the full text as an array of longs, without a shuffle or Python UDF.

        Words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
        single shingle, so all null, empty and blank texts share one fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(column(text), F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        steps = (
            self._sorted_shingles,
            self._least_per_bin,
            self._in_bins,
            self._densified,
            self._packed,
        )
        return reduce(_let, steps, F.transform(words, lambda word: F.xxhash64(word)))

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity of two fingerprints' shingles, from 0 to 1, or null if either is null.

        The estimate is corrected for random bin collisions, which have probability ``1 / 2 ** bits``.
        """
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(lowest_bits - (1 << 64) if self.bits == 1 else lowest_bits).cast(
            "long"
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff_bits = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), diff_bits).bitwiseAND(mask)
            )

        mismatch_rate = (
            F.aggregate(
                F.zip_with(left, right, count_mismatches), F.lit(0), lambda a, b: a + b
            )
            / self.bins
        )
        return _let(
            1 - mismatch_rate / (1 - 0.5**self.bits),
            lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate),
        )

    def _bin(self, shingle: Column) -> Column:
        return (
            F.shiftright(shingle, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _sorted_shingles(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        )
        offsets = range(self.shingle_words)
        return F.sort_array(
            F.transform(
                starts,
                lambda start: F.xxhash64(*(F.get(words, start + n) for n in offsets)),
            )
        )

    def _least_per_bin(self, shingles: Column) -> Column:
        return F.filter(
            shingles,
            lambda shingle, i: ~self._bin(shingle).eqNullSafe(
                self._bin(F.get(shingles, i - 1))
            ),
        )

    def _in_bins(self, min_hashes: Column) -> Column:
        """Place each hash at its bin index, filling gaps with nulls."""

        def pad_with_nulls(min_hash: Column, i: Column) -> Column:
            gap = (
                self._bin(min_hash)
                - F.coalesce(self._bin(F.get(min_hashes, i - 1)), F.lit(-1))
                - 1
            )
            return F.concat(
                F.array_repeat(F.lit(None).cast("long"), gap), F.array(min_hash)
            )

        return F.flatten(F.transform(min_hashes, pad_with_nulls))

    def _densified(self, bins: Column) -> Column:
        """Fill empty bins and return the b-bit value of every bin.

        The bin index is included in the hash. Otherwise all bins that copy the same hash would
        collide together, and two short texts could appear similar without sharing a word.
        """

        def compute_bin_bits(probes: Column, bin_index: Column) -> Column:
            quick_lookups = (
                F.get(bins, probes[attempt])
                for attempt in range(min(_QUICK_PROBES, self.bins))
            )
            fallback = F.get(
                bins, F.filter(probes, lambda probe: F.get(bins, probe).isNotNull())[0]
            )
            return F.xxhash64(
                F.coalesce(*quick_lookups, fallback), bin_index
            ).bitwiseAND((1 << self.bits) - 1)

        probes_json = json.dumps(
            [self._probes(bin_index) for bin_index in range(self.bins)],
            separators=(",", ":"),
        )
        return F.transform(
            F.from_json(F.lit(probes_json), "array<array<int>>"), compute_bin_bits
        )

    def _probes(self, bin_index: int) -> list[int]:
        """Return a bin's probe sequence: itself, then every other bin once, in an independent pseudorandom order."""
        return sorted(
            range(self.bins),
            key=lambda other: (
                other != bin_index,
                xxh64_intdigest(b"%d" % other, bin_index),
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def pack_word(start: Column) -> Column:
            shifted = (
                F.shiftleft(values[start + i], i * self.bits)
                for i in range(bins_per_word)
            )
            return reduce(lambda a, b: a.bitwiseOR(b), shifted)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word)), pack_word
        )


def to_hex(word: ColumnOrName) -> Column:
    """Format a long as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(word), 16, "0"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]
