"""Mergeable sketches whose size is bounded regardless of the input size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
DISTINCT_PRECISION = 14

# A percentile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate a group's distinct values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, DISTINCT_PRECISION)


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Merge a group's HyperLogLog sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    percentiles: Sequence[int],
    *,
    into: str,
) -> DataFrame:
    """Return one row per key and ``pct``, with the key's ``records`` count and the approximate percentile value."""
    estimates = F.percentile_approx(
        value, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    summary_df = df.groupBy(*keys).agg(
        F.count("*").alias("records"), estimates.alias("estimates")
    )
    percentile_pairs = F.inline(
        F.arrays_zip(F.lit(list(percentiles)), "estimates")
    ).alias("pct", into)
    return summary_df.select(*keys, "records", percentile_pairs).select(
        *keys, "pct", "records", into
    )


def prune_counters(
    counts_df: DataFrame, count_col: str, max_counters: int
) -> DataFrame:
    """Decrement all counts by the smallest amount that leaves at most ``max_counters`` positive, and drop the rest.

    This is the merge step of a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).
    After any number of merges, a key is undercounted by at most ``1 / (max_counters + 1)`` of all records.
    """
    top_counts = (
        counts_df.select(count_col).orderBy(F.desc(count_col)).limit(max_counters + 1)
    )
    num_counters, min_count = top_counts.agg(F.count("*"), F.min(count_col)).first()
    decrement = min_count if num_counters > max_counters else 0
    return counts_df.filter(F.col(count_col) > decrement).withColumn(
        count_col, F.col(count_col) - decrement
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table of ``depth * width`` counters.

    It never underestimates. With probability ``1 - exp(-depth)`` it overestimates by at most
    ``e / width`` of all records. Sketches with the same dimensions merge by summing their counters.
    """

    depth: int = 7
    width: int = 32_768

    def summarise(self, totals_df: DataFrame, key: str, value: str) -> DataFrame:
        """Build a sketch of ``totals_df`` and return its non-zero counters as ``layer``, ``cell`` and ``counter``."""
        bucketed_df = totals_df.select(self._cells(key), value)
        return bucketed_df.groupBy("layer", "cell").agg(F.sum(value).alias("counter"))

    def merge(self, sketches: DataFrame) -> DataFrame:
        """Merge several sketches by summing their counters."""
        return sketches.groupBy("layer", "cell").agg(F.sum("counter").alias("counter"))

    def total(self, sketch: DataFrame) -> int:
        """Return the exact total of all values in the sketch. Every layer sums to this total."""
        return sketch.filter(F.col("layer") == 0).agg(F.sum("counter")).first()[0] or 0

    def estimate(self, sketch: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        """Return the frequency ``estimate`` for each distinct ``key`` in ``lookup_df``."""
        counters = lookup_df.select(key, self._cells(key)).join(
            sketch, ["layer", "cell"], "left"
        )
        return counters.groupBy(key).agg(
            F.min(F.coalesce("counter", F.lit(0))).alias("estimate")
        )

    def _cells(self, key: str) -> Column:
        hash_buckets = (
            F.pmod(F.xxhash64(F.lit(layer), key), F.lit(self.width))
            for layer in range(self.depth)
        )
        return F.posexplode(F.array(*hash_buckets)).alias("layer", "cell")
