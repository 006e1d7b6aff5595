"""Range partitioning of hot keys into slices, so that ordered operations on one key can run in parallel.

Salting distributes a key's rows randomly, which loses their order. Slicing splits them at a few
boundaries in the sort order instead: every row of a slice precedes every row of the next. A running
total, a fold or a sorted file can then be computed per slice and combined cheaply.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tallywick.functions.columns import ColumnOrName, sort_key
from tallywick.session import get_shuffle_partitions

SLICE = "_slice"
TURN = "_turn"

MIN_SLICE_ROWS_KEY = "tallywick.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

# Together these limit the sample collected to choose split points, regardless of the input size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32

SLICES_PER_TASK = 4

# JSON options that round-trip timestamps without losing precision.
LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SliceBoundaries:
    """Fixed range boundaries over the sort key (key hash, order columns).

    The boundaries are literals in the query plan, so slice assignment is deterministic across passes
    and task retries. They affect only load balancing, never results. ``cuts`` are the split points
    within hot keys. ``edges`` are the hashes of keys that straddle a range boundary but are not split.
    """

    position: Column
    position_type: DataType
    cuts: Sequence[dict] = ()
    tasks: int = 1
    edges: Sequence[int] = ()

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is split across slices. Requires the key and order columns."""
        return self.position["c0"].isin(
            sorted({split_point["c0"] for split_point in self.cuts})
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``: 0 for unsplit keys, and from 1 upwards in sort order for hot keys."""
        if not self.cuts:
            return df.withColumn(SLICE, F.lit(0))
        indexed_df = self._count_earlier(df, self.cuts, F.when(self.is_hot, 0))
        return indexed_df.withColumn(SLICE, F.coalesce(F.col(SLICE) + 1, F.lit(0)))

    def number_shares(self, df: DataFrame) -> DataFrame:
        """Add the partition ID used by ``share_out`` as ``SLICE``, without shuffling."""
        return self._count_earlier(
            df, [*self.cuts, *({"c0": key_hash} for key_hash in self.edges)], F.lit(0)
        )

    def share_out(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows evenly and add the partition ID as ``SLICE``.

        A partition holds unsplit keys and slices of hot keys, whose IDs increase in sort order.
        A window or aggregation by the keys and ``SLICE`` needs no further shuffle.
        """
        return self.number_shares(df).repartitionById(
            len(self.cuts) + len(self.edges) + 1, SLICE
        )

    def deal(self, sliced_df: DataFrame) -> DataFrame:
        """Add ``TURN`` and repartition by it to distribute slices across tasks round-robin.

        Hash partitioning would often send several slices to one task.
        A window or aggregation by ``TURN``, the keys and ``SLICE`` needs no further shuffle.
        """
        if not self.cuts:
            return sliced_df.withColumn(TURN, F.lit(0))
        partition_key = F.when(F.col(SLICE) > 0, F.col(SLICE)).otherwise(
            F.hash(self.position["c0"])
        )
        return sliced_df.withColumn(TURN, partition_key).repartitionById(
            self.tasks, TURN
        )

    def _count_earlier(
        self, df: DataFrame, boundaries: Sequence[dict], initial_index: Column
    ) -> DataFrame:
        """Add the number of ``boundaries`` before each row as ``SLICE``, or null where ``initial_index`` is null."""
        sorted_boundaries = F.sort_array(
            F.from_json(
                F.lit(json.dumps(boundaries)),
                ArrayType(self.position_type),
                LOSSLESS_TIMESTAMP_OPTIONS,
            )
        )
        # Parsed boundaries have nullable fields. Matching that schema avoids a cast in every comparison.
        position = self.position.cast(self.position_type.simpleString())
        df = df.withColumns(
            {"_cuts": sorted_boundaries, "_position": position, SLICE: initial_index}
        )
        # Binary search, resolving one bit of the index per projection.
        for bit in reversed(range(len(boundaries).bit_length())):
            candidate_index = f"{SLICE} + {1 << bit}"
            df = df.withColumn(
                SLICE,
                F.expr(
                    f"if(get(_cuts, {candidate_index} - 1) < _position, {candidate_index}, {SLICE})"
                ),
            )
        return df.drop("_cuts", "_position")


def choose_slice_count(spark: SparkSession, row_count: int, num_tasks: int) -> int:
    """Return a slice count that balances ``num_tasks``, reduced if slices would be too small to justify the overhead."""
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_KEY, str(DEFAULT_MIN_SLICE_ROWS))
    )
    return min(SLICES_PER_TASK * num_tasks, row_count // min_slice_rows)


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    row_count: int | None = None,
    slices: int | None = None,
) -> SliceBoundaries:
    """Choose split points so that no slice of a key holds much more than ``1 / slices`` of all rows.

    As in range partitioning, the split points come from a fixed-size sample. Passing ``row_count``
    saves a pass over the input.
    """
    spark = df.sparkSession
    position = sort_key([F.xxhash64(*keys) if keys else F.lit(0), *order])
    positions_df = df.select(position.alias("position"))
    position_type = positions_df.schema[0].dataType
    row_count = df.count() if row_count is None else row_count
    if slices is None:
        slices = choose_slice_count(spark, row_count, get_shuffle_partitions(spark))
    slices = min(slices, MAX_SLICES, row_count // 2)
    if slices < 2:
        return SliceBoundaries(position, position_type)

    stride = min(SAMPLES_PER_SLICE, row_count // slices)
    samples = positions_df.sample(fraction=stride * slices / row_count, seed=0)
    sorted_samples = samples.agg(
        F.sort_array(F.collect_list("position")).alias("probes")
    )

    def is_stride_end(index: Column) -> Column:
        return F.pmod(index + 1, F.lit(stride)) == 0

    def is_split_point(sample: Column, index: Column) -> Column:
        # A key is worth splitting only if it spans the entire preceding or following stride.
        previous_hash, next_hash = (
            F.get("probes", index + offset)["c0"] for offset in (1 - stride, stride)
        )
        return is_stride_end(index) & sample["c0"].isin(previous_hash, next_hash)

    def is_key_boundary(sample: Column, index: Column) -> Column:
        return is_stride_end(index) & ~is_split_point(sample, index).eqNullSafe(True)

    boundary_exprs = (
        F.to_json(F.filter("probes", is_split_point), LOSSLESS_TIMESTAMP_OPTIONS),
        F.filter("probes", is_key_boundary)["c0"],
    )
    split_points_json, boundary_hashes = sorted_samples.select(*boundary_exprs).first()
    return SliceBoundaries(
        position,
        position_type,
        json.loads(split_points_json),
        min(slices, get_shuffle_partitions(spark)),
        boundary_hashes,
    )
