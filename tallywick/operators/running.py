"""Running aggregates with one result per input row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName, column, with_keys
from tallywick.operators.slices import SLICE, SLICES_PER_TASK, TURN, plan_slices
from tallywick.session import get_shuffle_partitions

NUMBERS_PER_CHUNK = 16_384

_IS_ROW = "_is_row"


def running_aggregate(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    values: Mapping[str, Column],
    agg_func: Callable[[str], Column] = F.sum,
    *,
    inclusive: bool = True,
    openings: DataFrame | None = None,
    row_count: int | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add a running aggregate per key for each output name and expression in ``values``.

    ``agg_func`` must give the same result on partial aggregates as on rows, as sum, min and max do.
    If ``inclusive`` is false, the current row is excluded. ``openings`` holds the keys and their
    initial values, under the same names as in ``values``. ``keys`` may be empty.

    A plain window would send all rows of a key to one task. To avoid that skew, hot keys are split
    into slices, each starting with a seed row that aggregates all preceding slices. The seeds come
    from a map-side aggregation, so the input rows are shuffled only once. ``row_count`` and
    ``slices`` are passed to ``plan_slices``.
    """
    rows, keys = with_keys(rows, keys)
    boundaries = plan_slices(rows, keys, order, row_count=row_count, slices=slices)
    sliced_df = boundaries.assign(rows).withColumns({**values, _IS_ROW: F.lit(True)})
    if openings is not None:
        # Hot keys are identified by hash, which would change if the union widened a key's type.
        cast_keys = (F.col(key).cast(rows.schema[key].dataType) for key in keys)
        initial_seeds = openings.select(*cast_keys, *values).withColumns(
            {SLICE: F.lit(0), _IS_ROW: F.lit(False)}
        )
        sliced_df = sliced_df.unionByName(initial_seeds, allowMissingColumns=True)

    if boundaries.cuts:
        partials = (
            sliced_df.filter(boundaries.is_hot)
            .groupBy(*keys, SLICE)
            .agg(*(agg_func(n).alias(n) for n in values))
        )
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seeds = partials.withColumns(
            {
                **{n: agg_func(n).over(preceding_window) for n in values},
                _IS_ROW: F.lit(False),
            }
        )
        sliced_df = sliced_df.unionByName(seeds, allowMissingColumns=True)

    running_window = (
        Window.partitionBy(TURN, *keys, SLICE)
        .orderBy(_IS_ROW, *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    aggregated_df = boundaries.deal(sliced_df).withColumns(
        {name: agg_func(name).over(running_window) for name in values}
    )
    return aggregated_df.filter(_IS_ROW).drop(_IS_ROW, SLICE, TURN)


def running_total(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    value: ColumnOrName | None = None,
    *,
    into: str = "running_total",
    openings: DataFrame | None = None,
    row_count: int | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add the 64-bit cumulative sum of ``value`` per key, including the current row. Counts rows by default."""
    increments = {into: (F.lit(1) if value is None else column(value)).cast("long")}
    return running_aggregate(
        rows,
        keys,
        order,
        increments,
        openings=openings,
        row_count=row_count,
        slices=slices,
    )


def explode_ranges(
    ranges: DataFrame, lower_col: str, upper_col: str, *, into: str
) -> DataFrame:
    """Explode each row into one row per integer in ``(lower_col, upper_col]``.

    When every increment is 1 and no other record columns are needed, this derives running counts
    from totals alone, without sorting or shuffling the records.
    """
    chunks = split_ranges(ranges, lower_col, upper_col, first=into, last="_last")
    return chunks.withColumn(into, F.explode(F.sequence(into, "_last"))).drop("_last")


def split_ranges(
    ranges: DataFrame,
    lower_col: str,
    upper_col: str,
    *,
    first: str,
    last: str,
    spread: bool = True,
) -> DataFrame:
    """Split each integer range ``(lower_col, upper_col]`` into ``[first, last]`` chunks that fit in an array.

    Long ranges are repartitioned across all tasks before the final split; short ones are not shuffled.
    This costs a second scan and a shuffle, so disable ``spread`` if the chunks will be shuffled anyway
    before they are exploded.
    """
    keys = [name for name in ranges.columns if name not in (lower_col, upper_col)]
    num_partitions = get_shuffle_partitions(ranges.sparkSession)
    length = F.col(last) - F.col(first) + 1

    def split_into_chunks(df: DataFrame, chunk_size: Column) -> DataFrame:
        chunk_starts = df.withColumn(
            "_start", F.explode(F.sequence(first, last, chunk_size))
        )
        chunk_bounds = {
            first: F.col("_start"),
            last: F.least(F.col("_start") + chunk_size - 1, last),
        }
        return chunk_starts.withColumns(chunk_bounds).drop("_start")

    inclusive_ranges = ranges.select(
        *keys, (F.col(lower_col) + 1).alias(first), F.col(upper_col).alias(last)
    )
    if not spread:
        return split_into_chunks(
            inclusive_ranges.filter(length > 0), F.lit(NUMBERS_PER_CHUNK)
        )
    coarse_size = F.greatest(
        F.ceil(length / (SLICES_PER_TASK * num_partitions)), F.lit(NUMBERS_PER_CHUNK)
    )
    coarse_chunks = split_into_chunks(
        inclusive_ranges.filter(length > NUMBERS_PER_CHUNK), coarse_size
    ).repartition(num_partitions, *keys, first)
    return inclusive_ranges.filter(length.between(1, NUMBERS_PER_CHUNK)).union(
        split_into_chunks(coarse_chunks, F.lit(NUMBERS_PER_CHUNK))
    )
