"""Final aggregates per key. All use map-side aggregation, so hot keys cost no more than other keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName, sort_key
from tallywick.functions.text import SEPARATOR
from tallywick.operators.tokens import tokenize
from tallywick.session import get_shuffle_partitions
from tallywick.workspace import checkpoint_with_metrics


def word_totals(
    df: DataFrame,
    text: ColumnOrName,
    *,
    separator: str = SEPARATOR,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per ``word`` in a text column, with its ``total`` number of occurrences."""
    words_df = tokenize(df, text, separator=separator, keep_empty=keep_empty)
    return words_df.groupBy("word").agg(F.count("*").alias("total"))


def keyed_totals(
    df: DataFrame, keys: Sequence[ColumnOrName], value: ColumnOrName
) -> DataFrame:
    """Return the row count (``records``) and sum (``total``) per key. Keys are column names or expressions."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("records"), F.sum(value).alias("total")
    )


def merge_records(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    carry: Sequence[str],
) -> DataFrame:
    """Return each key's ``total`` and the ``carry`` columns of its first record, including null values."""
    first_record = F.min_by(F.struct(*carry), sort_key(order))
    merged_df = df.groupBy(*keys).agg(
        F.sum(value).alias("total"), first_record.alias("_first")
    )
    return merged_df.select(*merged_df.columns[:-1], "_first.*")


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    *,
    into: str,
) -> DataFrame:
    """Return the top ``n`` rows per group with their one-based rank. Tasks prune rows before the shuffle."""
    ranked_df = df.withColumn(
        into, F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(into) <= n)


def with_key_total(
    df: DataFrame, key: str, id_col: str, value: ColumnOrName, *, into: str
) -> DataFrame:
    """Add the per-key sum of ``value`` to every row. ``id_col`` distinguishes rows within a key.

    A key is hot if its row count exceeds a quarter of the average shuffle partition's. There are
    at most four hot keys per partition, so their totals are broadcast and their rows are salted
    by ``id_col``. All other keys are small enough for an unsalted window. ``df`` is read twice.
    """
    num_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    totals_df = df.groupBy(F.col(key).alias("_key")).agg(
        F.count("*").alias("_rows"), F.sum(value).alias("_total")
    )
    checkpoint = checkpoint_with_metrics(totals_df, all_rows=F.sum("_rows"))
    hot_keys_df = checkpoint.rows.filter(
        F.col("_rows") > (checkpoint.figures["all_rows"] or 0) // num_buckets
    )
    joined_df = df.join(
        F.broadcast(hot_keys_df), F.col(key).eqNullSafe(F.col("_key")), "left"
    )
    salt = F.when(
        F.col("_rows").isNotNull(), F.pmod(F.xxhash64(id_col), F.lit(num_buckets))
    )
    total = F.coalesce("_total", F.sum(value).over(Window.partitionBy(key, salt)))
    return joined_df.select(*df.columns, total.alias(into))
