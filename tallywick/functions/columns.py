"""Helpers for arguments that accept a column name or a Column expression."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def with_keys(
    df: DataFrame, keys: Sequence[ColumnOrName]
) -> tuple[DataFrame, list[str]]:
    """Add key expressions to ``df`` under their aliases, and return the DataFrame and all key names."""
    key_names = [
        key if isinstance(key, str) else df.select(key).columns[0] for key in keys
    ]
    key_exprs = {
        name: key for name, key in zip(key_names, keys) if not isinstance(key, str)
    }
    return (df.withColumns(key_exprs) if key_exprs else df), key_names


def sort_key(order: Sequence[ColumnOrName]) -> Column:
    """Build a composite sort key that compares the given columns from left to right."""
    return F.struct(
        *(column(value).alias(f"c{index}") for index, value in enumerate(order))
    )


def min_order_key(df: DataFrame, order: Sequence[str]) -> Column:
    """Return an aggregate expression for a group's minimum sort key, as a struct of the ``order`` columns.

    Spark uses a sort aggregate for the minimum of a struct. The common (timestamp, integer) key is
    packed into a single decimal instead, which allows a hash aggregate.
    """
    data_types = [df.schema[name].dataType for name in order]
    if len(order) == 1:
        return F.struct(F.min(order[0]).alias(order[0]))
    if (
        len(order) > 2
        or not isinstance(data_types[0], TimestampType)
        or not isinstance(data_types[1], IntegralType)
    ):
        return F.min(F.struct(*order))
    micros = F.coalesce(F.unix_micros(order[0]), F.lit(-(10**17))).cast(
        "decimal(18, 0)"
    )
    tiebreaker = F.coalesce(F.col(order[1]).cast("long"), F.lit(-(2**63)))
    packed_key = micros * F.lit(Decimal(2**64)) + tiebreaker
    return F.struct(*(F.min_by(name, packed_key).alias(name) for name in order))
