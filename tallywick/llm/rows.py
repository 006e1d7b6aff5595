"""Helpers for computing per-document results on small tables and joining them back to the full rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.workspace import MaterializedFrame


def identity(documents: DataFrame, key: str, text: str) -> dict[str, Column]:
    """Return a composite document key of id and text hash, since ids alone may be null or duplicated."""
    return {"id": documents[key].cast("long"), "text_hash": F.xxhash64(documents[text])}


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def join_results(
    df: DataFrame, join_keys: Mapping[str, Column], results: MaterializedFrame
) -> DataFrame:
    """Left-join the non-key columns of ``results`` onto ``df``, matching ``join_keys`` to result columns by name.

    The join is null-safe, and unmatched rows get nulls. An added column replaces any column of
    ``df`` with the same name. All other columns of ``df`` pass through without name conflicts.
    """
    results_df = results.join_side
    result_columns = [name for name in results_df.columns if name not in join_keys]
    joined = df.join(
        results_df,
        [column.eqNullSafe(results_df[name]) for name, column in join_keys.items()],
        "left",
    )
    passthrough_columns = (
        df[f"`{name.replace('`', '``')}`"] for name in df.drop(*result_columns).columns
    )
    return joined.select(
        *passthrough_columns, *(results_df[name] for name in result_columns)
    )
