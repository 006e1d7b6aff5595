"""Validate that micro-batches arrive in record order and do not overlap."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.operators.slices import LOSSLESS_TIMESTAMP_OPTIONS
from tallywick.sinks.table import Table
from tallywick.streaming.run import StreamRun


class BatchOrderValidator:
    """Validates a batch's ``clock`` (its first order column) against the high-water mark stored in ``state``.

    Equal values are allowed on both sides of a batch boundary.
    """

    def __init__(self, batch: DataFrame, clock: str, state: Table, run: StreamRun):
        self._batch = batch
        self._clock = clock
        self._is_strict = run.check_order
        latest_json = F.lit(state.notes.get("latest")).cast("string")
        self._latest = F.from_json(
            latest_json, batch.select(clock).schema, LOSSLESS_TIMESTAMP_OPTIONS
        )[clock]

    def figures(self, min_col: str, max_col: str) -> dict[str, Column]:
        """Build validation aggregates for an existing pass, given columns with each row's min and max ``clock``."""
        latest = F.struct(F.greatest(F.max(max_col), self._latest).alias(self._clock))
        return {
            "overlaps": F.min(min_col) < self._latest,
            "latest": F.to_json(latest, LOSSLESS_TIMESTAMP_OPTIONS),
        }

    def measure(self, **extra_aggregates: Column) -> Mapping[str, Any]:
        """Scan the batch to compute the aggregates from ``figures`` and any ``extra_aggregates``."""
        agg_exprs = {**self.figures(self._clock, self._clock), **extra_aggregates}
        return (
            self._batch.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .first()
            .asDict()
        )

    def notes(self, metrics: Mapping[str, Any]) -> dict[str, str]:
        """Return the batch's commit metadata. Raise ``ValueError`` on overlap if the order check is enabled."""
        if metrics["overlaps"] and self._is_strict:
            raise ValueError(
                f"this batch overlaps an earlier one in {self._clock}, so the results would depend on the batching; "
                "take such files in one batch, or switch the order check off"
            )
        return {"latest": metrics["latest"]}
