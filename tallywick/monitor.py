"""Progress metrics and bounded row previews that do not affect a job's output."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

logger = logging.getLogger("tallywick")


@dataclass(frozen=True)
class Monitor:
    """Sends labelled messages to ``report``, which defaults to the ``tallywick`` logger."""

    label: str
    preview_rows: int = 10
    report: Callable[[str], object] = logger.info

    def progress(self, batch_id: int, **figures: Any) -> None:
        """Report the metrics for one batch."""
        details = " ".join(f"{name}={value}" for name, value in figures.items())
        self.report(f"{self.label}: batch {batch_id}: {details}")

    def preview(self, df: DataFrame) -> None:
        """Report at most ``preview_rows`` rows. Pass a materialized DataFrame to avoid recomputation."""
        if self.preview_rows > 0:
            for row in df.take(self.preview_rows):
                self.report(f"{self.label}> {', '.join(map(str, row))}")
