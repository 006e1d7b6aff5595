"""Writers for bucketed files, exports and tables."""

from typing import Protocol

from pyspark.sql import DataFrame


class Sink(Protocol):
    """A callable that writes a batch of rows under a batch ID.

    Sinks must be idempotent: replaying a batch ID, as happens when a stream restarts, must leave
    the output as if the batch had been written once.
    """

    def __call__(self, rows: DataFrame, batch_id: int = 0, /) -> object: ...
