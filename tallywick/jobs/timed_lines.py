"""Parse each line's event time, and quarantine lines where it is missing or invalid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.times import parse_iso
from tallywick.operators.tokens import explode_timestamped_words
from tallywick.sinks import Sink


def timed_words(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return a timestamped record with a count of 1 for each token in lines with a valid ``sent_iso``."""
    valid_lines = lines.withColumn("sent_at", parse_iso("sent_iso")).dropna(
        subset="sent_at"
    )
    return explode_timestamped_words(valid_lines, "line", "sent_at", keep)


def get_invalid_timed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``timed_words`` drops, with the rejection ``reason``."""
    reason = F.when(F.col("sent_iso").isNull(), "no event time").otherwise(
        "invalid event time"
    )
    return lines.filter(parse_iso("sent_iso").isNull()).withColumn("reason", reason)


def write_timed_words(
    lines: DataFrame, record_sink: Sink, quarantine_sink: Sink, batch_id: int = 0
) -> None:
    """Write ``lines`` as timestamped token records, the input format of all event-time operators."""
    quarantine_sink(get_invalid_timed_lines(lines), batch_id)
    record_sink(timed_words(lines, ["line_id"]), batch_id)
