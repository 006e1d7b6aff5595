"""Word tables that are updated incrementally from each micro-batch of a line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.columns import min_order_key
from tallywick.functions.times import epoch_seconds, utc_date
from tallywick.monitor import Monitor
from tallywick.operators.counts import word_totals
from tallywick.operators.tokens import tokenize
from tallywick.sinks.routing import through
from tallywick.sinks.table import KeyedTable, Table
from tallywick.sources.tables import LINE_ORDER
from tallywick.streaming.keyed import (
    extract_first_records,
    deduplicate_stream,
    stream_running_total,
)
from tallywick.streaming.order import BatchOrderValidator
from tallywick.streaming.run import StreamRun
from tallywick.workspace import broadcast_if_small

TOKEN_ORDER = (*LINE_ORDER, "pos")


def resume_counts(
    history: DataFrame, lines: DataFrame, output: str, run: StreamRun
) -> KeyedTable:
    """Maintain each word's ``total``, bootstrapped from its ``history_total``.

    ``history`` holds a ``total`` per ``word``, computed in batch or recovered from earlier output. It
    is written before the stream starts, and is not evaluated on restart.
    """
    totals = KeyedTable(lines.sparkSession, output, ["word"], F.sum)
    if totals.changes.version < 0:
        totals.apply(
            history.select("word", F.col("total").alias("history_total"), "total")
        )

    def compute_increments(batch: DataFrame) -> DataFrame:
        return word_totals(batch, "line").select(
            "word", F.lit(0).cast("long").alias("history_total"), "total"
        )

    run.process(lines.select("line"), through(compute_increments, totals))
    return totals


def count_distinct_messages(
    lines: DataFrame,
    output: str,
    run: StreamRun,
    *,
    monitor: Monitor = Monitor("distinct-messages"),
) -> KeyedTable:
    """Maintain each word's ``total``, deduplicating on ``feed_id`` and ``msg_id`` and keeping the first arrival.

    The cumulative number of dropped duplicates is stored as ``repeats`` in the table's changelog metadata.
    """
    totals = KeyedTable(lines.sparkSession, output, ["word"], F.sum)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if totals.changes.has_batch(batch_id):
            return
        batch_duplicates = batch.agg(F.sum("repeats")).first()[0] or 0
        total_duplicates = totals.changes.notes.get("repeats", 0) + batch_duplicates
        totals.apply(
            word_totals(extract_first_records(batch), "line"),
            batch_id=batch_id,
            repeats=total_duplicates,
        )
        monitor.progress(
            batch_id, repeats=batch_duplicates, repeats_so_far=total_duplicates
        )

    dedup_keys = ["feed_id", "msg_id"]
    deduplicate_stream(
        lines.select(*dedup_keys, *LINE_ORDER, "line"),
        dedup_keys,
        LINE_ORDER,
        process_batch,
        run,
    )
    return totals


def log_new_words(lines: DataFrame, output: str, run: StreamRun) -> Table:
    """Append each word to a table once, with the line and position of its first occurrence.

    The output table also tracks which words have been seen. A hash aggregate finds each new word's
    first line, and only those lines are tokenized again to get the position.
    """
    table = Table(lines.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        validator = BatchOrderValidator(batch, LINE_ORDER[0], table, run)
        metadata = validator.notes(validator.measure())
        first_occurrences = get_first_occurrences(batch)
        new_words = broadcast_if_small(
            first_occurrences.join(table.read(), "word", "anti")
            if table.folders
            else first_occurrences
        )
        tokens = tokenize(
            batch.join(new_words, list(LINE_ORDER), "semi"), "line", LINE_ORDER
        ).join(new_words, new_words.columns, "semi")
        table.append(
            tokens.groupBy(new_words.columns).agg(F.min("pos").alias("pos")),
            batch_id=batch_id,
            **metadata,
        )

    run.process(lines.select(*LINE_ORDER, "line"), process_batch)
    return table


def get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return each ``word`` with the ordering columns of the first line that contains it."""
    words = tokenize(lines, "line", LINE_ORDER)
    return (
        words.groupBy("word")
        .agg(min_order_key(words, LINE_ORDER).alias("first"))
        .select("word", "first.*")
    )


def raise_alerts(
    lines: DataFrame, watchlist: DataFrame, output: str, run: StreamRun
) -> Table:
    """Append an alert for the line in which a watched word reaches its ``threshold`` for that UTC day.

    ``watchlist`` holds ``watch_id``, ``word`` and ``threshold``. State is kept only for watched words.
    """
    alert_rules = broadcast_if_small(
        watchlist.filter(F.col("threshold") >= 1).dropna(subset="word")
    )
    alert_day = utc_date(epoch_seconds("received_at")).alias("alert_day")
    watched_tokens = tokenize(lines, "line", [*LINE_ORDER, alert_day]).join(
        alert_rules, "word", "left_semi"
    )

    def build_alerts(counts: DataFrame) -> DataFrame:
        alerts = counts.join(alert_rules, ["word", "threshold"])
        return alerts.select("watch_id", "alert_day", "word", "line_id", "received_at")

    table = Table(lines.sparkSession, output)
    stream_running_total(
        watched_tokens,
        ["word", "alert_day"],
        TOKEN_ORDER,
        through(build_alerts, table),
        run,
        into="threshold",
    )
    return table
