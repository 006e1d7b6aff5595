"""Track the most frequent keys in a stream: exact top-N and approximate heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.operators.sketches import prune_counters
from tallywick.sinks.table import Table
from tallywick.streaming.run import StreamRun
from tallywick.workspace import cached


def maintain_leaderboard(
    stream: DataFrame, key: str, top_n: int, output_path: str, run: StreamRun
) -> Table:
    """Publish the ``top_n`` most frequent keys after every batch, with their ``rank`` and exact ``total``.

    Ties are broken by ascending key. Counts only increase, so the only candidates are the previous
    leaderboard and the keys updated by the batch. The rest of the state is never scanned.
    """
    leaderboard = Table(stream.sparkSession, output_path)

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        if leaderboard.has_batch(batch_id):
            return
        candidates = updated_totals.orderBy(F.desc("total"), key).limit(top_n)
        if leaderboard.folders:
            combined = candidates.unionByName(leaderboard.read().drop("rank"))
            candidates = combined.groupBy(key).agg(F.max("total").alias("total"))
        entries = F.sort_array(
            F.collect_list(F.struct((-F.col("total")).alias("behind"), key, "total"))
        )
        ranked = candidates.agg(F.slice(entries, 1, top_n).alias("entries")).select(
            F.posexplode("entries")
        )
        leaderboard.replace(
            ranked.select((F.col("pos") + 1).alias("rank"), f"col.{key}", "col.total"),
            batch_id=batch_id,
        )

    run.process_stateful(
        stream.groupBy(key).agg(F.count("*").alias("total")), process_batch
    )
    return leaderboard


def maintain_heavy_hitters(
    stream: DataFrame, key: str, max_counters: int, output_path: str, run: StreamRun
) -> Table:
    """Maintain a sketch of at most ``max_counters`` keys, each with an ``estimate`` of its count.

    The table metadata stores the exact number of ``records``. Estimates never overcount, and undercount
    by at most ``records / (max_counters + 1)``, treating a missing key as 0.
    """
    sketch = Table(stream.sparkSession, output_path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if sketch.has_batch(batch_id):
            return
        counts = batch.select(
            key, F.lit(1).cast("long").alias("estimate"), F.lit(1).alias("new")
        )
        if sketch.folders:
            counts = counts.unionByName(sketch.read(), allowMissingColumns=True)
        merged = counts.groupBy(key).agg(
            F.sum("estimate").alias("estimate"), F.count("new").alias("new")
        )
        with cached(merged):
            record_count = sketch.notes.get("records", 0) + (
                merged.agg(F.sum("new")).first()[0] or 0
            )
            pruned = prune_counters(merged.drop("new"), "estimate", max_counters)
            sketch.replace(pruned, batch_id=batch_id, records=record_count)

    run.process(stream.select(key), process_batch)
    return sketch
