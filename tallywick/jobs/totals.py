"""Incrementally maintained word count tables, with corrections for late-arriving records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.times import DAY, HOUR, utc_date
from tallywick.operators.lateness import flag_late
from tallywick.operators.windows import TumblingWindow
from tallywick.sinks.table import Table
from tallywick.workspace import new_location


def merge_incremental_loads(
    increments: DataFrame, totals: Table, quarantine: Table
) -> None:
    """Merge ``increments`` into ``totals``, with one commit per ``load_no``, in ascending order.

    Identical rows (including ``seq``) are retries and are deduplicated. Rows with a null ``word`` or
    ``cnt`` are quarantined. Both tables track their committed loads, so reruns are idempotent.
    """
    spark = increments.sparkSession
    loads = {load for (load,) in increments.select("load_no").distinct().collect()}
    is_valid = F.col("word").isNotNull() & F.col("cnt").isNotNull()

    def get_pending_rows(table: Table) -> DataFrame:
        return increments.filter(
            ~F.col("load_no").isin(table.notes.get("loads", []))
        ).distinct()

    validated_loads = set(quarantine.notes.get("loads", []))
    if quarantine.version < 0 or loads - validated_loads:
        quarantine.append(
            get_pending_rows(quarantine).filter(~is_valid),
            loads=sorted(validated_loads | loads),
        )

    # Aggregate all new loads in one pass so that each merge reads only its own small partition.
    staged = Table(spark, new_location(spark, "loads"), partition_by="load_no")
    staged.append(
        get_pending_rows(totals)
        .filter(is_valid)
        .groupBy("word", "load_no")
        .agg(F.sum("cnt").alias("total"))
    )
    load_no = F.col("load_no")
    changes = staged.read().select(
        "word", "total", load_no.alias("first_load"), load_no.alias("last_load")
    )
    if totals.version < 0:
        totals.replace(changes.filter(F.lit(False)), loads=[])
    agg_funcs = {"total": F.sum, "first_load": F.min, "last_load": F.max}
    for load in sorted(loads - set(totals.notes["loads"])):
        combined = totals.read().unionByName(changes.filter(F.col("last_load") == load))
        merged = combined.groupBy("word").agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )
        totals.replace(merged, loads=[*totals.notes["loads"], load])


def publish_on_time_totals(
    records: DataFrame,
    order: Sequence[str],
    totals: Table,
    late_table: Table,
    *,
    delay: int = HOUR,
) -> None:
    """Publish totals per ``event_day`` and word for records that arrived before their daily window closed.

    Late records are written to ``late_table``. ``totals`` must be partitioned by ``event_day``.
    """
    flagged = flag_late(
        records, "time_s", order, TumblingWindow(DAY), delay
    ).withColumn("event_day", utc_date("time_s"))
    late_table(flagged.filter("late").drop("late"))
    sums = F.sum("cnt").alias("on_time_total"), F.sum("cnt").alias("total")
    totals(flagged.filter(~F.col("late")).groupBy("event_day", "word").agg(*sums))


def merge_late_records(totals: Table, late_table: Table) -> None:
    """Add pending late records to ``total``, overwriting only the affected daily partitions."""
    pending = late_table.folders[totals.notes.get("late_writes", 0) :]
    if not pending:
        return
    corrections = late_table.read(pending).select(
        "event_day", "word", F.col("cnt").alias("total")
    )
    combined = totals.read_partitions_of(corrections).unionByName(
        corrections, allowMissingColumns=True
    )
    sums = F.sum("on_time_total").alias("on_time_total"), F.sum("total").alias("total")
    totals.replace_partitions(
        combined.groupBy("event_day", "word").agg(*sums),
        late_writes=len(late_table.folders),
    )
