"""Source mixing to target weights, using full epochs followed by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName, column
from tallywick.llm.minhash import WORD_PATTERN
from tallywick.llm.rows import join_results, identity, named
from tallywick.operators.running import explode_ranges, running_aggregate, running_total
from tallywick.operators.slices import SLICES_PER_TASK
from tallywick.session import get_shuffle_partitions
from tallywick.workspace import MaterializedFrame, scratch_tables, store

MAX_EPOCHS = 3

# Minimum sampling weight. Also used when the quality is null or NaN.
MIN_QUALITY = 1e-9

Weights = Mapping[str | None, float] | Sequence[float]


class SourceMixture:
    """A sampling plan for ``documents`` that gives every source its weighted share of a word budget.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is instead assigned round-robin
    to the sources, sorted by code point with nulls last. ``budget`` defaults to the corpus word
    count. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight.

    Each source first contributes as many full epochs as fit its target. For the remainder, each
    document gets an exponential random key divided by its ``quality`` (Efraimidis and Spirakis,
    "Weighted random sampling with a reservoir", 2006), and documents are selected in key order while
    that brings the source closer to its target. A target is therefore missed by at most half a
    document. Quality defaults to lexical diversity. Keys are hashed with ``seed``, so sampling is
    deterministic.

    Words are split on ASCII whitespace, and null is treated as a separate source. Rows with the same
    id, text and source are sampled together, as one document of their combined size.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        *,
        budget: int | None = None,
        max_epochs: int = MAX_EPOCHS,
        quality: ColumnOrName | None = None,
        seed: int = 0,
        key: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        if (
            not weights
            or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
        ):
            raise ValueError("weights must be given, and none may be negative")
        self._documents, self._key = documents, key
        self._keys = {
            **identity(documents, key, text),
            "source": documents[source].cast("string"),
        }
        words = F.regexp_extract_all(
            F.coalesce(documents[text], F.lit("")), F.lit(WORD_PATTERN), 0
        ).alias("words")
        quality_cols = (
            [] if quality is None else [column(quality).cast("double").alias("quality")]
        )
        doc_stats = documents.select(*named(self._keys), words, *quality_cols).select(
            *self._keys,
            F.size("words").cast("long").alias("size"),
            "quality" if quality_cols else _lexical_diversity(F.col("words")),
        )
        with scratch_tables(documents.sparkSession) as keep:
            grouped = doc_stats.groupBy(*self._keys, "size").agg(
                F.max("quality").alias("quality"), F.count("*")
            )
            unique_docs = keep(grouped.toDF(*self._keys, "size", "quality", "rows"))
            source_sizes = unique_docs.rows.groupBy("source").agg(
                F.sum(F.col("size") * F.col("rows")).alias("source_size")
            )
            sources = keep(
                _compute_source_targets(
                    _with_weights(keep(source_sizes), weights), budget, max_epochs, keep
                )
            )
            self._plan = store(_sample_documents(unique_docs, sources, seed))

    def plan(self) -> DataFrame:
        """Return each row's id, ``size`` in words, ``source_size``, ``target``, words ``taken``, ``copies`` and source."""
        exploded = explode_ranges(
            self._plan.rows.withColumn("none", F.lit(0).cast("long")),
            "none",
            "rows",
            into="repeat",
        )
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return exploded.select(
            F.col("id").alias(self._key),
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns, each repeated ``copies`` times."""
        packed = self._documents.select(*named(self._keys), F.struct("*").alias("row"))
        copy_overrides = store(
            self._plan.rows.filter(F.col("copies") != 1).select(*self._keys, "copies")
        )
        with_copies = join_results(
            packed, {name: packed[name] for name in self._keys}, copy_overrides
        )
        explode_copies = F.explode(
            F.array_repeat(F.lit(True), F.coalesce("copies", F.lit(1)))
        )
        return with_copies.select("row", explode_copies).select("row.*")


def _lexical_diversity(words: Column) -> Column:
    """Compute Herdan's C, which is near 0.9 for prose of any length and low for repetitive text."""
    return F.try_divide(
        F.log1p(F.size(F.array_distinct(words))), F.log1p(F.size(words))
    ).alias("quality")


def _with_weights(sources: MaterializedFrame, weights: Weights) -> DataFrame:
    """Add each source's ``weight``."""
    source = F.col("source")
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = sources.rows.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        return (
            sources.rows.join(weight_lookup, source.eqNullSafe(F.col("name")), "left")
            .drop("name")
            .fillna(0, "weight")
        )
    ranked = running_total(
        sources.rows,
        [],
        [source.isNull(), source],
        into="rank",
        row_count=sources.count,
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    ).drop("rank")


def _compute_source_targets(
    sources: DataFrame,
    budget: int | None,
    max_epochs: int,
    keep: Callable[..., MaterializedFrame],
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, up to its cap.

    Sources reach their caps in order of cap / weight. Capping any prefix and splitting the remaining
    budget among the other sources never overestimates the level, so the maximum over prefixes is correct.
    """
    cap = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight")
    materialized = keep(sources, words=F.sum("source_size"), weight=F.sum(weight))
    budget = materialized.figures["words"] if budget is None else budget
    prefix_sums = running_aggregate(
        materialized.rows.filter(weight > 0),
        [],
        [cap / weight, "source"],
        {"capped_words": cap, "capped_weight": weight},
        inclusive=False,
        row_count=materialized.count,
    ).fillna(0)
    remaining = F.lit(budget) - F.col("capped_words"), F.lit(
        materialized.figures["weight"]
    ) - F.col("capped_weight")
    level = prefix_sums.agg(F.max(F.try_divide(*remaining))).first()[0] or 0.0
    return materialized.rows.select(
        "source", "source_size", F.least(cap, weight * level).alias("target")
    )


def _sample_documents(
    unique_docs: MaterializedFrame, sources: MaterializedFrame, seed: int
) -> DataFrame:
    """Add the source size, source target and number of sampled ``copies`` to each document."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "text_hash"), 12) + 0.5
    ) / 2.0**52
    quality = F.greatest(F.nanvl("quality", F.lit(0.0)), F.lit(MIN_QUALITY))
    word_count = F.col("size") * F.col("rows")
    keyed_docs = unique_docs.rows.withColumn("draw", -F.log(uniform) / quality).drop(
        "quality"
    )
    # Split any source larger than one task's share into contiguous slices, regardless of corpus size.
    slice_options = {
        "row_count": unique_docs.count,
        "slices": SLICES_PER_TASK * get_shuffle_partitions(keyed_docs.sparkSession),
    }
    cumulative = running_total(
        keyed_docs,
        ["source"],
        ["draw", "id", "text_hash"],
        word_count,
        into="so_far",
        **slice_options,
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_sampled = F.col("so_far") - word_count / 2 < F.col("target") - epochs * F.col(
        "source_size"
    )
    copies = (epochs + is_sampled.cast("int")).cast("int")
    return (
        join_results(cumulative, {"source": cumulative["source"]}, sources)
        .withColumn("copies", copies)
        .drop("draw", "so_far")
    )
