"""Exact and fuzzy (edit distance) line deduplication.

Near-duplicates are found with a segment-partition join; see ``segments``. Only segment hashes are
shuffled, followed by the text of lines that have a candidate match. Lines from the same template
all collide on its fixed text, creating a hot bucket. Hot buckets are reindexed with segments that
each cover part of the template's variable fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.llm.arrays import iter_text_chunks, code_points, map_texts, sanitize_utf8
from tallywick.llm.components import find_connected_components, map_to_roots
from tallywick.llm.edit_distance import MAX_LIMIT, within_edit_distance
from tallywick.llm.rows import join_results, identity, named
from tallywick.llm.segments import segment_keys, find_selective_boundaries
from tallywick.llm.tiles import BLOCK_ROWS, find_candidate_buckets, spanning_links
from tallywick.workspace import MaterializedFrame, scratch_tables, store

MAX_EDITS = 3
MIN_FUZZY_CHARS = 32

# At this many blocks of ``home`` rows or more, reindexing a bucket is cheaper than comparing its lines.
HOT_BUCKET_MIN_BLOCKS = 8

_HISTOGRAM_BINS = 32
_CHUNK_BYTES = 512 * 1024


def dedup_lines(
    documents: DataFrame,
    *,
    max_edits: int = MAX_EDITS,
    min_fuzzy_chars: int = MIN_FUZZY_CHARS,
    block_rows: int = BLOCK_ROWS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every document without its repeated lines, with ``removed_lines`` and ``first_seen_in``.

    Lines end at LF. Two are linked if they are equal, or if both have ``min_fuzzy_chars`` code
    points and differ by at most ``max_edits``. Of each connected class only the first occurrence
    stays, by id (null first) and line number. Blank lines always stay. ``removed_lines`` holds
    line numbers from 0, and ``first_seen_in`` the id of the document that kept each one's class.

    A null text stays null. Rows equal in id and text are one document and get the same result; a
    hash of the text orders other rows of one id. Equal lines are recognised by a 64-bit hash.
    """
    if not 0 <= max_edits <= MAX_LIMIT or min_fuzzy_chars <= max_edits:
        raise ValueError(
            f"max_edits must lie in 0..{MAX_LIMIT} and below min_fuzzy_chars"
        )
    keys = identity(documents, key, text)
    # Select before exploding so that each text is hashed once and is not copied to every line.
    lines = (
        documents.select(*named(keys), F.split(documents[text], "\n").alias("lines"))
        .select(*keys, F.posexplode_outer("lines").alias("number", "line"))
        .filter(F.btrim("line", F.lit(" \t\v\f\r")) != "")
        .withColumn("node", F.xxhash64("line"))
    )
    compute_keys = partial(segment_keys, max_edits=max_edits, min_chars=min_fuzzy_chars)
    index_keys = map_texts(
        "line",
        compute_keys,
        "struct<segments: array<long>, probes: array<long>>",
        _CHUNK_BYTES,
    )
    with scratch_tables(documents.sparkSession) as keep:
        indexed = keep(
            lines.withColumn("line", index_keys).select(
                *keys, "number", "node", "line.*"
            )
        ).rows
        roots = find_connected_components(
            _EditDistanceJoin(
                lines, max_edits, min_fuzzy_chars, block_rows, keep
            ).links(indexed),
            keep,
        )
        removals = store(
            _find_duplicate_occurrences(
                map_to_roots(indexed.drop("segments", "probes"), "node", roots), keep
            )
        )

    removed = F.col("removed_lines")
    null_filled_cols = {
        name: F.coalesce(name, F.array()) for name in ("removed_lines", "first_seen_in")
    }
    deduped_text = F.transform(
        F.array(F.split(text, "\n")),
        lambda doc_lines: _join_remaining_lines(doc_lines, removed),
    )[0]
    output_text = F.when(removed.isNull(), F.col(text)).otherwise(deduped_text)
    return join_results(documents, keys, removals).withColumns(
        {text: output_text, **null_filled_cols}
    )


def _join_remaining_lines(lines: Column, removed: Column) -> Column:
    remaining_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")


@dataclass(frozen=True)
class _EditDistanceJoin:
    """Edit distance self-join of ``lines``, keyed by the text hash in ``node``. ``keep`` materializes a DataFrame."""

    lines: DataFrame
    max_edits: int
    min_chars: int
    block_rows: int
    keep: Callable[..., MaterializedFrame]

    def links(self, indexed: DataFrame) -> DataFrame:
        """Return edges that connect all distinct lines within ``max_edits`` of each other."""
        members, has_hot_buckets = self._members(
            self._entries(indexed.withColumn("home", F.lit(True)))
        )
        if has_hot_buckets:
            members = self._cut_again(members)
        return spanning_links(
            self._with_texts(members),
            partial(_build_edit_distance_matcher, max_edits=self.max_edits),
        )

    def _entries(self, indexed: DataFrame) -> DataFrame:
        """Explode to one row per ``bucket`` key. ``home`` is preserved for segment keys and false for probe keys."""
        exploded = indexed.select(
            "*", F.posexplode(F.concat("segments", "probes")).alias("place", "bucket")
        )
        return exploded.withColumn(
            "home", F.col("home") & (F.col("place") <= self.max_edits)
        )

    def _members(self, entries: DataFrame) -> tuple[DataFrame, bool]:
        """Return the distinct entries of candidate buckets with their block counts, and whether any bucket is hot.

        Blocks are counted after dropping exact duplicates, which need no space in a block.
        """
        candidate_buckets = self.keep(
            find_candidate_buckets(entries, self.block_rows).select("bucket")
        )
        members = self.keep(
            entries.join(candidate_buckets.join_side, "bucket")
            .select("bucket", "node", "home")
            .distinct()
        ).rows
        bucket_sizes = self.keep(
            find_candidate_buckets(members, self.block_rows),
            crowds=F.count_if(_is_hot_bucket()),
        )
        return (
            members.join(bucket_sizes.join_side, "bucket"),
            bucket_sizes.figures["crowds"] > 0,
        )

    def _with_texts(self, members: DataFrame) -> DataFrame:
        candidate_nodes = self.keep(members.select("node").distinct())
        texts = self.lines.join(candidate_nodes.join_side, "node", "semi").select(
            "node", sanitize_utf8("line").alias("line")
        )
        return members.join(texts.distinct(), "node")

    def _cut_again(self, members: DataFrame) -> DataFrame:
        """Split hot buckets by reindexing them with segment boundaries placed where their lines differ.

        Boundaries are chosen from one block of ``home`` rows and do not affect which lines match.
        A bucket is left unchanged if no boundaries would reduce its size.
        """
        hot_members = self.keep(self._with_texts(members.filter(_is_hot_bucket()))).rows
        first_block = hot_members.filter(
            F.col("home") & (F.pmod(F.xxhash64("node"), "home_blocks") == 0)
        )
        max_edits = self.max_edits

        def choose_boundaries(block: pa.Table) -> pa.Table:
            boundaries = find_selective_boundaries(
                _get_line_texts(block.sort_by("node")), max_edits
            )
            return pa.table(
                {
                    "bucket": block["bucket"][:1],
                    "cuts": pa.array([boundaries], pa.list_(pa.int32())),
                }
            )

        boundaries = self.keep(
            first_block.groupBy("bucket")
            .applyInArrow(choose_boundaries, "bucket long, cuts array<int>")
            .dropna()
        )
        if not boundaries.count:
            return members
        reindex = partial(_index_at_cuts, max_edits=max_edits, min_chars=self.min_chars)
        schema = "crowd long, node long, home boolean, segments array<long>, probes array<long>"
        entries = self._entries(
            self.keep(
                hot_members.join(boundaries.join_side, "bucket").mapInArrow(
                    reindex, schema
                )
            ).rows
        )
        reindexed_members, _ = self._members(
            entries.withColumn("bucket", F.xxhash64("crowd", "bucket"))
        )
        return members.join(boundaries.join_side, "bucket", "anti").unionByName(
            reindexed_members
        )


def _is_hot_bucket() -> Column:
    return F.col("home_blocks") >= HOT_BUCKET_MIN_BLOCKS


def _index_at_cuts(
    batches: Iterator[pa.RecordBatch], max_edits: int, min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lines in iter_text_chunks(batch["line"], _CHUNK_BYTES):
            rows = batch[: len(lines)]
            batch = batch[len(lines) :]
            keys = segment_keys(
                lines,
                max_edits,
                min_chars,
                np.asarray(rows["cuts"].flatten()).reshape(len(rows), -1),
            )
            columns = [rows["bucket"], rows["node"], rows["home"], *keys.flatten()]
            yield pa.record_batch(
                columns, ["crowd", "node", "home", "segments", "probes"]
            )


def _get_line_texts(members: pa.Table) -> pa.Array:
    return members["line"].cast(pa.large_string()).combine_chunks()


def _find_duplicate_occurrences(
    occurrences: DataFrame, keep: Callable[..., MaterializedFrame]
) -> DataFrame:
    """Return each document's lines that are not the first occurrence in their component, identified by ``node``."""
    position = F.struct("id", "text_hash", "number")
    repeated_nodes = keep(
        occurrences.groupBy("node").count().filter(F.col("count") > 1).select("node")
    )
    candidates = occurrences.join(repeated_nodes.join_side, "node", "semi")
    first_seen = (
        candidates.groupBy("node")
        .agg(F.min(position).alias("first"))
        .select("node", "first.*")
    )
    first_seen = keep(first_seen.toDF("node", "first_id", "first_hash", "first_number"))
    duplicates = candidates.join(first_seen.join_side, "node").filter(
        position > F.struct(*first_seen.rows.columns[1:])
    )
    removed = F.sort_array(F.collect_set(F.struct("number", "first_id"))).alias("gone")
    result_cols = F.col("gone.number").alias("removed_lines"), F.col(
        "gone.first_id"
    ).alias("first_seen_in")
    return (
        duplicates.groupBy("id", "text_hash")
        .agg(removed)
        .select("id", "text_hash", *result_cols)
    )


def _build_edit_distance_matcher(
    members: pa.Table, max_edits: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    chars = code_points(_get_line_texts(members))
    lengths = chars.lengths
    bin_indices = chars.owners * _HISTOGRAM_BINS + chars.values % _HISTOGRAM_BINS
    # int8 overflow is safe: it can only underestimate a difference.
    histograms = (
        np.bincount(bin_indices, minlength=len(chars) * _HISTOGRAM_BINS)
        .astype(np.int8)
        .reshape(len(chars), -1)
    )

    def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Prefilter: an edit changes the length by at most one, and at most two character counts by one each.
        is_match = np.abs(lengths[left] - lengths[right]) <= max_edits
        is_match[is_match] = (
            np.abs(histograms[left[is_match]] - histograms[right[is_match]]).sum(axis=1)
            <= 2 * max_edits
        )
        is_match[is_match] = within_edit_distance(
            chars, left[is_match], right[is_match], max_edits
        )
        return is_match

    return matches
