"""Queries that compute exact word statistics: trends, file occurrences and bigrams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.jobs.summaries import write_inverted_index
from tallywick.operators import vocabulary
from tallywick.operators.counts import top_n_per_group, word_totals
from tallywick.operators.graph import connected_components, page_rank
from tallywick.plans.common import filter_valid_timestamped_counts
from tallywick.plans.sql import (
    FEED_TOKENS,
    FILE_TOKENS,
    TIMESTAMPED_EVENTS,
    sql_hour_bucket,
    sql_timestamp_seconds,
    sql_tokens,
)
from tallywick.sinks.table import Table
from tallywick.sources.tables import read_balanced_table, read_table
from tallywick.workspace import materialize, new_location

TOP_WORDS = 10
MIN_LIFT = 4
PAGE_RANK_ITERATIONS = 15

# Two words share an edge if their bigram occurs at least twice and accounts for
# at least a third of each word's occurrences.
MIN_PHRASE_COUNT = 2
PHRASE_RATIO = 3

_FEED_BIGRAMS = f"""(
    SELECT word, next_word, count(*) AS total
    FROM (SELECT word, lead(word) OVER (PARTITION BY line_id ORDER BY pos) AS next_word FROM {FEED_TOKENS})
    WHERE next_word IS NOT NULL
    GROUP BY ALL
)"""


def _load_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.compute_hourly_totals(
        filter_valid_timestamped_counts(read_table(spark, data_dir, "word_events")),
        "time_s",
        "cnt",
    )


def _load_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.count_bigrams(
        read_balanced_table(spark, data_dir, "feed_lines"), "line"
    )


def _select_with_window_start(hourly_df: DataFrame, *columns: str) -> DataFrame:
    return hourly_df.select(F.timestamp_seconds("hour").alias("window_start"), *columns)


def time_rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly, daily and overall word totals into a table partitioned by grain and read it back."""
    rollup_table = Table(spark, new_location(spark, "rollup"), partition_by="grain")
    rollup_table.replace(
        vocabulary.roll_up_totals(_load_hourly_totals(spark, data_dir))
    )
    return rollup_table.read()


TOTALS_PER_PERIOD_SQL = f"""
SELECT grain, bucket, word, count(*) AS records, sum(cnt)::BIGINT AS total
FROM (
    SELECT word, cnt, unnest(['hour', 'day', 'all']) AS grain, unnest([folder, left(folder, 10), 'all']) AS bucket
    FROM (SELECT *, {sql_hour_bucket("time_s")} AS folder FROM {TIMESTAMPED_EVENTS})
)
GROUP BY ALL
"""


def top_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words by total count for each event hour."""
    hourly_totals = _load_hourly_totals(spark, data_dir)
    top_words = top_n_per_group(
        hourly_totals, ["hour"], [F.desc("total"), "word"], TOP_WORDS, into="word_rank"
    )
    return _select_with_window_start(top_words, "word_rank", "word", "total")


HOURLY_TOP_WORDS_SQL = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY total DESC, word)::INT AS word_rank,
    word, total
FROM (
    SELECT {sql_timestamp_seconds("time_s // 3600 * 3600")} AS window_start, word, sum(cnt)::BIGINT AS total
    FROM {TIMESTAMPED_EVENTS}
    GROUP BY ALL
)
QUALIFY word_rank <= {TOP_WORDS}
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (hour, word) pairs whose lift, ``records / (hourly mean over the prior 24 hours + 1)``, is at least 4."""
    trending = vocabulary.with_lift(
        _load_hourly_totals(spark, data_dir), hours=24
    ).filter(F.col("lift") >= MIN_LIFT)
    return _select_with_window_start(
        trending, "word", "records", "prior_records", "lift"
    )


TRENDING_WORDS_SQL = f"""
SELECT {sql_timestamp_seconds("hour_no * 3600")} AS window_start, word, records, prior_records,
    24 * records / (prior_records + 24) AS lift
FROM (
    SELECT *, coalesce(sum(records) OVER day_before, 0)::BIGINT AS prior_records
    FROM (SELECT word, time_s // 3600 AS hour_no, count(*) AS records FROM {TIMESTAMPED_EVENTS} GROUP BY ALL)
    WINDOW day_before AS (PARTITION BY word ORDER BY hour_no RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
WHERE lift >= {MIN_LIFT}
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative vocabulary size by hour: the number of state keys in a running count with no TTL."""
    words = vocabulary.explode_words_with_hour(
        read_balanced_table(spark, data_dir, "feed_lines"), "line", "received_at"
    )
    return _select_with_window_start(
        vocabulary.compute_vocabulary_growth(words),
        "tokens",
        "words",
        "new_words",
        "vocabulary",
    )


VOCABULARY_BY_HOUR_SQL = f"""
WITH uses AS (
    SELECT word, date_trunc('hour', received_at) AS window_start,
        window_start = min(window_start) OVER (PARTITION BY word) AS is_new
    FROM {FEED_TOKENS}
), hourly AS (
    SELECT window_start, count(*) AS tokens, count(DISTINCT word) AS words,
        count(DISTINCT word) FILTER (is_new) AS new_words
    FROM uses
    GROUP BY window_start
)
SELECT *, sum(new_words) OVER (ORDER BY window_start)::BIGINT AS vocabulary FROM hourly
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the words in ``text_files`` by frequency, with cumulative token coverage at each rank."""
    return vocabulary.rank_with_coverage(
        word_totals(read_balanced_table(spark, data_dir, "text_files"), "body")
    )


RANKED_VOCABULARY_SQL = f"""
SELECT word, total, row_number() OVER ranking AS word_rank, sum(total) OVER ranking / sum(total) OVER () AS coverage
FROM (SELECT word, count(*) AS total FROM {FILE_TOKENS} GROUP BY word)
WINDOW ranking AS (ORDER BY total DESC, word)
"""


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inverted index with each word's occurrence count and first line number per file."""
    return write_inverted_index(
        read_balanced_table(spark, data_dir, "text_files"), new_location(spark, "index")
    )


FILE_INDEX_SQL = f"""
WITH lines AS (
    SELECT file_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT file_id, string_split(body, chr(10)) AS pieces FROM text_files)
)
SELECT word, file_id, count(*) AS occurrences, min(line_no) AS first_line, count(*) OVER (PARTITION BY word) AS files
FROM (SELECT file_id, line_no, unnest({sql_tokens("line")}) AS word FROM lines)
GROUP BY word, file_id
"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bigram's count and its share of all bigrams with the same first word."""
    return vocabulary.compute_bigram_shares(
        materialize(_load_bigram_counts(spark, data_dir))
    )


BIGRAM_SHARES_SQL = f"SELECT *, total / sum(total) OVER (PARTITION BY word) AS share FROM {_FEED_BIGRAMS}"


def keyword_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the directed bigram graph."""
    edges = _load_bigram_counts(spark, data_dir).toDF("source", "target", "weight")
    return page_rank(edges, PAGE_RANK_ITERATIONS).withColumnRenamed("node", "word")


def phrase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of frequently adjacent words, such as collocations and boilerplate messages."""
    edges = vocabulary.build_phrase_edges(
        materialize(_load_bigram_counts(spark, data_dir)),
        MIN_PHRASE_COUNT,
        PHRASE_RATIO,
    )
    return connected_components(edges).toDF("word", "group_word", "group_size")


PHRASE_GROUPS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT word, count(*) AS total FROM {FEED_TOKENS} GROUP BY word
), links AS (
    SELECT unnest([pair.word, pair.next_word]) AS word, unnest([pair.next_word, pair.word]) AS other
    FROM {_FEED_BIGRAMS} AS pair
    JOIN uses AS one ON one.word = pair.word
    JOIN uses AS two ON two.word = pair.next_word
    WHERE one.word <> two.word AND pair.total >= {MIN_PHRASE_COUNT}
        AND {PHRASE_RATIO} * pair.total >= greatest(one.total, two.total)
), reach AS (
    SELECT word, word AS other FROM links
    UNION
    SELECT reach.word, links.other FROM reach JOIN links ON links.word = reach.other
)
SELECT word, min(other) AS group_word, count(*) AS group_size FROM reach GROUP BY word
"""
