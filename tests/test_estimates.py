import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywick.operators.clustering import k_means
from tallywick.operators.rhythm import fit_daily_seasonality, predict_hourly_count
from tallywick.plans import estimates
from tallywick.sources.tables import stream_table
from tallywick.streaming.leaders import maintain_heavy_hitters
from tallywick.streaming.run import StreamRun
from tests.support import (
    at,
    create_isolated_session,
    read_table_rows,
    tokenize_words,
    write_rows,
)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root, odd_dir):
    """Provide a dataset large enough to cause sketch approximation error, and the edge-case dataset."""
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def word_counts(data_dir, table, text):
    return Counter(
        word
        for row in read_table_rows(data_dir, table)
        for word in tokenize_words(row[text])
    )


def test_approx_distinct_words_are_within_five_percent(spark, data_dir):
    counts_by_period = defaultdict(Counter)
    for row in read_table_rows(data_dir, "feed_lines"):
        hour = f"{row['received_at']:%Y/%m/%d/%H}"
        for period in (("hour", hour), ("day", hour[:10]), ("all", "all")):
            counts_by_period[period].update(tokenize_words(row["line"]))
    rows = estimates.approx_distinct_words(spark, data_dir).collect()
    assert {row[:2]: row.tokens for row in rows} == {
        key: words.total() for key, words in counts_by_period.items() if words
    }
    assert all(
        row.words == pytest.approx(len(counts_by_period[row[:2]]), rel=0.05, abs=2)
        for row in rows
    )


def test_heavy_hitters_include_all_frequent_words_and_exclude_rare_words(
    spark, data_dir
):
    counts = word_counts(data_dir, "feed_lines", "line")
    total = counts.total()
    rows = estimates.approx_heavy_hitters(spark, data_dir).collect()
    assert {word for word, count in counts.items() if count >= 0.002 * total} <= {
        row.word for row in rows
    }
    for word, estimate, tokens in rows:
        assert (
            tokens == total
            and counts[word] >= 0.001 * total
            and abs(counts[word] - estimate) <= 0.001 * total
        )


def test_heavy_hitters_maintain_error_bound_across_restarts(spark, tmp_path):
    exact_counts = Counter()
    for batch_id, top_word in enumerate("abca"):
        words = (
            [top_word] * 30
            + ["steady"] * 12
            + [f"rare{batch_id}-{n % 15}" for n in range(40)]
        )
        exact_counts.update(words)
        write_rows(
            tmp_path / "watch_words.parquet" / f"{batch_id}.parquet",
            "watch_words",
            [(0, w, 0) for w in words],
        )
        stream = stream_table(spark, str(tmp_path), "watch_words")
        summary = maintain_heavy_hitters(
            stream, "word", 4, f"{tmp_path}/out", StreamRun(f"{tmp_path}/checkpoint")
        )
        approx_counts = dict(summary.read().collect())
        assert (
            len(approx_counts) <= 4 and summary.notes["records"] == exact_counts.total()
        )
        assert all(
            0 <= count - approx_counts.get(word, 0) <= exact_counts.total() / 5
            for word, count in exact_counts.items()
        )


def test_word_frequencies_never_underestimate_and_stay_within_error_bound(
    spark, data_dir
):
    counts = word_counts(data_dir, "feed_lines", "line") + word_counts(
        data_dir, "text_files", "body"
    )
    rows = estimates.approx_word_frequency(spark, data_dir).collect()
    watchlist = {row["word"] for row in read_table_rows(data_dir, "watch_words")} - {
        None
    }
    assert sorted(row.word for row in rows) == sorted(watchlist)
    for word, estimate, tokens in rows:
        assert tokens == counts.total() and 0 <= estimate - counts[word] <= math.ceil(
            0.0001 * tokens
        )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    delays = defaultdict(list)
    for row in read_table_rows(data_dir, "word_events"):
        if (
            row["feed_id"] is not None
            and row["time_s"] is not None
            and 0 <= row["time_s"] < 10**10
        ):
            delays[row["feed_id"]].append(
                math.floor(row["received_at"].timestamp()) - row["time_s"]
            )
    rows = estimates.approx_delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (f, pct, len(delays[f])) for f in delays for pct in (50, 90, 99)
    )
    for feed, pct, count, delay in rows:
        ordered = sorted(delays[feed])
        tolerance = 0.002 * count + 1
        assert delay in ordered
        assert (
            bisect_left(ordered, delay) + 1 - tolerance
            <= count * pct / 100
            <= bisect_right(ordered, delay) + tolerance
        )


def test_daytime_clusters_converge_and_are_deterministic(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in read_table_rows(data_dir, "word_events"):
        if (
            None not in (row["word"], row["cnt"], row["time_s"])
            and 0 <= row["time_s"] < 10**10
        ):
            hourly_counts[row["word"]][row["time_s"] // 3600 % 24] += 1
    rows = sorted(estimates.word_daytime_clusters(spark, data_dir).collect())
    frequent_words = [
        (word, counts.sum())
        for word, counts in hourly_counts.items()
        if counts.sum() >= 20
    ]
    assert [row[:2] for row in rows] == sorted(frequent_words)

    profiles = np.array([hourly_counts[row.word] / row.records for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    assert list(dict.fromkeys(labels)) == list(
        range(min(4, len(np.unique(profiles, axis=0))))
    )
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (
        sorted(
            estimates.word_daytime_clusters(
                create_isolated_session(spark), data_dir
            ).collect()
        )
        == rows
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    points_df = spark.createDataFrame(
        [("c", [0.0]), ("b", [1.0]), ("a", [1.0])], "key string, vector array<double>"
    )
    model = k_means(points_df, "key", "vector", 4)
    assert model.centres == [[1.0], [0.0]]
    assert dict(
        model.assign(points_df, "vector").select("key", "cluster_no").collect()
    ) == {"a": 0, "b": 0, "c": 1}


def test_forecast_outperforms_mean_baseline_on_holdout_day(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    records = (
        row
        for row in read_table_rows(data_dir, "word_events")
        if row["feed_id"] is not None
    )
    counts = Counter(
        (row["feed_id"], row["received_at"].replace(minute=0, second=0, microsecond=0))
        for row in records
    )
    first_day, holdout_day = (
        agg_fn(hour for _, hour in counts).replace(hour=0) for agg_fn in (min, max)
    )
    training_totals = Counter()
    for (feed, hour), count in counts.items():
        if hour < holdout_day:
            training_totals[feed] += count

    rows = estimates.hourly_volume_forecast(spark, data_dir).toArrow().to_pylist()
    expected_keys = [
        (feed, holdout_day + timedelta(hours=hour))
        for feed in sorted(training_totals)
        for hour in range(24)
    ]
    assert (
        sorted((row["feed_id"], row["window_start"]) for row in rows) == expected_keys
    )
    for row in rows:
        assert (
            row["actual"] == counts[row["feed_id"], row["window_start"]]
            and row["predicted"] >= 0
        )
        assert row["baseline"] == pytest.approx(
            training_totals[row["feed_id"]] / ((holdout_day - first_day).days * 24)
        )
    squared_errors = {
        name: sum((row[name] - row["actual"]) ** 2 for row in rows)
        for name in ("predicted", "baseline")
    }
    assert squared_errors["predicted"] <= 0.6 * squared_errors["baseline"]


def test_holdout_counts_do_not_leak_into_forecast(spark, tmp_path):
    def run_forecast(name, holdout_events):
        events = [
            (1, 7200),
            (1, 7201),
            (1, 2 * 86400 + 5),
            (None, 9 * 86400),
            *holdout_events,
        ]
        rows = [
            (i, at(seconds), feed, None, None, None, None)
            for i, (feed, seconds) in enumerate(events)
        ]
        write_rows(tmp_path / name / "word_events.parquet", "word_events", rows)
        return sorted(
            estimates.hourly_volume_forecast(spark, f"{tmp_path}/{name}")
            .drop("actual")
            .collect()
        )

    low_volume_forecast = run_forecast("quiet", [(2, 3 * 86400)])
    assert len(low_volume_forecast) == 24 and low_volume_forecast[0].baseline == 3 / 72
    assert run_forecast("busy", [(1, 3 * 86400 + 9000)] * 50) == low_volume_forecast


def test_daily_seasonality_is_robust_to_single_outlier(spark):
    counts = [
        (1, hour * 3600, 1_000_000 if hour == 30 else 100) for hour in range(4 * 24)
    ]
    hourly_df = spark.createDataFrame(counts, "feed int, hour bigint, records bigint")
    model = fit_daily_seasonality(hourly_df, "feed", days=4, burst_ratio=2)
    assert 100 <= model.select(predict_hourly_count(F.lit(6 * 3600))).first()[0] < 150
