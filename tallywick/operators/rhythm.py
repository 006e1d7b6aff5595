"""Daily seasonality models fitted to hourly counts by harmonic regression."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName, column
from tallywick.functions.times import DAY, HOUR

HOURS_PER_DAY = DAY // HOUR

# Three harmonics capture a peak, a night-time trough and a shoulder period without fitting isolated spikes.
HARMONICS = 3


def hour_of_day(epoch_seconds: ColumnOrName) -> Column:
    """Return the UTC hour (0 to 23) of a time in epoch seconds."""
    return (F.pmod(epoch_seconds, F.lit(DAY)) / HOUR).cast("int")


def count_by_hour_of_day(
    df: DataFrame,
    key: str,
    epoch_seconds: ColumnOrName,
    count_col: ColumnOrName | None = None,
) -> DataFrame:
    """Return each key's total ``records`` and a ``by_hour`` array of counts for the 24 UTC hours of the day."""
    weight = F.lit(1) if count_col is None else column(count_col)
    hourly_df = df.groupBy(key, hour_of_day(epoch_seconds).alias("hour")).agg(
        F.sum(weight).alias("records")
    )
    hourly_sums = (
        F.sum(F.when(F.col("hour") == hour, F.col("records")).otherwise(0))
        for hour in range(HOURS_PER_DAY)
    )
    return hourly_df.groupBy(key).agg(
        F.sum("records").alias("records"), F.array(*hourly_sums).alias("by_hour")
    )


def fit_daily_seasonality(
    hourly_df: DataFrame,
    key: str,
    days: int,
    harmonics: int = HARMONICS,
    *,
    burst_ratio: float | None = None,
) -> DataFrame:
    """Fit each key's hourly counts as a mean ``level`` plus daily Fourier terms (``waves``), by least squares.

    ``hourly_df`` holds ``records`` per key and ``hour`` (epoch seconds) for ``days`` complete days.
    The terms are orthogonal over complete days, so each coefficient is a weighted sum of 24 counts.

    Set ``burst_ratio`` to keep one-off spikes from being fitted as seasonality. Each hourly count is
    then capped at ``burst_ratio * (n + 1)``, where ``n`` is the total for the same hour on all other
    days. This requires several days of data; by default no cap is applied.
    """
    total_hours = max(days, 1) * HOURS_PER_DAY
    if burst_ratio is not None:
        other_days_total = F.sum("records").over(
            Window.partitionBy(key, hour_of_day("hour"))
        ) - F.col("records")
        hourly_df = hourly_df.withColumn(
            "records", F.least("records", burst_ratio * (other_days_total + 1))
        )
    counts_df = count_by_hour_of_day(hourly_df, key, "hour", "records")

    def compute_coefficient(
        basis_func: Callable[[Column], Column], harmonic: Column
    ) -> Column:
        terms = F.transform(
            "by_hour",
            lambda count, hour: count * basis_func(_harmonic_angle(harmonic, hour)),
        )
        return _array_sum(terms) * 2 / total_hours

    def fit_harmonic(harmonic: Column) -> Column:
        cos_coef = compute_coefficient(F.cos, harmonic)
        sin_coef = compute_coefficient(F.sin, harmonic)
        return F.struct(
            harmonic.alias("harmonic"), cos_coef.alias("cos"), sin_coef.alias("sin")
        )

    fourier_terms = F.transform(F.sequence(F.lit(1), F.lit(harmonics)), fit_harmonic)
    return counts_df.withColumns(
        {"level": F.col("records") / total_hours, "waves": fourier_terms}
    ).drop("records", "by_hour")


def predict_hourly_count(epoch_seconds: ColumnOrName) -> Column:
    """Predict the record count for the hour starting at ``epoch_seconds`` from a ``fit_daily_seasonality`` row."""

    def evaluate_harmonic(term: Column) -> Column:
        angle = _harmonic_angle(term["harmonic"], hour_of_day(epoch_seconds))
        return term["cos"] * F.cos(angle) + term["sin"] * F.sin(angle)

    return F.greatest(
        F.lit(0.0), F.col("level") + _array_sum(F.transform("waves", evaluate_harmonic))
    )


def _harmonic_angle(harmonic: Column, hour: Column) -> Column:
    return harmonic * hour * (math.tau / HOURS_PER_DAY)


def _array_sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
