"""Forecast daily sessions per channel from a linear trend and day-of-week seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from shoptrail.functions.dates import in_date_range
from shoptrail.functions.measures import sum_or_zero
from shoptrail.operators.growth import count_daily_sessions

MIN_FORECAST = 1e-6


def forecast_sessions(
    sessions: DataFrame, start_date: date, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast sessions using per-weekday intercepts and a shared slope fitted on ``[start_date, cutoff)``.

    All channels share the same date range, so least squares reduces to weighted sums of the daily counts.
    Days without sessions correctly contribute zero, so they need no gap filling.
    """
    history_days = (cutoff - start_date).days
    if history_days <= 7:
        raise ValueError(
            "a slope and seven weekday levels need more than seven days of history"
        )
    days_by_weekday = [range(offset, history_days, 7) for offset in range(7)]
    mean_days = [sum(days) / len(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean_day) ** 2
        for days, mean_day in zip(days_by_weekday, mean_days)
        for day in days
    )

    day = col("day")
    weekday = day % 7
    centered_day: Column = day - lit(mean_days)[weekday]
    history = count_daily_sessions(
        sessions.filter(
            in_date_range("created_at", start_date, cutoff - timedelta(days=1))
        )
    )
    weekday_means = (
        sum_or_zero(when(weekday == n, col("sessions"))) / len(days)
        for n, days in enumerate(days_by_weekday)
    )
    coefficients = (
        history.withColumn("day", datediff("session_date", lit(start_date)))
        .groupBy("channel")
        .agg(
            array(*weekday_means).alias("weekday_means"),
            (F.sum(centered_day * col("sessions")) / sum_of_squares).alias("slope"),
            F.sum("sessions").alias("history_sessions"),
        )
    )
    forecast_days = explode(
        sequence(lit(history_days), lit(history_days + horizon_days - 1))
    )
    prediction = col("weekday_means")[weekday] + col("slope") * centered_day
    return coefficients.withColumn("day", forecast_days).select(
        "channel",
        date_add(lit(start_date), day).alias("forecast_date"),
        when(prediction < MIN_FORECAST, 0.0)
        .otherwise(prediction)
        .alias("forecast_sessions"),
        "history_sessions",
    )
