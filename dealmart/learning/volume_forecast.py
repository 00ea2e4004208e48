"""Forecast daily activity volume as a smoothed weekly level multiplied by day-of-week seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.calendar import days_between
from dealmart.functions.columns import sum_where
from dealmart.operators.joins import lookup_join

_DAYS_PER_WEEK = 7
_BASELINE_DAYS = 28
# Weekly exponential decay factors. Volume drifts over months, while day-of-week seasonality drifts over years.
_LEVEL_DECAY = 0.5 ** (1 / 4)
_SEASONAL_DECAY = 0.5 ** (1 / 52)
# Pseudo-count of activities used to shrink each type's seasonality toward the pooled seasonality of all types.
_SEASONAL_PRIOR = 200


def forecast_volume(
    activities: DataFrame, activity_types: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Forecast daily counts for ``horizon_days`` days from ``start``, for each known activity type seen before then.

    ``forecast`` uses only data before ``start``. For evaluation, ``actual`` is the observed count and
    ``baseline`` is the unweighted daily mean of the four weeks before ``start``.
    """
    offset = F.col("offset")
    activity_count = F.col("count")
    daily_counts = activities.groupBy(
        "activity_type_label",
        days_between(F.lit(start), "activity_timestamp").alias("offset"),
    ).count()
    known_types = activity_types.select(
        F.col("activity_type_key").alias("activity_type_label")
    )

    is_historical = offset < 0
    weeks_ago = F.floor((-offset - 1) / _DAYS_PER_WEEK)
    total_weight = (1 - F.pow(_LEVEL_DECAY, F.max(weeks_ago) + 1)) / (1 - _LEVEL_DECAY)
    decayed_count = activity_count * F.pow(_SEASONAL_DECAY, weeks_ago)
    type_stats = (
        lookup_join(daily_counts, known_types, ["activity_type_label"], "left_semi")
        .groupBy("activity_type_label")
        .agg(
            F.max(is_historical).alias("has_past"),
            F.try_divide(
                sum_where(
                    is_historical, activity_count * F.pow(_LEVEL_DECAY, weeks_ago)
                ),
                total_weight,
            ).alias("weekly_level"),
            F.array(
                *[
                    sum_where(
                        is_historical & (F.pmod(offset, _DAYS_PER_WEEK) == day),
                        decayed_count,
                    )
                    for day in range(_DAYS_PER_WEEK)
                ]
            ).alias("habits"),
            sum_where(is_historical, decayed_count).alias("all_habits"),
            (
                sum_where(offset.between(-_BASELINE_DAYS, -1), activity_count)
                / _BASELINE_DAYS
            ).alias("baseline"),
            F.array(
                *[
                    sum_where(offset == day, activity_count)
                    for day in range(horizon_days)
                ]
            ).alias("actuals"),
        )
        .where("has_past")
    )
    forecast_grid = type_stats.select(
        "*", F.posexplode("actuals").alias("offset", "actual")
    )

    day_window = Window.partitionBy(offset)
    weekday_count = F.col("habits")[offset % _DAYS_PER_WEEK]
    pooled_share = F.try_divide(
        F.sum(weekday_count).over(day_window), F.sum("all_habits").over(day_window)
    )
    prior = _SEASONAL_PRIOR * F.coalesce(pooled_share, F.lit(1 / _DAYS_PER_WEEK))
    forecast = (
        F.col("weekly_level")
        * (weekday_count + prior)
        / (F.col("all_habits") + _SEASONAL_PRIOR)
    )
    day = F.date_add(F.lit(start), offset).alias("day")
    return forecast_grid.select(
        "activity_type_label", day, "actual", "baseline", forecast.alias("forecast")
    )
