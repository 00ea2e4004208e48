"""Reports on activities such as calls, emails and visits. Activity rows are not deduplicated."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.calendar import (
    day_of,
    days_between,
    timestamp_literal,
    month_of,
)
from dealmart.functions.columns import null_to_zero
from dealmart.models.deal_log import DealLog
from dealmart.models.deal_state import state_at, with_deal_state
from dealmart.operators.cubes import build_distinct_count_cube
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.joins import lookup_join, salted_join
from dealmart.operators.reshape import drop_null_rows

_WEEK_DAYS = 7
_FOUR_WEEK_DAYS = 28


def rolling_activity(activities: DataFrame) -> DataFrame:
    """Compute daily and trailing 7- and 28-day activity metrics per user and active day.

    Rows are pre-aggregated by day, so every window sees at most one row per calendar day. Distinct
    deal counts are exact without collecting sets: they are a running sum of +1 on each day a deal has
    activity and -1 on its next active day or after 28 days, whichever comes first.
    """
    day = F.col("day")
    deal_days = (
        drop_null_rows(activities, "user_id", "activity_timestamp")
        .groupBy(
            "user_id", "deal_id", F.unix_date(day_of("activity_timestamp")).alias("day")
        )
        .agg(F.count("*").alias("rows"), F.sum("is_done").alias("done"))
    )
    expiry = F.least(
        F.lead(day).over(Window.partitionBy("user_id", "deal_id").orderBy(day)),
        day + _FOUR_WEEK_DAYS,
    )
    deal_delta = F.isnotnull("deal_id").cast("int")
    zero = F.lit(0).cast("bigint")
    deltas = F.stack(
        F.lit(2), day, "rows", "done", deal_delta, "expiry", zero, zero, -deal_delta
    )
    daily_totals = (
        deal_days.withColumn("expiry", expiry)
        .select("user_id", deltas.alias("day", "rows", "done", "deals"))
        .groupBy("user_id", "day")
        .agg(*[F.sum(name).alias(name) for name in ("rows", "done", "deals")])
    )
    user_window = Window.partitionBy("user_id").orderBy(day)

    def rolling_sum(name: str, num_days: int) -> Column:
        return F.sum(name).over(user_window.rangeBetween(1 - num_days, 0))

    rolling_totals = daily_totals.select(
        "user_id",
        F.date_from_unix_date(day).alias("day"),
        F.col("rows").alias("activities"),
        F.col("done").alias("done_activities"),
        rolling_sum("rows", _WEEK_DAYS).alias("activities_7d"),
        rolling_sum("rows", _FOUR_WEEK_DAYS).alias("activities_28d"),
        rolling_sum("done", _FOUR_WEEK_DAYS).alias("done_28d"),
        F.sum("deals").over(user_window).alias("deals_28d"),
    )
    return rolling_totals.where(F.col("activities") > 0).withColumn(
        "done_rate_28d", F.try_divide("done_28d", "activities_28d")
    )


def activity_cube(activities: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Build a cube of activity counts and exact distinct user and deal counts over month, type and done flag."""
    type_ids = activity_types.groupBy(
        F.col("activity_type_key").alias("activity_type_label")
    ).agg(F.min("activity_type_id").alias("activity_type_id"))
    joined_df = lookup_join(
        drop_null_rows(activities, "activity_timestamp"),
        type_ids,
        ["activity_type_label"],
    )
    encoded_df = joined_df.withColumns(
        {
            "month": F.unix_date(month_of("activity_timestamp")),
            "activity_type_id": null_to_zero("activity_type_id"),
        }
    )
    cube = build_distinct_count_cube(
        encoded_df,
        {"month": 26, "activity_type_id": 32, "is_done": 2},
        users="user_id",
        deals="deal_id",
    )
    return cube.withColumn("month", F.date_from_unix_date("month")).withColumnRenamed(
        "rows", "activities"
    )


def activity_counts_by_stage(activities: DataFrame, log: DealLog) -> DataFrame:
    """Count activities by type and by their deal's status and stage as of the due time."""
    projected_df = activities.select(
        "deal_id", "user_id", "activity_type_label", "is_done", "activity_timestamp"
    )
    group_keys = ("status", "stage_id", "activity_type_label")
    counts = {
        "activities": F.count("*"),
        "done_activities": F.sum("is_done"),
        "by_owner": F.count_if(F.col("user_id") == F.col("owner_id")),
    }
    return (
        with_deal_state(projected_df, log, "activity_timestamp")
        .fillna({"status": "no_version", "stage_id": 0, "activity_type_label": ""})
        .groupBy("deal_id", *group_keys)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .groupBy(*group_keys)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.count("deal_id").alias("deals"),
        )
    )


def overdue_backlog(activities: DataFrame, log: DealLog, now: datetime) -> DataFrame:
    """Count each user's incomplete activities due before ``now``: in total, by age bucket and on open deals."""
    incomplete_df = activities.where(F.col("is_done") == 0).select(
        "user_id", "deal_id", "activity_timestamp"
    )
    overdue_df = drop_null_rows(incomplete_df, "user_id", "activity_timestamp").where(
        F.col("activity_timestamp") < timestamp_literal(now)
    )
    open_deals = (
        state_at(log, now).where(F.col("status") == "open").select("deal_id", "status")
    )
    age = days_between("activity_timestamp", timestamp_literal(now))
    return (
        salted_join(
            overdue_df, open_deals, ["deal_id"], hot=HotKeys(["deal_id"], incomplete_df)
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("overdue"),
            F.count_if(age <= 7).alias("up_to_7_days"),
            F.count_if(age.between(8, 30)).alias("up_to_30_days"),
            F.count_if(age > 30).alias("over_30_days"),
            F.min("activity_timestamp").alias("oldest_due_at"),
            F.count("status").alias("on_open_deals"),
        )
    )
