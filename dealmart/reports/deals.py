"""Deal-level reports: stale deals, cohorts, time to close and sales effort."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.calendar import (
    day_of,
    days_between,
    timestamp_literal,
    month_of,
    seconds_between,
)
from dealmart.functions.columns import null_to_zero, sum_where
from dealmart.models.deal_log import DealLog
from dealmart.models.deal_state import state_at
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.joins import salted_join
from dealmart.operators.ordering import build_cumulative_distribution, quantile
from dealmart.sources.scratch import materialize


def stale_deals(
    log: DealLog, activities: DataFrame, now: datetime, max_idle_days: int
) -> DataFrame:
    """Return deals open as of ``now`` with no change or completed activity for more than ``max_idle_days``."""
    due_at = F.col("activity_timestamp")
    is_done = F.col("is_done") == 1
    now_time = timestamp_literal(now)
    activity_summary = activities.groupBy("deal_id").agg(
        F.max(F.when(is_done & (due_at <= now_time), due_at)).alias("last_done_at"),
        F.min(F.when(~is_done & (due_at > now_time), due_at)).alias("next_due_at"),
    )
    open_deals = (
        state_at(log, now)
        .where(F.col("status") == "open")
        .withColumnRenamed("valid_from", "last_change_at")
    )
    idle_days = days_between(
        F.greatest("last_change_at", "last_done_at"), now_time
    ).alias("idle_days")
    return (
        open_deals.join(activity_summary, "deal_id", "left")
        .select(
            "deal_id",
            "stage_id",
            "owner_id",
            "last_change_at",
            "last_done_at",
            "next_due_at",
            idle_days,
        )
        .where(F.col("idle_days") > max_idle_days)
    )


def cohort_outcomes(outcomes: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Count the deals won or lost within each horizon (in days), per creation-month cohort."""
    days_to_close = days_between("created_at", "closed_at").alias("days")
    cohort_counts = (
        outcomes.where(F.isnotnull("created_at"))
        .groupBy(month_of("created_at").alias("cohort_month"), "status", days_to_close)
        .agg(F.count("*").alias("deals"))
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
    )
    within_horizon = F.col("days") <= F.col("horizon_days")
    won, lost = (
        sum_where(within_horizon & (F.col("status") == status), "deals")
        for status in ("won", "lost")
    )
    return cohort_counts.groupBy("cohort_month", "horizon_days").agg(
        F.sum("deals").alias("cohort_deals"),
        won.alias("won"),
        lost.alias("lost"),
        (F.sum("deals") - won - lost).alias("not_closed"),
        (won / F.sum("deals")).alias("won_share"),
    )


def close_survival(outcomes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of deals still open after each number of days.

    Open deals are right-censored at the last change in the whole log. Deals are pre-aggregated by day,
    so the unpartitioned windows see only a few rows per calendar day regardless of the number of deals.
    """
    is_open = F.col("status") == "open"
    deal_counts = outcomes.groupBy(
        "status",
        days_between("first_change_at", "closed_at").alias("closed_after"),
        F.when(is_open, day_of("first_change_at")).alias("open_since"),
    ).agg(F.count("*").alias("deals"), F.max("last_change_at").alias("last_change_at"))
    observed_days = days_between(
        "open_since", F.max("last_change_at").over(Window.partitionBy())
    )
    status_by_outcome = {"won": "won", "lost": "lost", "censored": "open"}
    durations = (
        deal_counts.withColumn("days", F.coalesce("closed_after", observed_days))
        .groupBy("days")
        .agg(
            *[
                sum_where(F.col("status") == status, "deals").alias(name)
                for name, status in status_by_outcome.items()
            ]
        )
    )
    closed = F.col("won") + F.col("lost")
    at_risk = F.sum(closed + F.col("censored")).over(Window.orderBy(F.desc("days")))
    survival_rate = F.product(1 - closed / F.col("at_risk")).over(
        Window.orderBy("days")
    )
    return durations.select(
        "days", at_risk.alias("at_risk"), *status_by_outcome
    ).withColumn("still_open", survival_rate)


def effort_by_outcome(outcomes: DataFrame, activities: DataFrame) -> DataFrame:
    """Summarize completed activities during each deal's lifetime and time to first touch, by status and start month."""
    deals = materialize(
        outcomes.select("deal_id", "status", "first_change_at", "closed_at")
    )
    due_at = F.col("activity_timestamp")
    completed_df = activities.where(
        (F.col("is_done") == 1) & F.isnotnull("deal_id")
    ).select("deal_id", due_at)
    touch_stats = (
        salted_join(
            completed_df, deals, ["deal_id"], "inner", HotKeys(["deal_id"], activities)
        )
        .where(
            due_at.between(F.col("first_change_at"), F.coalesce("closed_at", due_at))
        )
        .groupBy("deal_id")
        .agg(
            F.count("*").alias("touches"),
            F.min(seconds_between("first_change_at", due_at)).alias("wait"),
        )
    )
    histogram = (
        deals.join(touch_stats, "deal_id", "left")
        .groupBy("status", month_of("first_change_at").alias("start_month"), "wait")
        .agg(
            F.count("*").alias("deals"), null_to_zero(F.sum("touches")).alias("touches")
        )
    )
    return (
        build_cumulative_distribution(
            histogram, ["status", "start_month"], "wait", "deals"
        )
        .groupBy("status", "start_month")
        .agg(
            F.sum("deals").alias("deals"),
            sum_where(F.isnotnull("wait"), "deals").alias("touched_deals"),
            F.sum("touches").alias("touches"),
            (F.sum("touches") / F.sum("deals")).alias("mean_touches"),
            quantile("wait", Fraction(1, 2)).alias("median_first_touch_seconds"),
        )
    )
