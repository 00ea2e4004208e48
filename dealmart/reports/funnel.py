"""Sales funnel reports: stage conversion, common stage paths and loss reasons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.calendar import day_of, days_between, month_of
from dealmart.functions.columns import null_to_zero, sum_where
from dealmart.models.deal_log import DealLog
from dealmart.models.deal_state import open_deal_movements
from dealmart.models.dimensions import stage_names
from dealmart.operators.joins import lookup_join
from dealmart.operators.ordering import top_n_per_group
from dealmart.operators.reshape import drop_null_rows


def monthly_funnel(
    log: DealLog, activities: DataFrame, stages: DataFrame, activity_types: DataFrame
) -> DataFrame:
    """Count distinct deals per month for each stage they were set to and each type of completed activity."""
    stage_kind = F.lit("stage").alias("step_kind")
    activity_kind = F.lit("activity").alias("step_kind")
    stage_steps = log.readable("stage_id_event").select(
        month_of("valid_from").alias("month"),
        stage_kind,
        F.col("stage_id_event").alias("step_id"),
        "deal_id",
    )
    type_lookup = activity_types.where(
        F.isnotnull("activity_type_id")
    ).withColumnsRenamed(
        {"activity_type_id": "step_id", "activity_type_key": "activity_type_label"}
    )
    completed = activities.where((F.col("is_done") == 1) & F.isnotnull("deal_id"))
    activity_steps = lookup_join(
        completed, type_lookup, ["activity_type_label"], "inner"
    ).select(
        month_of("activity_timestamp").alias("month"),
        activity_kind,
        "step_id",
        "deal_id",
    )
    steps = stage_steps.union(drop_null_rows(activity_steps, "month"))
    counts = steps.groupBy("month", "step_kind", "step_id").agg(
        F.count_distinct("deal_id").alias("deals")
    )
    type_names = type_lookup.groupBy(activity_kind, "step_id").agg(
        F.min("activity_name").alias("step_name")
    )
    step_names = type_names.union(
        stage_names(stages).select(stage_kind, "stage_id", "stage_name")
    )
    with_names = counts.join(step_names, ["step_kind", "step_id"], "left")
    return with_names.select("month", "step_kind", "step_id", "step_name", "deals")


def stage_visits(log: DealLog) -> DataFrame:
    """Return one row per deal and visited stage, with ``first_at``, ``last_at`` and the deal's final ``status``.

    The number of stages bounds each deal's aggregated rows, so window partitions stay small even for long logs.
    """
    visits = (
        log.readable("stage_id_event", "lost_reason_id_event")
        .groupBy("deal_id", F.col("stage_id_event").alias("stage_id"))
        .agg(
            F.min("valid_from").alias("first_at"),
            F.max("valid_from").alias("last_at"),
            F.max("lost_reason_id_event").alias("any_reason"),
        )
    )
    deal_window = Window.partitionBy("deal_id")
    final_stage = F.max(F.struct("last_at", "stage_id")).over(deal_window)["stage_id"]
    with_status = visits.withColumn(
        "status", log.status(final_stage, F.max("any_reason").over(deal_window))
    )
    return with_status.where(F.isnotnull("stage_id")).drop("any_reason")


def conversion_rates(visits: DataFrame) -> DataFrame:
    """Compute advance and win rates per stage, with counts of deals that entered, advanced, were won or were lost."""
    higher_stages = (
        Window.partitionBy("deal_id")
        .orderBy(F.desc("stage_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Versions within the same second are ordered by stage, so equal timestamps count as advancing.
    has_advanced = F.max("last_at").over(higher_stages) >= F.col("first_at")
    won_count = F.count_if(F.col("status") == "won")
    lost_count = F.count_if(F.col("status") == "lost")
    return (
        visits.withColumn("advanced", has_advanced)
        .groupBy("stage_id")
        .agg(
            F.count("*").alias("deals_entered"),
            F.count_if("advanced").alias("deals_advanced"),
            won_count.alias("deals_won"),
            lost_count.alias("deals_lost"),
            (F.count_if("advanced") / F.count("*")).alias("advance_rate"),
            F.try_divide(won_count, won_count + lost_count).alias("win_rate"),
        )
    )


def top_paths(visits: DataFrame, limit: int) -> DataFrame:
    """Return the most common stage paths for each status, with stages ordered by first visit."""
    ordered_stages = F.sort_array(F.collect_list(F.struct("first_at", "stage_id")))[
        "stage_id"
    ]
    paths = visits.groupBy("deal_id", "status").agg(
        F.array_join(ordered_stages.cast("array<string>"), ">").alias("path")
    )
    # The grouping sets add a subtotal row per status. It has a null path and ranks ahead of that status's paths.
    counts = paths.groupingSets([["status", "path"], ["status"]], "status", "path").agg(
        F.count("*").alias("deals")
    )
    top_counts = top_n_per_group(
        counts, ["status"], [F.desc("deals"), "path"], limit + 1
    )
    share = F.col("deals") / F.max("deals").over(Window.partitionBy("status"))
    ranked = top_counts.select(
        "status",
        (F.col("rank") - 1).alias("rank"),
        "path",
        "deals",
        share.alias("share"),
    )
    return ranked.where(F.isnotnull("path"))


def loss_rollup(summaries: DataFrame, lost_reasons: DataFrame) -> DataFrame:
    """Roll up lost deals by reason category, reason and closing stage, with subtotals at each level."""
    categories = lost_reasons.groupBy("reason_id").agg(
        F.min("reason_category").alias("reason_category")
    )
    lost_deals = summaries.where(F.col("status") == "lost").select(
        F.col("lost_reason_id").alias("reason_id"),
        null_to_zero("closing_stage_id").alias("stage_id"),
        days_between("created_at", "closed_at").alias("days"),
    )
    loss_totals = lost_deals.groupBy("reason_id", "stage_id").agg(
        F.count("*").alias("deals"),
        F.count("days").alias("dated_deals"),
        F.sum("days").alias("days"),
    )
    levels = ("reason_category", "reason_id", "stage_id")
    rollup = (
        lookup_join(loss_totals, categories, ["reason_id"])
        .fillna({"reason_category": "Unknown"})
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("deals").alias("deals"),
            F.try_divide(F.sum("days"), F.sum("dated_deals")).alias("mean_days"),
        )
    )
    share = F.col("deals") / F.sum("deals").over(Window.partitionBy("level"))
    return rollup.select("level", *levels, "deals", share.alias("share"), "mean_days")


def daily_open_deal_counts(log: DealLog, first_day: date, last_day: date) -> DataFrame:
    """Return the end-of-day open deal count, unowned deal count and mean deal age for each stage.

    Uses running totals of the net change per stage and day to avoid generating a row per deal per day.
    """
    sign = F.col("sign")
    created_day = F.unix_date(day_of("created_at"))
    deltas = (
        open_deal_movements(log, "stage_id", "owner_id", "created_at")
        .groupBy(
            F.greatest(day_of("valid_from"), F.lit(first_day)).alias("day"),
            null_to_zero("stage_id").alias("stage_id"),
        )
        .agg(
            F.sum(sign).alias("open_deals"),
            sum_where(F.isnull("owner_id"), sign).alias("unowned_deals"),
            sum_where(created_day.isNotNull(), sign).alias("dated_deals"),
            null_to_zero(F.sum(sign * created_day)).alias("creation_days"),
        )
        .where(F.col("day") <= last_day)
    )
    window = Window.partitionBy("stage_id").orderBy("day")
    running_totals = deltas.withColumns(
        {
            name: F.sum(name).over(window)
            for name in deltas.columns
            if name not in ("day", "stage_id")
        }
    )
    unchanged_until = F.coalesce(
        F.date_sub(F.lead("day").over(window), 1), F.lit(last_day)
    )
    daily_totals = (
        running_totals.withColumn("until", unchanged_until)
        .where(F.col("open_deals") > 0)
        .withColumn("day", F.explode(F.sequence("day", "until")))
    )
    total_age = F.unix_date("day") * F.col("dated_deals") - F.col("creation_days")
    mean_age = F.try_divide(total_age, "dated_deals").alias("mean_age_days")
    return daily_totals.select(
        "day", "stage_id", "open_deals", "unowned_deals", mean_age
    )
