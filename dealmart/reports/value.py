"""Deal value reports. These require a deal log that includes custom fields.

A deal's amount is its latest parseable ``deal_value``. Amounts are summed exactly and reported as doubles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.calendar import timestamp_literal, month_of
from dealmart.functions.columns import is_distinct_from, null_to_zero, sum_where
from dealmart.models.change_log import channel_labels
from dealmart.models.deal_log import DealLog
from dealmart.models.deal_state import deal_transitions, latest_state, latest_event
from dealmart.operators.joins import lookup_join


def value_changes(log: DealLog, old_at: datetime, new_at: datetime) -> DataFrame:
    """Return deals whose amount differs between two timestamps, with that interval's edit count and last edit time."""
    is_old = F.col("valid_from") <= timestamp_literal(old_at)
    return (
        log.where(F.col("valid_from") <= timestamp_literal(new_at))
        .readable("amount_event")
        .groupBy("deal_id")
        .agg(
            latest_event("amount_event", is_old)["value"].alias("old_amount"),
            latest_event("amount_event")["value"].alias("new_amount"),
            F.count_if(~is_old).alias("edits"),
            F.max("valid_from").alias("last_edit_at"),
        )
        .where(is_distinct_from("old_amount", "new_amount"))
    )


def monthly_waterfall(log: DealLog) -> DataFrame:
    """Return the opening balance, flows and closing balance of open deal value for each month with changes.

    Inflows occur when an open deal is first priced, its amount is raised, or a won deal is reopened.
    Outflows occur when an open deal's amount is lowered or the deal is won or lost.
    """
    was_open = F.col("previous_status") == "open"
    is_open = F.col("status") == "open"
    delta = null_to_zero(F.when(is_open, _to_decimal("amount"))) - null_to_zero(
        F.when(was_open, _to_decimal("previous_amount"))
    )
    flow_type = (
        F.when(~is_open, F.col("status"))
        .when(~was_open, "reopened")
        .when(F.isnull("previous_amount"), "priced")
        .when(delta > 0, "raised")
        .otherwise("lowered")
    )
    flow_signs = {
        "priced": 1,
        "raised": 1,
        "reopened": 1,
        "lowered": -1,
        "won": -1,
        "lost": -1,
    }
    monthly_flows = (
        deal_transitions(log.tracking("amount"))
        .rows()
        .select(
            month_of("valid_from").alias("month"),
            flow_type.alias("flow"),
            delta.alias("gain"),
        )
        .where(F.col("gain") != 0)
        .groupBy("month")
        .agg(
            F.sum("gain").alias("net"),
            *[
                (sum_where(F.col("flow") == name, "gain") * sign).alias(name)
                for name, sign in flow_signs.items()
            ],
        )
    )
    closing = F.sum("net").over(Window.orderBy("month"))
    amounts = {
        "opening": closing - F.col("net"),
        **{name: F.col(name) for name in flow_signs},
        "closing": closing,
    }
    return monthly_flows.select(
        "month",
        *[
            amount.cast("double").alias(f"{name}_value")
            for name, amount in amounts.items()
        ],
    )


def expected_value(log: DealLog, stage_probabilities: DataFrame) -> DataFrame:
    """Sum open deal value per owner (null if unowned), both unweighted and weighted by ``win_probability``."""
    open_deals = latest_state(log).where(F.col("status") == "open")
    stage_totals = open_deals.groupBy("owner_id", "stage_id").agg(
        F.count("*").alias("deals"),
        F.count("amount").alias("priced"),
        F.sum(_to_decimal("amount")).alias("value"),
    )
    return (
        lookup_join(
            stage_totals,
            stage_probabilities.select("stage_id", "win_probability"),
            ["stage_id"],
        )
        .groupBy("owner_id")
        .agg(
            F.sum("deals").alias("open_deals"),
            F.sum("priced").alias("priced_deals"),
            null_to_zero(F.sum("value").cast("double")).alias("open_value"),
            null_to_zero(F.sum(F.col("value") * F.col("win_probability"))).alias(
                "expected_value"
            ),
        )
    )


def channel_results(log: DealLog, stg_fields: DataFrame) -> DataFrame:
    """Return deal counts, win rate and won value, grouped by each deal's latest channel (null if unset)."""
    is_won = F.col("status") == "won"
    won_count = F.count_if(is_won)
    lost_count = F.count_if(F.col("status") == "lost")
    channel_stats = (
        latest_state(log)
        .groupBy("channel")
        .agg(
            F.count("*").alias("deals"),
            won_count.alias("won_deals"),
            lost_count.alias("lost_deals"),
            F.try_divide(won_count, won_count + lost_count).alias("win_rate"),
            sum_where(is_won, _to_decimal("amount")).cast("double").alias("won_value"),
        )
    )
    with_labels = channel_stats.join(channel_labels(stg_fields), "channel", "left")
    return with_labels.select("channel", "channel_label", *channel_stats.columns[1:])


def _to_decimal(column_name: str) -> Column:
    """Cast a column to decimal, because summing 64-bit amounts can overflow a bigint."""
    return F.col(column_name).cast("decimal(20, 0)")
