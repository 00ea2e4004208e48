"""Reports on salespeople: results, workload, handoffs and duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.calendar import month_of, seconds_between
from dealmart.functions.columns import null_to_zero
from dealmart.functions.text import empty_to_null
from dealmart.models.deal_log import DealLog
from dealmart.models.deal_state import open_deal_movements, transitions_with_outcome
from dealmart.operators.graph import connected_components, page_rank
from dealmart.operators.joins import salted_join
from dealmart.operators.ordering import top_n_per_group
from dealmart.operators.timeline import Timeline, aggregate_over_key, running_sum
from dealmart.sources.scratch import materialize

_STATUSES = ("open", "won", "lost")


def scorecard(
    users: DataFrame, activities: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Summarize assigned activities and outcomes of currently owned deals per user, including users with neither."""
    activity_counts = (
        activities.groupBy("user_id", "deal_id")
        .agg(F.count("*").alias("rows"), F.sum("is_done").alias("done"))
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("done").alias("done"),
            F.count("deal_id").alias("deals"),
        )
    )
    outcome_counts = outcomes.groupBy(F.col("owner_id").alias("user_id")).agg(
        *[F.count_if(F.col("status") == status).alias(status) for status in _STATUSES]
    )
    current_users = users.where(F.col("is_current") == 1)
    return (
        current_users.join(activity_counts, "user_id", "left")
        .join(outcome_counts, "user_id", "left")
        .select(
            "user_id",
            "user_name",
            "email",
            null_to_zero("rows").alias("activities"),
            null_to_zero("done").alias("done_activities"),
            F.try_divide("done", "rows").alias("done_rate"),
            null_to_zero("deals").alias("deals_touched"),
            *[null_to_zero(status).alias(f"{status}_deals") for status in _STATUSES],
            F.try_divide("won", F.col("won") + F.col("lost")).alias("win_rate"),
        )
    )


def monthly_leaderboard(
    summaries: DataFrame, users: DataFrame, limit: int
) -> DataFrame:
    """Return each month's top owners by deals won, attributing each win to the deal's owner at close."""
    wins = (
        summaries.where((F.col("status") == "won") & F.isnotnull("closing_owner_id"))
        .groupBy(
            month_of("closed_at").alias("month"),
            F.col("closing_owner_id").alias("owner_id"),
        )
        .agg(F.count("*").alias("won_deals"))
    )
    previous_month = (
        Window.partitionBy("owner_id")
        .orderBy(F.year("month") * 12 + F.month("month"))
        .rangeBetween(-1, -1)
    )
    wins = wins.withColumn(
        "previous_won_deals", null_to_zero(F.sum("won_deals").over(previous_month))
    )
    top_owners = top_n_per_group(
        wins, ["month"], [F.desc("won_deals"), "owner_id"], limit
    )
    owner_names = (
        users.where(F.col("is_current") == 1)
        .select("user_id", "user_name")
        .toDF("owner_id", "owner_name")
    )
    with_names = top_owners.join(owner_names, "owner_id", "left")
    return with_names.select(
        "month", "rank", "owner_id", "owner_name", "won_deals", "previous_won_deals"
    )


def handoffs(log: DealLog) -> DataFrame:
    """Count deal handoffs and the outcomes of those deals for each (previous owner, new owner) pair."""
    owner_pair = (
        F.col("previous_owner_id").alias("from_owner_id"),
        F.col("owner_id").alias("to_owner_id"),
    )
    return (
        transitions_with_outcome(log.tracking("owner_id"))
        .where(F.col("previous_owner_id") != F.col("owner_id"))
        .groupBy("deal_id", "outcome", *owner_pair)
        .agg(F.count("*").alias("handoffs"), F.max("valid_from").alias("last_at"))
        .groupBy("from_owner_id", "to_owner_id")
        .agg(
            F.sum("handoffs").alias("handoffs"),
            F.count("*").alias("deals"),
            F.count_if(F.col("outcome") == "won").alias("won_deals"),
            F.count_if(F.col("outcome") == "lost").alias("lost_deals"),
            F.max("last_at").alias("last_handoff_at"),
        )
    )


def handoff_page_rank(handoff_counts: DataFrame) -> DataFrame:
    """Compute each owner's PageRank in the ``handoffs`` graph, with edges weighted by handoff count."""
    edges = handoff_counts.select("from_owner_id", "to_owner_id", "handoffs").toDF(
        "source", "target", "weight"
    )
    return page_rank(edges).withColumnRenamed("node", "owner_id")


def peak_workload(log: DealLog) -> DataFrame:
    """Return each owner's peak count of concurrent open deals, when it was first reached, and the current count."""
    movements = open_deal_movements(log.tracking("owner_id"), "owner_id").where(
        F.isnotnull("owner_id")
    )
    # Net the changes per second first, so deals released and assigned in the same second do not count as concurrent.
    deltas = materialize(
        movements.groupBy("owner_id", "valid_from").agg(F.sum("sign").alias("gained"))
    )
    workloads = (
        Timeline.of(deltas, ["owner_id"], ["valid_from"])
        .measure(load=running_sum("gained"))
        .rows()
    )
    owner_stats = workloads.groupBy("owner_id").agg(
        F.max("load").alias("peak_deals"),
        F.min(F.struct(-F.col("load"), "valid_from"))["valid_from"].alias("peak_at"),
        F.sum("gained").alias("current_deals"),
    )
    return owner_stats.where(F.col("peak_deals") > 0)


def win_credit(log: DealLog) -> DataFrame:
    """Attribute won deals to owners in proportion to how long they owned each deal while it was open."""
    is_open_and_owned = (F.col("status") == "open") & F.isnotnull("owner_id")
    held_seconds = F.when(is_open_and_owned, seconds_between("valid_from", "valid_to"))
    owner_seconds = F.col("own_seconds")
    deal_seconds = F.col("deal_seconds")
    return (
        transitions_with_outcome(
            log.tracking("owner_id"),
            deal_seconds=aggregate_over_key(F.sum, held_seconds),
        )
        .where((F.col("outcome") == "won") & (held_seconds > 0))
        .groupBy("deal_id", "owner_id", "deal_seconds")
        .agg(F.sum(held_seconds).alias("own_seconds"))
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("deals"),
            F.count_if(owner_seconds == deal_seconds).alias("sole_deals"),
            F.sum(owner_seconds).alias("held_seconds"),
            F.sum(owner_seconds / deal_seconds).alias("credit"),
        )
    )


def identity_clusters(stg_users: DataFrame) -> DataFrame:
    """Cluster user ids that are linked, directly or transitively, by any email they have ever shared.

    Each id is linked only to the smallest id with the same email, so a shared mailbox adds one edge per user.
    """
    user_emails = materialize(
        stg_users.select("user_id", empty_to_null("email").alias("email")).distinct()
    )
    by_email = Timeline.of(
        user_emails.where(F.isnotnull("email")), ["email"], ["user_id"]
    )
    edges = materialize(
        by_email.measure(first_user_id=aggregate_over_key(F.min, "user_id"))
        .rows()
        .drop("email")
    )
    # Count each email only under its smallest user id to avoid double counting.
    email_counts = (
        edges.where(F.col("user_id") == F.col("first_user_id"))
        .groupBy("user_id")
        .count()
    )
    members = materialize(
        user_emails.select("user_id")
        .distinct()
        .join(email_counts, "user_id", "left")
        .join(connected_components(edges), F.col("user_id") == F.col("node"), "left")
        .select(
            "user_id",
            F.coalesce("component", "user_id").alias("cluster_id"),
            null_to_zero("count").alias("emails"),
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_users"), F.sum("emails").alias("cluster_emails")
    )
    with_sizes = salted_join(members, cluster_sizes, ["cluster_id"])
    return with_sizes.select("user_id", "cluster_id", "cluster_users", "cluster_emails")
