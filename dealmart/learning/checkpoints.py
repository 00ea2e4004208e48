"""Point-in-time features for each deal at a fixed age, with outcome labels."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions.calendar import (
    days_between,
    timestamp_literal,
    seconds_between,
    span,
)
from dealmart.functions.columns import is_distinct_from
from dealmart.models.deal_log import DealLog
from dealmart.models.deal_state import deal_transitions
from dealmart.operators.joins import salted_join
from dealmart.operators.timeline import aggregate_over_key
from dealmart.sources.scratch import materialize

CHECKPOINT_AGE = timedelta(days=21)


def deal_checkpoints(
    log: DealLog,
    activities: DataFrame,
    training_cutoff: datetime,
    age: timedelta = CHECKPOINT_AGE,
) -> DataFrame:
    """Materialize one row per deal still open ``age`` after its first change. ``log`` must include custom fields.

    Deals that started before ``training_cutoff`` are training examples (``is_example``). They use no data after the
    cutoff, even for the ``status`` and ``days_to_close`` labels. All other columns use no data after ``checkpoint_at``.
    """
    deals = materialize(_checkpoints_from_changes(log, training_cutoff, age))
    due_by_checkpoint = F.col("activity_timestamp") <= F.col("checkpoint_at")
    scheduled_activities = activities.select("deal_id", "is_done", "activity_timestamp")
    activity_counts = (
        salted_join(
            scheduled_activities,
            deals.select("deal_id", "checkpoint_at"),
            ["deal_id"],
            "inner",
        )
        .groupBy("deal_id")
        .agg(
            F.count_if(due_by_checkpoint & (F.col("is_done") == 1)).alias(
                "done_activities"
            ),
            F.count_if(due_by_checkpoint & (F.col("is_done") == 0)).alias(
                "missed_activities"
            ),
        )
    )
    return materialize(
        deals.join(activity_counts, "deal_id", "left").fillna(
            0, ["done_activities", "missed_activities"]
        )
    )


def _checkpoints_from_changes(
    log: DealLog, training_cutoff: datetime, age: timedelta
) -> DataFrame:
    valid_from = F.col("valid_from")
    first_change_at = F.col("first_change_at")
    version_no = F.col("version_no")
    changes = (
        deal_transitions(log)
        .measure(first_change_at=aggregate_over_key(F.min, valid_from))
        .rows()
        .withColumns(
            {
                "checkpoint_at": first_change_at + span(age),
                "is_example": first_change_at < timestamp_literal(training_cutoff),
            }
        )
        .where(~F.col("is_example") | (valid_from < timestamp_literal(training_cutoff)))
    )
    known_at_checkpoint = valid_from <= F.col("checkpoint_at")
    stage_set_at = F.max(
        F.when(known_at_checkpoint & F.isnotnull("stage_id_event"), valid_from)
    )
    closed_at = F.max(F.when(is_distinct_from("status", "previous_status"), valid_from))
    status = F.max_by("status", version_no)
    deals = changes.groupBy("deal_id", "checkpoint_at", "is_example").agg(
        status.alias("status"),
        F.when(status != "open", days_between("checkpoint_at", closed_at)).alias(
            "days_to_close"
        ),
        F.max_by("status", F.when(known_at_checkpoint, version_no)).alias(
            "status_then"
        ),
        *[
            F.max_by(name, F.when(known_at_checkpoint, version_no)).alias(name)
            for name in ("stage_id", "amount", "channel")
        ],
        F.count_if(known_at_checkpoint & F.isnotnull("stage_id_event")).alias(
            "stage_events"
        ),
        F.count_if(known_at_checkpoint & F.isnotnull("user_id_event")).alias(
            "owner_events"
        ),
        seconds_between(
            F.coalesce(stage_set_at, F.min(valid_from)), "checkpoint_at"
        ).alias("seconds_unmoved"),
    )
    progress = F.when(
        F.col("stage_id").between(1, log.won_stage), F.col("stage_id") / log.won_stage
    )
    return (
        deals.where(F.col("status_then") == "open")
        .withColumn("progress", progress)
        .drop("status_then")
    )
