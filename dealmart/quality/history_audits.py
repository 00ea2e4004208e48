"""History audits: SCD2 interval integrity, change log anomalies and restatements from late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions.columns import any_of, is_distinct_from, flag, null_to_zero
from dealmart.models.deal_log import EVENT_COLUMNS, DealLog
from dealmart.models.deal_state import carried_status, old_and_new_differ, state_updates
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.point_in_time import forward_fill
from dealmart.operators.reshape import union_by_name
from dealmart.operators.timeline import (
    Timeline,
    lead_value,
    last_non_null,
    aggregate_over_key,
    lag_value,
)


def audit_scd2_intervals(versions: DataFrame, entity_key: str) -> DataFrame:
    """Return one row of integrity counts for an SCD2 dimension, without assuming its intervals are valid.

    An interval is broken unless it is open, has zero length or ends at the entity's next distinct ``valid_from``.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    descending_timeline = Timeline.of(
        versions.select(entity_key, start, end, "is_current"),
        [entity_key],
        [start.desc()],
    )
    is_new_start = is_distinct_from(start, "start_above")
    intervals = (
        descending_timeline.measure(
            start_above=lag_value(start), start_below=lead_value(start)
        )
        .measure(next_start=last_non_null(F.when(is_new_start, F.col("start_above"))))
        .rows()
    )
    entity_counts = intervals.groupBy(entity_key).agg(
        F.count("*").alias("versions"),
        F.count_if(F.col("is_current") == 1).alias("current_versions"),
        F.count_if(end == start).alias("zero_length_versions"),
        F.count_if(is_new_start & (F.col("start_below") == start)).alias("shared_keys"),
        F.count_if((end != start) & is_distinct_from(end, "next_start")).alias(
            "broken_intervals"
        ),
    )
    sum_columns = (
        "versions",
        "current_versions",
        "zero_length_versions",
        "shared_keys",
    )
    return entity_counts.agg(
        F.count("*").alias("entities"),
        *[null_to_zero(F.sum(name)).alias(name) for name in sum_columns],
        null_to_zero(F.max("versions")).alias("max_versions"),
        null_to_zero(F.sum("broken_intervals")).alias("broken_intervals"),
    )


def find_log_anomalies(log: DealLog) -> DataFrame:
    """Return one row per deal and violated consistency rule, with the violation count in ``findings``."""
    change_time = F.col("valid_from")
    # In version order, a field's values within the same second are adjacent and ascending.
    value_changed = any_of(
        F.col(name) != F.col(f"{name}_before") for name in EVENT_COLUMNS
    )
    conflict = F.when(
        (change_time == F.col("time_before")) & value_changed,
        F.struct(change_time, "field_key"),
    )
    changes = log.timeline().measure(
        first_created_at=aggregate_over_key(F.min, "add_time_event"),
        first_lost_at=aggregate_over_key(
            F.min, F.when(F.isnotnull("lost_reason_id_event"), change_time)
        ),
        time_before=lag_value(change_time),
        **{f"{name}_before": lag_value(name) for name in EVENT_COLUMNS},
    )
    # Two distinct counts would triple the rows, so pre-aggregate to the few distinct combinations first.
    deal_counts = (
        changes.rows()
        .groupBy("deal_id", "add_time_event", conflict.alias("conflict"))
        .agg(
            F.count_if(change_time < F.col("first_created_at")).alias("early"),
            F.count_if(
                F.isnotnull("stage_id_event") & (change_time > F.col("first_lost_at"))
            ).alias("after_loss"),
        )
        .groupBy("deal_id")
        .agg(
            F.count_distinct("add_time_event").alias("creations"),
            F.count_distinct("conflict").alias("same_second_conflict"),
            F.sum("early").alias("change_before_creation"),
            F.sum("after_loss").alias("stage_after_loss"),
        )
    )
    creation_count = F.col("creations")
    violations = deal_counts.withColumns(
        {
            "no_creation": flag(creation_count == 0),
            "conflicting_creation": F.when(creation_count > 1, creation_count),
        }
    )
    return (
        violations.drop("creations")
        .unpivot("deal_id", None, "rule", "findings")
        .where(F.col("findings") > 0)
    )


def find_restated_activities(
    reported_df: DataFrame, known_log: DealLog, late_log: DealLog
) -> DataFrame:
    """Return activities whose point-in-time deal version changes when ``late_log`` is added to ``known_log``."""
    activities = reported_df.select("activity_id", "deal_id", "activity_timestamp")
    updates = union_by_name(
        [
            known_log.events.select(
                "deal_id", "valid_from", *state_updates("new"), *state_updates("old")
            ),
            late_log.events.select("deal_id", "valid_from", *state_updates("new")),
        ]
    )
    hot_keys = HotKeys(["deal_id"], activities, known_log.deal_ids, late_log.deal_ids)
    comparison_df = forward_fill(
        activities, updates, "deal_id", "activity_timestamp", hot=hot_keys
    ).rows()
    comparison_df = comparison_df.withColumns(
        {
            f"{prefix}_status": carried_status(known_log, prefix)
            for prefix in ("old", "new")
        }
    )
    state_columns = ("valid_from", "stage_id", "owner_id", "status")
    return comparison_df.where(old_and_new_differ(*state_columns)).select(
        *activities.columns,
        *[f"{prefix}_{name}" for name in state_columns for prefix in ("old", "new")],
    )
