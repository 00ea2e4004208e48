"""Reconstruct full deal state from a change log that records one field per event.

Null or unparseable values never clear a field, and ids are not required to exist in lookup tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.functions.calendar import days_between, timestamp_literal, seconds_between
from dealmart.functions.columns import any_of, is_distinct_from, flag
from dealmart.models.deal_log import STATE_EVENTS, DealLog
from dealmart.models.dimensions import stage_names
from dealmart.models.user_profiles import build_profile_intervals
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.joins import lookup_join
from dealmart.operators.point_in_time import forward_fill, point_in_time_join
from dealmart.operators.timeline import (
    WindowMeasure,
    Timeline,
    lead_value,
    latest_before,
    aggregate_over_key,
    position,
    running_count,
)

OUTCOME_COLUMNS = (
    "deal_id",
    *STATE_EVENTS,
    "status",
    "first_change_at",
    "last_change_at",
    "closed_at",
    "age_days",
    "stage_events",
    "owner_events",
)


def deal_transitions(log: DealLog) -> Timeline:
    """Return each change with its ``version_no``, ``valid_to`` and the deal state before and after it.

    The ``previous_`` columns hold the prior state and are all null for a deal's first version.
    """
    previous_state = {
        f"previous_{name}": latest_before(event_col)
        for name, event_col in log.state_events.items()
    }
    versions = log.timeline().measure(
        version_no=position(), valid_to=lead_value("valid_from"), **previous_state
    )
    new_state = {
        name: F.coalesce(event_col, f"previous_{name}")
        for name, event_col in log.state_events.items()
    }
    previous_status = F.when(
        F.col("version_no") > 1,
        log.status("previous_stage_id", "previous_lost_reason_id"),
    )
    return versions.with_columns(**new_state).with_columns(
        status=log.status(), previous_status=previous_status
    )


def transitions_with_outcome(log: DealLog, **measures: WindowMeasure) -> DataFrame:
    """Return ``deal_transitions`` with each deal's final status as ``outcome``, plus any extra ``measures``."""
    final_stage = aggregate_over_key(
        F.max, F.when(F.isnull("valid_to"), F.col("stage_id"))
    )
    versions = deal_transitions(log).measure(
        final_stage_id=final_stage,
        any_reason_id=aggregate_over_key(F.max, "lost_reason_id"),
        **measures,
    )
    return versions.rows().withColumn(
        "outcome", log.status("final_stage_id", "any_reason_id")
    )


def deal_state_history(log: DealLog) -> DataFrame:
    """Return the deal history with creation time, stage, owner, lost reason and status on every version."""
    is_current = flag(F.isnull("valid_to")).alias("is_current")
    return (
        deal_transitions(log)
        .rows()
        .select(
            "deal_id",
            "version_no",
            "valid_from",
            "valid_to",
            is_current,
            *STATE_EVENTS,
            "status",
        )
    )


def open_deal_movements(log: DealLog, *state_cols: str) -> DataFrame:
    """Return deltas to the open deal count as ``valid_from``, the ``state_cols`` and a ``sign``.

    A change emits -1 for the previous state and +1 for the new state, each only if the deal is open in
    that state. The cumulative sum of ``sign`` gives the open deal count at any point in time.
    """
    state_changed = any_of(
        is_distinct_from(name, f"previous_{name}") for name in (*state_cols, "status")
    )
    delta_structs = [
        F.struct(
            F.lit(sign).alias("sign"),
            *[F.col(prefix + name).alias(name) for name in (*state_cols, "status")],
        )
        for sign, prefix in ((-1, "previous_"), (1, ""))
    ]
    changes = deal_transitions(log).rows().where(state_changed)
    deltas = changes.select("valid_from", F.inline(F.array(*delta_structs)))
    return deltas.where(F.col("status") == "open").drop("status")


def deal_owner_timeline(log: DealLog, users: DataFrame) -> DataFrame:
    """Join each deal version to the owner's profile valid at that time."""
    versions = (
        deal_transitions(log)
        .rows()
        .select("deal_id", "version_no", "valid_from", "stage_id", "owner_id")
    )
    profiles = build_profile_intervals(
        users,
        "owner_id",
        owner_name="user_name",
        owner_email="email",
        owner_valid_from="valid_from",
    )
    return point_in_time_join(
        versions, profiles, "owner_id", "valid_from", costly_facts=True
    )


def deal_summaries(log: DealLog) -> DataFrame:
    """Return one row per deal with ``OUTCOME_COLUMNS`` and its stage and owner at closing.

    For a won or lost deal, the closing event is its last status change.
    """
    status_change_version = F.when(
        is_distinct_from("status", "previous_status"), F.col("version_no")
    )
    closing_cols = {
        "closed_at": "valid_from",
        "closing_stage_id": "stage_id",
        "closing_owner_id": "owner_id",
    }
    deals = (
        deal_transitions(log)
        .rows()
        .groupBy("deal_id")
        .agg(
            *[F.max_by(name, "version_no").alias(name) for name in STATE_EVENTS],
            *[
                F.max_by(source, status_change_version).alias(name)
                for name, source in closing_cols.items()
            ],
            F.min("valid_from").alias("first_change_at"),
            F.max("valid_from").alias("last_change_at"),
            F.count("stage_id_event").alias("stage_events"),
            F.count("user_id_event").alias("owner_events"),
        )
        .withColumns(
            {
                "status": log.status(),
                "age_days": days_between("created_at", "last_change_at"),
            }
        )
    )
    return deals.withColumns(
        {name: F.when(F.col("status") != "open", F.col(name)) for name in closing_cols}
    )


def deal_outcomes(log: DealLog) -> DataFrame:
    """Return one row per deal with its latest state, age, and stage and owner event counts."""
    return deal_summaries(log).select(*OUTCOME_COLUMNS)


def deal_stage_stays(log: DealLog) -> DataFrame:
    """Return each contiguous interval that an open deal spent in one stage, and how it ended."""
    stage = F.col("stage_id_event")
    # Only a stage change or the first loss ends an interval; events after that loss never start a new one.
    transitions = (
        log.timeline("stage_id_event", "lost_reason_id_event")
        .measure(
            stage_before=latest_before(stage),
            reason_before=latest_before("lost_reason_id_event"),
        )
        .where(
            F.isnull("reason_before")
            & (stage.isNull() | is_distinct_from(stage, "stage_before"))
        )
        .with_columns(stage_id=F.when(stage != log.won_stage, stage))
        .measure(
            stay_no=running_count("stage_id"),
            left_at=lead_value("valid_from"),
            next_stage_id=lead_value(stage),
        )
    )
    end_reason = (
        F.when(F.isnull("left_at"), "ongoing")
        .when(F.isnull("next_stage_id"), "lost")
        .when(F.col("next_stage_id") == log.won_stage, "won")
        .otherwise("moved")
    )
    stage_intervals = transitions.rows().where(F.isnotnull("stage_id"))
    return stage_intervals.select(
        "deal_id",
        "stay_no",
        "stage_id",
        F.col("valid_from").alias("entered_at"),
        "left_at",
        seconds_between("valid_from", "left_at").alias("seconds"),
        end_reason.alias("ending"),
        "next_stage_id",
    )


def latest_event(event_col: str, condition: Column | None = None) -> Column:
    """Aggregate an event column to a struct of its latest non-null ``value`` and timestamp ``at``.

    Timestamp ties resolve to the greatest value, matching version order. Results can be merged with ``F.max``.
    """
    is_eligible = (
        F.isnotnull(event_col)
        if condition is None
        else F.isnotnull(event_col) & condition
    )
    return F.max(
        F.when(
            is_eligible,
            F.struct(F.col("valid_from").alias("at"), F.col(event_col).alias("value")),
        )
    )


def latest_state(log: DealLog) -> DataFrame:
    """Return each deal's latest state without sorting the log. ``valid_from`` is the time of its last change."""
    state_aggs = [
        latest_event(event_col)["value"].alias(name)
        for name, event_col in log.state_events.items()
    ]
    deals = log.events.groupBy("deal_id").agg(
        F.max("valid_from").alias("valid_from"), *state_aggs
    )
    return deals.withColumn("status", log.status())


def state_at(log: DealLog, as_of: datetime) -> DataFrame:
    """Return the ``latest_state`` from changes up to and including ``as_of``."""
    return latest_state(log.where(F.col("valid_from") <= timestamp_literal(as_of)))


def deal_snapshot(log: DealLog, stages: DataFrame, as_of: datetime) -> DataFrame:
    """Return each deal's state, stage name and age at ``as_of``."""
    return lookup_join(state_at(log, as_of), stage_names(stages), ["stage_id"]).select(
        "deal_id",
        "valid_from",
        "created_at",
        "stage_id",
        "stage_name",
        "owner_id",
        "lost_reason_id",
        "status",
        days_between("created_at", timestamp_literal(as_of)).alias("age_days"),
    )


def deal_snapshot_diff(log: DealLog, old_at: datetime, new_at: datetime) -> DataFrame:
    """Return deals that are new at ``new_at`` or whose stage, owner or status differs from that at ``old_at``."""
    in_old_snapshot = F.col("valid_from") <= timestamp_literal(old_at)
    state_aggs = [
        latest_event(STATE_EVENTS[name], condition)["value"].alias(f"{prefix}_{name}")
        for prefix, condition in (("old", in_old_snapshot), ("new", None))
        for name in ("stage_id", "owner_id", "lost_reason_id")
    ]
    changes = log.events.where(F.col("valid_from") <= timestamp_literal(new_at))
    deals = changes.groupBy("deal_id").agg(
        F.max(in_old_snapshot).alias("existed"), *state_aggs
    )
    comparison = deals.select(
        "deal_id",
        F.when(F.col("existed"), "changed").otherwise("new").alias("change_kind"),
        "old_stage_id",
        "new_stage_id",
        "old_owner_id",
        "new_owner_id",
        F.when(
            F.col("existed"), log.status("old_stage_id", "old_lost_reason_id")
        ).alias("old_status"),
        log.status("new_stage_id", "new_lost_reason_id").alias("new_status"),
    )
    return comparison.where(old_and_new_differ("stage_id", "owner_id", "status"))


def old_and_new_differ(*names: str) -> Column:
    """Return whether any ``old_<name>`` column differs from its ``new_<name>`` column."""
    return any_of(is_distinct_from(f"old_{name}", f"new_{name}") for name in names)


def with_deal_state(facts: DataFrame, log: DealLog, timestamp_col: str) -> DataFrame:
    """Add the ``stage_id``, ``owner_id`` and ``status`` of each fact's deal as of ``timestamp_col``.

    All three are null if the deal had no version at that time.
    """
    updates = log.events.select("deal_id", "valid_from", *state_updates("deal"))
    filled = forward_fill(
        facts,
        updates,
        "deal_id",
        timestamp_col,
        hot=HotKeys(["deal_id"], facts, log.deal_ids),
    ).rows()
    return filled.select(
        *facts.columns,
        F.col("deal_stage_id").alias("stage_id"),
        F.col("deal_owner_id").alias("owner_id"),
        carried_status(log, "deal").alias("status"),
    )


def state_updates(prefix: str) -> list[Column]:
    """Return the prefixed event columns to forward-fill: version start, stage, owner and lost reason."""
    source_cols = {"valid_from": "valid_from", **STATE_EVENTS}
    return [
        F.col(source).alias(f"{prefix}_{name}")
        for name, source in source_cols.items()
        if name != "created_at"
    ]


def carried_status(log: DealLog, prefix: str) -> Column:
    """Derive the status from forward-filled ``state_updates``; null before the deal's first version."""
    return F.when(
        F.isnotnull(f"{prefix}_valid_from"),
        log.status(f"{prefix}_stage_id", f"{prefix}_lost_reason_id"),
    )
