"""The two fact tables of the star schema.

Each fact joins to the single user version valid at its timestamp; a user's first version is backdated
to cover earlier facts. With ``current_always``, the current version matches at any time instead,
so a fact within a closed version produces two rows. Unmatched foreign keys default to 0, or to an
empty string for ``field_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions.calendar import days_between
from dealmart.functions.columns import flag, null_to_zero
from dealmart.functions.keys import surrogate_key
from dealmart.models.deal_log import WON_STAGE, DealLog, version_timeline
from dealmart.models.user_profiles import (
    join_current_and_historical_profiles,
    build_profile_intervals,
)
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.joins import lookup_join
from dealmart.operators.point_in_time import forward_fill, point_in_time_join
from dealmart.operators.timeline import (
    Timeline,
    last_non_null,
    position,
    running_count,
    running_sum,
)
from dealmart.sources.scratch import materialize

# Tie-breaker columns for a user's activities that are due in the same second.
ACTIVITY_TIEBREAK = ("activity_id", "deal_id", "activity_type_id", "is_done")


def fact_activities(
    activities: DataFrame,
    users: DataFrame,
    log: DealLog,
    activity_types: DataFrame,
    current_always: bool = False,
) -> DataFrame:
    """Build the activity fact table with types, point-in-time deal and user versions, and running counts per user.

    Activities are shuffled twice: by deal to resolve the deal version, then by user for the remaining steps.
    """
    enriched = join_deal_versions(
        join_activity_types(activities.drop("source_system"), activity_types), log
    )
    if current_always:
        with_profiles = join_current_and_historical_profiles(
            materialize(enriched), users, "user_id", "activity_timestamp"
        )
        order_cols = ["activity_timestamp", *ACTIVITY_TIEBREAK, "user_valid_from"]
        user_timeline = Timeline.of(
            with_profiles, ["user_id"], order_cols, HotKeys(["user_id"], activities)
        )
    else:
        hot_users = HotKeys(["user_id"], activities, users)
        user_timeline = join_user_versions(
            materialize(enriched) if hot_users.found else enriched, users, hot_users
        )
    return activity_fact_rows(with_running_activity_counts(user_timeline))


def join_activity_types(activities: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Replace each staged activity's label with its ``activity_type_id``, emitting one row per matching type."""
    type_lookup = activity_types.select(
        F.col("activity_type_key").alias("activity_type_label"), "activity_type_id"
    )
    joined = lookup_join(activities, type_lookup, ["activity_type_label"])
    return joined.fillna({"activity_type_id": 0}).drop("activity_type_label")


def join_deal_versions(activities: DataFrame, log: DealLog) -> DataFrame:
    """Add ``deal_valid_from``, the start of the deal version valid at the activity's due time."""
    version_starts = log.events.select("deal_id", "valid_from")
    hot_deals = HotKeys(["deal_id"], activities, log.deal_ids)
    # Put the two columns populated by version rows first, so the nulls in those rows are contiguous.
    leading_cols = ("deal_id", "activity_timestamp")
    activities = activities.select(
        *leading_cols, *activities.drop(*leading_cols).columns
    )
    return forward_fill(
        activities,
        version_starts,
        *leading_cols,
        hot=hot_deals,
        updated_at="deal_valid_from",
    ).rows()


def join_user_versions(
    activities: DataFrame,
    users: DataFrame,
    hot_keys: HotKeys | None = None,
    tiebreak_cols: Sequence[str] = (),
) -> Timeline:
    """Add ``user_valid_from`` as of each activity's due time and return a per-user timeline for running counts."""
    version_starts = build_profile_intervals(
        users, "user_id", user_valid_from="valid_from"
    ).drop("valid_to")
    return forward_fill(
        activities,
        version_starts,
        "user_id",
        "activity_timestamp",
        [*ACTIVITY_TIEBREAK, *tiebreak_cols],
        hot_keys,
    )


def with_running_activity_counts(user_timeline: Timeline) -> DataFrame:
    """Add running counts of total and completed activities per user."""
    return user_timeline.measure(
        user_total_activity_count=position(),
        user_done_activity_count=running_sum("is_done"),
    ).rows()


def activity_fact_rows(activities: DataFrame, *extra_cols: str) -> DataFrame:
    """Project enriched activities to the fact schema, sorting each partition by user and timestamp."""
    return activities.sortWithinPartitions("user_id", "activity_timestamp").select(
        "activity_id",
        surrogate_key("deal_id", "deal_valid_from").alias("deal_snapshot_sk"),
        "deal_id",
        surrogate_key("user_id", "user_valid_from").alias("user_snapshot_sk"),
        "user_id",
        "activity_type_id",
        "is_done",
        "user_total_activity_count",
        "user_done_activity_count",
        "activity_timestamp",
        "deal_valid_from",
        "user_valid_from",
        *extra_cols,
    )


def fact_deals(
    log: DealLog,
    fields: DataFrame,
    users: DataFrame,
    stages: DataFrame,
    lost_reasons: DataFrame,
    current_always: bool = False,
) -> DataFrame:
    """Build the deal fact table with deal age, running counts, event flags and dimension keys for each change."""
    if current_always:
        events_with_counts = materialize(with_running_event_counts(log.timeline()))
        enriched = join_current_and_historical_profiles(
            events_with_counts, users, "user_id_event", "valid_from"
        )
    elif log.bucketed is not None:
        enriched = join_owner_versions(with_running_event_counts(log.timeline()), users)
    else:
        events = log.hot_deals.set_apart(log.events, also_by=F.isnull("user_id_event"))
        enriched = with_running_event_counts(
            version_timeline(join_owner_versions(events, users), log.hot_deals)
        )
    return deal_fact_rows(enriched, fields, stages, lost_reasons, log.won_stage)


def join_owner_versions(events: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_valid_from`` to owner events: the start of the user version valid at the event time."""
    profile_intervals = build_profile_intervals(
        users, "user_id_event", user_valid_from="valid_from"
    )
    return point_in_time_join(events, profile_intervals, "user_id_event", "valid_from")


def with_running_event_counts(versions: Timeline) -> DataFrame:
    """Add the forward-filled ``created_at`` and running counts of stage and owner events per deal."""
    return versions.measure(
        created_at=last_non_null("add_time_event"),
        stage_events=running_count("stage_id_event"),
        owner_events=running_count("user_id_event"),
    ).rows()


def deal_fact_rows(
    events: DataFrame,
    fields: DataFrame,
    stages: DataFrame,
    lost_reasons: DataFrame,
    won_stage: int = WON_STAGE,
) -> DataFrame:
    """Look up the field, stage and lost reason of enriched events and project them to the fact schema.

    The flags describe the row's own event, not the state of the deal.
    """
    lookups = (
        fields.select("field_key", "id").toDF("field_key", "found_field"),
        stages.select("stage_id", "stage_id").toDF("stage_id_event", "found_stage"),
        lost_reasons.select("reason_id", "reason_id").toDF(
            "lost_reason_id_event", "found_reason"
        ),
    )
    for lookup in lookups:
        events = lookup_join(events, lookup, lookup.columns[:1])
    return events.select(
        surrogate_key("deal_id", "valid_from").alias("deal_snapshot_sk"),
        "deal_id",
        F.coalesce("found_field", F.lit("")).alias("field_id"),
        surrogate_key("user_id_event", "user_valid_from").alias("user_snapshot_sk"),
        "user_id_event",
        null_to_zero("found_stage").alias("stage_id"),
        null_to_zero("found_reason").alias("lost_reason_id"),
        days_between("created_at", "valid_from").alias("day_in_pipeline"),
        F.col("stage_events").alias("changed_staged_count"),
        F.col("owner_events").alias("changed_users_count"),
        flag(F.col("stage_id_event") != won_stage).alias("is_inprogress"),
        flag(F.col("stage_id_event") == won_stage).alias("is_passed"),
        flag(F.isnotnull("lost_reason_id_event")).alias("is_fail"),
        "valid_from",
        "user_valid_from",
    )
