"""Views of ``dim_users``: snapshots, point-in-time joins and compacted history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions.calendar import timestamp_literal
from dealmart.functions.columns import is_distinct_from, flag
from dealmart.operators.history import (
    backdate_first_version,
    collapse_runs,
    has_nonzero_duration,
    is_valid_at,
)
from dealmart.operators.joins import lookup_join
from dealmart.operators.point_in_time import point_in_time_join
from dealmart.operators.timeline import Timeline, lag_value


def build_profile_intervals(users: DataFrame, key: str, **attributes: str) -> DataFrame:
    """Prepare user versions for a point-in-time join on ``key``; ``attributes`` maps aliases to source columns.

    Events often predate a user's first recorded profile, so the first version is backdated.
    """
    aliased_cols = [F.col(source).alias(name) for name, source in attributes.items()]
    return backdate_first_version(
        users.select(
            F.col("user_id").alias(key), "valid_from", "valid_to", *aliased_cols
        ),
        key,
    )


def join_current_and_historical_profiles(
    facts: DataFrame, users: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Emit a row per fact for its user's current profile, and another for any closed one valid at ``timestamp_col``.

    Adds ``user_name``, ``email``, ``user_valid_from``, ``is_current`` and the fact's number of
    ``matches``. A fact with an unknown user keeps one row with null profile columns.
    """
    profile = F.struct(
        "user_name", "email", F.col("valid_from").alias("user_valid_from"), "is_current"
    )
    join_key = F.col("user_id").alias(key)
    current = users.where(F.isnull("valid_to")).select(
        join_key, profile.alias("profile_now")
    )
    historical = users.where(F.isnotnull("valid_to")).select(
        join_key, "valid_from", "valid_to", profile.alias("profile_then")
    )
    joined = point_in_time_join(
        lookup_join(facts, current, [key]), historical, key, timestamp_col
    )
    profiles = F.array_compact(F.array("profile_then", "profile_now"))
    return joined.withColumn("profiles", profiles).select(
        *facts.columns, F.inline_outer("profiles"), F.size("profiles").alias("matches")
    )


def get_user_snapshot(users: DataFrame, as_of: datetime) -> DataFrame:
    """Return each user's profile at ``as_of`` and whether the current name or email differs."""
    in_snapshot = is_valid_at(timestamp_literal(as_of))
    version = F.struct("user_name", "email", "valid_from", "valid_to")
    version_pairs = (
        users.where(in_snapshot | F.isnull("valid_to"))
        .groupBy("user_id")
        .agg(
            F.max(F.when(in_snapshot, version)).alias("then"),
            F.max(F.when(F.isnull("valid_to"), version)).alias("now"),
        )
    )
    has_changed = is_distinct_from(
        "then.user_name", "now.user_name"
    ) | is_distinct_from("then.email", "now.email")
    return version_pairs.where(F.isnotnull("then")).select(
        "user_id", "then.*", has_changed.alias("differs_now")
    )


def compact_users(users: DataFrame) -> DataFrame:
    """Merge consecutive user versions with the same name and email, and label which attributes changed."""
    effective_versions = users.where(has_nonzero_duration()).select(
        "user_id", "valid_from", "user_name", "email"
    )
    compacted = collapse_runs(
        Timeline.of(effective_versions, ["user_id"], ["valid_from"]),
        ["user_name", "email"],
    )
    with_previous = compacted.measure(
        old_name=lag_value("user_name"), old_email=lag_value("email")
    ).rows()
    name_changed = is_distinct_from("user_name", "old_name")
    email_changed = is_distinct_from("email", "old_email")
    change_type = (
        F.when(F.col("run_no") == 1, "first")
        .when(name_changed & email_changed, "both")
        .when(name_changed, "name")
        .otherwise("email")
    )
    return with_previous.select(
        "user_id",
        "valid_from",
        "valid_to",
        "user_name",
        "email",
        flag(F.isnull("valid_to")).alias("is_current"),
        change_type.alias("changed"),
    )
