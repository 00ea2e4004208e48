"""The six dimensions of the star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions.text import categorize, read_integer
from dealmart.models.deal_log import DealLog
from dealmart.operators.history import build_scd2
from dealmart.operators.reshape import drop_null_rows
from dealmart.operators.timeline import Timeline
from dealmart.sources.buckets import BucketedFrame

# Maps each reporting category to its lost reason labels, which must match exactly.
REASON_CATEGORIES = {
    "Product": ("Product Mismatch", "Feature Gap"),
    "Market": ("Pricing Issues", "Customer Not Ready", "Budget Frozen"),
    "Process": ("Duplicate Entry", "Unreachable Customer", "Went Silent"),
}

PROFILE_COLUMNS = ("user_id", "user_name", "email", "valid_from")


def options_of(stg_fields: DataFrame, field_key: str) -> DataFrame:
    """Return the ``option_id`` and ``option_label`` rows of one choice field."""
    return stg_fields.where(F.col("field_key") == field_key).select(
        "option_id", "option_label"
    )


def dim_activity_types(stg_activity_types: DataFrame) -> DataFrame:
    """Build the activity type dimension, keeping inactive types because historical activities reference them."""
    return stg_activity_types.select(
        "activity_type_id", "activity_name", "activity_type_key", "is_active"
    )


def dim_fields(stg_fields: DataFrame) -> DataFrame:
    """Build the deal field dimension, excluding field options."""
    return stg_fields.select("id", "field_key", "field_display_name").distinct()


def dim_stages(stg_stages: DataFrame, stg_fields: DataFrame) -> DataFrame:
    """Build the stage dimension, falling back to the field option label when a stage name is null."""
    options = options_of(stg_fields, "stage_id")
    labelled_stages = stg_stages.join(
        options, F.col("stage_id").cast("string") == F.col("option_id"), "left"
    )
    return labelled_stages.select(
        "stage_id", F.coalesce("stage_name", "option_label").alias("stage_name")
    )


def dim_lost_reasons(
    stg_fields: DataFrame, categories: Mapping[str, Sequence[str]] = REASON_CATEGORIES
) -> DataFrame:
    """Build the lost reason dimension with reporting categories, dropping reasons without an integer id."""
    reasons = options_of(stg_fields, "lost_reason").select(
        read_integer("option_id", "int").alias("reason_id"),
        F.col("option_label").alias("reason_label"),
        categorize("option_label", categories, default="Other").alias(
            "reason_category"
        ),
    )
    return reasons.where(F.isnotnull("reason_id"))


def valid_profiles(stg_users: DataFrame) -> DataFrame:
    """Return the ``PROFILE_COLUMNS`` of staged profiles with a non-null modification timestamp."""
    profiles = stg_users.withColumnRenamed("modified_at", "valid_from").select(
        *PROFILE_COLUMNS
    )
    return drop_null_rows(profiles, "valid_from")


def user_versions(profiles: DataFrame, tiebreak_cols: Sequence[str] = ()) -> DataFrame:
    """Build SCD2 versions from ``valid_profiles``. Updates in the same second are ordered by name and email."""
    return build_scd2(
        Timeline.of(
            profiles, ["user_id"], ["valid_from", "user_name", "email", *tiebreak_cols]
        ),
        "user_snapshot_sk",
    )


def dim_users(stg_users: DataFrame) -> DataFrame:
    """Build the SCD2 user dimension with one version per profile update, including no-op updates."""
    return user_versions(valid_profiles(stg_users))


def dim_deal_history(log: DealLog) -> DataFrame:
    """Build the SCD2 deal dimension with one version per change, holding only the value set by that change."""
    return deal_versions(log.timeline())


def bucketed_deal_history(log: DealLog) -> BucketedFrame:
    """Return ``dim_deal_history`` bucketed for storage, co-locating each deal's changes for downstream models."""
    return log.timeline().bucketed(deal_versions)


def deal_versions(changes: Timeline) -> DataFrame:
    """Build SCD2 versions from ordered deal changes."""
    return build_scd2(changes, "deal_snapshot_sk")


def stage_names(stages: DataFrame) -> DataFrame:
    """Deduplicate ``dim_stages`` to one name per ``stage_id`` to prevent join fan-out."""
    return stages.groupBy("stage_id").agg(F.min("stage_name").alias("stage_name"))
