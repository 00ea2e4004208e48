"""Staging models that clean and cast raw string columns without shuffling or deduplicating.

With ``free_form``, timestamps that match no fixed format fall back to lenient parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions.text import is_blank, normalized, read_integer, parse_flag
from dealmart.operators.free_form_times import with_parsed_time
from dealmart.operators.reshape import flatten_json_objects, drop_null_rows

SOURCE_SYSTEM = "crm_system"


def stg_users(
    raw_users: DataFrame, source_system: str = SOURCE_SYSTEM, free_form: bool = False
) -> DataFrame:
    """Stage user profiles that have a parseable id and a non-blank name."""
    named_users = raw_users.where(~is_blank("name")).withColumn(
        "user_id", read_integer("id")
    )
    return with_parsed_time(
        drop_null_rows(named_users, "user_id"), "modified", "modified_at", free_form
    ).select(
        "user_id",
        F.trim("name").alias("user_name"),
        normalized("email").alias("email"),
        "modified_at",
        F.lit(source_system).alias("source_system"),
    )


def stg_activities(
    raw_activity: DataFrame, source_system: str = SOURCE_SYSTEM, free_form: bool = False
) -> DataFrame:
    """Stage activities that have a parseable id, using the due time as the timestamp. Ids are not unique."""
    valid_activities = drop_null_rows(
        raw_activity.withColumn("activity_id", read_integer("activity_id")),
        "activity_id",
    )
    return with_parsed_time(
        valid_activities, "due_to", "activity_timestamp", free_form
    ).select(
        "activity_id",
        read_integer("deal_id").alias("deal_id"),
        read_integer("assigned_to_user").alias("user_id"),
        normalized("type").alias("activity_type_label"),
        parse_flag("done", "true").alias("is_done"),
        "activity_timestamp",
        F.lit(source_system).alias("source_system"),
    )


def stg_activity_types(raw_activity_types: DataFrame) -> DataFrame:
    """Stage the activity type lookup table, normalizing its join key to match staged activities."""
    return raw_activity_types.select(
        read_integer("id", "int").alias("activity_type_id"),
        F.trim("name").alias("activity_name"),
        normalized("type").alias("activity_type_key"),
        parse_flag("active", "yes").alias("is_active"),
    )


def stg_deal_changes(raw_deal_changes: DataFrame, free_form: bool = False) -> DataFrame:
    """Stage the full audit log. Field keys are not trimmed, so a padded key is a separate, unknown field."""
    return with_parsed_time(
        raw_deal_changes, "change_time", "change_time", free_form
    ).select(
        read_integer("deal_id").alias("deal_id"),
        "change_time",
        F.lower("changed_field_key").alias("field_key"),
        F.trim("new_value").alias("change_value"),
    )


def stg_stages(raw_stages: DataFrame) -> DataFrame:
    """Clean and cast the sales stage lookup table."""
    return raw_stages.select(
        read_integer("stage_id", "int").alias("stage_id"),
        F.trim("stage_name").alias("stage_name"),
    )


def stg_fields(raw_fields: DataFrame) -> DataFrame:
    """Explode deal fields to one row per option; a field without valid options keeps one row."""
    fields = raw_fields.select(
        "id",
        "field_key",
        F.col("name").alias("field_display_name"),
        "field_value_options",
    )
    return flatten_json_objects(
        fields, "field_value_options", {"option_id": "id", "option_label": "label"}
    )
