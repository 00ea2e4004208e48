"""Query entry points for the models. ``folder`` is a warehouse or a directory of raw Parquet extracts.

Queries that write their result overwrite its table in ``warehouse_dir`` and return the written rows.
Without ``warehouse_dir``, they write to scratch space.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.models import change_log, deal_state, user_profiles
from dealmart.models.catalog import Catalog
from dealmart.operators.history import with_recency_rank
from dealmart.operators.ordering import number_stored_rows, sort_globally
from dealmart.sources.warehouse import Warehouse


def _rebuild(
    name: str, spark: SparkSession, folder: str, warehouse_dir: str | None
) -> DataFrame:
    return Warehouse(spark, warehouse_dir).store(
        name, Catalog.open(spark, folder).build(name)
    )


def stg_users(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the cleaned user profiles, dropping those without an id or a name."""
    return _rebuild("stg_users", spark, folder, warehouse_dir)


def stg_activities(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the cleaned activities with typed ids, due timestamp and done flag."""
    return _rebuild("stg_activities", spark, folder, warehouse_dir)


def stg_deal_changes(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the cleaned audit log with typed deal id and timestamp."""
    return _rebuild("stg_deal_changes", spark, folder, warehouse_dir)


def stg_activity_types(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the cleaned activity type lookup table."""
    return _rebuild("stg_activity_types", spark, folder, warehouse_dir)


def stg_stages(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the cleaned sales stage lookup table."""
    return _rebuild("stg_stages", spark, folder, warehouse_dir)


def stg_fields(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the deal fields, exploded to one row per JSON option."""
    return _rebuild("stg_fields", spark, folder, warehouse_dir)


def dim_activity_types(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the activity type dimension, including inactive types."""
    return _rebuild("dim_activity_types", spark, folder, warehouse_dir)


def dim_fields(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the deal field dimension."""
    return _rebuild("dim_fields", spark, folder, warehouse_dir)


def dim_stages(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sales stage dimension, filling missing names from field option labels."""
    return _rebuild("dim_stages", spark, folder, warehouse_dir)


def dim_lost_reasons(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the lost reason dimension with reporting categories."""
    return _rebuild("dim_lost_reasons", spark, folder, warehouse_dir)


def dim_users(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD2 user dimension."""
    return _rebuild("dim_users", spark, folder, warehouse_dir)


def dim_deal_history(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD2 deal dimension with one version per change."""
    return _rebuild("dim_deal_history", spark, folder, warehouse_dir)


def fact_activities(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the activity fact table with type, deal version and user version keys, and running counts per user."""
    return _rebuild("fact_activities", spark, folder, warehouse_dir)


def fact_deals(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the deal fact table with age, running counts, flags and dimension keys for each change."""
    return _rebuild("fact_deals", spark, folder, warehouse_dir)


def fact_activities_current_always(spark: SparkSession, folder: str) -> DataFrame:
    """Build activity facts, also joining each activity to its user's current profile; counts include both rows."""
    return Catalog.open(spark, folder).build("fact_activities", current_always=True)


def fact_deals_current_always(spark: SparkSession, folder: str) -> DataFrame:
    """Build deal facts, also joining each owner change to the owner's current profile."""
    return Catalog.open(spark, folder).build("fact_deals", current_always=True)


def activity_user_match_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Join each activity to its user's current profile and any historical profile valid at its timestamp."""
    catalog = Catalog.open(spark, folder)
    activities = catalog["stg_activities"].select(
        "activity_id", "user_id", "activity_timestamp"
    )
    return user_profiles.join_current_and_historical_profiles(
        activities, catalog["dim_users"], "user_id", "activity_timestamp"
    )


def activity_timeline_export(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write all activities globally sorted by user and timestamp, and return them with row numbers."""
    order_cols = (
        "user_id",
        "activity_timestamp",
        "activity_id",
        "deal_id",
        "activity_type_label",
        "is_done",
    )
    activities = Catalog.open(spark, folder)["stg_activities"].select(*order_cols)
    stored = Warehouse(spark, warehouse_dir).store(
        "activity_timeline", sort_globally(activities, *order_cols)
    )
    return number_stored_rows(stored, "position")


def dim_users_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user history with no-op updates removed."""
    return user_profiles.compact_users(Catalog.open(spark, folder)["dim_users"])


def user_snapshot_as_of(
    spark: SparkSession, folder: str, at: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return each user's profile as of ``at`` and whether it differs from the current profile."""
    return user_profiles.get_user_snapshot(Catalog.open(spark, folder)["dim_users"], at)


def deal_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every deal version with its full state, including unchanged fields."""
    return deal_state.deal_state_history(Catalog.open(spark, folder).deal_log)


def deal_snapshot_as_of(
    spark: SparkSession, folder: str, at: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Return each deal's state as of ``at``."""
    catalog = Catalog.open(spark, folder)
    return deal_state.deal_snapshot(catalog.deal_log, catalog["dim_stages"], at)


def deal_snapshot_diff(
    spark: SparkSession,
    folder: str,
    old_at: datetime = datetime(2024, 12, 11),
    new_at: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Return deals that were added or whose stage, owner or status differs between two snapshots."""
    return deal_state.deal_snapshot_diff(
        Catalog.open(spark, folder).deal_log, old_at, new_at
    )


def deal_owner_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each deal version with the owner's profile valid at that time."""
    catalog = Catalog.open(spark, folder)
    return deal_state.deal_owner_timeline(catalog.deal_log, catalog["dim_users"])


def deal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per deal with its final state, closing time, age and event counts."""
    return deal_state.deal_outcomes(Catalog.open(spark, folder).deal_log)


def deal_stage_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each interval a deal spent in a stage, with its duration and how it ended."""
    return deal_state.deal_stage_stays(Catalog.open(spark, folder).deal_log)


def recent_deal_changes(spark: SparkSession, folder: str, limit: int = 3) -> DataFrame:
    """Return the latest ``limit`` changes per deal, ranked newest first."""
    return with_recency_rank(Catalog.open(spark, folder).deal_log.timeline()).where(
        F.col("recency") <= limit
    )


def change_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return a human-readable audit trail with each change's old and new values, names and labels."""
    catalog = Catalog.open(spark, folder)
    return change_log.audit_trail(catalog["stg_deal_changes"], catalog["stg_fields"])


def compact_change_log(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the audit log with no-op updates removed."""
    compacted = change_log.compact_changes(
        Catalog.open(spark, folder)["stg_deal_changes"]
    )
    return Warehouse(spark, warehouse_dir).store("compact_change_log", compacted)


def deal_attributes_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return each deal's current channel, amount, title and note in wide format."""
    catalog = Catalog.open(spark, folder)
    return change_log.current_attributes(
        catalog["stg_deal_changes"], catalog["stg_fields"]
    )
