"""Uniqueness and referential integrity checks: duplicate keys and orphaned fact rows."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.models.catalog import Catalog
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.joins import lookup_join, salted_join
from dealmart.operators.reshape import union_by_name

# The expected primary key of each staging model.
ID_COLUMNS = {
    "stg_activities": "activity_id",
    "stg_users": "user_id",
    "stg_stages": "stage_id",
    "stg_activity_types": "activity_type_id",
}


def find_duplicate_keys(catalog: Catalog) -> DataFrame:
    """Return IDs that appear on multiple staging rows. ``distinct_rows`` is 1 for exact duplicates."""

    def count_identical_rows(model: str, id_column: str) -> DataFrame:
        df = catalog[model].where(F.isnotnull(id_column))
        row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        return row_counts.select(
            F.lit(model).alias("model"),
            F.col(id_column).cast("bigint").alias("key_value"),
            "copies",
        )

    return (
        union_by_name(
            count_identical_rows(model, id_column)
            for model, id_column in ID_COLUMNS.items()
        )
        .groupBy("model", "key_value")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def find_orphan_activities(
    activities: DataFrame, stg_users: DataFrame, stg_deal_changes: DataFrame
) -> DataFrame:
    """Return activities whose user or deal is ``missing`` or ``unknown``, with the status of both foreign keys."""
    checked_df = activities.select(
        "activity_id", "user_id", "deal_id", "activity_timestamp"
    )
    for status_column, key, parent_df in (
        ("user_link", "user_id", stg_users),
        ("deal_link", "deal_id", stg_deal_changes),
    ):
        parent_keys = parent_df.select(key).distinct().withColumn("known", F.lit(True))
        status = (
            F.when(F.isnull(key), "missing")
            .when(F.isnull("known"), "unknown")
            .otherwise("ok")
        )
        joined_df = salted_join(
            checked_df, parent_keys, [key], hot=HotKeys([key], activities)
        )
        checked_df = joined_df.select(*checked_df.columns, status.alias(status_column))
    return checked_df.where((F.col("user_link") != "ok") | (F.col("deal_link") != "ok"))


class _ForeignKey(NamedTuple):
    """A foreign key column and the extra condition a matched row must meet to resolve to a dimension version."""

    column: str
    has_version: Column | bool = True


def compute_foreign_key_coverage(catalog: Catalog) -> DataFrame:
    """Count matched source rows, and unmatched rows by reason, for each fact-to-dimension foreign key."""
    changes = catalog.deal_log.events
    activities = catalog["stg_activities"].select(
        "deal_id", "user_id", "activity_type_label", "activity_timestamp"
    )
    deals = changes.groupBy("deal_id").agg(F.min("valid_from").alias("deal_id_known"))
    activities = salted_join(activities, deals, ["deal_id"])
    activities = _flag_known_keys(
        activities, "user_id", catalog["dim_users"], "user_id"
    )
    activities = _flag_known_keys(
        activities,
        "activity_type_label",
        catalog["dim_activity_types"],
        "activity_type_key",
    )
    changes = _flag_known_keys(changes, "field_key", catalog["dim_fields"], "field_key")
    changes = _flag_known_keys(
        changes, "user_id_event", catalog["dim_users"], "user_id"
    )
    changes = _flag_known_keys(
        changes, "stage_id_event", catalog["dim_stages"], "stage_id"
    )
    changes = _flag_known_keys(
        changes, "lost_reason_id_event", catalog["dim_lost_reasons"], "reason_id"
    )
    # Validity intervals have no gaps. A deal has a version from its first change on, and a known user at any time.
    activity_foreign_keys = {
        "activity_deal": _ForeignKey(
            "deal_id", F.col("activity_timestamp") >= F.col("deal_id_known")
        ),
        "activity_user": _ForeignKey("user_id", F.isnotnull("activity_timestamp")),
        "activity_type": _ForeignKey("activity_type_label"),
    }
    change_foreign_keys = {
        "change_field": _ForeignKey("field_key"),
        "change_owner": _ForeignKey("user_id_event"),
        "change_stage": _ForeignKey("stage_id_event"),
        "change_reason": _ForeignKey("lost_reason_id_event"),
    }
    return _compute_source_coverage(activities, activity_foreign_keys).union(
        _compute_source_coverage(changes, change_foreign_keys)
    )


def _flag_known_keys(
    df: DataFrame, column: str, dimension: DataFrame, dimension_column: str
) -> DataFrame:
    """Add ``<column>_known``, which is null unless the key exists in the dimension."""
    dimension_keys = dimension.select(
        F.col(dimension_column).alias(column), F.lit(True).alias(f"{column}_known")
    )
    return lookup_join(df, dimension_keys.distinct(), [column])


def _compute_source_coverage(
    df: DataFrame, foreign_keys: Mapping[str, _ForeignKey]
) -> DataFrame:
    """Compute coverage for all foreign keys of one source in a single pass."""

    def build_coverage_struct(name: str, fk: _ForeignKey) -> Column:
        row_count = F.count("*")
        non_null_count = F.count(fk.column)
        known_count = F.count(f"{fk.column}_known")
        matched_count = F.count_if(F.isnotnull(f"{fk.column}_known") & fk.has_version)
        return F.struct(
            F.lit(name).alias("link"),
            row_count.alias("source_rows"),
            (row_count - non_null_count).alias("no_value"),
            (non_null_count - known_count).alias("unknown_value"),
            (known_count - matched_count).alias("no_version"),
            matched_count.alias("linked"),
            F.try_divide(matched_count, non_null_count).alias("linked_share"),
        )

    coverage_structs = F.array(
        *[build_coverage_struct(name, fk) for name, fk in foreign_keys.items()]
    )
    return df.agg(coverage_structs.alias("links")).select(F.inline("links"))
