"""Data quality checks as queries over ``folder``: a warehouse, or a folder of raw Parquet extracts.

The two load-related checks require a ``load_date`` on each row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.functions.calendar import timestamp_literal
from dealmart.models.catalog import Catalog
from dealmart.operators.reshape import drop_null_rows, union_by_name
from dealmart.quality import history_audits, links
from dealmart.sources.warehouse import Warehouse


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate IDs in the staging models and whether their rows are exact duplicates."""
    return links.find_duplicate_keys(Catalog.open(spark, folder))


def orphan_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return activities whose user or deal ID is null or has no matching record."""
    catalog = Catalog.open(spark, folder)
    return links.find_orphan_activities(
        catalog["stg_activities"], catalog["stg_users"], catalog["stg_deal_changes"]
    )


def fact_link_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report match rates for the seven fact-to-dimension foreign keys."""
    return links.compute_foreign_key_coverage(Catalog.open(spark, folder))


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count versions, tied start times and broken intervals in the user and deal SCD2 dimensions."""
    catalog = Catalog.open(spark, folder)
    return union_by_name(
        history_audits.audit_scd2_intervals(catalog.written(name), entity_key).select(
            F.lit(name).alias("dimension"), "*"
        )
        for name, entity_key in (
            ("dim_users", "user_id"),
            ("dim_deal_history", "deal_id"),
        )
    )


def change_log_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return deals with change log anomalies, one row per deal and violated rule."""
    return history_audits.find_log_anomalies(Catalog.open(spark, folder).deal_log)


def late_change_restatement(
    spark: SparkSession, folder: str, reported_on: date = date(2024, 7, 1)
) -> DataFrame:
    """Return activities in a past report whose deal state was restated by late-arriving changes."""
    catalog = Catalog.open(spark, folder)
    was_loaded = F.col("load_date") <= reported_on
    report_time = timestamp_literal(reported_on)
    activities = drop_null_rows(
        catalog.loaded(was_loaded)["stg_activities"], "activity_timestamp"
    )
    reported_df = activities.where(F.col("activity_timestamp") < report_time)
    known_log = catalog.loaded(was_loaded).deal_log
    late_log = catalog.loaded(~was_loaded).deal_log
    return history_audits.find_restated_activities(
        reported_df, known_log, late_log.where(F.col("valid_from") < report_time)
    )
